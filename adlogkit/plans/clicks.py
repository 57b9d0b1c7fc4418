"""Reports over the click log: top ads, folds, samples and file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.functions.text import is_blank
from adlogkit.functions.timefmt import from_epoch_millis, parse_datetime
from adlogkit.operators.aggregates import seeded_fold_by_key, seeded_fold_global
from adlogkit.operators.relational import top_n_per_group
from adlogkit.operators.samples import sample_exact, sample_fraction
from adlogkit.session import scratch_path, use_utc
from adlogkit.sources import writers
from adlogkit.sources.tables import read_table

CLICK_SCHEMA = "ts bigint, province string, city string, user_id string, ad_id string"


def top_ads(clicks: DataFrame, keys: list[str], n: int = 3) -> DataFrame:
    """The n most-clicked ads per group of ``keys``, ties by ad id ascending.

    Clicks are counted per (keys, ad) with map-side partial counts first, so
    a very popular ad costs one small row per task before the ranking.
    """
    counts = clicks.groupBy(*keys, "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_n_per_group(counts, keys, [F.desc("clicks"), F.asc("ad_id")], n)
    return ranked.select(*keys, "ad_id", "clicks", F.col("rank").cast("int").alias("rank"))


def with_hour(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``hour``, the hour of day (0-23) of epoch-millisecond ``ts`` in time zone ``tz``.

    The session time zone must be UTC (the jobs set it), so the shift to
    ``tz`` is explicit and does not depend on the machine.
    """
    local = F.from_utc_timestamp(from_epoch_millis("ts"), tz)
    return clicks.withColumn("hour", F.hour(local).cast("int"))


def top_ads_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-clicked ads of each province."""
    return top_ads(read_table(spark, data_dir, "ad_clicks", "province", "ad_id"), ["province"])


def top_ads_by_province_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-clicked ads per province and UTC hour of day."""
    use_utc(spark)
    clicks = with_hour(read_table(spark, data_dir, "ad_clicks", "ts", "province", "ad_id"))
    return top_ads(clicks, ["province", "hour"])


def all_click_events(adlog: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicks of the ad log and of the click log in one table, repeats kept."""
    from_log = adlog.where(F.col("requestmode") == 3).select(
        F.lit("ad_log").alias("source"),
        parse_datetime("requestdate").alias("ts"),
        F.col("provincename").alias("province"),
        F.col("cityname").alias("city"),
    )
    from_clicks = clicks.select(
        F.lit("ad_clicks").alias("source"), from_epoch_millis("ts").alias("ts"), "province", "city"
    )
    return from_log.unionByName(from_clicks)


def all_click_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks from the ad log and the click log in one table, repeats kept."""
    use_utc(spark)
    adlog = read_table(spark, data_dir, "ad_log", "requestmode", "requestdate", "provincename", "cityname")
    return all_click_events(adlog, read_table(spark, data_dir, "ad_clicks", "ts", "province", "city"))


def _minute_of_day(ts_col: str = "ts"):
    t = from_epoch_millis(ts_col)
    return (F.hour(t) * 60 + F.minute(t)).cast("long")


def seeded_fold_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and UTC day: 100 + rows, and min(100, first minute); summed per province."""
    use_utc(spark)
    clicks = read_table(spark, data_dir, "ad_clicks", "ts", "province")
    clicks = clicks.select(
        "province",
        F.to_date(from_epoch_millis("ts")).alias("bucket"),
        _minute_of_day().alias("minute"),
    )
    return seeded_fold_by_key(clicks, ["province"], "bucket", "minute", seed=100)


# Day buckets of the click log's week.
FOLD_DAYS = ["2026-03-01", "2026-03-02", "2026-03-03", "2026-03-04", "2026-03-05", "2026-03-06", "2026-03-07"]


def seeded_fold_global_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds with start value 100 per day bucket, empty buckets included, and at the merge."""
    use_utc(spark)
    clicks = read_table(spark, data_dir, "ad_clicks", "ts").select(
        F.date_format(from_epoch_millis("ts"), "yyyy-MM-dd").alias("bucket"),
        _minute_of_day().alias("value"),
    )
    buckets = spark.createDataFrame([(d,) for d in FOLD_DAYS], "bucket string")
    return seeded_fold_global(clicks, buckets, "bucket", "value", seed=100)


def sample_fraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of about a tenth of the click log."""
    return sample_fraction(read_table(spark, data_dir, "ad_clicks"), 0.1, seed=42, stored=True)


def sample_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of exactly 1,000 clicks (all of them if fewer)."""
    return sample_exact(read_table(spark, data_dir, "ad_clicks"), 1000, seed=42, stored=True)


def csv_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log written as headerless CSV and read back with its schema."""
    clicks = read_table(spark, data_dir, "ad_clicks", "ts", "province", "city", "user_id", "ad_id")
    return writers.csv_roundtrip(clicks, scratch_path(spark, "clicks-csv"), CLICK_SCHEMA)


def json_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log written as JSON Lines and read back with an inferred schema."""
    clicks = read_table(spark, data_dir, "ad_clicks", "ts", "province", "city", "user_id", "ad_id")
    back = writers.json_roundtrip(clicks, scratch_path(spark, "clicks-json"))
    return back.select(*[F.col(c) if c in back.columns else F.lit(None).cast("string").alias(c)
                         for c in ["ts", "province", "city", "user_id", "ad_id"]])


def save_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error, error again (refused), append, ignore, overwrite, append on one folder."""
    clicks = read_table(spark, data_dir, "ad_clicks", "ts", "province", "city", "user_id", "ad_id")
    target = scratch_path(spark, "save-modes")
    if not writers.save(clicks, target, "errorifexists"):
        raise RuntimeError("first write in error mode must succeed on an empty target")
    if writers.save(clicks, target, "errorifexists"):
        raise RuntimeError("error mode must refuse an existing target")
    writers.save(clicks, target, "append")
    writers.save(clicks, target, "ignore")
    blank_ads = clicks.where(is_blank("ad_id"))
    # Overwriting a folder it also reads from is refused by Spark, so the
    # blank rows are staged first.
    staged = scratch_path(spark, "save-modes-staged")
    blank_ads.write.parquet(staged)
    writers.save(spark.read.parquet(staged), target, "overwrite")
    writers.save(clicks, target, "append")
    return spark.read.parquet(target)


TOP_ADS_BY_PROVINCE_SQL = """
WITH c AS (SELECT province, ad_id, count(*)::BIGINT AS clicks FROM ad_clicks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id)::INT AS rank FROM c)
SELECT province, ad_id, clicks, rank FROM r WHERE rank <= 3
"""

TOP_ADS_BY_PROVINCE_HOUR_SQL = """
WITH c AS (SELECT province, hour(make_timestamp(ts * 1000))::INT AS hour, ad_id, count(*)::BIGINT AS clicks
           FROM ad_clicks GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY province, hour ORDER BY clicks DESC, ad_id)::INT AS rank FROM c)
SELECT province, hour, ad_id, clicks, rank FROM r WHERE rank <= 3
"""

ALL_CLICK_EVENTS_SQL = """
SELECT 'ad_log' AS source, try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS ts, provincename, cityname
FROM ad_log WHERE requestmode = 3
UNION ALL SELECT 'ad_clicks', make_timestamp(ts * 1000), province, city FROM ad_clicks
"""

SEEDED_FOLD_BY_KEY_SQL = """
WITH b AS (SELECT province, CAST(make_timestamp(ts * 1000) AS DATE) AS bucket,
                  hour(make_timestamp(ts * 1000)) * 60 + minute(make_timestamp(ts * 1000)) AS m FROM ad_clicks),
g AS (SELECT province, bucket, 100 + count(*) AS fold, least(100, min(m)) AS agg FROM b GROUP BY 1, 2)
SELECT province, sum(fold)::BIGINT AS fold_sum, sum(agg)::BIGINT AS min_sum FROM g GROUP BY 1
"""

SEEDED_FOLD_GLOBAL_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS bucket FROM generate_series(DATE '2026-03-01', DATE '2026-03-07', INTERVAL 1 DAY) t(d)),
b AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS bucket,
             hour(make_timestamp(ts * 1000)) * 60 + minute(make_timestamp(ts * 1000)) AS v FROM ad_clicks),
g AS (SELECT days.bucket, coalesce(sum(v), 0) AS s, max(v) AS mx FROM days LEFT JOIN b ON days.bucket = b.bucket GROUP BY 1)
SELECT (100 + sum(100 + s))::BIGINT AS fold_sum, (100 + sum(greatest(100, coalesce(mx, 100))))::BIGINT AS max_sum FROM g
"""

CSV_ROUNDTRIP_SQL = "SELECT ts, province, city, user_id, ad_id FROM ad_clicks"
JSON_ROUNDTRIP_SQL = CSV_ROUNDTRIP_SQL
SAVE_MODES_SQL = (
    CSV_ROUNDTRIP_SQL
    + " UNION ALL SELECT ts, province, city, user_id, ad_id FROM ad_clicks WHERE ad_id IS NULL OR regexp_matches(ad_id, '^\\s*$')"
)
