"""Smaller reports over the typed ad log: prices, wins, hours and process steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogkit.functions.text import is_blank
from adlogkit.functions.timefmt import parse_datetime
from adlogkit.operators.aggregates import approx_mean_of_table, describe_columns, global_stats
from adlogkit.operators.relational import explode_range, top_n_per_group
from adlogkit.plans.funnel import STRICT
from adlogkit.session import use_utc
from adlogkit.sources.tables import read_table, table_path


def strict_win():
    """Predicate of a strict win: billable, bid, won, with an ad order."""
    return F.expr(STRICT.spend)


def price_range_by_adspace(adlog: DataFrame) -> DataFrame:
    """Lowest and highest bid price per ad-slot type and name, over bids."""
    return (
        adlog.where(F.col("isbid") == 1)
        .groupBy("adspacetype", "adspacetypename")
        .agg(F.min("bidprice").alias("min_bid"), F.max("bidprice").alias("max_bid"))
    )


def price_range_by_adspace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest bid per ad-slot type and name."""
    return price_range_by_adspace(
        read_table(spark, data_dir, "ad_log", "isbid", "adspacetype", "adspacetypename", "bidprice")
    )


def winprice_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count, mean, extremes and top session of strict win prices."""
    cols = ["iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "sessionid"]
    wins = read_table(spark, data_dir, "ad_log", *cols).where(strict_win())
    return global_stats(wins, "winprice", "sessionid", "top_session")


def describe_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the three price columns."""
    cols = ["bidprice", "winprice", "adpayment"]
    return describe_columns(read_table(spark, data_dir, "ad_log", *cols), cols)


def approx_mean_bidprice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled mean bid price with a 95% confidence interval."""
    return approx_mean_of_table(spark, table_path(data_dir, "ad_log"), "bidprice", where=F.col("isbid") == 1, seed=42)


def top2_winprice_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict wins ranked by win price per province; ranks 1 and 2 with ties."""
    cols = ["iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "sessionid", "provincename"]
    wins = read_table(spark, data_dir, "ad_log", *cols).where(strict_win())
    ranked = top_n_per_group(wins, ["provincename"], [F.desc("winprice")], 2, method="rank")
    return ranked.select("provincename", "sessionid", "winprice", F.col("rank").cast("int"))


def top_apps_by_spend_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k app ids with the highest strict win spend."""
    cols = ["iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "appid"]
    adlog = read_table(spark, data_dir, "ad_log", *cols)
    spend = adlog.groupBy("appid").agg(
        F.coalesce(F.sum(F.when(strict_win(), F.col("winprice") / 1000.0)), F.lit(0.0)).alias("win_spend")
    )
    top = spend.orderBy(F.desc("win_spend"), F.asc("appid")).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("win_spend"), F.asc("appid")))
    return top.select(rank.cast("int").alias("rank"), "appid", "win_spend")


def region_hour_grid(adlog: DataFrame) -> DataFrame:
    """Events per non-blank province and hour 0-23, zero-filled.

    The grid comes from generating 24 hours per distinct province, and the
    counts are joined to it, so no cross join is needed.
    """
    provinces = adlog.where(~is_blank("provincename")).select("provincename").distinct()
    grid = provinces.select("provincename", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    counts = (
        adlog.where(~is_blank("provincename"))
        .select("provincename", F.hour(parse_datetime("requestdate")).alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("provincename", "hour")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    out = grid.join(counts, ["provincename", "hour"], "left")
    return out.select("provincename", F.col("hour").cast("int"), F.coalesce("events", F.lit(0)).alias("events"))


def region_hour_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per province and hour of day, every hour present."""
    use_utc(spark)
    return region_hour_grid(read_table(spark, data_dir, "ad_log", "provincename", "requestdate"))


def explode_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per processing step 0..processnode of each event."""
    adlog = read_table(spark, data_dir, "ad_log", "sessionid", "processnode")
    return explode_range(adlog, "processnode").select("sessionid", F.col("step").cast("int"))


PRICE_RANGE_BY_ADSPACE_SQL = """
SELECT adspacetype, adspacetypename, min(bidprice) AS min_bid, max(bidprice) AS max_bid
FROM ad_log WHERE isbid = 1 GROUP BY 1, 2
"""

_STRICT_WIN_SQL = STRICT.spend

WINPRICE_STATS_SQL = f"""
SELECT sum(winprice) AS total, count(winprice)::BIGINT AS n, avg(winprice) AS mean,
       min(winprice) AS min_price, max(winprice) AS max_price,
       arg_max(sessionid, (winprice, sessionid)) AS top_session
FROM ad_log WHERE {_STRICT_WIN_SQL}
"""

DESCRIBE_PRICES_SQL = """
SELECT 'count' AS summary, count(bidprice)::DOUBLE, count(winprice)::DOUBLE, count(adpayment)::DOUBLE FROM ad_log
UNION ALL SELECT 'mean', avg(bidprice), avg(winprice), avg(adpayment) FROM ad_log
UNION ALL SELECT 'stddev', stddev_samp(bidprice), stddev_samp(winprice), stddev_samp(adpayment) FROM ad_log
UNION ALL SELECT 'min', min(bidprice), min(winprice), min(adpayment) FROM ad_log
UNION ALL SELECT 'max', max(bidprice), max(winprice), max(adpayment) FROM ad_log
"""

TOP2_WINPRICE_BY_PROVINCE_SQL = f"""
SELECT provincename, sessionid, winprice, rank FROM (
  SELECT provincename, sessionid, winprice,
         rank() OVER (PARTITION BY provincename ORDER BY winprice DESC)::INT AS rank
  FROM ad_log WHERE {_STRICT_WIN_SQL}) WHERE rank <= 2
"""

TOP_APPS_BY_SPEND_SQL = f"""
WITH s AS (SELECT appid, coalesce(sum(CASE WHEN {_STRICT_WIN_SQL} THEN winprice / 1000.0 END), 0)::DOUBLE AS win_spend
           FROM ad_log GROUP BY appid)
SELECT * FROM (SELECT row_number() OVER (ORDER BY win_spend DESC, appid)::INT AS rank, appid, win_spend FROM s)
WHERE rank <= 20
"""

REGION_HOUR_GRID_SQL = """
WITH p AS (SELECT DISTINCT provincename FROM ad_log WHERE provincename IS NOT NULL AND NOT regexp_matches(provincename, '^\\s*$')),
h AS (SELECT range::INT AS hour FROM range(24)),
c AS (SELECT provincename, hour(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S')) AS hour, count(*) AS events
      FROM ad_log WHERE try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1, 2)
SELECT p.provincename, h.hour, coalesce(c.events, 0)::BIGINT AS events
FROM p CROSS JOIN h LEFT JOIN c ON c.provincename = p.provincename AND c.hour = h.hour
"""

EXPLODE_RANGE_SQL = """
SELECT sessionid, unnest(range(0, processnode + 1))::INT AS step FROM ad_log WHERE processnode >= 0
"""
