"""Request, bid, impression, click and spend funnels over the ad log.

A funnel is a rule set: a predicate per counted metric and one predicate for
the spend sums.  The rules are SQL text turned into column expressions, and a
report is a single ``groupBy().agg`` of conditional counts and sums, so Spark
combines partial aggregates on the map side and shuffles one small row per
group and task.  Only the eleven columns the rules use are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.functions.text import is_blank
from adlogkit.plans.apps import APP_DICTIONARY_SQL, load_app_dictionary, lookup_app_names
from adlogkit.session import scratch_path, use_utc
from adlogkit.sources.tables import read_table
from adlogkit.sources import jdbc
from adlogkit.sources.writers import decimal_text, write_text_report

COUNT_METRICS = [
    "raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins",
]
SUM_METRICS = ["win_spend", "ad_payment"]
FUNNEL_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]


@dataclass(frozen=True)
class FunnelRules:
    counts: dict[str, str]
    spend: str


# Billable means iseffective = 1 and isbilling = 1.
STRICT = FunnelRules(
    counts={
        "raw_requests": "requestmode = 1 AND processnode IN (1, 2, 3)",
        "valid_requests": "requestmode = 1 AND processnode IN (2, 3)",
        "ad_requests": "requestmode = 1 AND processnode = 3",
        "impressions": "requestmode = 2 AND iseffective = 1",
        "clicks": "requestmode = 3 AND iseffective = 1",
        "bids": "iseffective = 1 AND isbilling = 1 AND isbid = 1",
        "wins": "iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0",
    },
    spend="iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0",
)

# The variant of the SQL report: open-ended process nodes, wins without isbid.
LOOSE = FunnelRules(
    counts={
        "raw_requests": "requestmode = 1 AND processnode >= 1",
        "valid_requests": "requestmode = 1 AND processnode >= 2",
        "ad_requests": "requestmode = 1 AND processnode = 3",
        "impressions": "requestmode = 2 AND iseffective = 1",
        "clicks": "requestmode = 3 AND iseffective = 1",
        "bids": "iseffective = 1 AND isbilling = 1 AND isbid = 1",
        "wins": "iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0",
    },
    spend="iseffective = 1 AND isbilling = 1 AND iswin = 1",
)


def funnel_aggregates(rules: FunnelRules) -> list[Column]:
    aggs = [F.count_if(F.expr(cond)).alias(name) for name, cond in rules.counts.items()]
    spend = F.expr(rules.spend)
    for name, col in (("win_spend", "winprice"), ("ad_payment", "adpayment")):
        total = F.sum(F.when(spend, F.col(col) / 1000.0).otherwise(0.0))
        aggs.append(F.coalesce(total, F.lit(0.0)).alias(name))
    return aggs


def funnel_report(adlog: DataFrame, keys: Sequence[str], rules: FunnelRules = STRICT) -> DataFrame:
    """One row per group of ``keys`` with the seven counts and two spend sums."""
    return adlog.groupBy(*keys).agg(*funnel_aggregates(rules))


def region_counts(adlog: DataFrame) -> DataFrame:
    """Events per (provincename, cityname), exact text."""
    return adlog.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))


# Name given to an app whose name is blank and missing from the dictionary.
UNKNOWN_APP = "unknow"


def resolve_app_name(adlog: DataFrame, apps: DataFrame, fallback: str) -> DataFrame:
    """Add ``resolved_appname``: the app name, else its dictionary name, else ``fallback``."""
    looked = lookup_app_names(adlog, apps)
    name = (
        F.when(~is_blank("appname"), F.col("appname"))
        .when(F.col("dict_appname").isNotNull(), F.col("dict_appname"))
        .otherwise(F.lit(fallback))
    )
    return looked.withColumn("resolved_appname", name).drop("dict_appname")


def funnel_by_app(adlog: DataFrame, apps: DataFrame) -> DataFrame:
    """Strict funnel per resolved app name.

    The log is first aggregated per (app name when set, app id when the name
    is blank), so the dictionary lookup touches one row per app rather than
    one per event; the partial reports of apps that resolve to one name are
    then added up.
    """
    name_key = F.when(~is_blank("appname"), F.col("appname")).alias("_name")
    id_key = F.when(is_blank("appname"), F.col("appid")).alias("_id")
    partial = funnel_report(adlog.select(name_key, id_key, *FUNNEL_COLUMNS), ["_name", "_id"], STRICT)
    d = apps.select(F.col("appid").alias("_id"), F.col("appname").alias("_dict"))
    looked = partial.join(d, "_id", "left")
    resolved = looked.withColumn(
        "appname", F.coalesce(F.col("_name"), F.col("_dict"), F.lit(UNKNOWN_APP))
    )
    return resolved.groupBy("appname").agg(
        *[F.sum(m).cast("long").alias(m) for m in COUNT_METRICS],
        *[F.sum(m).alias(m) for m in SUM_METRICS],
    )


def funnel_lines(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Comma-joined text lines: keys verbatim, counts as integers, sums as decimals."""
    parts = [F.col(k) for k in keys]
    parts += [F.col(m).cast("string") for m in COUNT_METRICS]
    parts += [decimal_text(F.col(m)) for m in SUM_METRICS]
    return report.select(F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in parts]).alias("value"))


def _stage_and_report(spark: SparkSession, report: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Store the report once, write its text lines from the stored copy, return it."""
    stored = scratch_path(spark, name)
    report.write.parquet(stored)
    result = spark.read.parquet(stored)
    write_text_report(funnel_lines(result, keys), scratch_path(spark, f"{name}-text"))
    return result


def _adlog(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_log", *extra, *FUNNEL_COLUMNS)


def funnel_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict funnel per province and city, also written as comma-joined text lines."""
    keys = ["provincename", "cityname"]
    report = funnel_report(_adlog(spark, data_dir, *keys), keys, STRICT)
    return _stage_and_report(spark, report, keys, "funnel-by-region")


def funnel_by_region_loose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose funnel per province and city."""
    keys = ["provincename", "cityname"]
    return funnel_report(_adlog(spark, data_dir, *keys), keys, LOOSE)


def funnel_by_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict funnel per resolved app name, also written as comma-joined text lines."""
    adlog = _adlog(spark, data_dir, "appid", "appname")
    report = funnel_by_app(adlog, load_app_dictionary(spark, data_dir))
    return _stage_and_report(spark, report, ["appname"], "funnel-by-app")


def funnel_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict funnel per UTC day of the request and province (NULL day: unparsable time)."""
    from adlogkit.functions.timefmt import parse_datetime

    use_utc(spark)
    adlog = _adlog(spark, data_dir, "provincename", "requestdate")
    dated = adlog.withColumn("day", F.to_date(parse_datetime("requestdate")))
    return funnel_report(dated, ["day", "provincename"], STRICT)


def funnel_text_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strict province-city funnel as text lines and return those lines."""
    use_utc(spark)
    keys = ["provincename", "cityname"]
    report = funnel_report(_adlog(spark, data_dir, *keys), keys, STRICT)
    folder = scratch_path(spark, "funnel-text")
    write_text_report(funnel_lines(report, keys), folder)
    return spark.read.text(folder)


# Text columns of the stored region counts; Derby would otherwise use CLOB.
REGION_COUNT_TYPES = "provincename VARCHAR(4000), cityname VARCHAR(4000)"


def store_region_counts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Count events per province and city and write them to a database table.

    The counts are staged as Parquet first, so the database write and the
    returned table come from one computation.
    """
    counts = region_counts(read_table(spark, data_dir, "ad_log", "provincename", "cityname"))
    staged = scratch_path(spark, "region-counts")
    counts.write.parquet(staged)
    result = spark.read.parquet(staged)
    url, props = jdbc.connection(spark)
    jdbc.write_table(result, url, table, props, mode="overwrite", column_types=REGION_COUNT_TYPES)
    return result


#: Session setting with the table for the region counts; each run replaces its rows.
REGION_TABLE_SETTING = "adlogkit.jdbc.region_table"


def _region_table(spark: SparkSession) -> str:
    """The table that the session names, else a new one."""
    return spark.conf.get(REGION_TABLE_SETTING, None) or f"REGION_COUNTS_{uuid.uuid4().hex[:10].upper()}"


def region_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per province and city, written to the configured database table."""
    return store_region_counts(spark, data_dir, _region_table(spark))


def jdbc_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the region counts, then read the table back in parallel ranges of ct."""
    table = _region_table(spark)
    store_region_counts(spark, data_dir, table)
    url, props = jdbc.connection(spark)
    back = jdbc.read_table_in_ranges(spark, url, table, "ct", props)
    return back.select("provincename", "cityname", F.col("ct").cast("long").alias("ct"))


def _funnel_sql(rules: FunnelRules, keys: str, source: str = "ad_log") -> str:
    counts = ",\n  ".join(
        f"count(*) FILTER (WHERE {cond})::BIGINT AS {name}" for name, cond in rules.counts.items()
    )
    return f"""
SELECT {keys},
  {counts},
  coalesce(sum(CASE WHEN {rules.spend} THEN winprice / 1000.0 ELSE 0 END), 0)::DOUBLE AS win_spend,
  coalesce(sum(CASE WHEN {rules.spend} THEN adpayment / 1000.0 ELSE 0 END), 0)::DOUBLE AS ad_payment
FROM {source} GROUP BY {keys}
"""


FUNNEL_BY_REGION_SQL = _funnel_sql(STRICT, "provincename, cityname")
FUNNEL_BY_REGION_LOOSE_SQL = _funnel_sql(LOOSE, "provincename, cityname")
FUNNEL_BY_DAY_SQL = _funnel_sql(
    STRICT,
    "day, provincename",
    "(SELECT *, CAST(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM ad_log)",
)
REGION_COUNTS_SQL = "SELECT provincename, cityname, count(*)::BIGINT AS ct FROM ad_log GROUP BY 1, 2"
JDBC_SCAN_SQL = REGION_COUNTS_SQL

_RESOLVED_APP_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL}), r AS (
  SELECT a.*, CASE WHEN NOT (a.appname IS NULL OR regexp_matches(a.appname, '^\\s*$')) THEN a.appname
                   WHEN d.appname IS NOT NULL THEN d.appname ELSE 'unknow' END AS resolved
  FROM ad_log a LEFT JOIN d ON a.appid = d.appid
)
"""
FUNNEL_BY_APP_SQL = _RESOLVED_APP_SQL + _funnel_sql(STRICT, "resolved", "r").replace(
    "SELECT resolved,", "SELECT resolved AS appname,"
)
