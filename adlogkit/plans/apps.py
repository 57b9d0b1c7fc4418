"""The app dictionary and per-app reports over the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.sources.tables import read_in_file_order, read_table, table_path
from adlogkit.functions.text import split_on_whitespace_chars

# Position of the app name and the app id among a dictionary line's fields.
APPNAME_FIELD = 1
APPID_FIELD = 4
MIN_FIELDS = 5


def app_dictionary(lines: DataFrame, order_col: str = "_pos") -> DataFrame:
    """Parse dictionary lines into one app name per app id.

    Each line is split on every single whitespace character (runs of spaces
    give empty fields).  Lines with fewer than five fields or an empty id are
    skipped; when an id repeats, the line latest in ``order_col`` wins.
    """
    fields = split_on_whitespace_chars("value")
    parsed = lines.select(fields.alias("_f"), F.col(order_col)).where(F.size("_f") >= MIN_FIELDS)
    parsed = parsed.select(
        F.col("_f")[APPID_FIELD].alias("appid"),
        F.col("_f")[APPNAME_FIELD].alias("appname"),
        F.col(order_col),
    ).where(F.col("appid") != "")
    return parsed.groupBy("appid").agg(F.max_by("appname", order_col).alias("appname"))


def load_app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_dictionary(read_in_file_order(spark, table_path(data_dir, "app_dict")))


def app_event_counts(adlog: DataFrame) -> DataFrame:
    """Rows per app id; partial counts are combined before the shuffle."""
    return adlog.groupBy("appid").agg(F.count(F.lit(1)).alias("events"))


def app_traffic_coverage(adlog: DataFrame, apps: DataFrame) -> DataFrame:
    """Apps in the dictionary or the log, with their name and event count."""
    counts = app_event_counts(adlog)
    joined = apps.join(counts, "appid", "full")
    return joined.select("appid", "appname", F.coalesce("events", F.lit(0)).alias("events"))


def active_apps(adlog: DataFrame, apps: DataFrame) -> DataFrame:
    """Dictionary apps with at least one event."""
    return apps.join(adlog.select("appid").distinct(), "appid", "left_semi").select("appid", "appname")


def dictionary_app_events(adlog: DataFrame, apps: DataFrame) -> DataFrame:
    """Every dictionary app with its event count, 0 when it has none."""
    counts = app_event_counts(adlog)
    return apps.join(counts, "appid", "left").select(
        "appid", "appname", F.coalesce("events", F.lit(0)).alias("events")
    )


def top_bottom_apps(adlog: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest and k quietest app ids, ties by app id."""
    counts = app_event_counts(adlog)
    top = counts.orderBy(F.desc("events"), F.asc("appid")).limit(k)
    bottom = counts.orderBy(F.asc("events"), F.asc("appid")).limit(k)

    def ranked(df: DataFrame, side: str, order) -> DataFrame:
        # At most k rows reach this window.
        from pyspark.sql import Window

        return df.select(
            F.lit(side).alias("side"),
            F.row_number().over(Window.orderBy(*order)).alias("rank"),
            "appid",
            "events",
        )

    return ranked(top, "top", [F.desc("events"), F.asc("appid")]).unionByName(
        ranked(bottom, "bottom", [F.asc("events"), F.asc("appid")])
    )


def lookup_app_names(adlog: DataFrame, apps: DataFrame) -> DataFrame:
    """Add ``dict_appname``, the dictionary name of each row's app id."""
    d = apps.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("dict_appname"))
    return adlog.join(
        d, adlog["appid"] == F.col("_dict_appid"), "left"
    ).drop("_dict_appid")


def app_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app dictionary parsed to one name per app id."""
    return load_app_dictionary(spark, data_dir)


def app_traffic_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps in the dictionary or the ad log, with names and event counts."""
    return app_traffic_coverage(
        read_table(spark, data_dir, "ad_log", "appid"), load_app_dictionary(spark, data_dir)
    )


def active_apps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary apps with at least one ad-log event."""
    return active_apps(
        read_table(spark, data_dir, "ad_log", "appid"), load_app_dictionary(spark, data_dir)
    )


def dictionary_app_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary app with its ad-log event count."""
    return dictionary_app_events(
        read_table(spark, data_dir, "ad_log", "appid"), load_app_dictionary(spark, data_dir)
    )


def top_bottom_apps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest and five quietest app ids."""
    return top_bottom_apps(read_table(spark, data_dir, "ad_log", "appid"))


# Dictionary parse for DuckDB: split on each whitespace character, last line wins.
APP_DICTIONARY_SQL = """
WITH lines AS (
  SELECT value, row_number() OVER () AS pos FROM app_dict
), parsed AS (
  SELECT regexp_split_to_array(value, '[ \\t\\n\\r\\f\\x0B]') AS f, pos FROM lines
), good AS (
  SELECT f[5] AS appid, f[2] AS appname, pos FROM parsed WHERE len(f) >= 5 AND f[5] <> ''
)
SELECT appid, arg_max(appname, pos) AS appname FROM good GROUP BY appid
"""

APP_TRAFFIC_COVERAGE_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL}), c AS (SELECT appid, count(*) AS events FROM ad_log GROUP BY appid)
SELECT coalesce(d.appid, c.appid) AS appid, d.appname, coalesce(c.events, 0)::BIGINT AS events
FROM d FULL OUTER JOIN c ON d.appid = c.appid
"""

ACTIVE_APPS_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL})
SELECT appid, appname FROM d WHERE appid IN (SELECT appid FROM ad_log)
"""

DICTIONARY_APP_EVENTS_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL}), c AS (SELECT appid, count(*) AS events FROM ad_log GROUP BY appid)
SELECT d.appid, d.appname, coalesce(c.events, 0)::BIGINT AS events FROM d LEFT JOIN c ON d.appid = c.appid
"""

TOP_BOTTOM_APPS_SQL = """
WITH c AS (SELECT appid, count(*)::BIGINT AS events FROM ad_log GROUP BY appid)
SELECT * FROM (
  SELECT 'top' AS side, row_number() OVER (ORDER BY events DESC, appid)::INT AS rank, appid, events FROM c
) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS side, row_number() OVER (ORDER BY events, appid)::INT AS rank, appid, events FROM c
) WHERE rank <= 5
"""
