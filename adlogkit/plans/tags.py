"""Event tags for user profiles.

Each tagger is an array-valued column expression over one ad-log row, so all
taggers run in a single projection and are turned into long form with one
``explode``: no per-row Python and no shuffle until tags are summed.  A tag is
a struct of the tag text and, for keyword tags, the raw keyword, which lets
stop words be removed with one anti join against the (fixed-size) stop-word
list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.functions.ids import primary_user_id
from adlogkit.functions.text import is_blank, split_drop_trailing
from adlogkit.plans.apps import load_app_dictionary
from adlogkit.plans.funnel import resolve_app_name
from adlogkit.sources.tables import read_table

TAG_TYPE = "array<struct<tag:string,kw:string>>"

# Device tag codes: client type 1, 2, 3 and anything else.
CLIENT_CODES = [(1, "D00010001"), (2, "D00010002"), (3, "D00010003")]
CLIENT_OTHER = "D00010004"
# Network type names and codes, then the code for anything else.
NETWORK_CODES = [("Wifi", "D00020001"), ("4G", "D00020002"), ("3G", "D00020003"), ("2G", "D00020004")]
NETWORK_OTHER = "D00020005"
# Carrier names (China Mobile, China Unicom, China Telecom) and codes.
ISP_CODES = [("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003")]
ISP_OTHER = "D00030004"
# Name given to an app whose name is blank and missing from the dictionary.
OTHER_APP = "其他"
# Keyword length bounds, in characters.
KEYWORD_MIN, KEYWORD_MAX = 3, 8


def _tag(text: Column) -> Column:
    return F.struct(text.alias("tag"), F.lit(None).cast("string").alias("kw"))


def _tags(*items: Column) -> Column:
    """Array of the non-NULL tag texts."""
    return F.filter(F.array(*[_tag(t) for t in items]), lambda s: s["tag"].isNotNull())


def ad_slot_tags() -> Column:
    """LC + slot type with at least two digits (types above 0); LN + slot name if set."""
    code = F.when(F.col("adspacetype") > 0, F.format_string("LC%02d", F.col("adspacetype")))
    name = F.when(~is_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))
    return _tags(code, name)


def _code_chain(col: str, codes, other: str) -> Column:
    expr = None
    for value, code in codes:
        cond = F.col(col) == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(other))


def device_tags() -> Column:
    """Three tags: client type, network type and carrier; exact text match."""
    return _tags(
        _code_chain("client", CLIENT_CODES, CLIENT_OTHER),
        _code_chain("networkmannername", NETWORK_CODES, NETWORK_OTHER),
        _code_chain("ispname", ISP_CODES, ISP_OTHER),
    )


def location_tags() -> Column:
    """ZP + province and ZC + city, each when not blank."""
    return _tags(
        F.when(~is_blank("provincename"), F.concat(F.lit("ZP"), F.col("provincename"))),
        F.when(~is_blank("cityname"), F.concat(F.lit("ZC"), F.col("cityname"))),
    )


def app_tags(name_col: str = "resolved_appname") -> Column:
    return _tags(F.concat(F.lit("APP"), F.col(name_col)))


def keyword_tags() -> Column:
    """K + each pipe-separated keyword of 3 to 8 characters (stop words removed later)."""
    words = F.coalesce(split_drop_trailing("keywords", "|"), F.array().cast("array<string>"))
    kept = F.filter(words, lambda w: (F.length(w) >= KEYWORD_MIN) & (F.length(w) <= KEYWORD_MAX))
    return F.transform(
        kept, lambda w: F.struct(F.concat(F.lit("K"), w).alias("tag"), w.alias("kw"))
    )


TAGGERS = {
    "ad_slot": ad_slot_tags,
    "app": app_tags,
    "device": device_tags,
    "keywords": keyword_tags,
    "location": location_tags,
}
ALL_TAGGERS = ["ad_slot", "app", "device", "keywords", "location"]

TAG_INPUT_COLUMNS = [
    "adspacetype", "adspacetypename", "appid", "appname", "client", "networkmannername",
    "ispname", "keywords", "provincename", "cityname",
]


def apply_taggers(
    df: DataFrame, taggers: Sequence[Column], keep: Sequence[str], stop_words: DataFrame | None
) -> DataFrame:
    """[keep..., tag, weight]: one row per tag of each row, weight 1.

    ``taggers`` are array<struct<tag, kw>> expressions; rows whose ``kw`` is a
    stop word are removed.
    """
    arrays = [t.cast(TAG_TYPE) for t in taggers]
    combined = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    long = df.select(*keep, F.inline(combined))
    if stop_words is not None:
        stops = stop_words.select(F.col("word").alias("kw")).where(F.col("kw").isNotNull()).distinct()
        long = long.join(stops, "kw", "left_anti")
    return long.select(*keep, "tag", F.lit(1).alias("weight"))


def with_app_names(spark: SparkSession, data_dir: str, adlog: DataFrame) -> DataFrame:
    return resolve_app_name(adlog, load_app_dictionary(spark, data_dir), OTHER_APP)


def event_tags(
    spark: SparkSession, data_dir: str, adlog: DataFrame, keep: Sequence[str],
    names: Sequence[str] = ALL_TAGGERS,
) -> DataFrame:
    """All chosen tags of every event, long form, stop words removed."""
    if "app" in names:
        adlog = with_app_names(spark, data_dir, adlog)
    stops = read_table(spark, data_dir, "stop_words") if "keywords" in names else None
    return apply_taggers(adlog, [TAGGERS[n]() for n in names], keep, stops)


def _single_tagger_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    cols = {"ad_slot": ["adspacetype", "adspacetypename"], "app": ["appid", "appname"],
            "device": ["client", "networkmannername", "ispname"], "keywords": ["keywords"],
            "location": ["provincename", "cityname"]}[name]
    adlog = read_table(spark, data_dir, "ad_log", "sessionid", *cols)
    return event_tags(spark, data_dir, adlog, ["sessionid"], [name])


def tag_ad_slot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-slot type and name tags of every event."""
    return _single_tagger_job(spark, data_dir, "ad_slot")


def tag_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """App tag of every event, blank names filled from the dictionary."""
    return _single_tagger_job(spark, data_dir, "app")


def tag_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client, network and carrier tags of every event."""
    return _single_tagger_job(spark, data_dir, "device")


def tag_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags of every event, stop words removed."""
    return _single_tagger_job(spark, data_dir, "keywords")


def tag_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city tags of every event."""
    return _single_tagger_job(spark, data_dir, "location")


def user_context_tags(tags: DataFrame) -> DataFrame:
    """Sum tag weights per (user_id, tag)."""
    return tags.groupBy("user_id", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def user_context_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags per primary device id, without merging ids; no id goes to 'other'."""
    from adlogkit.functions.ids import ID_COLUMNS

    adlog = read_table(spark, data_dir, "ad_log", *TAG_INPUT_COLUMNS, *ID_COLUMNS)
    adlog = adlog.withColumn("user_id", primary_user_id())
    return user_context_tags(event_tags(spark, data_dir, adlog, ["user_id"]))


def _sql_blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_matches({c}, '^\\s*$'))"


def _tag_selects(source: str, key: str, app_name: str | None) -> list[str]:
    """DuckDB selects of (key, tag) for each tagger over ``source``."""
    blank = _sql_blank
    selects = [
        f"""SELECT {key}, CASE WHEN adspacetype < 10 THEN 'LC0' ELSE 'LC' END || adspacetype::VARCHAR AS tag
            FROM {source} WHERE adspacetype > 0""",
        f"SELECT {key}, 'LN' || adspacetypename AS tag FROM {source} WHERE NOT {blank('adspacetypename')}",
        f"""SELECT {key}, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
            ELSE 'D00010004' END AS tag FROM {source}""",
        f"""SELECT {key}, CASE WHEN networkmannername = 'Wifi' THEN 'D00020001'
            WHEN networkmannername = '4G' THEN 'D00020002' WHEN networkmannername = '3G' THEN 'D00020003'
            WHEN networkmannername = '2G' THEN 'D00020004' ELSE 'D00020005' END AS tag FROM {source}""",
        f"""SELECT {key}, CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002'
            WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END AS tag FROM {source}""",
        f"SELECT {key}, 'ZP' || provincename AS tag FROM {source} WHERE NOT {blank('provincename')}",
        f"SELECT {key}, 'ZC' || cityname AS tag FROM {source} WHERE NOT {blank('cityname')}",
        f"""SELECT {key}, 'K' || w AS tag FROM (
            SELECT {key}, unnest(CASE WHEN keywords = '' THEN [''] ELSE
              string_split(regexp_replace(keywords, '\\|+$', ''), '|') END) AS w
            FROM {source} WHERE keywords IS NOT NULL AND NOT (keywords <> '' AND regexp_matches(keywords, '^\\|+$')))
          WHERE length(w) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)""",
    ]
    if app_name:
        selects.append(f"SELECT {key}, 'APP' || {app_name} AS tag FROM {source}")
    return selects


def _resolved_app_sql(fallback: str) -> str:
    from adlogkit.plans.apps import APP_DICTIONARY_SQL

    return f"""
d AS ({APP_DICTIONARY_SQL}),
ev AS (
  SELECT a.*, row_number() OVER () AS eid,
         CASE WHEN NOT {_sql_blank('a.appname')} THEN a.appname
              WHEN d.appname IS NOT NULL THEN d.appname ELSE '{fallback}' END AS resolved
  FROM ad_log a LEFT JOIN d ON a.appid = d.appid
)"""


def _primary_id_sql() -> str:
    from adlogkit.functions.ids import ID_COLUMNS, ID_PREFIXES, NO_USER_ID

    parts = [
        f"CASE WHEN {_sql_blank(c)} THEN NULL ELSE '{ID_PREFIXES[i % 5]}' || {c} END"
        for i, c in enumerate(ID_COLUMNS)
    ]
    return "coalesce(" + ", ".join(parts) + f", '{NO_USER_ID}')"


def _only(selects: list[str], start: int, stop: int) -> str:
    return "\nUNION ALL ".join(selects[start:stop])


_SESSION_SELECTS = _tag_selects("ad_log", "sessionid", None)

TAG_AD_SLOT_SQL = "SELECT sessionid, tag, 1 AS weight FROM (" + _only(_SESSION_SELECTS, 0, 2) + ")"
TAG_DEVICE_SQL = "SELECT sessionid, tag, 1 AS weight FROM (" + _only(_SESSION_SELECTS, 2, 5) + ")"
TAG_LOCATION_SQL = "SELECT sessionid, tag, 1 AS weight FROM (" + _only(_SESSION_SELECTS, 5, 7) + ")"
TAG_KEYWORDS_SQL = "SELECT sessionid, tag, 1 AS weight FROM (" + _only(_SESSION_SELECTS, 7, 8) + ")"

TAG_APP_SQL = f"""
WITH {_resolved_app_sql(OTHER_APP)}
SELECT sessionid, 'APP' || resolved AS tag, 1 AS weight FROM ev
"""

USER_CONTEXT_TAGS_SQL = f"""
WITH {_resolved_app_sql(OTHER_APP)},
t AS ({" UNION ALL ".join(_tag_selects("ev", "eid", "resolved"))}),
u AS (SELECT eid, {_primary_id_sql()} AS user_id FROM ev)
SELECT u.user_id, t.tag, count(*)::BIGINT AS weight FROM t JOIN u ON t.eid = u.eid GROUP BY 1, 2
"""
