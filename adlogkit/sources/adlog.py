"""The ad-bidding log: its 85-field schema and ingest of raw comma-separated lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from adlogkit.sources.tables import read_table

# The ad-log fields in line order, with their types.  Unusual spellings are the
# real column names; "long" is the longitude.
ADLOG_FIELDS = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"),
    ("uuid", "string"), ("device", "string"), ("client", "int"),
    ("osversion", "string"), ("density", "string"), ("pw", "int"),
    ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"),
    ("isbid", "int"), ("bidprice", "double"), ("winprice", "double"),
    ("iswin", "int"), ("cur", "string"), ("rate", "double"),
    ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"),
    ("ah", "int"), ("imeimd5", "string"), ("macmd5", "string"),
    ("idfamd5", "string"), ("openudidmd5", "string"), ("androididmd5", "string"),
    ("imeisha1", "string"), ("macsha1", "string"), ("idfasha1", "string"),
    ("openudidsha1", "string"), ("androididsha1", "string"), ("uuidunknow", "string"),
    ("userid", "string"), ("iptype", "int"), ("initbidprice", "double"),
    ("adpayment", "double"), ("agentrate", "double"), ("lomarkrate", "double"),
    ("adxrate", "double"), ("title", "string"), ("keywords", "string"),
    ("tagid", "string"), ("callbackdate", "string"), ("channelid", "string"),
    ("mediatype", "int"),
]
FIELD_COUNT = len(ADLOG_FIELDS)

_SPARK_TYPES = {"string": StringType(), "int": IntegerType(), "double": DoubleType()}
ADLOG_SCHEMA = StructType([StructField(n, _SPARK_TYPES[t], True) for n, t in ADLOG_FIELDS])


def strict_int(c: Column) -> Column:
    """Optional sign then digits within 32 bits, else null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def lenient_int(c: Column) -> Column:
    """Optional sign then digits within 32 bits, else 0."""
    return F.coalesce(strict_int(c), F.lit(0))


def lenient_double(c: Column) -> Column:
    """The double value of the text, else 0.0."""
    return F.coalesce(c.try_cast("double"), F.lit(0.0))


def lenient_cast(fields: Column, names: list[str] | None = None) -> list[Column]:
    """Typed columns from an array of text fields in ad-log order.

    Strings stay verbatim, ints and doubles that do not parse become 0.
    """
    wanted = set(names) if names else None
    out = []
    for i, (name, kind) in enumerate(ADLOG_FIELDS):
        if wanted is not None and name not in wanted:
            continue
        raw = fields[i]
        if kind == "int":
            out.append(lenient_int(raw).alias(name))
        elif kind == "double":
            out.append(lenient_double(raw).alias(name))
        else:
            out.append(raw.alias(name))
    return out


def split_lines(lines: DataFrame) -> DataFrame:
    """[_f]: the fields of each line with at least 85 of them.

    Lines split on every comma keeping empty fields; shorter lines are dropped
    and extra fields ignored.  There is no quoting.
    """
    fields = F.split(F.col("value"), ",", -1)
    return lines.select(fields.alias("_f")).where(F.size("_f") >= FIELD_COUNT)


def ingest_adlog(lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Raw ad-log lines to typed rows in one projection (all columns by default)."""
    return split_lines(lines).select(*lenient_cast(F.col("_f"), names))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """[value, reason, bad_fields]: the lines that ingest drops or silently changes.

    A line with fewer than 85 fields is "short".  Any other is "damaged" if a number
    in it does not parse, so that ingest stores 0; ``bad_fields`` names these
    columns in line order.
    """
    fields = F.col("_f")
    parsed = {"int": strict_int, "double": lambda c: c.try_cast("double")}
    broken = [
        F.when(parsed[kind](fields[i]).isNull(), F.lit(name)) for i, (name, kind) in enumerate(ADLOG_FIELDS) if kind in parsed
    ]
    short = F.size(fields) < FIELD_COUNT
    none = F.array().cast("array<string>")
    checked = lines.select("value", F.split(F.col("value"), ",", -1).alias("_f")).select(
        "value", F.when(short, "short").otherwise("damaged").alias("reason"), F.when(short, none).otherwise(F.array_compact(F.array(*broken))).alias("bad_fields")
    )
    return checked.where((F.col("reason") == "short") | (F.size("bad_fields") > 0))


def store_adlog(lines: DataFrame, path: str) -> None:
    """Ingest raw lines and store them as Snappy Parquet."""
    ingest_adlog(lines).write.option("compression", "snappy").parquet(path)


# Columns shown by the lenient typing report.
LENIENT_CAST_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
    "winprice", "adpayment",
]


def adlog_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to the typed ad log, stored as Snappy Parquet and read back."""
    from adlogkit.session import scratch_path

    target = scratch_path(spark, "ad-log")
    store_adlog(read_table(spark, data_dir, "ad_log_lines", "value"), target)
    return spark.read.parquet(target)


def adlog_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that ingest drops or changes, with the reason, stored for repair."""
    from adlogkit.session import stage

    return stage(rejected_lines(read_table(spark, data_dir, "ad_log_lines", "value")), "ad-log-quarantine")


def lenient_cast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel columns of the raw ad-log lines, typed leniently."""
    lines = read_table(spark, data_dir, "ad_log_lines", "value")
    typed = ingest_adlog(lines, LENIENT_CAST_COLUMNS)
    return typed.select(*LENIENT_CAST_COLUMNS)


def _lenient_cast_sql(names: list[str]) -> str:
    idx = {n: i + 1 for i, (n, _) in enumerate(ADLOG_FIELDS)}
    kinds = dict(ADLOG_FIELDS)
    cols = []
    for n in names:
        kind = kinds[n]
        f = f"f[{idx[n]}]"
        if kind == "int":
            cols.append(
                f"coalesce(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN try_cast({f} AS INTEGER) END, 0) AS {n}"
            )
        elif kind == "double":
            cols.append(f"coalesce(try_cast(trim({f}) AS DOUBLE), 0.0) AS {n}")
        else:
            cols.append(f"{f} AS \"{n}\"")
    return (
        "SELECT " + ", ".join(cols)
        + " FROM (SELECT string_split(value, ',') AS f FROM ad_log_lines) WHERE len(f) >= 85"
    )


LENIENT_CAST_SQL = _lenient_cast_sql(LENIENT_CAST_COLUMNS)
ADLOG_INGEST_SQL = _lenient_cast_sql([n for n, _ in ADLOG_FIELDS])


def _rejects_sql() -> str:
    tests = {"int": "NOT regexp_full_match({0}, '[+-]?[0-9]+') OR try_cast({0} AS INTEGER) IS NULL", "double": "try_cast(trim({0}) AS DOUBLE) IS NULL"}
    broken = ", ".join(
        f"CASE WHEN {tests[kind].format(f'f[{i}]')} THEN '{name}' END" for i, (name, kind) in enumerate(ADLOG_FIELDS, 1) if kind in tests
    )
    return f"""
WITH l AS (SELECT value, string_split(value, ',') AS f FROM ad_log_lines),
b AS (SELECT value, len(f) < {FIELD_COUNT} AS short, list_filter([{broken}], lambda x: x IS NOT NULL) AS bad FROM l)
SELECT value, CASE WHEN short THEN 'short' ELSE 'damaged' END AS reason, CASE WHEN short THEN [] ELSE bad END AS bad_fields
FROM b WHERE short OR len(bad) > 0
"""


ADLOG_REJECTS_SQL = _rejects_sql()
