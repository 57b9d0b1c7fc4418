"""Jobs that run user-written Python: a SQL scalar function, aggregates, batch parsing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.functions.udfs import (
    PARSED_SCHEMA,
    aggregate,
    map_batches,
    mean_bid_aggregator,
    mean_of,
    normalize_text,
    parse_search_batches,
    register_scalar,
)
from adlogkit.sources.tables import read_table

# SQL name of the registered text normaliser.
NORMALIZE_FUNCTION = "normalize_text"


def scalar_udf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per normalised network type, counted in SQL with a registered function."""
    register_scalar(spark, NORMALIZE_FUNCTION, normalize_text, "string")
    view = f"ad_log_{uuid.uuid4().hex[:8]}"
    read_table(spark, data_dir, "ad_log", "networkmannername").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT {NORMALIZE_FUNCTION}(networkmannername) AS network, count(*) AS n "
        f"FROM {view} GROUP BY 1"
    )


def column_udaf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean winning price per province, with a user aggregate over the won rows."""
    adlog = read_table(spark, data_dir, "ad_log", "provincename", "iswin", "winprice")
    won = adlog.where(F.col("iswin") == 1)
    out = aggregate(won, ["provincename"], mean_of("winprice", "mean_winprice"))
    return out.select("provincename", "mean_winprice")


def record_aggregator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bid per app from partial (sum, count) states over whole records."""
    adlog = read_table(spark, data_dir, "ad_log", "appid", "isbid", "bidprice")
    return aggregate(adlog, ["appid"], mean_bid_aggregator()).select("appid", "mean_bid")


def map_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search records parsed a batch at a time by a user function."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    records = read_table(spark, data_dir, "search_log", "topic", "kpartition", "offset", "value")
    return map_batches(records, parse_search_batches, PARSED_SCHEMA)


SCALAR_UDF_SQL = """
SELECT upper(trim(networkmannername, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS network,
       count(*)::BIGINT AS n FROM ad_log GROUP BY 1
"""

COLUMN_UDAF_SQL = "SELECT provincename, avg(winprice) AS mean_winprice FROM ad_log WHERE iswin = 1 GROUP BY 1"

RECORD_AGGREGATOR_SQL = "SELECT appid, avg(bidprice) AS mean_bid FROM ad_log WHERE isbid = 1 GROUP BY 1"
