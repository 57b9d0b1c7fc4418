"""Geohash cells of ad events, business areas from stored geocoder replies.

Reverse-geocoder replies are JSON text.  ``status`` is read as text (it arrives
as "1" or 1) and everything else as a variant, which keeps each item's own type:
items that are not objects, or whose field is not a string, are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.functions.geo import CHINA_LAT, CHINA_LON, geohash, lenient_double
from adlogkit.functions.text import split_drop_trailing
from adlogkit.operators.relational import row_index
from adlogkit.session import scratch_path
from adlogkit.sources.tables import read_table

CELL_PRECISION = 6


def valid_cells(adlog: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Events inside the coordinate box with their 6-character ``geohash``.

    Unparsable or NULL coordinates count as 0 and so fall outside the box.
    """
    lon, lat = lenient_double("long"), lenient_double("lat")
    pts = adlog.select(*(keep or []), lon.alias("lon"), lat.alias("lat"))
    inside = pts.where(
        F.col("lon").between(*CHINA_LON) & F.col("lat").between(*CHINA_LAT)
    )
    return inside.withColumn("geohash", geohash("lon", "lat", CELL_PRECISION))


def geohash_cells(adlog: DataFrame) -> DataFrame:
    """[geohash, lon, lat, n]: the smallest (lon, lat) of each cell and its event count.

    Two hash aggregations with map-side partial results: first the smallest
    lat and the count per (cell, lon), then per cell the lat of the smallest
    lon (unique per cell after the first step) and the summed count.  A
    minimum over a (lon, lat) struct would force a sort-based aggregation.
    """
    cells = valid_cells(adlog)
    per_lon = cells.groupBy("geohash", "lon").agg(F.min("lat").alias("lat"), F.count(F.lit(1)).alias("n"))
    return per_lon.groupBy("geohash").agg(
        F.min("lon").alias("lon"), F.min_by("lat", "lon").alias("lat"), F.sum("n").alias("n")
    )


def geohash_cell_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict funnel per 6-character geohash cell of events inside the coordinate box."""
    from adlogkit.plans.funnel import FUNNEL_COLUMNS, STRICT, funnel_report

    adlog = read_table(spark, data_dir, "ad_log", "long", "lat", *FUNNEL_COLUMNS)
    return funnel_report(valid_cells(adlog, FUNNEL_COLUMNS), ["geohash"], STRICT)


def geohash_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the ad log's valid coordinates with a representative point and event count."""
    return geohash_cells(read_table(spark, data_dir, "ad_log", "long", "lat"))


def _parsed(body: Column) -> Column:
    """The reply as a variant, NULL unless the whole text is one JSON value.

    The parser ignores text after the first value, so the body is parsed as the
    first of two array items: the second one is only found where the body ends.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    whole = (F.try_variant_get(pair, "$[1]", "int") == 0) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def _valid_status(body: Column) -> Column:
    status = F.from_json(body, "struct<status:string>")["status"]
    return status.rlike(r"^-?[0-9]+\z") & (status.try_cast("decimal(38,0)") != 0)


def _object_field(body: Column, path: str, field: str) -> Column:
    """The string ``field`` of every item at ``path`` that is a JSON object having it as a string."""
    items = F.try_variant_get(_parsed(body), path, "array<variant>")
    values = F.transform(items, lambda item: F.try_variant_get(item, f"$.{field}", "variant"))
    texts = F.filter(values, lambda v: F.schema_of_variant(v) == "STRING")
    return F.transform(texts, lambda v: F.try_variant_get(v, "$", "string"))


def reply_areas(body: Column) -> Column:
    """array<string> of business-area names of one reply; empty when invalid."""
    names = _object_field(body, "$.regeocode.addressComponent.businessAreas", "name")
    return F.when(_valid_status(body) & names.isNotNull(), names).otherwise(
        F.array().cast("array<string>")
    )


def business_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area names of every stored reverse-geocoder reply."""
    replies = read_table(spark, data_dir, "geo_replies", "reply_id", "body")
    return replies.select("reply_id", reply_areas(F.col("body")).alias("areas"))


def poi_type_tags(replies: DataFrame) -> DataFrame:
    """[reply_id, tag, weight]: one row per ';'-separated part of every POI type."""
    types = _object_field(F.col("body"), "$.regeocode.pois", "type")
    valid = replies.where(_valid_status(F.col("body"))).select("reply_id", types.alias("_types"))
    # An empty type has only an empty part, which is dropped like any at the end.
    parts = valid.select("reply_id", F.explode("_types").alias("_type")).where("_type <> ''").select(
        "reply_id", F.explode(split_drop_trailing("_type", ";")).alias("tag")
    )
    return parts.withColumn("weight", F.lit(1))


def tag_poi_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-interest type tags of every valid stored reply."""
    return poi_type_tags(read_table(spark, data_dir, "geo_replies", "reply_id", "body"))


def poi_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each point-of-interest type over all stored replies."""
    tags = poi_type_tags(read_table(spark, data_dir, "geo_replies", "reply_id", "body"))
    return tags.groupBy(F.col("tag").alias("poi_type")).agg(F.count(F.lit(1)).alias("n"))


def cache_entries(cache: DataFrame) -> DataFrame:
    """[geohash, areas array]: comma-joined names split; empty text is no names."""
    areas = F.when(F.col("areas") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("areas"), ",", -1)
    )
    return cache.select("geohash", areas.alias("areas"))


def refresh_business_cache(cells: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Old cache entries plus answers for cells the cache lacks.

    Only cells missing from the cache are looked up.  For each such cell the
    latest stored reply inside it is used (ties to the smallest reply id), and
    the cell is added only when that reply names at least one area.
    """
    old = cache_entries(cache)
    missing = cells.select("geohash").distinct().join(old.select("geohash"), "geohash", "left_anti")
    located = replies.select(
        "reply_id",
        "fetched_at",
        "body",
        geohash(lenient_double("lon"), lenient_double("lat"), CELL_PRECISION).alias("geohash"),
    ).join(missing, "geohash", "left_semi")
    # Latest reply per cell, ties to the smallest id, with hash aggregations
    # only: the first step makes (cell, time) unique.
    per_time = located.groupBy("geohash", "fetched_at").agg(F.min("reply_id").alias("reply_id"))
    chosen = per_time.groupBy("geohash").agg(F.max_by("reply_id", "fetched_at").alias("reply_id"))
    bodies = chosen.join(located.select("reply_id", "body"), "reply_id")
    added = bodies.select("geohash", reply_areas(F.col("body")).alias("areas")).where(
        F.size("areas") > 0
    )
    return old.unionByName(added)


def business_cache_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the area cache and write it as a new table; return that table."""
    cells = valid_cells(read_table(spark, data_dir, "ad_log", "long", "lat"))
    refreshed = refresh_business_cache(
        cells,
        read_table(spark, data_dir, "area_cache", "geohash", "areas"),
        read_table(spark, data_dir, "geo_replies", "reply_id", "lon", "lat", "fetched_at", "body"),
    )
    target = scratch_path(spark, "area-cache")
    refreshed.write.parquet(target)
    return spark.read.parquet(target)


def tag_business_area(events: DataFrame, cache: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One tag per business area of each event's cell, in order, repeats kept.

    ``keep`` names the event columns carried to the output (the session id by
    default).
    """
    keep = keep or ["sessionid"]
    cells = valid_cells(events, keep)
    joined = cells.join(cache, "geohash")
    return joined.select(*keep, F.explode("areas").alias("tag"), F.lit(1).alias("weight"))


def tag_business_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area tags of each event, from the refreshed area cache."""
    cache = business_cache_refresh_job(spark, data_dir)
    events = read_table(spark, data_dir, "ad_log", "sessionid", "long", "lat")
    return tag_business_area(events, cache)


def row_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored replies with a gap-free 0-based index in reply id order."""
    replies = read_table(spark, data_dir, "geo_replies", "reply_id")
    return row_index(replies, ["reply_id"]).select("reply_id", "idx")


ROW_INDEX_SQL = "SELECT reply_id, (row_number() OVER (ORDER BY reply_id) - 1)::BIGINT AS idx FROM geo_replies"


def _geohash_sql(lon: str, lat: str, precision: int = CELL_PRECISION) -> str:
    """DuckDB expression of the same geohash, for checking."""
    from adlogkit.functions.geo import GEOHASH_ALPHABET

    total = precision * 5
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    x = f"least(greatest(floor(({lon} + 180.0) / 360.0 * {float(1 << lon_bits)}), 0), {(1 << lon_bits) - 1})::BIGINT"
    y = f"least(greatest(floor(({lat} + 90.0) / 180.0 * {float(1 << lat_bits)}), 0), {(1 << lat_bits) - 1})::BIGINT"
    chars = []
    for ch in range(precision):
        terms = []
        for k in range(5):
            p = ch * 5 + k
            src, bits = (x, lon_bits) if p % 2 == 0 else (y, lat_bits)
            terms.append(f"(((({src}) >> {bits - 1 - p // 2}) & 1) << {4 - k})")
        chars.append(f"substr('{GEOHASH_ALPHABET}', ({' | '.join(terms)})::INT + 1, 1)")
    return " || ".join(chars)


GEOHASH_CELLS_SQL = f"""
WITH p AS (SELECT coalesce(try_cast(long AS DOUBLE), 0.0) AS lon, coalesce(try_cast(lat AS DOUBLE), 0.0) AS lat FROM ad_log),
c AS (SELECT {_geohash_sql('lon', 'lat')} AS geohash, lon, lat FROM p
      WHERE lon BETWEEN {CHINA_LON[0]} AND {CHINA_LON[1]} AND lat BETWEEN {CHINA_LAT[0]} AND {CHINA_LAT[1]})
SELECT geohash, arg_min(lon, (lon, lat)) AS lon, arg_min(lat, (lon, lat)) AS lat, count(*)::BIGINT AS n FROM c GROUP BY geohash
"""


def _cell_funnel_sql() -> str:
    from adlogkit.plans.funnel import STRICT, _funnel_sql

    cells = f"""(SELECT *, {_geohash_sql('x', 'y')} AS geohash FROM (
        SELECT *, coalesce(try_cast(long AS DOUBLE), 0.0) AS x, coalesce(try_cast(lat AS DOUBLE), 0.0) AS y FROM ad_log)
      WHERE x BETWEEN {CHINA_LON[0]} AND {CHINA_LON[1]} AND y BETWEEN {CHINA_LAT[0]} AND {CHINA_LAT[1]})"""
    return _funnel_sql(STRICT, "geohash", cells)


GEOHASH_CELL_FUNNEL_SQL = _cell_funnel_sql()
