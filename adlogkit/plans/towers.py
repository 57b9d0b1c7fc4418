"""Phone-to-cell-tower signals: dwell times, longest stays and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogkit.functions.timefmt import parse_compact, seconds
from adlogkit.operators.relational import top_n_per_group
from adlogkit.session import use_utc
from adlogkit.sources.tables import read_table

# event_type marking an entry to a tower's cell; every other value is an exit.
ENTRY = "1"


def dwell_time(signals: DataFrame) -> DataFrame:
    """[phone, station, dwell, raw_dwell] per phone and tower.

    dwell is the sum of exit times minus the sum of entry times in seconds,
    NULL unless entries and exits are equally many; raw_dwell is the same
    signed sum over the 14 time digits read as a number.  One aggregation,
    with partial sums on the map side.
    """
    parsed = signals.withColumn("_t", parse_compact("ts")).where(F.col("_t").isNotNull())
    entry = F.col("event_type") == ENTRY
    sign = F.when(entry, F.lit(-1)).otherwise(F.lit(1))
    agg = parsed.groupBy("phone", "station").agg(
        F.sum(sign * seconds("_t")).alias("_secs"),
        F.sum(sign * F.col("ts").cast("long")).alias("raw_dwell"),
        F.count_if(entry).alias("_in"),
        F.count_if(~entry).alias("_out"),
    )
    return agg.select(
        "phone",
        "station",
        F.when(F.col("_in") == F.col("_out"), F.col("_secs")).cast("long").alias("dwell"),
        F.col("raw_dwell").cast("long"),
    )


def dwell_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell time per phone and tower, in seconds and as raw digit sums."""
    use_utc(spark)
    return dwell_time(read_table(spark, data_dir, "tower_signals", "phone", "ts", "station", "event_type"))


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """[phone, station, at, entry]: the distinct signals with a readable time."""
    use_utc(spark)
    signals = read_table(spark, data_dir, "tower_signals", "phone", "ts", "station", "event_type")
    entry = (F.col("event_type") == ENTRY).alias("entry")
    return signals.select("phone", "station", parse_compact("ts").alias("at"), entry).where(F.col("at").isNotNull()).distinct()


def station_flows(signals: DataFrame) -> DataFrame:
    """[from_station, to_station, moves, phones]: trips between towers.

    A trip leads from one entry of a phone to its next at another tower, however much
    later; entries of the same second come in order of the tower.
    """
    before = F.lag("station").over(Window.partitionBy("phone").orderBy("at", "station"))
    moves = signals.where("entry").select("phone", before.alias("from_station"), F.col("station").alias("to_station"))
    per_phone = moves.where(F.col("from_station") != F.col("to_station")).groupBy("from_station", "to_station", "phone").count()
    return per_phone.groupBy("from_station", "to_station").agg(F.sum("count").alias("moves"), F.count(F.lit(1)).alias("phones"))


def station_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trips and of phones that made them, for each pair of towers."""
    return station_flows(_signals(spark, data_dir))


def station_load(signals: DataFrame) -> DataFrame:
    """[station, peak_phones, peak_start]: when most phones were at a tower at once.

    A phone stays from an entry up to its first later exit there.  An entry
    without one, or followed by another entry before it, is no stay.  Arrivals
    and departures are added up per second before they are put in order, so a busy
    tower is at most one row a second.
    """
    second = seconds("at")
    later = Window.partitionBy("phone", "station").orderBy(second).rangeBetween(1, Window.unboundedFollowing)
    leaves, enters = (F.min(F.when(F.col("entry") == kind, F.col("at"))).over(later) for kind in (False, True))
    stays = signals.select("station", "at", "entry", leaves.alias("leaves"), enters.alias("enters")).where(
        F.col("entry") & F.col("leaves").isNotNull() & (F.col("enters").isNull() | (F.col("enters") >= F.col("leaves")))
    )
    changes = F.array(F.struct(F.col("at"), F.lit(1).alias("change")), F.struct(F.col("leaves").alias("at"), F.lit(-1).alias("change")))
    per_second = stays.select("station", F.inline(changes)).groupBy("station", "at").agg(F.sum("change").alias("change"))
    present = F.sum("change").over(Window.partitionBy("station").orderBy("at"))
    # The greatest number first, then the earliest time.
    peak = F.max_by(F.struct("present", "at"), F.struct(F.col("present"), -seconds("at")))
    return per_second.withColumn("present", present).groupBy("station").agg(peak.alias("peak")).select(
        "station", F.col("peak.present").alias("peak_phones"), F.col("peak.at").alias("peak_start")
    )


def station_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest moment of every tower and the phones there at once."""
    return station_load(_signals(spark, data_dir))


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    signals = read_table(spark, data_dir, "tower_signals", "phone", "ts", "station", "event_type")
    return dwell_time(signals).where(F.col("dwell").isNotNull())


def top_stations_by_user(stays: DataFrame, towers: DataFrame, n: int = 2) -> DataFrame:
    """Each phone's n longest stays at known towers, with coordinates.

    Unknown towers drop out before ranking; a tower listed twice gives two
    rows.  Ties by station, then lon, then lat.
    """
    t = towers.select(
        "station", F.col("lon").try_cast("double").alias("lon"), F.col("lat").try_cast("double").alias("lat")
    )
    joined = stays.join(t, "station")
    order = [F.desc("dwell"), F.asc("station"), F.asc_nulls_first("lon"), F.asc_nulls_first("lat")]
    ranked = top_n_per_group(joined, ["phone"], order, n)
    return ranked.select("phone", "station", "dwell", "lon", "lat", F.col("rank").cast("int"))


def top_stations_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's two longest tower stays with coordinates."""
    return top_stations_by_user(_stays(spark, data_dir), read_table(spark, data_dir, "towers"))


def avg_stay_by_station(stays: DataFrame) -> DataFrame:
    """Total, count, truncated integer mean and exact mean of stays per tower."""
    agg = stays.groupBy("station").agg(
        F.sum("dwell").cast("long").alias("total"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "station", "total", "n",
        F.expr("total div n").alias("avg_int"),
        (F.col("total").cast("double") / F.col("n")).alias("avg"),
    )


def avg_stay_by_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, count and means of completed stays per tower."""
    return avg_stay_by_station(_stays(spark, data_dir))


def stations_per_phone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All towers each phone signalled at, sorted, repeats kept."""
    signals = read_table(spark, data_dir, "tower_signals", "phone", "station")
    return signals.groupBy("phone").agg(
        F.sort_array(F.collect_list("station")).alias("stations"), F.count(F.lit(1)).alias("n")
    )


def unmatched_tower_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals whose tower is missing from the tower table."""
    signals = read_table(spark, data_dir, "tower_signals", "phone", "ts", "station", "event_type")
    towers = read_table(spark, data_dir, "towers", "station")
    return signals.join(towers, "station", "left_anti").select("phone", "ts", "station", "event_type")


def conflicting_tower_coords(towers: DataFrame) -> DataFrame:
    """Every ordered pair of rows of one station whose (lon, lat) differ.

    Only stations listed more than once take part in the self-join, so its
    size is bounded by the duplicates, not by the whole table.
    """
    t = towers.select("station", "lon", "lat")
    repeated = t.groupBy("station").count().where(F.col("count") > 1).select("station")
    dup = t.join(repeated, "station", "left_semi")
    other = dup.select("station", F.col("lon").alias("other_lon"), F.col("lat").alias("other_lat"))
    pairs = dup.join(other, "station")
    differ = ~(F.col("lon").eqNullSafe(F.col("other_lon")) & F.col("lat").eqNullSafe(F.col("other_lat")))
    return pairs.where(differ).select("station", "lon", "lat", "other_lon", "other_lat")


def conflicting_tower_coords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towers listed more than once with different coordinates."""
    return conflicting_tower_coords(read_table(spark, data_dir, "towers"))


_STAYS_SQL = """
WITH p AS (
  SELECT phone, station, event_type, ts, try_strptime(ts, '%Y%m%d%H%M%S') AS t FROM tower_signals
  WHERE regexp_full_match(ts, '[0-9]{14}')
), s AS (
  SELECT phone, station,
    CASE WHEN count(*) FILTER (WHERE event_type = '1') = count(*) FILTER (WHERE event_type <> '1')
      THEN sum(CASE WHEN event_type = '1' THEN -1 ELSE 1 END * epoch(t)::BIGINT) END::BIGINT AS dwell,
    sum(CASE WHEN event_type = '1' THEN -1 ELSE 1 END * ts::BIGINT)::BIGINT AS raw_dwell
  FROM p WHERE t IS NOT NULL GROUP BY 1, 2
)
"""

DWELL_TIME_SQL = _STAYS_SQL + "SELECT phone, station, dwell, raw_dwell FROM s"

TOP_STATIONS_BY_USER_SQL = _STAYS_SQL + """
, j AS (SELECT s.phone, s.station, s.dwell, try_cast(t.lon AS DOUBLE) AS lon, try_cast(t.lat AS DOUBLE) AS lat
        FROM s JOIN towers t ON s.station = t.station WHERE s.dwell IS NOT NULL)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY dwell DESC, station, lon NULLS FIRST, lat NULLS FIRST)::INT AS rank FROM j)
WHERE rank <= 2
"""

AVG_STAY_BY_STATION_SQL = _STAYS_SQL + """
SELECT station, sum(dwell)::BIGINT AS total, count(*)::BIGINT AS n, trunc(sum(dwell) / count(*))::BIGINT AS avg_int,
       sum(dwell)::DOUBLE / count(*) AS avg
FROM s WHERE dwell IS NOT NULL GROUP BY station
"""

STATIONS_PER_PHONE_SQL = """
SELECT phone, list(station ORDER BY station) AS stations, count(*)::BIGINT AS n FROM tower_signals GROUP BY phone
"""

UNMATCHED_TOWER_SIGNALS_SQL = """
SELECT phone, ts, station, event_type FROM tower_signals WHERE station NOT IN (SELECT station FROM towers WHERE station IS NOT NULL)
"""

CONFLICTING_TOWER_COORDS_SQL = """
SELECT a.station, a.lon, a.lat, b.lon AS other_lon, b.lat AS other_lat
FROM towers a JOIN towers b ON a.station = b.station
WHERE a.lon IS DISTINCT FROM b.lon OR a.lat IS DISTINCT FROM b.lat
"""

_DISTINCT_SIGNALS_SQL = """
WITH s AS (SELECT DISTINCT phone, station, event_type = '1' AS entry, try_strptime(ts, '%Y%m%d%H%M%S') AS t
           FROM tower_signals WHERE regexp_full_match(ts, '[0-9]{14}') AND try_strptime(ts, '%Y%m%d%H%M%S') IS NOT NULL)
"""

STATION_FLOWS_SQL = _DISTINCT_SIGNALS_SQL + """
, m AS (SELECT phone, station, lag(station) OVER (PARTITION BY phone ORDER BY t, station) AS before FROM s WHERE entry)
SELECT before AS from_station, station AS to_station, count(*)::BIGINT AS moves, count(DISTINCT phone)::BIGINT AS phones
FROM m WHERE before <> station GROUP BY 1, 2
"""

STATION_LOAD_SQL = _DISTINCT_SIGNALS_SQL + """
, e AS (SELECT a.phone, a.station, a.t, (SELECT min(b.t) FROM s b WHERE b.phone = a.phone AND b.station = a.station
          AND NOT b.entry AND b.t > a.t) AS leaves FROM s a WHERE a.entry),
k AS (SELECT * FROM e WHERE leaves IS NOT NULL AND NOT EXISTS (SELECT 1 FROM e x WHERE x.phone = e.phone
          AND x.station = e.station AND x.t > e.t AND x.t < e.leaves)),
n AS (SELECT a.station, a.t, count(DISTINCT b.phone) AS present FROM (SELECT DISTINCT station, t FROM k) a
      JOIN k b ON b.station = a.station AND b.t <= a.t AND b.leaves > a.t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY present DESC, t) AS place FROM n)
SELECT station, present::BIGINT AS peak_phones, t AS peak_start FROM r WHERE place = 1
"""
