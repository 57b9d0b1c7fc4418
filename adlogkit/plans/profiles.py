"""Identity resolution and user profiles, stored by day.

Device ids seen in one event belong to one person, so each event links its
first id to its other ids; connected components of that graph are users, named
by their smallest id.  Only distinct id pairs enter the graph loop.  Events get their
user before their tags are listed, so the many tags are shuffled once only.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.functions.ids import ID_COLUMNS, ID_PREFIXES, NO_USER_ID, prefixed_ids, primary_user_id
from adlogkit.functions.timefmt import parse_datetime
from adlogkit.operators.graph import connected_components
from adlogkit.plans.geo import business_cache_refresh_job, tag_business_area
from adlogkit.plans.tags import TAG_INPUT_COLUMNS, event_tags
from adlogkit.session import scratch_path, stage, use_utc
from adlogkit.sources.tables import read_table
from adlogkit.sources.versions import VersionedTable

# Separates the day from the id in per-day vertex names; sorts below any text.
_DAY_SEP = "\u0001"


def with_ids(adlog: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (prefixed, priority order) and ``first_id``; drop events without ids.

    ``exclude`` lists prefixed ids to leave out, such as a placeholder device
    id shared by unrelated devices, which would otherwise merge them all.
    """
    ids = prefixed_ids()
    if exclude:
        ids = F.array_except(ids, F.array(*[F.lit(x) for x in exclude]))
    out = adlog.withColumn("ids", ids)
    return out.where(F.size("ids") > 0).withColumn("first_id", F.col("ids")[0])


def identity_graph(events: DataFrame, scope: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Vertices [id] and edges [src, dst] from events carrying ``ids``.

    The distinct id lists are stored once (many events share one list, and
    repeats collapse map-side), and both vertices and edges come from that
    much smaller table.  With ``scope`` (such as a day column), ids are only
    linked within the same scope value: the value is prepended to every
    vertex name.
    """
    def name(c: str):
        return F.col(c) if scope is None else F.concat(F.col(scope), F.lit(_DAY_SEP), F.col(c))

    keys = [scope] if scope else []
    id_sets = stage(events.select(*keys, "ids").distinct(), "id-sets")
    exploded = id_sets.select(*keys, F.explode("ids").alias("_id"))
    vertices = exploded.select(name("_id").alias("id")).distinct()
    pairs = id_sets.where(F.size("ids") > 1).select(
        *keys, F.col("ids")[0].alias("_src"), F.explode(F.slice("ids", 2, F.size("ids"))).alias("_dst")
    )
    edges = pairs.select(name("_src").alias("src"), name("_dst").alias("dst"))
    return vertices, edges


def _unscope(c: str, scope: str | None) -> F.Column:
    if scope is None:
        return F.col(c)
    return F.substr(F.col(c), F.locate(_DAY_SEP, F.col(c)) + 1)


def resolve_identities(events: DataFrame, scope: str | None = None) -> DataFrame:
    """[scope?, device_id, user_id] for every id of ``events`` (which carry ``ids``)."""
    vertices, edges = identity_graph(events, scope)
    labels = connected_components(vertices, edges)
    cols = []
    if scope is not None:
        cols.append(F.substr(F.col("id"), F.lit(1), F.locate(_DAY_SEP, F.col("id")) - 1).alias(scope))
    cols += [_unscope("id", scope).alias("device_id"), _unscope("component", scope).alias("user_id")]
    return labels.select(*cols)


def user_profiles(
    spark: SparkSession,
    data_dir: str,
    adlog: DataFrame,
    scope: str | None = None,
    area_cache: DataFrame | None = None,
) -> DataFrame:
    """[scope?, user_id, tag, weight]: event tags summed per resolved user.

    Each event with an id counts once, through its first id; every id of a
    user is also a tag of weight 0.  With ``area_cache`` (geohash, areas) the
    business areas of each event's cell are added as tags too; ``adlog`` must
    then carry ``long`` and ``lat``.
    """
    keys = [scope] if scope else []
    events = with_ids(adlog)
    identities = stage(resolve_identities(events, scope), "identities")
    owners = identities.select(*keys, F.col("device_id").alias("first_id"), "user_id")
    owned = events.join(owners, [*keys, "first_id"])
    tags = event_tags(spark, data_dir, owned, [*keys, "user_id"])
    if area_cache is not None:
        tags = tags.unionByName(tag_business_area(owned, area_cache, [*keys, "user_id"]))
    id_tags = identities.select(*keys, "user_id", F.col("device_id").alias("tag"), F.lit(0).alias("weight"))
    return tags.unionByName(id_tags).groupBy(*keys, "user_id", "tag").agg(
        F.sum("weight").cast("long").alias("weight")
    )


def _adlog(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_log", *TAG_INPUT_COLUMNS, *ID_COLUMNS, *extra)


def primary_user_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's first non-blank prefixed device id, or 'other'."""
    adlog = read_table(spark, data_dir, "ad_log", "sessionid", *ID_COLUMNS)
    return adlog.select("sessionid", primary_user_id().alias("user_id"))


def all_user_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank prefixed device id of each event, in priority order."""
    adlog = read_table(spark, data_dir, "ad_log", "sessionid", *ID_COLUMNS)
    return adlog.select("sessionid", prefixed_ids().alias("ids"))


def identity_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device id with its user: the smallest id of its connected component."""
    events = with_ids(read_table(spark, data_dir, "ad_log", *ID_COLUMNS))
    return resolve_identities(events)


PROFILE_SCHEMA = "day date, user_id string, tag string, weight long"
PERSON_SCHEMA = "user_id string, tag string, weight long, last_day date"


def store_profiles(profiles: DataFrame, path: str, days: Sequence[date] = ()) -> None:
    """Write profiles into a table partitioned by ``day``, replacing only their days.

    The rows are written beside the table first and take over in one step, so
    a reader sees a day's old profiles or its new ones, and a failure on the way
    changes nothing.  Every task writes the days it holds, so profiles fresh from
    their sums are not shuffled again.  ``days`` names days that are replaced even where the profiles
    have no row for them.  Read the table with ``read_profiles``.
    """
    table = VersionedTable(profiles.sparkSession, path)
    before, added = table.folders(), table.new_folder()
    rows = profiles.select("day", "user_id", "tag", "weight")
    rows.write.partitionBy("day").parquet(f"{path}/{added}")
    new = table.parts(added)
    replaced = {*new, *(f"day={day.isoformat()}" for day in days)}
    table.switch([f for f in before if f.split("/")[1] not in replaced] + [f"{added}/{day}" for day in new])


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """[day, user_id, tag, weight]: the stored daily profiles, as they are now."""
    return VersionedTable(spark, path).read(PROFILE_SCHEMA)


def merge_persons(daily: DataFrame) -> DataFrame:
    """[user_id, tag, weight, last_day]: one lasting profile per person from daily ones.

    Daily profiles belong to one person when they share a device id, directly or
    through further profiles.  A user's device ids are the tags of weight 0.
    Weights are summed over the person's days; ``last_day`` is the latest day on
    which a tag occurred.
    """
    links = daily.where("weight = 0").select("user_id", "tag")
    persons = connected_components(links.select(F.col("tag").alias("id")), links, src="user_id", dst="tag")
    owners = persons.select(F.col("id").alias("user_id"), "component")
    # The join brings a name's days together, so most are summed before the next shuffle.
    named = daily.join(owners, "user_id")
    return named.groupBy(F.col("component").alias("user_id"), "tag").agg(F.sum("weight").alias("weight"), F.max("day").alias("last_day"))


def add_day(spark: SparkSession, data_dir: str, adlog: DataFrame, profiles: str, persons: str) -> DataFrame:
    """Take new or repeated days of the log into the daily profiles and the persons' table.

    ``adlog`` holds the events of those days only; earlier days come from their
    stored profiles, not from the log.  Returns the persons' table.
    """
    store_profiles(daily_profiles(spark, data_dir, adlog), profiles)
    table = VersionedTable(spark, persons)
    table.folders()
    added = table.new_folder()
    merge_persons(read_profiles(spark, profiles)).write.parquet(f"{persons}/{added}")
    table.switch([added])
    return table.read(PERSON_SCHEMA)


def daily_profiles(spark: SparkSession, data_dir: str, adlog: DataFrame) -> DataFrame:
    """Profiles of each day computed from that day's events only."""
    dated = adlog.withColumn("day", F.to_date(parse_datetime("requestdate"))).where(
        F.col("day").isNotNull()
    )
    dated = dated.withColumn("_day", F.date_format("day", "yyyy-MM-dd"))
    out = user_profiles(spark, data_dir, dated.drop("day"), scope="_day")
    return out.select(F.to_date("_day").alias("day"), "user_id", "tag", "weight")


def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles over all events, also stored in the profile table under the latest day."""
    use_utc(spark)
    return _stored_under_latest_day(spark, data_dir, user_profiles(spark, data_dir, _adlog(spark, data_dir)))


def user_profiles_with_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles over all events with the business areas they took place in, stored likewise."""
    use_utc(spark)
    areas = business_cache_refresh_job(spark, data_dir)
    adlog = _adlog(spark, data_dir, "long", "lat")
    return _stored_under_latest_day(spark, data_dir, user_profiles(spark, data_dir, adlog, area_cache=areas))


def _stored_under_latest_day(spark: SparkSession, data_dir: str, profiles: DataFrame) -> DataFrame:
    latest = _latest_day(read_table(spark, data_dir, "ad_log", "requestdate"))
    result = stage(profiles.withColumn("day", F.lit(latest).cast("date")), "user-profiles")
    if latest is not None:
        store_profiles(result, scratch_path(spark, "profile-store"))
    return result.select("user_id", "tag", "weight")


def _latest_day(adlog: DataFrame):
    """The latest event date (one aggregated row reaches the driver)."""
    return adlog.select(F.max(F.to_date(parse_datetime("requestdate"))).alias("d")).first()["d"]


def profile_store_day_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every day's profiles, rerun the latest day, and read the table back."""
    use_utc(spark)
    adlog = _adlog(spark, data_dir, "requestdate")
    target = scratch_path(spark, "profile-store")
    store_profiles(daily_profiles(spark, data_dir, adlog), target)
    last_day = _latest_day(adlog)
    if last_day is not None:
        one_day = adlog.where(F.to_date(parse_datetime("requestdate")) == F.lit(last_day))
        store_profiles(daily_profiles(spark, data_dir, one_day), target, days=[last_day])
    return read_profiles(spark, target)


def rolling_user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profiles merged into one per person, the latest day taken in after the others."""
    use_utc(spark)
    adlog = _adlog(spark, data_dir, "requestdate")
    profiles, persons = scratch_path(spark, "profile-store"), scratch_path(spark, "persons")
    day = F.to_date(parse_datetime("requestdate"))
    last_day = F.lit(_latest_day(adlog)).cast("date")
    store_profiles(daily_profiles(spark, data_dir, adlog.where(day < last_day)), profiles)
    return add_day(spark, data_dir, adlog.where(day == last_day), profiles, persons)


def _prefixed_sql(i: int, name: str) -> str:
    prefix = ID_PREFIXES[i % len(ID_PREFIXES)]
    return f"CASE WHEN {name} IS NULL OR regexp_matches({name}, '^\\s*$') THEN NULL ELSE '{prefix}' || {name} END"


PRIMARY_USER_ID_SQL = (
    "SELECT sessionid, coalesce("
    + ", ".join(_prefixed_sql(i, n) for i, n in enumerate(ID_COLUMNS))
    + f", '{NO_USER_ID}') AS user_id FROM ad_log"
)

ALL_USER_IDS_SQL = (
    "SELECT sessionid, list_filter(l, lambda x, i: list_position(l, x) = i) AS ids FROM ("
    "SELECT sessionid, list_filter(["
    + ", ".join(_prefixed_sql(i, n) for i, n in enumerate(ID_COLUMNS))
    + "], lambda z: z IS NOT NULL) AS l FROM ad_log)"
)

# Ids per event, for the union-find check of identity resolution.
EVENT_IDS_SQL = ALL_USER_IDS_SQL


def _event_ids_and_tags_sql() -> str:
    from adlogkit.plans.tags import OTHER_APP, _resolved_app_sql, _tag_selects

    ids = "[" + ", ".join(_prefixed_sql(i, n) for i, n in enumerate(ID_COLUMNS)) + "]"
    return f"""
WITH {_resolved_app_sql(OTHER_APP)},
t AS ({" UNION ALL ".join(_tag_selects("ev", "eid", "resolved"))}),
tl AS (SELECT eid, list(tag) AS tags FROM t GROUP BY eid),
i AS (SELECT eid, list_filter({ids}, lambda z: z IS NOT NULL) AS l,
             CAST(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM ev)
SELECT i.eid, list_filter(l, lambda x, k: list_position(l, x) = k) AS ids, coalesce(tl.tags, []) AS tags, i.day
FROM i LEFT JOIN tl ON i.eid = tl.eid
"""


# Per event: its ids in priority order and all its tags, for checking
# identity resolution and profiles against a plain union-find.
EVENT_IDS_AND_TAGS_SQL = _event_ids_and_tags_sql()
