"""Reports on people instead of events: reach, tags that click, and clicks after impressions.

People are the resolved users of the ad log.  Events are counted per first device
id before they meet their users, so that an id with very many events (a placeholder, a
bot) is few rows in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogkit.functions.ids import ID_COLUMNS, prefixed_ids, primary_id
from adlogkit.functions.text import is_blank
from adlogkit.functions.timefmt import parse_datetime, seconds
from adlogkit.plans.profiles import resolve_identities, user_profiles, with_ids
from adlogkit.plans.tags import TAG_INPUT_COLUMNS
from adlogkit.session import stage, use_utc
from adlogkit.sources.tables import read_table

_EVENT = ["requestmode", "iseffective"]


def _is(mode: int) -> Column:
    return (F.col("requestmode") == mode) & (F.col("iseffective") == 1)


def is_impression() -> Column:
    return _is(2)


def is_click() -> Column:
    return _is(3)


def _owners(adlog: DataFrame) -> DataFrame:
    """[first_id, user_id] for every id of the log."""
    return resolve_identities(with_ids(adlog)).select(F.col("device_id").alias("first_id"), "user_id")


def advertiser_reach(adlog: DataFrame) -> DataFrame:
    """[advertisersid, impressions, anonymous, users, frequency]: whom each advertiser reached.

    ``anonymous`` impressions carry no device id.  ``frequency`` is the mean number of
    the others per user, null without any.
    """
    shown = adlog.where(is_impression()).groupBy("advertisersid", primary_id().alias("first_id")).agg(F.count(F.lit(1)).alias("n"))
    by_user = shown.join(_owners(adlog), "first_id", "left").groupBy("advertisersid", "user_id").agg(F.sum("n").alias("n"))
    anonymous = F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("n"))), F.lit(0))
    totals = by_user.groupBy("advertisersid").agg(F.sum("n").alias("impressions"), anonymous.alias("anonymous"), F.count("user_id").alias("users"))
    return totals.withColumn("frequency", (F.col("impressions") - F.col("anonymous")) / F.nullif(F.col("users"), F.lit(0)))


def advertiser_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each advertiser's ads reached, and how often each."""
    return advertiser_reach(read_table(spark, data_dir, "ad_log", "advertisersid", *_EVENT, *ID_COLUMNS))


def audience_by_tag(profiles: DataFrame, clickers: DataFrame) -> DataFrame:
    """[tag, users, clickers, lift]: who has a tag, and how much likelier than all users they click.

    ``profiles`` has a row per user and tag, device ids with weight 0; ``clickers`` a
    row per user who clicked.  ``lift`` is null if nobody did.
    """
    marked = profiles.join(clickers.select("user_id", F.lit(1).alias("clicked")), "user_id", "left")
    # A user's own id is among the tags of weight 0, once per user.
    everyone = marked.where("tag = user_id").agg(F.count("clicked").alias("all_clickers"), F.count(F.lit(1)).alias("all_users"))
    tags = marked.where("weight > 0").groupBy("tag").agg(F.count(F.lit(1)).alias("users"), F.count("clicked").alias("clickers"))
    total = everyone.select(F.col("all_clickers") / F.nullif(F.col("all_users"), F.lit(0))).scalar()
    return tags.withColumn("lift", F.col("clickers") / F.col("users") / F.nullif(total, F.lit(0.0)))


def audience_by_tag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People reached by each profile tag and their lift in clicks."""
    adlog = read_table(spark, data_dir, "ad_log", *dict.fromkeys([*TAG_INPUT_COLUMNS, *_EVENT, *ID_COLUMNS]))
    profiles = stage(user_profiles(spark, data_dir, adlog), "profiles")
    # Every id of a user is one of the user's tags, so the profiles tell whose a click is.
    clicked = adlog.where(is_click()).select(primary_id().alias("tag")).where("tag is not null").distinct()
    clickers = profiles.where("weight = 0").join(clicked, "tag", "left_semi").select("user_id").distinct()
    return audience_by_tag(profiles, clickers)


def click_attribution(adlog: DataFrame) -> DataFrame:
    """[advertisersid, clicks, credited, median_delay]: clicks that follow an impression, and how soon.

    A click is credited to the user's latest impression of the advertiser at or
    before it, on whichever device.  Delays are in seconds, and their median is null
    without credited clicks.  Events without an id or a readable time are left out.
    """
    events = adlog.where(is_impression() | is_click()).select(
        "advertisersid", primary_id().alias("first_id"), seconds(parse_datetime("requestdate")).alias("at"), is_click().alias("click")
    )
    counted = events.where("first_id is not null and at is not null").groupBy("advertisersid", "first_id", "at", "click").agg(F.count(F.lit(1)).alias("n"))
    own = counted.join(_owners(adlog), "first_id")
    # At the same second the impression comes first.
    so_far = Window.partitionBy("user_id", "advertisersid").orderBy("at", "click").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.max(F.when(~F.col("click"), F.col("at"))).over(so_far)
    clicks = own.select("advertisersid", "click", "n", (F.col("at") - seen).alias("delay")).where("click")
    delays = clicks.groupBy("advertisersid", "delay").agg(F.sum("n").alias("n"))
    return delays.groupBy("advertisersid").agg(
        F.sum("n").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("credited"),
        F.percentile("delay", F.lit(0.5), F.col("n")).alias("median_delay"),
    )


def click_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon after an impression people click, per advertiser."""
    use_utc(spark)
    return click_attribution(read_table(spark, data_dir, "ad_log", "advertisersid", "requestdate", *_EVENT, *ID_COLUMNS))


def shared_device_ids(adlog: DataFrame) -> DataFrame:
    """[device_id, devices, events]: ids that sit on several devices, such as placeholders.

    One device has one value in each id column.  An id seen with several values of
    a column therefore sits on at least that many devices.
    """
    values = [F.when(~is_blank(c), F.col(c)).alias(c) for c in ID_COLUMNS]
    # Events of one device mostly repeat the same ids.
    devices = adlog.select(prefixed_ids().alias("ids"), *values).groupBy("ids", *ID_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    carried = stage(devices.withColumn("device_id", F.explode("ids")).drop("ids"), "carried-ids")
    beside = F.filter(F.array(*(F.struct(F.lit(k).alias("column"), F.col(c).alias("value")) for k, c in enumerate(ID_COLUMNS))), lambda v: v["value"].isNotNull())
    different = carried.select("device_id", F.inline(beside)).distinct().groupBy("device_id", "column").count()
    most = different.groupBy("device_id").agg(F.max("count").alias("devices")).where("devices > 1")
    return most.join(carried.groupBy("device_id").agg(F.sum("n").alias("events")), "device_id")


def shared_device_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids that sit on several devices and merge strangers into one user."""
    return shared_device_ids(read_table(spark, data_dir, "ad_log", *ID_COLUMNS))
