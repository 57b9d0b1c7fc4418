"""Tags that only a user's whole history shows, by taggers written in Python.

A tagger is a function that gets the events of many users as a pandas table and
returns their tags.  Registered under a name, it is called from SQL on any table
with a ``user_id``:

    SELECT * FROM usual_hour(TABLE(user_events) PARTITION BY part ORDER BY user_id)

Partitions may hold one user or many, as long as a user's rows follow each other; a
tagger always sees a user's rows together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.functions.ids import ID_COLUMNS
from adlogkit.functions.text import is_blank
from adlogkit.functions.timefmt import parse_datetime
from adlogkit.plans.profiles import resolve_identities, with_ids
from adlogkit.session import ship_package, stage, use_utc
from adlogkit.sources.tables import read_table

TAGS = pa.schema([("user_id", pa.string()), ("tag", pa.string()), ("weight", pa.int64())])
Tagger = Callable[[pd.DataFrame], pd.DataFrame]
#: Parts of the users for each shuffle partition, so that the parts spread evenly.
PARTS_PER_PARTITION = 8


def table_function(tagger: Tagger):
    """The tagger as a table function that works on Arrow batches of whole users."""
    class WholeUsers:
        def __init__(self) -> None:
            self.held: list[pa.RecordBatch] = []

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            # The last user may go on in the next batch.
            users = batch.column("user_id")
            ended = users.index(users[-1]).as_py()
            if ended:
                self.held.append(batch.slice(0, ended))
                yield self._tags()
            self.held.append(batch.slice(ended))

        def terminate(self) -> Iterator[pa.Table]:
            if self.held:
                yield self._tags()

        def _tags(self) -> pa.Table:
            events = pa.Table.from_batches(self.held).to_pandas()
            self.held = []
            return pa.Table.from_pandas(tagger(events)[TAGS.names], TAGS, preserve_index=False)

    return F.arrow_udtf(WholeUsers, returnType="user_id string, tag string, weight long")


def register_taggers(spark: SparkSession, taggers: Mapping[str, Tagger]) -> None:
    """Let SQL call each tagger by its name."""
    ship_package(spark)
    for name, tagger in taggers.items():
        spark.udtf.register(name, table_function(tagger))


def _most_frequent(events: pd.DataFrame, column: str, prefix: str) -> pd.DataFrame:
    """Each user's value with most events, or all that tie for it; missing values do not count."""
    sums = events.dropna(subset=[column]).groupby(["user_id", column], as_index=False)["events"].sum()
    most = sums[sums["events"] == sums.groupby("user_id")["events"].transform("max")]
    return pd.DataFrame({"user_id": most["user_id"], "tag": prefix + most[column].astype(str), "weight": most["events"]})


def usual_hour(events: pd.DataFrame) -> pd.DataFrame:
    """HH and the two-digit hour of day in which a user is seen most."""
    return _most_frequent(events, "hour", "HH")


def home_city(events: pd.DataFrame) -> pd.DataFrame:
    """HC and the city in which a user is seen most."""
    return _most_frequent(events, "cityname", "HC")


HABITS: dict[str, Tagger] = {"usual_hour": usual_hour, "home_city": home_city}


def user_events(adlog: DataFrame) -> DataFrame:
    """[user_id, hour, cityname, events, part]: how often each resolved user was seen when and where.

    Unreadable hours and blank cities are null.  Events are counted before they meet
    their users, so that a user with very many events is few rows.
    """
    events = with_ids(adlog)
    hour = F.date_format(parse_datetime("requestdate"), "HH")
    city = F.when(~is_blank("cityname"), F.col("cityname"))
    counts = events.groupBy("first_id", hour.alias("hour"), city.alias("cityname")).agg(F.count(F.lit(1)).alias("events"))
    owners = resolve_identities(events).select(F.col("device_id").alias("first_id"), "user_id")
    by_user = counts.join(owners, "first_id").groupBy("user_id", "hour", "cityname").agg(F.sum("events").alias("events"))
    parts = PARTS_PER_PARTITION * int(adlog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return by_user.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)))


def habit_tags(events: DataFrame, taggers: Mapping[str, Tagger] = HABITS) -> DataFrame:
    """[user_id, tag, weight]: the tags of all taggers over a table such as ``user_events``."""
    spark = events.sparkSession
    register_taggers(spark, taggers)
    calls = (f"SELECT * FROM {name}(TABLE({{events}}) PARTITION BY part ORDER BY user_id)" for name in taggers)
    return spark.sql(" UNION ALL ".join(calls), events=events)


def user_habit_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of day and the city in which each resolved user is seen most."""
    use_utc(spark)
    adlog = read_table(spark, data_dir, "ad_log", "requestdate", "cityname", *ID_COLUMNS)
    return habit_tags(stage(user_events(adlog), "user-events"))
