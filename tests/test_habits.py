"""Python taggers over users' whole histories."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlogkit.plans.habits import HABITS, habit_tags, user_habit_tags_job
from adlogkit.plans.profiles import EVENT_IDS_SQL, identity_resolution_job
from table_compare import data_root, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_habits_equal_counts_by_hand(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    users = {r.device_id: r.user_id for r in identity_resolution_job(spark, data_dir).collect()}
    ids_of = EVENT_IDS_SQL.replace("SELECT sessionid,", "SELECT requestdate, cityname,")
    times = f"SELECT strftime(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S'), '%H'), cityname, ids FROM ({ids_of})"
    seen = defaultdict(Counter)
    for hour, city, ids in duckdb_rows(data_dir, times):
        if ids:
            seen["HH", users[ids[0]]][hour] += hour is not None
            seen["HC", users[ids[0]]][city] += bool(city and city.strip())
    want = {
        (user, kind + value, n) for (kind, user), counts in seen.items() for value, n in counts.items() if n and n == max(counts.values())
    }
    got = [tuple(r) for r in user_habit_tags_job(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_own_taggers_see_whole_users_in_batches(spark):
    # Made-up events; user "many" is longer than a batch.
    rows = [(f"u{i % 90}", i) for i in range(900)] + [("many", i) for i in range(2_500)]
    events = spark.createDataFrame(rows, "user_id string, v long").withColumn("part", F.pmod(F.hash("user_id"), F.lit(4)))

    def no_tags(table: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"user_id": [], "tag": [], "weight": []})

    def rows_seen(table: pd.DataFrame) -> pd.DataFrame:
        return table.groupby("user_id", as_index=False).agg(weight=("v", "size")).assign(tag="n")

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        assert habit_tags(events, {"no_tags": no_tags}).count() == 0
        got = {r.user_id: r.weight for r in habit_tags(events, {"no_tags": no_tags, "rows_seen": rows_seen}).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == Counter(r[0] for r in rows)
    assert habit_tags(events.limit(0), {"rows_seen": rows_seen}).count() == 0
    assert set(HABITS) == {"usual_hour", "home_city"}
    # One call for each user works too.
    events.createOrReplaceTempView("made_up_events")
    one = spark.sql("SELECT * FROM rows_seen(TABLE(made_up_events) PARTITION BY user_id)")
    assert {r.user_id: r.weight for r in one.collect()} == got
