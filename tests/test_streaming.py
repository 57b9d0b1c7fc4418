"""Streams give the batch answer across several micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from adlogkit.functions.udfs import PARSED_SCHEMA, map_batches, parse_search_batches
from adlogkit.sources.versions import VersionedTable
from adlogkit.streaming.searches import (
    COUNTS_SCHEMA,
    TOPIC_SCHEMA,
    clean_messages,
    kafka_options,
    parse_searches,
    publish_stream,
    read_latest_top,
    read_running_counts,
    running_counts,
    stored_topic_stream,
    write_parsed,
    write_running_counts,
    write_top_searches,
)

# Made-up search records, odd ones included: a doubled tab (empty word), a
# space instead of a tab, a bad time, a blank word, a late record and a
# record from another day.
BATCHES = [
    [
        "20260303001613\tu1\tapple\t1\t2\thttp://a/",
        "20260303001614\tu2\t\tpear\t1\thttp://b/",
        "20260303001615 u3 apple 1 2 http://c/",
        "2026030300161\tu4\tapple\t1\t2\thttp://d/",
    ],
    [
        "20260303002000\tu5\tapple\t1\t2\thttp://e/",
        "20260303002001\tu6\t  \t1\t2\thttp://f/",
        "20260302235959\tu7\tlate word\t1\t2\thttp://g/",
    ],
    [
        "20260304000000\tu8\tapple\t1\t2\thttp://h/",
        "20260303003000\tu9\tpear\t1\t2\thttp://i/",
        "20260303003000\tu9\tpear\t1\t2\thttp://i/",
    ],
]


def _land(spark, folder, batch_no):
    rows = [("searches", 0, batch_no * 100 + i, None, v) for i, v in enumerate(BATCHES[batch_no])]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, f"part{batch_no}"))


def _all_records(spark):
    rows = [("searches", 0, b * 100 + i, None, v) for b, vs in enumerate(BATCHES) for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_running_counts_survive_restarts(spark):
    base = tempfile.mkdtemp(prefix="adlogkit-stream-")
    landing, sink, ck = f"{base}/in", f"{base}/out", f"{base}/ck"
    for b in range(len(BATCHES)):
        _land(spark, landing, b)
        # A new query object each time: a stop and restart from the checkpoint.
        source = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        write_running_counts(source, sink, ck)
    got = sorted(tuple(r) for r in read_running_counts(spark, sink).collect())
    want = sorted(tuple(r) for r in running_counts(parse_searches(_all_records(spark))).collect())
    assert got == want
    assert ("20260303", "apple", 2) in got and ("20260302", "late word", 1) in got
    assert ("20260303", "pear", 2) in got


def test_top_searches_for_a_day_and_overall(spark):
    base = tempfile.mkdtemp(prefix="adlogkit-stream-")
    landing = f"{base}/in"
    for b in range(len(BATCHES)):
        _land(spark, landing, b)
    source = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
    write_top_searches(source, f"{base}/top", f"{base}/ck1", k=2)
    top = [tuple(r) for r in read_latest_top(spark, f"{base}/top").orderBy("rank").collect()]
    assert top == [(1, "20260303", "apple", 2), (2, "20260303", "pear", 2)]
    source = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    write_top_searches(source, f"{base}/day", f"{base}/ck2", k=10, day="20260304")
    assert [tuple(r) for r in read_latest_top(spark, f"{base}/day").collect()] == [(1, "20260304", "apple", 1)]


def test_top_searches_of_today_start_anew_at_midnight(spark):
    base = tempfile.mkdtemp(prefix="adlogkit-stream-")
    # Made-up table published before midnight, then one search of today.
    table = VersionedTable(spark, f"{base}/top")
    folder = table.new_folder()
    spark.createDataFrame([(1, "20200101", "old", 9)], "rank int, day string, word string, n long").write.parquet(f"{base}/top/{folder}")
    table.switch([folder])
    today = spark.range(1).select(F.date_format(F.current_date(), "yyyyMMdd")).first()[0]
    row = ("searches", 0, 0, None, f"{today}000000\tu1\tnew")
    spark.createDataFrame([row], TOPIC_SCHEMA).write.parquet(f"{base}/in")
    write_top_searches(stored_topic_stream(spark, f"{base}/in"), f"{base}/top", f"{base}/ck", day="today")
    assert [tuple(r) for r in read_latest_top(spark, f"{base}/top").collect()] == [(1, today, "new", 1)]


def test_parsed_sink_is_exactly_once_and_matches_batch_parsers(spark):
    base = tempfile.mkdtemp(prefix="adlogkit-stream-")
    landing = f"{base}/in"
    for b in range(2):
        _land(spark, landing, b)
        source = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        write_parsed(source, f"{base}/out", f"{base}/ck")
    got = spark.read.parquet(f"{base}/out")
    assert got.count() == got.select("topic", "kpartition", "offset").distinct().count() == 3
    batch = parse_searches(_all_records(spark))
    by_pandas = map_batches(_all_records(spark).repartition(3), parse_search_batches, PARSED_SCHEMA)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, by_pandas.collect()))


def test_publish_messages(spark):
    base = tempfile.mkdtemp(prefix="adlogkit-stream-")
    landing = f"{base}/in"
    _land(spark, landing, 0)
    source = stored_topic_stream(spark, landing + "/part0")
    publish_stream(clean_messages(source), f"{base}/ck", f"{base}/topic")
    got = [tuple(r) for r in spark.read.schema("topic string, key string, value string").json(f"{base}/topic").collect()]
    assert got == [("searches_clean", "u1", "20260303001613\tapple")]


def test_stream_source_reads_a_table_file(spark):
    base = tempfile.mkdtemp(prefix="adlogkit-stream-")
    _all_records(spark).coalesce(1).write.parquet(f"{base}/tables")
    name = [f for f in os.listdir(f"{base}/tables") if f.endswith(".parquet")][0]
    source = stored_topic_stream(spark, f"{base}/tables", name)
    write_parsed(source, f"{base}/out", f"{base}/ck")
    assert spark.read.parquet(f"{base}/out").where(F.col("word") == "apple").count() == 3


def test_watermarked_counts_close_old_days(spark):
    base = tempfile.mkdtemp(prefix="adlogkit-stream-")
    landing = f"{base}/in"
    # Made-up records: day 3, then day 5 (moves the watermark past day 3),
    # then a late record for day 3 that must no longer count.
    steps = [
        ["20260303100000\tu1\tapple\t1\t1\thttp://a/"],
        ["20260305100000\tu2\tpear\t1\t1\thttp://b/"],
        ["20260303110000\tu3\tapple\t1\t1\thttp://c/"],
    ]
    for i, values in enumerate(steps):
        rows = [("searches", 0, i, None, v) for v in values]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{landing}/part{i}")
        source = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        write_running_counts(source, f"{base}/out", f"{base}/ck", lateness="1 hour")
    got = sorted(tuple(r) for r in read_running_counts(spark, f"{base}/out").collect())
    assert got == [("20260303", "apple", 1), ("20260305", "pear", 1)]


def _topic_of(spark, folder, batches):
    """One topic file per batch; batch b searches for word b and for a word of all batches."""
    for b in range(batches):
        rows = [("searches", 0, 2 * b + i, None, f"20260303000000\tu1\t{w}") for i, w in enumerate((f"w{b}", "always"))]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_batches_are_merged_while_the_stream_runs(spark):
    base = tempfile.mkdtemp(prefix="adlogkit-stream-")
    _topic_of(spark, f"{base}/in", 18)
    source = stored_topic_stream(spark, f"{base}/in", files_per_batch=1)
    write_running_counts(source, f"{base}/out", f"{base}/ck", merge_after=3)
    counts = {r.word: r.n for r in read_running_counts(spark, f"{base}/out").collect()}
    assert counts == {"always": 18, **{f"w{b}": 1 for b in range(18)}}
    table = VersionedTable(spark, f"{base}/out")
    assert len(table.folders()) <= 3
    # Replaced folders go after ten further batches, so fewer are left than were written.
    assert len(table.unlisted()) <= 14 and len(os.listdir(f"{base}/out")) < 18


def test_a_crash_while_merging_changes_nothing(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="adlogkit-stream-")
    _topic_of(spark, f"{base}/in", 5)
    switch = VersionedTable.switch

    def fail_when_merged(table, folders):
        if len(folders) == 1 and len(table.folders()) == 3:
            raise RuntimeError("stopped before the merged table took over")
        switch(table, folders)

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "switch", fail_when_merged)
        with pytest.raises(Exception, match="stopped before"):
            write_running_counts(stored_topic_stream(spark, f"{base}/in", files_per_batch=1), f"{base}/out", f"{base}/ck", merge_after=3)
    assert {r.word: r.n for r in read_running_counts(spark, f"{base}/out").collect()} == {"always": 3, "w0": 1, "w1": 1, "w2": 1}
    write_running_counts(stored_topic_stream(spark, f"{base}/in", files_per_batch=1), f"{base}/out", f"{base}/ck", merge_after=3)
    counts = {r.word: r.n for r in read_running_counts(spark, f"{base}/out").collect()}
    assert counts == {"always": 5, **{f"w{b}": 1 for b in range(5)}}


def test_a_stream_keeps_running_and_takes_new_files(spark):
    base = tempfile.mkdtemp(prefix="adlogkit-stream-")
    _topic_of(spark, f"{base}/in", 1)
    query = write_top_searches(stored_topic_stream(spark, f"{base}/in"), f"{base}/top", f"{base}/ck", k=1, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive and read_latest_top(spark, f"{base}/top").first().n == 1
        _topic_of(spark, f"{base}/in", 1)
        deadline = time.time() + 60
        while read_latest_top(spark, f"{base}/top").first().n < 2 and time.time() < deadline:
            time.sleep(0.2)
        assert tuple(read_latest_top(spark, f"{base}/top").first()) == (1, "20260303", "always", 2)
    finally:
        query.stop()


def test_kafka_reads_can_be_bounded():
    assert kafka_options("b1:9092,b2:9092", "searches", '{"searches":{"0":5}}', 1000) == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "searches",
        "startingOffsets": '{"searches":{"0":5}}',
        "maxOffsetsPerTrigger": "1000",
    }
    assert "maxOffsetsPerTrigger" not in kafka_options("b", "searches")


def test_versioned_table_shows_one_state_at_a_time(spark):
    path = tempfile.mkdtemp(prefix="adlogkit-versions-")
    writer, other = VersionedTable(spark, path, keep=1), VersionedTable(spark, path)
    assert writer.read(COUNTS_SCHEMA).count() == 0

    def put(table, word):
        folder = table.new_folder()
        spark.createDataFrame([("20260303", word, 1)], COUNTS_SCHEMA).write.parquet(f"{path}/{folder}")
        return folder

    first = put(writer, "old")
    writer.switch([first])
    before = other.read(COUNTS_SCHEMA)
    assert writer.unlisted() == []
    second = put(writer, "new")
    assert [r.word for r in other.read(COUNTS_SCHEMA).collect()] == ["old"] and writer.unlisted() == [second]
    writer.switch([second])
    # A reader that began earlier still sees what it began with; a writer that did so is refused.
    with pytest.raises(RuntimeError, match="another writer"):
        other.switch([put(other, "late")])
    assert [r.word for r in other.read(COUNTS_SCHEMA).collect()] == ["new"]
    assert [r.word for r in before.collect()] == ["old"]
    writer.switch([put(writer, "newer")])
    assert first not in os.listdir(path) and second in os.listdir(path)
