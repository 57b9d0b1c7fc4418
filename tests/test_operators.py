"""Operators against brute force on small built tables."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlogkit.operators.aggregates import (
    approx_mean,
    approx_mean_of_table,
    describe_columns,
    pick_files,
    seeded_fold_by_key,
    seeded_fold_global,
)
from adlogkit.operators.graph import component_members, connected_components
from adlogkit.operators.relational import (
    cogroup,
    explode_range,
    range_join,
    row_index,
    top_n_per_group,
    zip_by_position,
)
from adlogkit.operators.samples import sample_exact, sample_fraction

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def test_cogroup_lists_every_key_of_any_table(spark):
    # Invented tower ids and readings.
    seen = spark.createDataFrame([("t1", 7), ("t1", 3), ("t2", 5), ("t3", None), (None, 1)], "tower string, v int")
    sent = spark.createDataFrame([("t1", 40), ("t4", 41)], "tower string, w int")
    cg = cogroup([(seen, "tower", "v", "seen"), (sent, "tower", "w", "sent")], "k")
    rows = {r["k"]: (r["seen"], r["sent"]) for r in cg.collect()}
    assert rows == {"t1": ([3, 7], [40]), "t2": ([5], []), "t3": ([], []), "t4": ([], [41])}


def test_explode_range_counts(spark):
    df = spark.createDataFrame([(i,) for i in range(0, 101)] + [(-3,), (None,)], "x int")
    assert df.where(F.col("x") % 2 == 0).count() == 51
    assert explode_range(df, "x").count() == 5151


def test_seeded_folds(spark):
    values = [12, 7, 30, 4, 21, 18, 2]
    df = spark.createDataFrame([(v, i % 5, "k") for i, v in enumerate(values)], "v int, b int, k string")
    buckets5 = spark.createDataFrame([(i,) for i in range(5)], "b int")
    got = seeded_fold_global(df, buckets5, "b", "v", 100).first()
    assert got["fold_sum"] == 6 * 100 + sum(values)
    df2 = spark.createDataFrame([(v, i % 2) for i, v in enumerate(values)], "v int, b int")
    buckets2 = spark.createDataFrame([(0,), (1,)], "b int")
    assert seeded_fold_global(df2, buckets2, "b", "v", 100).first()["max_sum"] == 300
    by_key = seeded_fold_by_key(df, ["k"], "b", "v", 100).first()
    assert by_key["fold_sum"] == 5 * 100 + len(values)
    assert by_key["min_sum"] == sum(min(100, min(v for i, v in enumerate(values) if i % 5 == b)) for b in range(5))


def test_describe_matches_python(spark):
    import statistics

    xs = [1.0, 2.0, 4.0, 8.0]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "p double")
    rows = {r["summary"]: r["p"] for r in describe_columns(df, ["p"]).collect()}
    assert rows["count"] == 4.0 and rows["min"] == 1.0 and rows["max"] == 8.0
    assert abs(rows["mean"] - 3.75) < 1e-12
    assert abs(rows["stddev"] - statistics.stdev(xs)) < 1e-12


def test_approx_mean_interval_covers_exact_mean(spark):
    rnd = random.Random(7)
    data = [(rnd.lognormvariate(0, 1), rnd.randint(0, 1)) for _ in range(20000)]
    # One partition, so each seed draws the same sample on any machine.
    df = spark.createDataFrame(data, "x double, flag int").coalesce(1)
    exact = sum(x for x, f in data if f == 1) / sum(1 for _, f in data if f == 1)
    hits = 0
    for seed in range(20):
        r = approx_mean(df, "x", where=F.col("flag") == 1, seed=seed, sample_rows=5000).first()
        hits += r["low"] <= exact <= r["high"]
        assert abs(r["mean"] - exact) / exact < 0.1
    assert hits >= 17


@SLOW
@given(
    st.lists(st.integers(0, 2000), min_size=0, max_size=60),
    st.lists(st.tuples(st.integers(0, 2000), st.integers(0, 300)), min_size=1, max_size=25),
)
def test_range_join_equals_inequality_join(spark, points, ranges):
    p = spark.createDataFrame([(x,) for x in points], "x long")
    r = spark.createDataFrame([(i, lo, lo + w) for i, (lo, w) in enumerate(ranges)], "rid int, lo long, hi long")
    got = sorted(tuple(row) for row in range_join(p, r, "x", "lo", "hi").select("x", "rid").collect())
    want = sorted((x, i) for x in points for i, (lo, w) in enumerate(ranges) if lo <= x <= lo + w)
    assert got == want


def test_a_range_over_all_addresses_is_two_rows(spark):
    top = 2**32 - 1
    p = spark.createDataFrame([(0,), (2**31,), (top,), (None,), (5,)], "x long")
    r = spark.createDataFrame([("all", 0, top), ("one", 5, 5), ("none", 6, 5), ("far", -(2**40), -1), ("open", None, 9)], "name string, lo long, hi long")
    joined = range_join(p, r, "x", "lo", "hi")
    assert sorted(tuple(x) for x in joined.select("name", "x").collect()) == [("all", 0), ("all", 5), ("all", 2**31), ("all", top), ("one", 5)]
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" not in plan and "array_distinct(array(shiftright" in plan


def test_range_join_has_no_nested_loop(spark):
    p = spark.range(100).select(F.col("id").alias("x"))
    r = spark.createDataFrame([(0, 10, "a")], "lo long, hi long, name string")
    plan = range_join(p, r, "x", "lo", "hi")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_row_index_is_gap_free(spark):
    keys = list(range(0, 3000, 3))
    random.Random(1).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    rows = row_index(df, ["k"], partitions=5).collect()
    got = sorted((r["k"], r["idx"]) for r in rows)
    assert got == [(k, i) for i, k in enumerate(sorted(keys))]


def test_zip_by_position(spark):
    left = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "o int, v string")
    right = spark.createDataFrame([(30, "z"), (10, "x"), (20, "y")], "p int, w string")
    got = sorted(tuple(r) for r in zip_by_position(left, right, ["o"], ["p"]).select("k", "v", "w").collect())
    assert got == [(0, "a", "x"), (1, "b", "y"), (2, "c", "z")]


def test_top_n_per_group_ties(spark):
    df = spark.createDataFrame(
        [("d1", "a", 900), ("d1", "b", 1000), ("d1", "c", 1000), ("d1", "d", 800), ("d2", "e", 1)],
        "dep string, name string, salary int",
    )
    ranked = top_n_per_group(df, ["dep"], [F.desc("salary")], 2, method="rank").collect()
    assert sorted(r["name"] for r in ranked) == ["b", "c", "e"]
    rn = top_n_per_group(df, ["dep"], [F.desc("salary"), F.asc("name")], 2).collect()
    assert sorted(r["name"] for r in rn) == ["b", "c", "e"]
    dense = top_n_per_group(df, ["dep"], [F.desc("salary")], 2, method="dense_rank").collect()
    assert sorted(r["name"] for r in dense) == ["a", "b", "c", "e"]


def test_samples(spark):
    rows = [(i % 50, f"u{i % 7}") for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b string")
    s1 = sorted(tuple(r) for r in sample_exact(df, 1000, 42).collect())
    s2 = sorted(tuple(r) for r in sample_exact(df, 1000, 42).collect())
    assert len(s1) == 1000 and s1 == s2
    from collections import Counter

    have = Counter(rows)
    assert all(have[k] >= v for k, v in Counter(s1).items())
    assert sample_exact(df.limit(10), 1000, 42).count() == 10
    f = sample_fraction(df, 0.1, 42)
    n = f.count()
    assert abs(n - 500) <= 4 * (0.09 * 5000) ** 0.5
    assert sorted(map(tuple, f.collect())) == sorted(map(tuple, sample_fraction(df, 0.1, 42).collect()))


def test_samples_do_not_depend_on_how_files_are_split(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(60_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256)).repartition(2).write.option("parquet.block.size", 1 << 16).parquet(path)
    drawn = []
    for split in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            table = spark.read.parquet(path)
            samples = [
                sample_fraction(table, 0.1, 1, stored=True),
                sample_fraction(table, 0.3, 1, replace=True, stored=True),
                sample_fraction(table, 20.0, 1, replace=True, stored=True).groupBy("id").count(),
                sample_exact(table, 7_000, 1, stored=True),
                sample_exact(table, 7_000, 1, replace=True, stored=True),
            ]
            drawn.append((table.rdd.getNumPartitions(), [sorted(r[0] for r in s.collect()) for s in samples]))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    (few, first), (many, second) = drawn
    assert few < many and first == second
    share, with_copies, _, exact, places = first
    assert abs(len(share) - 6_000) < 4 * (0.09 * 60_000) ** 0.5 and abs(len(with_copies) - 18_000) < 4 * 18_000**0.5
    # Poisson(0.3): about 60,000 * (1 - e**-0.3) different rows; 7,000 places: about 6,600.
    assert abs(len(set(with_copies)) - 15_551) < 450 and 6_500 < len(set(places)) < 6_720
    assert len(exact) == len(set(exact)) == len(places) == 7_000
    assert abs(sum(exact) / 7_000 - 30_000) < 900


def test_large_samples_of_small_tables(spark):
    df = spark.range(100).toDF("x")
    assert sorted(r.x for r in sample_exact(df, 100, 3).collect()) == sorted(r.x for r in sample_exact(df, 101, 3).collect()) == list(range(100))
    assert [sample_exact(df, n, 3).count() for n in (0, 1, 99)] == [0, 1, 99]
    counts = [r["count"] for r in sample_fraction(df, 20.0, 3, replace=True).groupBy("x").count().collect()]
    assert abs(sum(counts) - 2_000) < 180 and min(counts) > 2


def _union_find(n_vertices, edges):
    parent = list(range(n_vertices))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in range(n_vertices):
        comp.setdefault(find(v), []).append(v)
    return {v: min(members) for members in comp.values() for v in members}


@SLOW
@given(st.integers(1, 40), st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39)), max_size=60))
def test_connected_components_equal_union_find(spark, n, raw_edges):
    edges = [(a % n, b % n) for a, b in raw_edges]
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges or [(0, 0)], "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == _union_find(n, edges)


def test_components_of_a_long_chain_and_string_ids(spark):
    n = 300
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame([(i + 1, i) for i in range(n - 1)], "src long, dst long")
    assert {r["component"] for r in connected_components(v, e).collect()} == {0}
    sv = spark.createDataFrame([("b",), ("a",), ("c",), ("d",)], "id string")
    se = spark.createDataFrame([("b", "a"), ("c", "b")], "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(sv, se).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_sample_exact_with_replacement(spark):
    from collections import Counter

    rows = [(i,) for i in range(50)]
    df = spark.createDataFrame(rows, "x int").repartition(4)
    s1 = sorted(r[0] for r in sample_exact(df, 200, 7, replace=True).collect())
    s2 = sorted(r[0] for r in sample_exact(df, 200, 7, replace=True).collect())
    assert len(s1) == 200 and s1 == s2
    assert set(s1) <= set(range(50)) and max(Counter(s1).values()) > 1


def test_general_seeded_fold(spark):
    from adlogkit.operators.aggregates import seeded_fold

    df = spark.createDataFrame([("k", 0, 5), ("k", 0, 7), ("k", 1, 200), ("j", 0, 1)], "k string, b int, v int")
    got = {op: {r["k"]: r["out"] for r in seeded_fold(df, ["k"], "b", "v", 100, op, "out").collect()} for op in ["sum", "count", "min", "max"]}
    assert got["sum"] == {"k": (100 + 12) + (100 + 200), "j": 101}
    assert got["count"] == {"k": 102 + 101, "j": 101}
    assert got["min"] == {"k": 5 + 100, "j": 1}
    assert got["max"] == {"k": 100 + 200, "j": 100}


def test_mean_of_a_sample_of_files(spark, tmp_path):
    # Rows of a file are alike, as in logs: an interval for single rows would be far too narrow.
    path, files = str(tmp_path / "log"), 120
    price = F.col("hour") * 1.0 + F.pmod(F.xxhash64("id"), F.lit(10))
    rows = spark.range(24_000).withColumn("hour", F.pmod(F.col("id") * 7, F.lit(files)))
    rows.select("hour", price.alias("price"), (F.col("id") % 3).alias("kind")).repartitionById(files, F.col("hour").cast("int")).write.parquet(path)
    exact = spark.read.parquet(path).where("kind = 1").agg(F.avg("price")).first()[0]
    covered = 0
    for seed in range(20):
        r = approx_mean_of_table(spark, path, "price", F.col("kind") == 1, seed, sample_files=40).first()
        covered += r.low <= exact <= r.high
        assert r.low < r.mean < r.high and abs(r.mean - exact) < 0.4 * exact
    assert covered >= 17
    # Files that are not picked are never opened.
    names = sorted(str(f) for f in (tmp_path / "log").glob("*.parquet"))
    kept = {f.removeprefix("file://").removeprefix("file:") for f in pick_files([f"file://{n}" for n in names], 40, 5)}
    whole = tuple(approx_mean_of_table(spark, path, "price", None, 5, sample_files=40).first())
    for n in set(names) - kept:
        with open(n, "r+b") as f:
            f.seek(4)
            f.write(b"damaged for the test")
    assert tuple(approx_mean_of_table(spark, path, "price", None, 5, sample_files=40).first()) == whole
