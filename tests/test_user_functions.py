"""User functions: results independent of partitioning, NULLs handled."""

from __future__ import annotations

import random


from adlogkit.functions.udfs import aggregate, mean_bid_aggregator, mean_of, normalize_text, register_scalar


def _bids(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c", None, "A1000000"]), rnd.randint(0, 1), rnd.random() * 100) for _ in range(3000)]
    rows += [("only_zero", 0, 5.0)]
    return rows, spark.createDataFrame(rows, "appid string, isbid int, bidprice double")


def test_record_aggregator_ignores_partitioning(spark):
    rows, df = _bids(spark)
    want = {}
    for app, isbid, price in rows:
        if isbid == 1:
            s, n = want.get(app, (0.0, 0))
            want[app] = (s + price, n + 1)
    want = {k: s / n for k, (s, n) in want.items()}
    for parts in (1, 7, 16):
        got = {r["appid"]: r["mean_bid"] for r in aggregate(df.repartition(parts), ["appid"], mean_bid_aggregator()).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_column_mean_with_nulls(spark):
    df = spark.createDataFrame([("p", None), ("p", None), ("q", 1.0), ("q", None), ("q", 3.0)], "province string, price double")
    got = {r["province"]: r["mean_price"] for r in aggregate(df.repartition(3), ["province"], mean_of("price", "mean_price")).collect()}
    assert got == {"p": None, "q": 2.0}


def test_registered_scalar_function_in_sql(spark):
    register_scalar(spark, "normalize_text", normalize_text, "string")
    df = spark.createDataFrame([("Wifi",), (" WIFI ",), (None,), ("\t",)], "v string")
    df.createOrReplaceTempView("network_values")
    got = sorted(
        (r[0] is None, r[0], r[1])
        for r in spark.sql("SELECT normalize_text(v), count(*) FROM network_values GROUP BY 1").collect()
    )
    assert got == [(False, "", 1), (False, "WIFI", 2), (True, None, 1)]


def test_registered_sql_aggregate(spark):
    from adlogkit.functions.udfs import register_aggregate, series_mean

    register_aggregate(spark, "mean_value", series_mean)
    spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "k string, v double").createOrReplaceTempView("agg_values")
    got = {r[0]: r[1] for r in spark.sql("SELECT k, mean_value(v) FROM agg_values GROUP BY k").collect()}
    assert got == {"a": 2.0, "b": None}
