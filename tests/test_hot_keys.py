"""Results stay exact when one key holds a third of the rows, however the input is split."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from adlogkit.functions.udfs import aggregate, mean_of
from adlogkit.operators.graph import connected_components
from adlogkit.plans.clicks import top_ads
from adlogkit.plans.funnel import STRICT, funnel_report


def _clicks(n=6000):
    rnd = random.Random(11)
    rows = []
    for i in range(n):
        province = "hot" if i % 3 == 0 else f"p{rnd.randint(0, 20)}"
        ad = "ad_0" if rnd.random() < 0.4 else f"ad_{rnd.randint(1, 50)}"
        rows.append((province, ad, rnd.random()))
    return rows


def test_top_ads_with_a_hot_province(spark):
    rows = _clicks()
    counts = Counter((p, a) for p, a, _ in rows)
    want = set()
    for p in {p for p, _ in counts}:
        ranked = sorted(((-c, a) for (pp, a), c in counts.items() if pp == p))[:3]
        want |= {(p, a, -c, i + 1) for i, (c, a) in enumerate(ranked)}
    for parts in (1, 13):
        df = spark.createDataFrame(rows, "province string, ad_id string, v double").repartition(parts)
        got = {tuple(r) for r in top_ads(df, ["province"]).collect()}
        assert got == want


def test_aggregates_with_a_hot_key(spark):
    rows = _clicks()
    sums = Counter()
    ns = Counter()
    for p, _, v in rows:
        sums[p] += v
        ns[p] += 1
    for parts in (1, 13):
        df = spark.createDataFrame(rows, "province string, ad_id string, v double").repartition(parts)
        got = {r["province"]: r["mean_v"] for r in aggregate(df, ["province"], mean_of("v", "mean_v")).collect()}
        assert all(abs(got[p] - sums[p] / ns[p]) < 1e-9 for p in ns)
        funnel_rows = df.select(
            "province", F.lit(1).alias("requestmode"), F.lit(3).alias("processnode"), F.lit(1).alias("iseffective"),
            F.lit(1).alias("isbilling"), F.lit(1).alias("isbid"), F.lit(1).alias("iswin"), F.lit(7).alias("adorderid"),
            (F.col("v") * 1000).alias("winprice"), F.lit(0.0).alias("adpayment"),
        )
        report = {r["province"]: (r["raw_requests"], r["win_spend"]) for r in funnel_report(funnel_rows, ["province"], STRICT).collect()}
        assert all(report[p][0] == ns[p] and abs(report[p][1] - sums[p]) < 1e-6 for p in ns)


def test_components_with_a_hub_vertex(spark):
    # A placeholder-like hub linked to a third of all vertices, plus chains.
    hub = 10_000
    edges = [(hub, i) for i in range(0, 900, 3)]
    edges += [(i, i + 1) for i in range(900) if i % 10 != 9]
    want = {}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for v in list(parent):
        want[v] = find(v)
    v = spark.createDataFrame([(x,) for x in want], "id long").repartition(7)
    e = spark.createDataFrame(edges, "src long, dst long").repartition(11)
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == want
