"""Exact search, whitening and manifests against brute force on small tables.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlogkit.llm import exact_search, manifest, whitening

NAN, INF = float("nan"), float("inf")


def vectors_of(spark, rows, kind):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], f"vec_id long, vector array<{kind}>, score string")


def nearest_by_hand(queries, rows, k):
    out = []
    for q, v in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in rows if i != q and len(w) == len(v))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("dim, size", [(3, 2), (40, 200), (33, 2**28)])
def test_nearest_vectors_equal_brute_force(spark, dim, size):
    # Small components give many ties, the greatest need whole-number sums.
    rng = random.Random(dim)
    rows = [(i, [rng.randint(-size, size) for _ in range(dim)]) for i in range(900)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]
    rng.shuffle(rows)
    queries = [r for r in rows if r[0] % 50 == 0]
    got = exact_search.nearest_vectors(vectors_of(spark, queries, "long"), vectors_of(spark, rows, "long"), 5)
    assert sorted(map(tuple, got.collect())) == nearest_by_hand(queries, rows, 5)


def test_search_leaves_out_what_has_no_score(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (2, [3, 4]), (3, [1, 2, 3]), (4, None), (5, []), (6, [None, 1]), (None, [1, 1]), (7, [2**40, 0])]
    table = vectors_of(spark, rows, "long")
    got = exact_search.nearest_vectors(table, table, 3)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert exact_search.nearest_vectors(table.limit(0), table).count() == 0
    assert exact_search.nearest_vectors(table, table.limit(0)).count() == 0


def test_few_candidates_are_followed_through(spark):
    rng = np.random.default_rng(1)
    block = exact_search._Best(np.arange(4), np.arange(4), rng.integers(-99, 99, (4, 64)), 5)
    block.offer(np.arange(10, 2000), rng.integers(-99, 99, (1990, 64)))
    i, _, _ = block._survivors(slice(0, 4), block.vectors, rng.integers(-99, 99, (64, 5000)), np.full((4, 5000), 400.0), 1e6)
    assert i.size < 4 * 5000 / 50


def whitened_by_hand(vectors, most):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    white = (x - sums / n) @ directions[:, :most] / np.sqrt(values[:most])
    return n, ((n * x - sums) ** 2).sum(1), white, values[:most] / values.sum()


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(1, 6, 20)).tolist()
    vectors += vectors[:50] * 3
    odd = [(900, None), (901, []), (902, [None] * 20), (903, [NAN] * 20), (904, [1.0] * 19 + [INF])]
    table = vectors_of(spark, [*enumerate(vectors), *odd], "double")
    got = whitening.whiten(table, 16, vector_col="vector").toPandas().sort_values(["vec_id", "component"])
    n, deviation, white, explained = whitened_by_hand(vectors, 16)
    assert len(got) == 16 * len(vectors) and set(got.n) == {n} == {400}
    assert got.deviation.tolist() == np.repeat(deviation, 16).tolist()
    found = got.whitened.to_numpy().reshape(-1, 16)
    assert np.allclose(found * np.sign((found * white).sum(0)), white, atol=1e-9)
    assert np.allclose(got.explained.to_numpy()[:16], explained) and got.identity_error.max() < 1e-9


def test_directions_without_spread_are_no_components(spark):
    # The second component is constant, and the fourth follows the third.
    rng = random.Random(4)
    rows = [(i, [rng.random(), 2.5, v := rng.randrange(99) / 64, 3 * v]) for i in range(60)]
    rows += [(100, [0.5]), (101, [1.5])]
    table = vectors_of(spark, rows, "double")
    got = whitening.whiten(table, vector_col="vector")
    assert got.where("vec_id < 100").select(F.max("component")).first()[0] == 2
    assert [abs(r.whitened) for r in got.where("vec_id >= 100").collect()] == pytest.approx([1, 1])
    assert got.select(F.max("identity_error")).first()[0] < 1e-9
    assert whitening.whiten(table.where("vec_id = 1"), vector_col="vector").count() == 0
    assert whitening.whiten(table.limit(0), vector_col="vector").count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def ways_by_hand(leaves, arity):
    """The root of a list of digests, and what lies before and after each one's way."""
    ways, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for way, k in zip(ways, at, strict=True):
            start = k // arity * arity
            way.append(("".join(level[start:k]), "".join(level[k + 1 : start + arity])))
        level, at = [sha(*level[k : k + arity]) for k in range(0, len(level), arity)], [k // arity for k in at]
    return level[0], ways


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_manifest_equals_trees_built_by_hand(spark, arity):
    sizes = {None: 1, "": 2, "Z": 75, "a": 9, "é": 8, **{f"l{k}": 1 for k in range(7)}}
    rows = [(i, lang, sha(f"{lang}{i}"), "x") for lang, n in sizes.items() for i in range(n)]
    roots, want = {}, {}
    for lang in sizes:
        roots[lang], ways = ways_by_hand([r[2] for r in rows if r[1] == lang], arity)
        want |= {(lang, i): way for i, way in enumerate(ways)}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, tops = ways_by_hand([roots[lang] for lang in order], arity)
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, index string")
    found = manifest.manifest(table, arity=arity).withColumn("folded", manifest.folded(F.col("row.leaf"), F.col("steps"))).collect()
    assert len(found) == len(rows) and {(r.root, r.folded) for r in found} == {(root, root)}
    for r in found:
        steps = [(bytes(s.before).hex(), bytes(s.after).hex()) for s in r.steps]
        assert r.row["index"] == "x" and r.subroot == roots[r.row.lang]
        assert steps == want[r.row.lang, r.row.doc_id] + tops[order.index(r.row.lang)]


def test_manifest_of_few_rows(spark):
    table = spark.createDataFrame([(5, None, sha("a"))], "doc_id long, lang string, leaf string")
    one = manifest.manifest(table).withColumn("proof", manifest.proof_digest(F.col("steps"))).first()
    assert (one.subroot, one.root, one.steps, one.proof) == (sha("a"), sha("a"), [], sha())
    assert manifest.manifest(table.limit(0)).count() == 0
    twice = manifest.manifest(table.union(table)).collect()
    assert {r.root for r in twice} == {sha(sha("a"), sha("a"))}


def test_leaf_tells_null_empty_and_neighbours_apart(spark):
    rows = [(None, "ab"), ("", "ab"), ("a", "b"), ("ab", ""), ("é", "b")]
    table = spark.createDataFrame(rows, "a string, b string").select(manifest.leaf(F.col("a"), F.col("b")).alias("leaf"))
    assert [r.leaf for r in table.collect()] == [sha("-2:ab"), sha("0:2:ab"), sha("1:a1:b"), sha("2:ab0:"), sha("2:é1:b")]
