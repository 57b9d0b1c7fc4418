"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors, one a row, are made orthogonal without ever being
factorised in one place (Fukaya et al., "Shifted Cholesky QR", SISC 2020).  A
pass over the rows adds up their small Gram matrix; its Cholesky factor, found on
the driver, turns the rows towards orthogonal ones by a triangular solve in the
next pass.  A small shift lets the first factor exist for nearly dependent
dimensions too, and further passes remove what it distorted.  The product of the
factors is the R of the whole table, whose singular value decomposition gives the
components and their variances without squaring the data's condition.

Vectors are arrays of whole numbers, so sums, means and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.session import ship_package, stage
from adlogkit.sources.tables import read_table

#: Gram passes: one with a shift, then two that bring rounding down to that of doubles.
PASSES = 3
#: Components whose standard deviation is below this share of the greatest have none.
NO_SPREAD = 1e-11
#: Partial sums added up by one task before the last one.
FAN_IN = 64
#: Components may be as large as this; then sums over 2**31 vectors stay exact.
LARGEST = 2**31


class Whitening(NamedTuple):
    """What a table's whitening is made of; ``sums`` are the exact sums of each dimension."""

    n: int
    sums: np.ndarray
    #: One column a component, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less the mean.  Its whole part is taken off in whole numbers, so nothing cancels."""
    whole, rest = np.divmod(sums, n)
    return (vectors - whole) - rest / n


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The rows times the inverse of every upper triangular factor, by substitution."""
    for r in factors:
        out = np.empty_like(rows.T)
        for j in range(len(r)):
            out[j] = (rows[:, j] - r[:j, j] @ out[:j]) / r[j, j]
        rows = out.T
    return rows


def _added_up(rows: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of a small matrix made from each batch of vectors.

    Every task sends one matrix; these are added up by line, in two steps, so
    that no task holds those of all others.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["line", "cells"])

    def add(table: pa.Table) -> pa.Table:
        cells = _matrix(table.column("cells").combine_chunks()).sum(0)
        return pa.table({"line": table.column("line")[:1].cast(pa.int32()), "cells": pa.array([cells])})

    schema = f"line int, cells array<{kind}>"
    parts = rows.mapInArrow(partial, schema).withColumn("part", F.spark_partition_id() % FAN_IN)
    sums = parts.groupBy("line", "part").applyInArrow(add, schema).groupBy("line").applyInArrow(add, schema)
    # One line a dimension, whatever the number of rows.
    return np.array([r.cells for r in sorted(sums.collect())])


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor; the shift grows until there is one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit(vectors: DataFrame, vector_col: str = "vector") -> Whitening | None:
    """The components of a table of vectors of one length; None if it has no rows.

    Repeated vectors count as often as they occur.  Directions in which the
    vectors do not differ are no components.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(vector_col).alias("vector"))
    counted = _added_up(rows, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]), "long")
    if not counted.size:
        return None
    n, sums = int(counted[1, 0]), counted[0]
    factors: list[np.ndarray] = []
    r = np.eye(len(sums))
    for turn in range(PASSES):
        def gram(x: np.ndarray, done: tuple[np.ndarray, ...] = tuple(factors)) -> np.ndarray:
            q = _solved(_centred(x, n, sums), list(done))
            return q.T @ q

        g = _added_up(rows, gram, "double")
        if not g.any():
            return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
        factors.append(_factor(g, 0.0 if turn else len(g) * np.finfo(float).eps * np.trace(g)))
        r = factors[-1] @ r
    _, spread, turned = np.linalg.svd(r)
    some = spread > NO_SPREAD * spread[0]
    return Whitening(n, sums, turned[some].T, spread[some] ** 2 / n, float((spread**2).sum() / n))


def _whitened(x: np.ndarray, w: Whitening, most: int) -> np.ndarray:
    return _centred(x, w.n, w.sums) @ w.components[:, :most] / np.sqrt(w.variances[:most])


def identity_error(vectors: DataFrame, w: Whitening, most: int, vector_col: str = "vector") -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    if not w.variances[:most].size:
        return 0.0

    def gram(x: np.ndarray) -> np.ndarray:
        q = _whitened(x, w, most)
        return q.T @ q

    covariance = _added_up(vectors.select(vector_col), gram, "double") / w.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _deviations(x: np.ndarray, w: Whitening) -> list[int | None]:
    """The sum over dimensions of (n * x - sum)**2 of each row; None where it exceeds 64 bits."""
    whole, rest = np.divmod(w.sums, w.n)
    about = ((_centred(x, w.n, w.sums) * w.n) ** 2).sum(1)
    if about.max() < 2.0**62:
        return ((w.n * (x - whole) - rest) ** 2).sum(1).tolist()
    exact = ((w.n * (x - whole).astype(object) - rest.astype(object)) ** 2).sum(1)
    return [int(v) if v < 2**63 else None for v in exact]


def apply(vectors: DataFrame, w: Whitening, most: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """[id, deviation, whitened]: every row's first ``most`` whitened components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                columns = [batch.column(0), pa.array(_deviations(x, w), pa.int64()), pa.array(list(_whitened(x, w, most)), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "deviation", "whitened"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, vector_col).mapInArrow(run, f"`{id_col}` {kind}, deviation long, whitened array<double>")


#: Embeddings are rounded down to 1/64 and moved to positive numbers.
SCALE, MOVE = 64, 1_000_000
#: Components returned.
COMPONENTS = 16


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """[vec_id, component, n, deviation, whitened, explained, identity_error] of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"))


def whiten(embeddings: DataFrame, most: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per embedding and component, by a whitening fitted to the distinct rounded vectors.

    ``deviation`` is the exact squared distance from the mean, times n squared
    (null beyond 64 bits); ``explained`` is the component's share of all variance.
    Null and empty vectors, those with null or non-finite components and those with
    components beyond 2**31 after rounding are left out.  Repeated rows each
    get their rows.  Vectors of different lengths are whitened apart, and
    vectors that do not differ have no components and thus no rows.
    """
    spark = embeddings.sparkSession
    value = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE) + MOVE)
    # The comparison is null for a null component and false for one that is not a number.
    fits = F.forall(vector_col, lambda c: F.abs(F.nanvl(c.cast("double"), F.lit(float("inf")))) * SCALE < LARGEST - MOVE)
    usable = embeddings.where(fits & (F.size(vector_col) > 0)).select(F.col(id_col).alias("vec_id"), value.alias("vector"))
    distinct = stage(usable.select("vector").distinct(), "distinct-vectors")
    out = spark.createDataFrame(
        [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    for (size,) in sorted(distinct.select(F.size("vector")).distinct().collect()):
        alike = distinct.where(F.size("vector") == size)
        w = fit(alike)
        error, shares = identity_error(alike, w, most), (w.variances / (w.total_variance or 1)).tolist()[:most]
        rows = apply(usable.where(F.size("vector") == size), w, most)
        rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        share = F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at") + 1)
        out = out.union(
            rows.select(
                "vec_id", F.col("at") + 1, F.lit(w.n).cast("long"), "deviation", "whitened", share, F.lit(error)
            )
        )
    return out
