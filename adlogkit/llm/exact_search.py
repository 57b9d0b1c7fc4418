"""The vectors with the highest inner product to each query, exactly.

Branch and bound over a vertical layout (de Vries et al., "Efficient k-NN
Search on Vertically Decomposed Data", SIGMOD 2002).  Inner products are summed
up one block of dimensions at a time.  What the other dimensions can still add is
at most the product of the two vectors' remaining masses (lengths over those
dimensions), so candidates that can no longer enter a query's best k drop out,
and later blocks are read for the survivors only.

Queries are dealt into groups and candidates into stripes.  A task streams one
stripe past one group in ascending order of ids, with the best k so far as the
bound; the short lists of all stripes are ranked once more at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.operators.relational import top_n_per_group
from adlogkit.session import ship_package
from adlogkit.sources.tables import read_table

#: Dimensions summed up between two rounds of dropping candidates.
DIMENSIONS = 16
#: Bytes of the queries of a group, and the fewest candidates worth a task.
GROUP_BYTES, STRIPE = 8 << 20, 4_096
#: Queries worked on at a time.
ROWS = 128
#: Squared length from which on inner products may not fit a 64-bit integer.
MAX_SQUARE = 2.0**62

_LOWEST = np.iinfo(np.int64).min


def whole_numbers(vector: str | Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


class _Best:
    """The best k candidates so far of each query in a group."""

    def __init__(self, ids: np.ndarray, keys: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.keys, self.vectors, self.seen = ids, keys, vectors, 0
        self.mass = _masses(vectors.T)
        self.length = np.sqrt((self.mass**2).sum(0))
        self.scores = np.full((len(ids), k), _LOWEST)
        self.found = np.zeros((len(ids), k), np.int64)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in more candidates, whose ids are not below those of earlier ones."""
        columns = np.ascontiguousarray(vectors.T)
        mass = _masses(columns)
        longest = self.length.max() * np.sqrt((mass**2).sum(0).max())
        # Sums of doubles are exact below 2**53, and much faster.
        kind = np.float64 if longest < 2.0**53 else np.int64
        columns, queries = columns.astype(kind), self.vectors.astype(kind)
        at = 0
        while at < len(ids):
            # As many as have been seen: on average few of them are among the best.
            stop = at + max(256, self.seen)
            for first in range(0, len(self.ids), ROWS):
                rows = slice(first, first + ROWS)
                i, j, scores = self._survivors(rows, queries[rows], columns[:, at:stop], mass[:, at:stop], longest)
                self._rank(rows, i, scores, ids[at:stop][j])
            self.seen += min(stop, len(ids)) - at
            at = stop

    def _survivors(
        self, rows: slice, queries: np.ndarray, columns: np.ndarray, mass: np.ndarray, longest: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, candidate, score) of the pairs that beat the query's k-th best."""
        own = self.mass[:, rows]
        # A later candidate with an equal score has the greater id and loses; 1e-9 covers rounding.
        needed = self.scores[rows, -1].astype(np.float64) + 0.5 - 1e-9 * longest
        order = np.argsort(-(own.sum(1) * mass.sum(1)), kind="stable")
        sums = np.zeros((len(queries), columns.shape[1]), queries.dtype)
        i = j = None
        for done, block in enumerate(order, 1):
            dims, rest = slice(block * DIMENSIONS, (block + 1) * DIMENSIONS), order[done:]
            if i is None:
                sums += queries[:, dims] @ columns[dims]
                alive = sums + own[rest].T @ mass[rest] > needed[:, None]
                if done == len(order) or np.count_nonzero(alive) * 8 < alive.size:
                    i, j = np.nonzero(alive)
                    sums = sums[i, j]
            else:
                sums += (queries[i, dims] * columns[dims, j].T).sum(1)
                alive = sums + (own[rest][:, i] * mass[rest][:, j]).sum(0) > needed[i]
                i, j, sums = i[alive], j[alive], sums[alive]
        return i, j, sums.astype(np.int64)

    def _rank(self, rows: slice, i: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        other = ids != self.ids[rows][i]
        n, k = self.scores[rows].shape
        i = np.concatenate([np.repeat(np.arange(n), k), i[other]])
        scores = np.concatenate([self.scores[rows].ravel(), scores[other]])
        ids = np.concatenate([self.found[rows].ravel(), ids[other]])
        order = np.lexsort((ids, ~scores, i))
        best = order[np.searchsorted(i[order], np.arange(n))[:, None] + np.arange(k)]
        self.scores[rows], self.found[rows] = scores[best], ids[best]

    def batch(self) -> pa.RecordBatch:
        i, j = np.nonzero(self.scores != _LOWEST)
        columns = [self.ids[i], self.keys[i], self.found[i, j], self.scores[i, j]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "key", "vec_id", "score"])


def _masses(columns: np.ndarray) -> np.ndarray:
    """The length of every vector over each block of dimensions."""
    squares = np.square(columns, dtype=np.float64)
    return np.sqrt(np.add.reduceat(squares, np.arange(0, len(columns), DIMENSIONS), axis=0))


def _search(k: int):
    """Ranks the stripes of a partition: rows sorted by cell, length, queries first, and id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, waiting, best = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            cell, size, candidate, ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(5))
            change = (np.diff(cell) != 0) | (np.diff(size) != 0) | (np.diff(candidate.astype(np.int8)) != 0)
            ends = [*(np.flatnonzero(change) + 1), batch.num_rows]
            for a, b in zip([0, *ends[:-1]], ends, strict=True):
                vectors = batch.column(5).slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
                if place != (cell[a], size[a]):
                    if best is not None:
                        yield best.batch()
                    place, waiting, best = (cell[a], size[a]), [], None
                if not candidate[a]:
                    waiting.append((ids[a:b], keys[a:b], vectors))
                    continue
                if best is None and waiting:
                    best = _Best(*(np.concatenate(part) for part in zip(*waiting, strict=True)), k)
                if best is not None:
                    best.offer(ids[a:b], vectors)
        if best is not None:
            yield best.batch()

    return run


def nearest_vectors(
    queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """[query_id, rank, vec_id, score]: each query's k candidates of highest inner product.

    Vectors are arrays of whole numbers.  Equal scores rank by the smaller id,
    and a query with fewer than k candidates lists them all.  A candidate with
    the query's own id is the query itself and not listed.  Rows that are equal in id
    and vector count once; queries that share only the id are ranked apart.

    Vectors of different lengths are not compared.  Rows without an id, empty
    or null vectors and those with null components take no part, nor do vectors so
    long that a score might not fit 64 bits (a squared length from 2**62 on).
    """
    spark = queries.sparkSession
    ship_package(spark)
    asked, offered = _usable(queries, id_col, vector_col), _usable(candidates, id_col, vector_col)
    n, size = asked.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(1))).first()
    groups = max(1, -(-n * size * 8 // GROUP_BYTES))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stripes = max(1, min(offered.count() // STRIPE, -(-partitions // groups)))
    group, stripe = (F.pmod(F.xxhash64("id", "key"), F.lit(m)).cast("int") for m in (groups, stripes))
    every = [F.explode(F.sequence(F.lit(0), F.lit(m - 1))) for m in (stripes, groups)]
    dealt = asked.select("*", group.alias("group"), every[0].alias("stripe"), F.lit(False).alias("candidate")).unionByName(
        offered.select("*", stripe.alias("stripe"), every[1].alias("group"), F.lit(True).alias("candidate"))
    )
    cells = dealt.withColumn("cell", F.col("group") * stripes + F.col("stripe"))
    ranked = (
        cells.repartitionById(min(groups * stripes, max(partitions, stripes)), F.col("cell").cast("int"))
        .sortWithinPartitions("cell", "size", "candidate", "id")
        .select("cell", "size", "candidate", "id", "key", "vector")
        .mapInArrow(_search(k), "query_id long, key long, vec_id long, score long")
    )
    best = top_n_per_group(ranked, ["query_id", "key"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """[id, vector, key, size] of the distinct rows that can be searched."""
    v = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    # A null component makes the square null.
    v = v.where(F.col("id").isNotNull() & (F.size("vector") > 0) & (square < MAX_SQUARE))
    return v.distinct().select("*", F.xxhash64("vector").alias("key"), F.size("vector").alias("size"))


#: Scale at which embeddings are compared, and the query's rows among them.
SCALE, QUERY_STEP = 256, 50


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """[query_id, rank, vec_id, score]: the five nearest embeddings of every fiftieth one."""
    v = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) != float("inf")))
    v = v.where(finite).select("vec_id", whole_numbers("embedding", SCALE).alias("vector"))
    return nearest_vectors(v.where(F.col("vec_id") % QUERY_STEP == 0), v)
