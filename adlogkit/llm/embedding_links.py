"""Near-duplicate embeddings, found with randomly rotated binary codes.

Every vector is indexed by one bit per dimension after a random rotation, with
the correction factor that makes the inner product estimated from the code
unbiased (Gao and Long, "RaBitQ", 2024).  The factor also gives the estimate's
spread.  Pairs whose upper confidence bound stays below the threshold are
dismissed; all others are recomputed in double precision, which alone decides.

Vectors meet in cells around pivots.  A vector belongs to its nearest pivot's
cell and visits every other cell nearly as close, so close pairs on a border
are met too.  Only a cell's own vectors are compared with all that meet there, as
visitors of the same cell meet at home.  Cells are compared in blocks of a bounded
size, each pair of blocks a task of its own: a cell of any size is spread out and
never capped.  Blocks return link counts and component edges, not pairs, and equal
vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.operators.graph import component_edges
from adlogkit.session import ship_package, stage
from adlogkit.sources.tables import read_table

MIN_COSINE = 0.9
#: Vectors per pivot aimed at, and the most pivots drawn (the index's whole sample).
#: Large cells are cheap to compare by codes and leave few borders to visit across.
CELL_VECTORS, MAX_PIVOTS = 4_000, 4_096
#: A vector visits cells whose pivot's cosine is at most this much below its own pivot's.
BORDER = 0.2
#: Half-width of the confidence interval, in standard deviations of the estimate.
CONFIDENCE = 5.0
#: Vector components in a block of a cell's own vectors, and in one of all that meet there.
OWN_BLOCK, MET_BLOCK = 2**19, 2**21
#: Pairs estimated at a time.
PAIRS = 2**21

_PLACED = "cell int, a int, b int, own boolean, met boolean, home int, visits array<int>, key long, copies long, vector array<float>"


def rotation(dim: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bit per rotated dimension, and the code's inner product with its vector."""
    turned = units @ rotation(units.shape[1])
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(1) / np.sqrt(units.shape[1])


def estimator(codes: np.ndarray, factors: np.ndarray, dim: int) -> np.ndarray:
    """One column per coded vector; ``turn(queries) @ columns`` are upper confidence bounds of the cosines."""
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    spread = np.sqrt(np.maximum(1 - factors**2, 0) / np.maximum(dim - 1, 1)) / factors
    return np.vstack([signs.T / factors.astype(np.float32), (CONFIDENCE * spread).astype(np.float32)])


def turn(queries: np.ndarray) -> np.ndarray:
    """Queries rotated and scaled like the codes, with a one for the width of the interval."""
    dim = queries.shape[1]
    return np.hstack([queries @ rotation(dim) / np.sqrt(dim), np.ones((len(queries), 1))]).astype(np.float32)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _near_cells(units: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's home, and (row, cell) for every cell it is in, row by row."""
    near = units @ pivots.T
    row, cell = np.nonzero(near >= near.max(1, keepdims=True) - BORDER)
    return near.argmax(1), row, cell


def _count_members(pivots: np.ndarray):
    """How many vectors of each batch belong to each cell, and how many are in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, met = np.zeros(len(pivots), np.int64), np.zeros(len(pivots), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                home, _, cell = _near_cells(unit(_matrix(batch.column(0).slice(at, 1_000))), pivots)
                own += np.bincount(home, minlength=own.size)
                met += np.bincount(cell, minlength=met.size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(own.size, dtype=np.int32)), pa.array(own), pa.array(met)], ["cell", "own", "met"])

    return run


def _place(pivots: np.ndarray, own_blocks: np.ndarray, met_blocks: np.ndarray):
    """Each vector, once for every pair of blocks (a, b) that it is part of.

    In the blocks of its home a vector is compared with all others (``own``); in
    every cell that it is in, its home included, others are compared with it (``met``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                home, row, cell = _near_cells(unit(_matrix(batch.column(2))), pivots)
                key = batch.column(0).to_numpy().view(np.uint64)
                a, b = (key % own_blocks[home]).astype(np.int32), (key >> np.uint64(32)).astype(np.int64)
                # Met by every block of the cell's own vectors ...
                times = own_blocks[cell].astype(np.int64)
                r, c = np.repeat(row, times), np.repeat(cell, times)
                first = np.arange(r.size) - np.repeat(np.cumsum(times) - times, times)
                second = b[r] % met_blocks[c]
                own = (home[r] == c) & (a[r] == first)
                # ... and, at home, compared with the other blocks of all that meet there.
                times = met_blocks[home]
                r2 = np.repeat(np.arange(home.size), times)
                other = np.arange(r2.size) - np.repeat(np.cumsum(times) - times, times)
                more = other != b[r2] % met_blocks[home[r2]]
                r2, other = r2[more], other[more]
                rows, own = np.concatenate([r, r2]), np.concatenate([own, np.ones(r2.size, bool)])
                visits = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(home.size + 1)).astype(np.int32)), pa.array(cell.astype(np.int32))
                )
                some = batch.take(pa.array(rows))
                columns = {
                    "cell": np.concatenate([c, home[r2]]).astype(np.int32),
                    "a": np.concatenate([first, a[r2]]).astype(np.int32),
                    "b": np.concatenate([second, other]).astype(np.int32),
                    "own": own,
                    "met": np.arange(rows.size) < r.size,
                    "home": home[rows].astype(np.int32),
                    "visits": visits.take(pa.array(rows, mask=~own)),
                    "key": some.column(0),
                    "copies": some.column(1),
                    "vector": some.column(2),
                }
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], list(columns))

    return run


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node reachable from each of n nodes over edges (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(min_cosine: float):
    """Links between a block of a cell's own vectors and a block of all that meet there."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        cell = table.column("cell")[0].as_py()
        own, met = (np.flatnonzero(table.column(n).to_numpy()) for n in ("own", "met"))
        units = unit(_matrix(table.column("vector").chunk(0)))
        single = units.astype(np.float32)
        key, copies, home = (table.column(n).to_numpy() for n in ("key", "copies", "home"))
        visits = table.column("visits").chunk(0)
        cells = int(max(home.max(), cell)) + 1
        # The earlier cells that own vectors visit, as row * cells + cell.
        goes = np.repeat(np.arange(len(key)), visits.value_lengths().fill_null(0).to_numpy()), visits.flatten().to_numpy()
        goes = (goes[0] * cells + goes[1])[goes[1] < cell]
        columns = estimator(*encode(units[met]), units.shape[1])
        links, root, held = np.zeros(len(key), np.int64), np.arange(len(key)), []
        step = max(1, PAIRS // max(1, met.size))
        for at in range(0, own.size, step):
            rows = own[at : at + step]
            i, j = np.divmod(np.flatnonzero(turn(units[rows]) @ columns >= min_cosine), met.size)
            i, j = rows[i], met[j]
            # Each pair once, also where both belong to this cell.
            keep = (home[j] != cell) | (key[i] < key[j])
            i, j = i[keep], j[keep]
            for k in range(0, i.size, 100_000):
                x, y = i[k : k + 100_000], j[k : k + 100_000]
                # Single precision first: it moves half the bytes, and errs by far less than the margin.
                near = np.einsum("ij,ij->i", single[x], single[y]) >= min_cosine - 1e-3
                x, y = x[near], y[near]
                near = np.einsum("ij,ij->i", units[x], units[y]) >= min_cosine
                x, y = x[near], y[near]
                # A pair that also meets in the other's home counts in the earlier cell.
                first = (home[y] >= cell) | ~np.isin(x * cells + home[y], goes)
                x, y = x[first], y[first]
                links += np.bincount(x, copies[y], len(key)).astype(np.int64) + np.bincount(y, copies[x], len(key)).astype(np.int64)
                held.append((x, y))
            if sum(x.size for x, _ in held) > PAIRS:
                root, held = _joined(root, held), []
        root = _joined(root, held)
        some = np.flatnonzero(links)
        return pa.table({"key": key[some], "links": links[some], "root": key[root[some]]})

    return run


def _joined(root: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest node reachable from each node over its root so far and further pairs."""
    a, b = zip((np.arange(root.size), root), *pairs, strict=True)
    return _roots(np.concatenate(a), np.concatenate(b), root.size)


def linked_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """[vec_id, n_links, component_id, kept]: one row per input row.

    ``n_links`` counts the other rows within the cosine, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the row with that id.
    Null, empty or zero vectors and those with null or non-finite components
    link with nothing, nor do vectors of different lengths.  Equal vectors link
    whatever their ids.  A null id never names a component with other ids.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    v = v.withColumn("key", F.when(usable, F.xxhash64("vector")))
    classes = stage(
        v.where("key is not null").groupBy("key").agg(
            F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"), F.min("vec_id").alias("first_id")
        ),
        "vector-classes",
    )
    parts = []
    for size in sorted(r[0] for r in classes.select(F.size("vector")).distinct().collect()):
        parts.append(_links_of_size(classes.where(F.size("vector") == size), min_cosine))
    empty = spark.createDataFrame([], "key long, links long, root long")
    found = empty
    for p in parts:
        found = found.union(p)
    found = stage(found, "vector-links")
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = component_edges(found, "key", "root").toDF("key", "root")
    named = classes.join(roots, "key", "left").join(counts, "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "root").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = v.drop("vector").join(named, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links_of_size(classes: DataFrame, min_cosine: float) -> DataFrame:
    """[key, links, root]: links of the distinct vectors of one length, by task."""
    n_pivots = max(1, min(MAX_PIVOTS, classes.count() // CELL_VECTORS))
    drawn = classes.orderBy(F.xxhash64("key"), "key").limit(n_pivots).select("vector").collect()
    pivots = unit(np.array([r.vector for r in drawn], np.float64))
    # Near copies would share each other's cells, so one pivot stands for all of them.
    pivots = pivots[[k == 0 or (pivots[:k] @ pivots[k]).max() < min_cosine for k in range(len(pivots))]]
    sizes = classes.select("vector").mapInArrow(_count_members(pivots), "cell int, own long, met long")
    own, met = np.zeros(len(pivots)), np.zeros(len(pivots))
    for r in sizes.groupBy("cell").agg(F.sum("own").alias("own"), F.sum("met").alias("met")).collect():
        own[r.cell], met[r.cell] = r.own, r.met
    own_blocks, met_blocks = (np.ceil(n * pivots.shape[1] / most).clip(1) for n, most in ((own, OWN_BLOCK), (met, MET_BLOCK)))
    placed = classes.select("key", "copies", "vector").mapInArrow(_place(pivots, own_blocks.astype(np.uint64), met_blocks.astype(np.int64)), _PLACED)
    return placed.groupBy("cell", "a", "b").applyInArrow(_compare(min_cosine), "key long, links long, root long")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """[vec_id, n_links, component_id, kept]: near-duplicate groups of all embeddings."""
    return linked_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
