"""Find documents that hold benchmark items, by greedy string tiling.

A document and an item are compared as word sequences.  Their longest common
run of words that is still unmarked on both sides is marked as a tile, again
and again, until no run of the minimum length is left (Wise, "String similarity
via greedy string tiling and running Karp-Rabin matching", 1993).  The share of
the item covered by tiles decides, so an item whose sentences were reordered or
split up is found like an exact copy.

Documents meet items through the hashes of their word runs of the minimum
length.  The benchmark is the query set: it is broadcast in blocks of a fixed
number of words, one pass over the documents for each block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlogkit.llm import textops
from adlogkit.session import ship_package
from adlogkit.sources.tables import read_table

#: Words in the shortest tile.
MIN_TILE = 5
#: Share of an item's words that tiles must cover for a document to be reported.
MIN_COVERAGE = 0.6
#: Words of benchmark items sent to the tasks at once (about 30 MB with the index).
BLOCK_WORDS = 1_000_000

_FILTER_BITS = 22


class ItemBlock:
    """Benchmark items with an index of their word runs of the minimum length."""

    def __init__(self, ids: list, texts: list[str | None], min_tile: int) -> None:
        self.ids, self.min_tile = ids, min_tile
        words, first = [], [0]
        for _, data, offsets in textops.slices(pa.array(texts, pa.string())):
            w, f = textops.word_hashes(data, offsets, textops.NOT_ALNUM)
            words.append(w)
            first.extend((f[1:] + first[-1]).tolist())
        self.words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        self.first = np.array(first)
        runs = textops.run_hashes(self.words, min_tile)
        owner = np.searchsorted(self.first, np.arange(self.words.size), "right") - 1
        inside = owner[: runs.size] == owner[min_tile - 1 :] if runs.size else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        order = np.argsort(runs[at], kind="stable")
        self.seeds, self.places, self.owner = runs[at][order], at[order], owner
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(self.seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def seeds_in(self, runs: np.ndarray) -> np.ndarray:
        """Positions of those runs that some item has as well."""
        at = np.flatnonzero(self.filter[(runs >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        if not at.size:
            return at
        found = np.searchsorted(self.seeds, runs[at])
        return at[self.seeds[np.minimum(found, self.seeds.size - 1)] == runs[at]]

    def matches(self, runs: np.ndarray, at: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Per item the (place in item, place in document) of every shared run."""
        low = np.searchsorted(self.seeds, runs[at], "left")
        many = np.searchsorted(self.seeds, runs[at], "right") - low
        doc = np.repeat(at, many)
        item = self.places[np.repeat(low - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(doc.size)]
        out: dict[int, list[tuple[int, int]]] = {}
        for i, d in zip(item.tolist(), doc.tolist(), strict=True):
            k = int(self.owner[i])
            out.setdefault(k, []).append((i - int(self.first[k]), d))
        return out


def tiles(shared: list[tuple[int, int]], min_tile: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: (item start, document start, words), longest first, never overlapping.

    ``shared`` has every pair of places whose next ``min_tile`` words agree.
    """
    waiting: list[tuple[int, int, int]] = []
    begun: tuple[int, int, int] | None = None
    for i, d in sorted(shared, key=lambda x: (x[1] - x[0], x[0])):
        if begun and d - i == begun[1] - begun[0] and i == begun[0] + begun[2] - min_tile + 1:
            begun = (begun[0], begun[1], begun[2] + 1)
            continue
        if begun:
            waiting.append((-begun[2], begun[0], begun[1]))
        begun = (i, d, min_tile)
    if begun:
        waiting.append((-begun[2], begun[0], begun[1]))
    heapq.heapify(waiting)
    used_item, used_doc, out = set(), set(), []
    while waiting:
        size, i, d = heapq.heappop(waiting)
        free = [i + k not in used_item and d + k not in used_doc for k in range(-size)]
        if all(free):
            out.append((i, d, -size))
            used_item.update(range(i, i - size))
            used_doc.update(range(d, d - size))
            continue
        start = 0
        for k, ok in enumerate([*free, False]):
            if not ok:
                if k - start >= min_tile:
                    heapq.heappush(waiting, (start - k, i + start, d + start))
                start = k + 1
    return out


def _contained(block: ItemBlock, column: pa.Array, min_coverage: float) -> Iterator[tuple[int, int, list]]:
    """(row, item, tiles) for every text that covers enough of an item."""
    for row, data, offsets in textops.slices(column):
        words, first = textops.word_hashes(data, offsets, textops.NOT_ALNUM)
        runs = textops.run_hashes(words, block.min_tile)
        at = block.seeds_in(runs)
        if not at.size:
            continue
        doc = np.searchsorted(first, at, "right") - 1
        at = at[at + block.min_tile <= first[doc + 1]]
        doc = np.searchsorted(first, at, "right") - 1
        for part in np.split(np.arange(at.size), np.flatnonzero(np.diff(doc)) + 1):
            if not part.size:
                continue
            for item, shared in block.matches(runs, at[part]).items():
                n = int(block.first[item + 1] - block.first[item])
                # Every shared run starts at one place of the item and covers min_tile words.
                if len({i for i, _ in shared}) + (block.min_tile - 1) * len(shared) < min_coverage * n:
                    continue
                found = tiles(shared, block.min_tile)
                if sum(t[2] for t in found) >= min_coverage * n:
                    yield row + int(doc[part[0]]), item, found


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, min_tile: int) -> Iterator[ItemBlock]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words, read one partition at a time."""
    ids, texts, size = [], [], 0
    for key, text in benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        ids.append(key)
        texts.append(text)
        size += text.count(" ") + 1
        if size >= BLOCK_WORDS:
            yield ItemBlock(ids, texts, min_tile)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemBlock(ids, texts, min_tile)


def find_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, min_tile: int = MIN_TILE,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """[doc_id, item_id, coverage, tiles, longest_tile]: documents that hold an item.

    Case and punctuation are ignored.  An item or text with fewer than
    ``min_tile`` words, null ones included, matches nothing.  Repeated rows
    give repeated results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, coverage double, tiles int, longest_tile int"
    arrow_item = benchmark.select(item_id_col).limit(0).toArrow().schema[0].type

    def search(block: ItemBlock) -> DataFrame:
        held = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                b = held.value
                rows, items, cover, n, longest = [], [], [], [], []
                for row, item, found in _contained(b, batch.column(1), min_coverage):
                    rows.append(row)
                    items.append(b.ids[item])
                    cover.append(sum(t[2] for t in found) / float(b.first[item + 1] - b.first[item]))
                    n.append(len(found))
                    longest.append(found[0][2])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, arrow_item), pa.array(cover, pa.float64()), pa.array(n, pa.int32()), pa.array(longest, pa.int32())],
                    ["doc_id", "item_id", "coverage", "tiles", "longest_tile"],
                )

        return docs.select(id_col, text_col).mapInArrow(run, schema)

    found = [search(b) for b in item_blocks(benchmark, item_id_col, item_text_col, min_tile)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, min_tile: int = MIN_TILE,
    text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The rows, all columns unchanged, that hold no benchmark item."""
    spark = docs.sparkSession
    ship_package(spark)
    for block in item_blocks(benchmark, item_id_col, item_text_col, min_tile):
        held = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _, _ in _contained(held.value, batch.column(batch.num_columns - 1), min_coverage)]] = False
                yield batch.select(range(batch.num_columns - 1)).filter(pa.array(keep))

        schema = T.StructType(docs.schema.fields)
        docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns), F.col(text_col).alias("_text")).mapInArrow(run, schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and its coverage."""
    return find_contaminated(
        read_table(spark, data_dir, "documents", "doc_id", "text"), read_table(spark, data_dir, "benchmark", "item_id", "text")
    )
