"""Remove passages that occur more than once in a corpus, byte by byte.

Every byte covered by a string of a given length that also starts anywhere else
is removed.  Repeats are found with Burrows-Wheeler transforms: each shard of
text has its own, and the transforms are merged by refining their interleave
(Holt and McMillan, "Merging of multi-string BWTs with applications", 2014).
One step of the refinement orders the suffixes of all shards by one more symbol
and shows where neighbours stop agreeing, so common prefixes and repeated
intervals come out without sorting the suffixes again.  A symbol is a block of
100 bytes, so four steps compare 400 bytes.

Only strings that can be equal are brought together.  Each window of text has
an anchor, the place in it whose hash is smallest; equal windows have equal
anchors.  Neighbouring windows with one anchor form a segment.  Segments whose
anchor occurs once in the corpus are done with; equal segments are one; the
rest is dealt out by anchor, so no suffix leaves its task.

A passage in very many texts gives one anchor more segments than a task should
hold.  Those are split: windows that are equal have the anchor at the same place,
so windows are grouped by that place, in ever narrower ranges, and by all the text
that the windows of a range share.  A range of one place leaves equal windows only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.llm import textops
from adlogkit.session import ship_package, stage
from adlogkit.sources.tables import read_table

MIN_BYTES = 400
#: Symbols that a window of the minimum length is made of.
SYMBOLS = 4
#: Text in one merge, and in one shard of it.
PART_BYTES, SHARD_BYTES = 1 << 19, 1 << 17
#: Different segments of one anchor, in bytes, from which they are split.
ANCHOR_BYTES = 1 << 20
#: Places in one merge, as many as 24 bits can number.
MAX_PLACES = 1 << 24
_SEGMENT = ["anchor", "content", "text_key", "start", "length", "ahead"]
#: Texts whose segments a task remembers having sent, so that copies are sent once.
_SEEN = 1_000_000

_BYTE = np.random.default_rng(1994).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: An anchor is picked by the top 36 bits of its hash and, among equals, by place.
_PLACE_BITS = np.uint64((1 << 28) - 1)


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = textops.powers(data.size + 1)
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:-1], out=sums[1:])
    return sums, down


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n = x.size - width + 1
    if n <= 0:
        return x[:0]
    y = np.concatenate((x, np.full(-x.size % width, np.iinfo(np.uint64).max, np.uint64))).reshape(-1, width)
    before = np.minimum.accumulate(y, axis=1).ravel()
    after = np.minimum.accumulate(y[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def segments(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(anchor, text number, start in the text, bytes, content hash, bytes before the anchor) of all segments.

    Anchors are strings of a third of the window: long enough to be rare, short
    enough to be shared by many neighbouring windows.
    """
    gram = max(1, size // 3)
    none = np.zeros(0, np.int64)
    if data.size < size:
        return none, none, none, none, none, none
    sums, down = _prefix_sums(data)
    grams = textops.mix((sums[gram:] - sums[:-gram]) * down[: data.size - gram + 1])
    order = (grams & ~_PLACE_BITS) | np.arange(grams.size, dtype=np.uint64)
    anchor = (sliding_min(order, size - gram + 1) & _PLACE_BITS).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: anchor.size]
    inside = np.arange(anchor.size) + size <= offsets[text + 1]
    begins = np.ones(anchor.size, bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(begins)
    length = np.diff(np.append(start, anchor.size)) - 1 + size
    start, length = start[inside[start]], length[inside[start]]
    content = _content(sums, down, start, length)
    return grams[anchor[start]].view(np.int64), text[start], start - offsets[text[start]], length, content, anchor[start] - start


def _content(sums: np.ndarray, down: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    return textops.mix((sums[start + length] - sums[start]) * down[start] + length.astype(np.uint64)).view(np.int64)


def split_segments(data: np.ndarray, start: np.ndarray, length: np.ndarray, ahead: np.ndarray, size: int, width: int) -> tuple[np.ndarray, ...]:
    """(key, content hash, start, bytes, bytes before the anchor) of the parts of a text's segments.

    A part has the windows that begin ``width * k`` to ``width * (k + 1) - 1``
    bytes before the anchor; its key is the text that such windows share.
    """
    sums, down = _prefix_sums(data)
    least = ahead - (length - size)  # bytes before the anchor in the last window
    parts = ahead // width - least // width + 1
    row = np.repeat(np.arange(start.size), parts)
    cell = (ahead // width)[row] - (np.arange(row.size) - np.repeat(np.cumsum(parts) - parts, parts))
    place = (start + ahead)[row]
    most = np.minimum(ahead[row], cell * width + width - 1)
    begin, span = place - most, most - np.maximum(least[row], cell * width) + size
    key = _content(sums, down, place - cell * width, np.full(row.size, size - width + 1))
    return key, _content(sums, down, begin, span), begin, span, most


def _find_segments(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            fresh = np.ones(len(keys), bool)
            for k, key in enumerate(keys.tolist()):
                fresh[k] = key not in seen
                if len(seen) < _SEEN:
                    seen.add(key)
            keys, column = keys[fresh], batch.column(1).filter(pa.array(fresh))
            for row, data, offsets in textops.slices(column, 1 << 20):
                anchor, text, start, length, content, ahead = segments(data, offsets, size)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, content, keys[row + text], start, length, ahead)], _SEGMENT)

    return run


def _split_crowded(size: int, width: int):
    """Parts of the wanted segments of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for key, packed, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(unpack(packed.as_buffer()), np.uint8)
                start, length, ahead = (wanted.values.field(k).to_numpy() for k in range(3))
                anchor, content, start, length, ahead = split_segments(data, start, length, ahead, size, width)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, content, np.full(start.size, key), start, length, ahead)], _SEGMENT)

    return run


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the shuffle."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            texts = part.column(part.num_columns - 1).cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array([pack(t.as_buffer() or b"") if t.is_valid else pack(b"") for t in texts], pa.binary())], part.schema.names
            )


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    unpack = zstandard.ZstdDecompressor().decompress
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for packed, wanted in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            text = unpack(packed.as_buffer())
            rows = [(w["part"], w["content"], w["copies"], text[w["start"] : w["start"] + w["length"]]) for w in wanted]
            # One row for each part a text reaches, with all its segments there.
            rows.sort(key=lambda r: r[0])
            part = np.array([r[0] for r in rows])
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(rows)]
            out = [rows[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            meta = [np.array([(r[1], r[2], len(r[3])) for r in group], "<i8").tobytes() for group in out]
            yield pa.RecordBatch.from_arrays(
                [pa.array([g[0][0] for g in out], pa.int64()), pa.array(meta, pa.binary()), pa.array([pack(b"".join(r[3] for r in g)) for g in out], pa.binary())],
                ["part", "segments", "bytes"],
            )


def _sorted_places(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their keys (of at most 40 bits), and where keys change."""
    if key.size > MAX_PLACES:
        raise ValueError(f"{key.size} places in one merge; at most {MAX_PLACES} can be told apart")
    both = np.sort((key.astype(np.uint64) << np.uint64(24)) | np.arange(key.size, dtype=np.uint64))
    change = np.ones(key.size, bool)
    change[1:] = (both[1:] >> np.uint64(24)) != (both[:-1] >> np.uint64(24))
    return (both & np.uint64((1 << 24) - 1)).astype(np.int32), change


def _ranks(key: np.ndarray) -> np.ndarray:
    place, change = _sorted_places(key)
    rank = np.empty(key.size, np.int32)
    rank[place] = np.cumsum(change, dtype=np.int32) - 1
    return rank


def shard_transform(symbol: np.ndarray, following: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Order of a shard's suffixes: the suffix array behind its transform.

    ``symbol`` has a rank per place, ``following`` the place of the next symbol
    (round in a circle) and ``first`` where the circle begins.  Circles with
    equal symbols keep the order of their beginnings.
    """
    rank, ahead = _ranks(symbol), following
    kinds = 0
    while kinds <= int(rank.max()):  # until twice the length tells no more suffixes apart
        kinds = int(rank.max()) + 1
        rank = _ranks((rank.astype(np.int64) << 20) | rank[ahead])
        ahead = ahead[ahead]
        if int(rank.max()) + 1 == kinds:
            break
    if kinds == rank.size:  # no two suffixes are equal
        order = np.empty_like(rank)
        order[rank] = np.arange(rank.size)
        return order
    return _sorted_places((rank.astype(np.int64) << 20) | first)[0]


def repeated_windows(text: np.ndarray, offsets: np.ndarray, copies: np.ndarray, size: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """Whether the window of ``size`` bytes at each place occurs more than once.

    ``copies`` says how often each string, beginning at ``offsets``, occurs.
    Places with fewer bytes left in their string are False.
    """
    n, step = text.size, size // SYMBOLS
    if not n:
        return np.zeros(0, bool)
    small = np.int32  # a part is far below 2 GB; half the memory of the default
    offsets = offsets.astype(small)
    sums, down = _prefix_sums(text)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=small), np.diff(offsets))
    place = np.arange(n, dtype=small)
    left = offsets[owner + 1] - place
    last = left <= step  # from here the circle goes back to its beginning
    symbol = (textops.mix((sums[np.minimum(place + step, n)] - sums[:-1]) * down[:n]) >> np.uint64(24)) | np.uint64(1)
    del sums, down
    symbol[left < step] = 0  # too short for a symbol
    symbol = _ranks(symbol)
    first = offsets[owner] + (place - offsets[owner]) % step
    following = np.where(last, first, place + small(step))
    del place, last

    # Each shard's suffix order, and its transform: the symbol before each suffix.
    before = np.empty(n, small)
    before[following] = symbol
    cuts = [0]
    while cuts[-1] < n:
        stop = int(np.searchsorted(offsets, cuts[-1] + shard_bytes, "right")) - 1
        cuts.append(max(int(offsets[stop]), int(offsets[np.searchsorted(offsets, cuts[-1], "right")])))
    suffixes = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        suffixes.append(small(a) + shard_transform(symbol[a:b], following[a:b] - a, first[a:b] - a))
    transforms = [before[s] for s in suffixes]

    # Interleave refinement: which shard the next suffix comes from, in merged order.
    source = np.repeat(np.arange(len(suffixes), dtype=np.int16), [s.size for s in suffixes])
    interval = np.zeros(n, small)
    merged = np.empty(n, small)
    for _ in range(SYMBOLS):
        for k, transform in enumerate(transforms):
            merged[source == k] = transform
        order, change = _sorted_places(merged)
        source = source[order]
        above = interval[order]
        change[1:] |= above[1:] != above[:-1]
        interval = np.cumsum(change, dtype=small) - small(1)
    at = np.empty(n, small)
    for k, suffix in enumerate(suffixes):
        at[source == k] = suffix
    valid = left[at] >= size
    times = np.bincount(interval, np.where(valid, copies[owner[at]], 0), int(interval[-1]) + 1)
    out = np.zeros(n, bool)
    out[at] = valid & (times[interval] > 1)
    return out


def _merge_part(size: int):
    """(segment, first and last repeated window) for one part of the segments."""
    def run(table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        unpack = zstandard.ZstdDecompressor().decompress
        meta = np.concatenate([np.frombuffer(m, "<i8").reshape(-1, 3) for m in table.column("segments").to_pylist()])
        text = np.frombuffer(b"".join(unpack(b) for b in table.column("bytes").to_pylist()), np.uint8)
        offsets = np.concatenate(([0], np.cumsum(meta[:, 2])))
        found = repeated_windows(text, offsets, meta[:, 1], size)
        edges = np.diff(np.concatenate(([False], found, [False])).astype(np.int8))
        # A segment's last windows are too short, so runs never join over its end.
        a, b = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
        owner = np.searchsorted(offsets, a, "right") - 1
        return pa.table({"content": meta[owner, 0], "from": a - offsets[owner], "to": b - offsets[owner]})

    return run


def _remove(size: int):
    """What is left of each text without the covered bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, windows, whole in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                text = unpack(packed.as_buffer())
                spans: list[list[int]] = []
                for a, b in sorted((w["from"], w["to"] + size) for w in windows or ()) if not whole else [(0, len(text))]:
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], b)
                    else:
                        spans.append([a, b])
                kept, at = [], 0
                for a, b in spans:
                    kept.append(text[at:a])
                    at = b
                kept.append(text[at:])
                left = b"".join(kept)
                rows.append((len(text), len(text) - len(left), len(spans), left))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def _recurring(found: DataFrame) -> DataFrame:
    """The segments whose anchor occurs more than once.

    Both sides of the join are stored tables and so is its result: only then can
    adaptive execution split the partition of an anchor that very many segments have.
    """
    common = stage(found.groupBy("anchor").count().where("count > 1").select("anchor"), "passage-anchors")
    return stage(found.join(common, "anchor", "left_semi"), "passage-recurring")


def _kinds(recurring: DataFrame) -> DataFrame:
    """The different segments of every anchor."""
    return stage(
        recurring.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_key", "start", "length")).alias("at")),
        "passage-kinds",
    )


def remove_repeats(docs: DataFrame, size: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """[doc_id, n_bytes, n_removed, n_spans, kept]: one row per input row.

    ``kept`` is the text in UTF-8 without every byte that a repeated string of
    ``size`` bytes covers; ``n_spans`` counts the maximal removed runs.  Strings
    never reach over a text's end.  A null text is empty.  Equal rows are
    different documents, so a text of at least ``size`` bytes that occurs twice
    is removed from both.  ``size`` is a multiple of four.
    """
    spark = docs.sparkSession
    ship_package(spark)
    d = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_key"), F.col(text_col).alias("text")
    )
    id_type = d.schema["doc_id"].dataType.simpleString()
    packed = d.select("doc_id", "text_key", "text").mapInArrow(_packed_texts, f"doc_id {id_type}, text_key long, text binary")
    # Copies are dropped before any join, so that each task sends one of them.
    texts = packed.select("text_key", "text").dropDuplicates(["text_key"])
    columns = ", ".join(f"{c} long" for c in _SEGMENT)
    found = latest = _recurring(stage(
        d.where(F.octet_length("text") >= size).select("text_key", "text").mapInArrow(_find_segments(size), columns), "passage-segments"
    ))
    kinds = fresh = _kinds(found)
    width = max(1, size // 8)
    while True:
        crowded = stage(
            fresh.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum("at.length").alias("bytes"))
            .where((F.col("n") > 1) & (F.col("bytes") > ANCHOR_BYTES)).select("anchor"),
            "passage-crowded",
        )
        if crowded.isEmpty():
            break
        split = latest.join(crowded, "anchor", "left_semi").groupBy("text_key").agg(F.collect_set(F.struct("start", "length", "ahead")).alias("wanted"))
        latest = _recurring(stage(
            texts.join(split, "text_key").select("text_key", "text", "wanted").mapInArrow(_split_crowded(size, width), columns),
            "passage-segments",
        ))
        fresh = _kinds(latest)
        kinds, found = kinds.join(crowded, "anchor", "left_anti").unionByName(fresh), found.unionByName(latest)
        width = max(1, width // 4)
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    compared = kinds.join(mixed, "anchor", "left_semi")
    parts = max(1, (compared.agg(F.sum("at.length")).first()[0] or 0) // PART_BYTES)
    wanted = compared.groupBy("at.text_key").agg(F.collect_list(F.struct(
        F.pmod(F.xxhash64("anchor"), F.lit(parts)).alias("part"), "content", "copies", "at.start", "at.length"
    )).alias("wanted"))
    windows = (
        texts.join(wanted, "text_key").select("text", "wanted")
        .mapInArrow(_cut_segments, "part long, segments binary, bytes binary")
        .groupBy("part").applyInArrow(_merge_part(size), "content long, from long, to long")
    )
    # Equal segments whose anchor has no other kind: all their windows repeat.
    alone = kinds.join(mixed, "anchor", "left_anti").where("copies > 1").select("content", F.lit(0).cast("long"), F.col("at.length") - size)
    windows = stage(windows.union(alone), "passage-windows")
    covered = (
        found.join(windows, "content").groupBy("text_key")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("windows"))
    )
    twice = d.where(F.octet_length("text") >= size).groupBy("text_key").count().where("count > 1").select("text_key", F.lit(True).alias("whole"))
    marks = stage(covered.join(twice, "text_key", "full"), "passage-marks")
    return packed.join(marks, "text_key", "left").select("doc_id", "text", "windows", F.coalesce("whole", F.lit(False))).mapInArrow(
        _remove(size), f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, n_bytes, n_removed, n_spans, kept_sha256]: every document without repeated passages."""
    kept = remove_repeats(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
