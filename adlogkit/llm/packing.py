"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and one shorter
first piece.  Pieces are then packed by best fit, longest first, and the result
is improved by local search: pieces move or are exchanged, one for one or two
for one, between sequences with room, always so that the sum of squared fills
grows, until sequences run empty and are dropped.

Packing needs only the pieces' lengths.  They are dealt into groups of a fixed
size, each packed on its own, so memory does not grow with the corpus; each
group leaves at most about one sequence partly empty.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.session import ship_package, stage
from adlogkit.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: The token put after every document.
END_OF_DOCUMENT = 0
#: Pieces packed together by one task.
GROUP_PIECES = 50_000
#: The search ends after so many bins in a row that it could not empty.
PATIENCE = 30

#: Texts that are one token of their own wherever they occur.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

#: Split pattern of the byte-level BPE vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same splits where no two white-space characters meet; much faster, having no look-ahead.
SPLIT_SINGLE = SPLIT.replace(r"|\s+(?!\S)", "")
_DOUBLE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}"


def default_ranks_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoders(ranks: bytes, special_tokens: dict[str, int]):
    """Encoders for texts with single spaces only, and for all texts."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return [
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens=special_tokens)
        for name, pattern in (("single-spaced", SPLIT_SINGLE), ("any", SPLIT))
    ]


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but perhaps the first."""
    head = n % size or size
    return [(0, head), *((start, size) for start in range(head, n, size))] if n > size else [(0, n)]


def _tokenise(ranks: bytes, size: int, special_tokens: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, every = load_encoders(ranks, special_tokens)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = part.column(1).fill_null("")
                double = pc.match_substring_regex(texts, _DOUBLE_SPACE).to_pylist()
                rows, pieces = [], []
                for row, (text, slow) in enumerate(zip(texts.to_pylist(), double, strict=True)):
                    encoder = every if slow else single
                    special = any(token in text for token in special_tokens)
                    ids = encoder.encode(text, allowed_special="all") if special else encoder.encode_ordinary(text)
                    ids.append(END_OF_DOCUMENT)
                    data = np.array(ids, "<u4").tobytes()
                    for piece, (start, length) in enumerate(cut(len(ids), size)):
                        rows.append(row)
                        pieces.append((piece, start, length, zlib.crc32(data[4 * start : 4 * (start + length)])))
                columns = [np.array(x, t) for x, t in zip(zip(*pieces, strict=True), ("i4", "i8", "i8", "i8"), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), *map(pa.array, columns)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Best fit, longest first: bins of piece numbers."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while some bin has room r
    bins: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        n = lengths[item]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = size, len(bins)
            bins.append([])
        bins[chosen].append(item)
        room -= n
        by_room[room].append(chosen)
        rooms |= 1 << room
    return bins


def improve(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty bins by local search while fewer could hold everything.

    The emptiest bin gives its pieces away.  A piece moves into a bin with
    room; or it takes the place of one or two shorter pieces of another bin,
    which come back instead.  Each step fills the other bin further and drains
    this one, so the sum of squared fills grows and the search of a bin ends.
    """
    least = math.ceil(sum(lengths) / size)
    fills = [sum(lengths[i] for i in b) for b in bins]
    order = sorted(range(len(bins)), key=fills.__getitem__)
    alive, failed = len(bins), 0
    for source in order:
        if alive <= least or failed == PATIENCE:
            break
        if not bins[source]:
            continue
        # Bins with room, the fullest first.
        open_bins = [b for b in order if b != source and bins[b] and fills[b] < size]
        rooms = sorted((size - fills[b], b) for b in open_bins)

        def replace(b: int, out: list[int], new: int) -> None:
            rooms.remove((size - fills[b], b))
            for i in out:
                bins[b].remove(i)
                bins[source].append(i)
            bins[source].remove(new)
            bins[b].append(new)
            gain = lengths[new] - sum(lengths[i] for i in out)
            fills[b] += gain
            fills[source] -= gain
            insort(rooms, (size - fills[b], b))

        moved = True
        while moved and bins[source]:
            moved = False
            for new in sorted(bins[source], key=lambda i: -lengths[i]):
                n = lengths[new]
                at = bisect_left(rooms, (n, -1))
                if at < len(rooms):
                    replace(rooms[at][1], [], new)
                    moved = True
                    break
                step = _exchange(n, rooms, bins, lengths)
                if step:
                    replace(*step, new)
                    moved = True
                    break
        failed = failed + 1 if bins[source] else 0
        alive -= not bins[source]
    return [b for b in bins if b]


def _exchange(n: int, rooms: list, bins: list[list[int]], lengths: list[int]) -> tuple[int, list[int]] | None:
    """One or two pieces of one bin, together shorter than n, that n can replace.

    Of all bins, the exchange that leaves the least room is taken.
    """
    best, least = None, 1 << 62
    for room, b in rooms:
        own = sorted((lengths[i], i) for i in bins[b])
        sizes = [x for x, _ in own]
        # The shortest piece that makes enough room fills the bin furthest.
        k = bisect_left(sizes, n - room)
        if k < len(own) and sizes[k] < n and room + sizes[k] - n < least:
            best, least = (b, [own[k][1]]), room + sizes[k] - n
        for j, (x, i) in enumerate(own):
            k = bisect_left(sizes, n - room - x, j + 1)
            if k < len(own) and x + sizes[k] < n and room + x + sizes[k] - n < least:
                best, least = (b, [i, own[k][1]]), room + x + sizes[k] - n
        if not least:
            break
    return best


def _pack_group(size: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        group = table.column("_group")[0].as_py()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k, members in enumerate(improve(best_fit(lengths, size), lengths, size)):
            at = 0
            for i in members:
                sequence[i], offset[i] = (group << 32) + k, at
                at += lengths[i]
        return table.drop_columns("_group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def pack_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    size: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    special_tokens: dict[str, int] = SPECIAL_TOKENS,
) -> DataFrame:
    """[doc_id, piece, start, length, ids_crc32, sequence_id, offset]: one row per piece.

    A null or empty text is a document of one token, its end mark.  Every input
    row is packed, repeated ones and those without an id included.  Offsets in
    a sequence run without gaps from 0.  Without ``special_tokens`` their texts are
    ordinary text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_file or default_ranks_file(), "rb") as f:
        ranks = f.read()
    id_type = docs.schema[id_col].dataType.simpleString()
    fields = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    pieces = stage(docs.select(id_col, text_col).mapInArrow(_tokenise(ranks, size, special_tokens), fields), "packing-pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    # Dealt by place in the stored table: even however often an id or a text repeats.
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return (
        pieces.withColumn("_group", F.pmod(place, F.lit(groups)))
        .groupBy("_group")
        .applyInArrow(_pack_group(size), f"{fields}, sequence_id long, offset long")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents", "doc_id", "text"))
