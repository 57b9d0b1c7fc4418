"""Groups of documents whose word shingles overlap: an exact n-gram Jaccard join.

Two documents link when their sets of distinct word n-grams reach a Jaccard
similarity.  The join follows the prefix-filtering family (Chaudhuri et al.
2006; Xiao et al., "Efficient similarity joins for near duplicate detection",
2008):

1. Documents with equal sets are one class; everything below works on classes.
2. N-grams are ordered rare first.  Two sets can only reach the threshold if
   their prefixes in that order share an n-gram, so only prefixes are joined.
3. Pairs must also pass the length filter (sizes within the threshold), the
   positional filter (enough n-grams left from the first shared one on) and the
   suffix filter (n-grams counted by hash range bound the possible overlap).
4. What is left is verified once per pair on the whole sets.

Pairs inside a large group of near copies are not listed.  Each class is first
compared with one representative per shared n-gram; classes that link merge,
and later steps compare only members of different groups, until every
remaining pair across groups has been verified.  No link between groups is
missed, whatever the number of copies.

The rarity order comes from a count sketch of fixed size over all documents.
Any fixed order gives the same result; a better one makes shorter lists.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlogkit.llm import textops
from adlogkit.operators.graph import component_edges
from adlogkit.session import ship_package, stage
from adlogkit.sources.tables import read_table

WORDS = 5
SIMILARITY = Fraction(3, 4)

#: The count sketch: 2**20 counters, summed in pieces of 2**14.
_SKETCH_BITS, _PIECE_BITS = 20, 14
#: Hash ranges whose n-gram counts, up to 255 each, make up a set's profile (the suffix filter).
_RANGE_BITS = 8
#: Prefix n-grams handled together by one task.
_PART_ROWS = 1_000_000
#: Prefix n-grams that a task collects before it deals them out (about 100 bytes each).
_HELD_ROWS = 400_000
#: Sets seen by a task, remembered so that copies are sent on once per task.
_SEEN = 1_000_000


def prefix_length(n: int, t: Fraction) -> int:
    """How many n-grams, rare first, a set of n must share one of to reach t."""
    return n - math.ceil(t * n) + 1 if n else 0


def _class_id(shingles: np.ndarray) -> int:
    """A 63-bit name of the set; equal sets have equal names."""
    places = textops.mix(shingles + np.uint64(0x632BE59BD9B4E019))
    total = textops.mix(np.array([places.sum(dtype=np.uint64) + np.uint64(shingles.size)], np.uint64))
    return int(total[0] >> np.uint64(1))


def _describe(words: int):
    """Per document its class, size and profile; per task the count sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = pa.int64()
        counts = np.zeros(1 << _SKETCH_BITS, np.int64)
        shift = np.uint64(64 - _SKETCH_BITS)

        def rows(ids, keys, classes, sizes, profiles, pieces, blobs):
            return pa.RecordBatch.from_arrays(
                [
                    ids,
                    keys,
                    pa.array(classes, pa.int64()),
                    pa.array(sizes, pa.int32()),
                    pa.array(profiles, pa.binary()),
                    pa.array(pieces, pa.int32()),
                    pa.array(blobs, pa.binary()),
                ],
                ["doc_id", "text_key", "class_id", "n_shingles", "profile", "piece", "counts"],
            )

        for batch in batches:
            id_type = batch.column(0).type
            classes, sizes, profiles, seen = [], [], [], []
            for _, s in textops.shingle_sets(batch.column(2), words):
                sizes.append(s.size)
                classes.append(_class_id(s) if s.size else None)
                edges = np.searchsorted(s, np.arange(1, 1 << _RANGE_BITS, dtype=np.uint64) << np.uint64(64 - _RANGE_BITS))
                per_range = np.diff(np.concatenate(([0], edges, [s.size])))
                profiles.append(per_range.clip(max=255).astype(np.uint8).tobytes() if s.size else None)
                seen.append(s)
                if len(seen) == 1000:
                    counts += np.bincount((np.concatenate(seen) >> shift).astype(np.int64), minlength=counts.size)
                    seen = []
            if seen:
                counts += np.bincount((np.concatenate(seen) >> shift).astype(np.int64), minlength=counts.size)
            none = [None] * len(sizes)
            yield rows(batch.column(0), batch.column(1), classes, sizes, profiles, none, none)
        if counts.any():
            blobs = [zlib.compress(x.tobytes(), 1) for x in counts.reshape(-1, 1 << _PIECE_BITS)]
            none = [None] * len(blobs)
            yield rows(pa.nulls(len(blobs), id_type), pa.nulls(len(blobs), pa.int64()), none, none, none, list(range(len(blobs))), blobs)

    return run


def _sum_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up sketch pieces as they stream by; holds at most one sketch."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, blob in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts = np.frombuffer(zlib.decompress(blob.as_buffer()), np.int64)
            total[piece] = total[piece] + counts if piece in total else counts
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([zlib.compress(x.tobytes(), 1) for x in total.values()], pa.binary())],
        ["piece", "counts"],
    )


def _sketch(described: DataFrame) -> np.ndarray:
    """How many n-grams of all documents fall on each counter (8 MB, whatever the input)."""
    pieces = described.where("piece is not null").select("piece", "counts").repartition("piece")
    counts = np.zeros((1 << (_SKETCH_BITS - _PIECE_BITS), 1 << _PIECE_BITS), np.int64)
    for row in pieces.mapInArrow(_sum_pieces, "piece int, counts binary").collect():
        counts[row.piece] += np.frombuffer(zlib.decompress(row.counts), np.int64)
    return counts.ravel()


def _prefixes(words: int, t: Fraction, sketch, parts: int):
    """Prefix n-grams, packed into one binary row per task and part.

    An n-gram whose counter alone would overfill a part is spread over several
    by class, so that a very common one does not land in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sketch.value
        mean = float(counts.mean())
        shift = np.uint64(64 - _SKETCH_BITS)
        seen: set[int] = set()
        held: list[np.ndarray] = []
        n_held = 0

        def flush() -> pa.RecordBatch:
            x = np.concatenate(held)
            order = np.argsort(x["part"], kind="stable")
            x = x[order]
            cuts = np.flatnonzero(np.concatenate(([True], x["part"][1:] != x["part"][:-1], [True])))
            out = x[["token", "class", "n", "pos"]].astype(_POSTING)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(x["part"][cuts[:-1]].astype(np.int64)),
                    pa.array([out[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                ],
                ["part", "postings"],
            )

        for batch in batches:
            for _, s in textops.shingle_sets(batch.column(0), words):
                if not s.size:
                    continue
                name = _class_id(s)
                if name in seen:
                    continue
                if len(seen) < _SEEN:
                    seen.add(name)
                common = counts[(s >> shift).astype(np.int64)]
                k = prefix_length(s.size, t)
                order = np.lexsort((s, common))[:k]
                x = np.empty(k, _KEYED)
                x["token"], x["class"], x["n"], x["pos"] = s[order], name, s.size, np.arange(k)
                pieces = 1 + ((common[order] - mean).clip(0) // (_PART_ROWS // 4)).astype(np.uint64)
                salt = np.uint64(name) % pieces
                x["n"][pieces > 1] *= -1
                x["part"] = textops.mix(x["token"] + salt) % np.uint64(parts)
                held.append(x)
                n_held += k
                if n_held > _HELD_ROWS:
                    yield flush()
                    held, n_held = [], 0
        if held:
            yield flush()

    return run


_POSTING = np.dtype([("token", "<u8"), ("class", "<i8"), ("n", "<i4"), ("pos", "<i4")])
_KEYED = np.dtype([("part", "<u8"), *_POSTING.descr])


def _shared_only(table: pa.Table) -> pa.Table:
    """The prefix entries whose n-gram belongs to more than one class.

    Entries with a negative size are spread over parts, where one part cannot
    tell; all of them stay.
    """
    blobs = [np.frombuffer(b.as_buffer(), _POSTING) for b in table.column("postings")]
    x = np.concatenate(blobs)
    x = x[np.lexsort((x["class"], x["token"]))]
    begins = np.flatnonzero(np.concatenate(([True], x["token"][1:] != x["token"][:-1])))
    lengths = np.diff(np.append(begins, x.size))
    last = begins + lengths - 1
    keep = np.repeat(x["class"][begins] != x["class"][last], lengths) | (x["n"] < 0)
    keep[1:] &= (x["token"][1:] != x["token"][:-1]) | (x["class"][1:] != x["class"][:-1])
    x = x[keep]
    return pa.Table.from_arrays(
        [
            pa.array(x["token"].view(np.int64)),
            pa.array(np.ascontiguousarray(x["class"])),
            pa.array(np.abs(x["n"])),
            pa.array(np.ascontiguousarray(x["pos"])),
        ],
        ["token", "class_id", "n", "pos"],
    )


def _ordered(a: str, b: str) -> list:
    """The two classes of a pair, smaller name first."""
    ends = F.col(f"{a}.class_id"), F.col(f"{b}.class_id")
    return [F.least(*ends).alias("src"), F.greatest(*ends).alias("dst")]


def _one(entry: str) -> tuple:
    """(smallest size, largest size, n-grams from here on) of one class."""
    n = F.col(f"{entry}.n")
    return n, n, n - F.col(f"{entry}.pos")


def _group(bounds: str) -> tuple:
    """The same of a whole group, each from the most favourable member."""
    return tuple(F.col(f"{bounds}.{c}") for c in ("least", "most", "after"))


def _may_reach(t: Fraction, a: tuple, b: tuple, before: Column | int = 0):
    """Length and positional filter for two sides that share an n-gram, as a condition.

    ``before`` is how many earlier n-grams they can have in common: none, if
    this is the first one that they share.
    """
    (least_a, most_a, after_a), (least_b, most_b, after_b) = a, b
    up, down = t.numerator, t.denominator
    best = F.least(after_a, after_b) + before
    return (
        (down * F.least(most_a, most_b) >= up * F.greatest(least_a, least_b))
        & ((up + down) * best >= up * (least_a + least_b))
    )


def _sets_of(words: int):
    """(class, whole set) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sets = [], []
            for _, s in textops.shingle_sets(batch.column(0), words):
                names.append(_class_id(s))
                sets.append(s.tobytes())
                if len(names) == 500:
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.binary())], ["class_id", "shingles"])
                    names, sets = [], []
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.binary())], ["class_id", "shingles"])

    return run


def _verify(t: Fraction):
    """The pairs whose whole sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(t.denominator * shared >= t.numerator * (x.size + y.size - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1)], ["src", "dst"]
            ).filter(pa.array(keep, pa.bool_()))

    return run


def _profile_passes(t: Fraction):
    """Suffix filter: two sets differ at least by the differences of their counts per hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, 1 << _RANGE_BITS).astype(np.int16)
                for k in (2, 3)
            )
            apart = np.abs(x - y).sum(1, dtype=np.int64)
            keep = (t.denominator + t.numerator) * apart <= (t.denominator - t.numerator) * batch.column(4).to_numpy()
            yield batch.select([0, 1]).filter(pa.array(keep))

    return run


def _linked(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, t: Fraction) -> DataFrame:
    """Those of the distinct pairs (src, dst) of classes that reach the similarity."""
    profile = classes.select("class_id", "profile", F.col("n_shingles").cast("long"))
    pairs = stage(
        pairs.join(profile.toDF("src", "_a", "_n_a"), "src")
        .join(profile.toDF("dst", "_b", "_n_b"), "dst")
        .select("src", "dst", "_a", "_b", F.col("_n_a") + F.col("_n_b"))
        .mapInArrow(_profile_passes(t), "src long, dst long"),
        "jaccard-pairs",
    )
    ends = pairs.select(F.col("src").alias("class_id")).union(pairs.select("dst")).distinct()
    # Stored first, so that Spark knows how few they are before it moves any text.
    wanted = stage(classes.join(ends, "class_id", "left_semi").select("text_key"), "jaccard-wanted")
    sets = stage(
        texts.join(wanted, "text_key", "left_semi")
        .select("text")
        .mapInArrow(_sets_of(words), "class_id long, shingles binary")
        .dropDuplicates(["class_id"]),
        "jaccard-sets",
    )
    return (
        pairs.join(sets.toDF("src", "_a"), "src")
        .join(sets.toDF("dst", "_b"), "dst")
        .select("src", "dst", "_a", "_b")
        .mapInArrow(_verify(t), "src long, dst long")
    )


def _labelled(entries: DataFrame, links: DataFrame | None) -> DataFrame:
    """Prefix entries with the group their class has merged into so far."""
    if links is None:
        return entries.withColumn("grp", F.col("class_id"))
    roots = component_edges(links)
    return entries.join(roots.toDF("class_id", "_root"), "class_id", "left").select(
        *entries.columns, F.coalesce("_root", "class_id").alias("grp")
    )


def _star_pairs(entries: DataFrame, t: Fraction) -> DataFrame:
    """At most one pair per class, to merge large groups before pairs are listed.

    For each n-gram, one member of every group meets the hub: the class with
    the fewest n-grams of its own before it, which among edited copies is the
    text they were made from.  Each keeps the partner that it meets most often,
    if that is at least a quarter as often as a link would need.
    """
    own = (F.col("pos") - F.col("before")).alias("own")
    members = entries.groupBy("token", "grp").agg(F.min(F.struct(own, "class_id", "n", "pos", "before")).alias("b"))
    first = members.groupBy("token").agg(F.min(F.struct("b", "grp")).alias("_first")).select(
        "token", F.col("_first.grp").alias("_grp"), F.col("_first.b").alias("a")
    )
    # Earlier n-grams that no other class has can not be in common.
    may_link = _may_reach(t, _one("a"), _one("b"), F.least("a.before", "b.before"))
    met = members.join(first, "token").where((F.col("grp") != F.col("_grp")) & may_link)
    met = met.groupBy(F.struct("a.class_id", "a.n").alias("a"), F.struct("b.class_id", "b.n").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    best = met.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("_best")).select("b", "_best.a", "_best.shared")
    needed = float(2 * t / (1 + t) - t) / 4
    return best.where(F.col("shared") >= needed * F.least("a.n", "b.n")).select(*_ordered("a", "b")).distinct()


def _meetings(entries: DataFrame, t: Fraction) -> DataFrame:
    """Every pair of classes of different groups that may reach the similarity, some repeated.

    Two classes need to meet only at the first n-gram that they share.  All that
    they have in common lies from there on, so it must be enough for a link; at
    later ones, which edited copies share by the dozen, they are not compared.
    """
    groups = entries.groupBy("token", "grp").agg(
        F.struct(
            F.min("n").alias("least"),
            F.max("n").alias("most"),
            F.max(F.col("n") - F.col("pos")).alias("after"),
        ).alias("all")
    )
    a, b = (groups.select("token", F.col("grp").alias(f"grp_{x}"), F.col("all").alias(f"all_{x}")) for x in "ab")
    meeting = a.join(b, "token").where((F.col("grp_a") < F.col("grp_b")) & _may_reach(t, _group("all_a"), _group("all_b")))
    a, b = (
        entries.select("token", F.col("grp").alias(f"grp_{x}"), F.struct("class_id", "n", "pos").alias(x))
        for x in "ab"
    )
    # Only members that may reach the other group come along.
    pairs = (
        meeting.join(a, ["token", "grp_a"]).where(_may_reach(t, _one("a"), _group("all_b")))
        .join(b, ["token", "grp_b"]).where(_may_reach(t, _one("a"), _one("b")))
    )
    return pairs.select(*_ordered("a", "b"))


def similar_groups(
    docs: DataFrame,
    words: int = WORDS,
    similarity: Fraction = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """[doc_id, n_shingles, component_id, group_id, text_key]: one row per input row.

    ``component_id`` is the smallest id reachable over links.  Letters A-Z are
    lower-cased; a text with fewer than ``words`` words is one n-gram, and a
    null, empty or blank text has none and is alone.  Rows with equal texts
    link whatever their ids, so a repeated row simply repeats its result.  A
    null id never names a component unless all its ids are null.
    ``group_id`` names the group by content, null without words, and
    ``text_key`` is the text's ``xxhash64``.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    t = Fraction(similarity)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = stage(
        texts.mapInArrow(
            _describe(words),
            f"doc_id {id_type}, text_key long, class_id long, n_shingles int, profile binary, piece int, counts binary",
        ),
        "jaccard-documents",
    )
    rows = described.where("piece is null")
    classes = rows.where("class_id is not null").groupBy("class_id").agg(
        F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.first("profile").alias("profile"), F.first("n_shingles").alias("n_shingles")
    )
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(1, math.ceil(total * float(1 - t) / _PART_ROWS))
    sketch = spark.sparkContext.broadcast(_sketch(described))
    entries = stage(
        texts.select("text")
        .mapInArrow(_prefixes(words, t, sketch, parts), "part long, postings binary")
        .groupBy("part")
        .applyInArrow(_shared_only, "token long, class_id long, n int, pos int")
        .withColumn("before", F.row_number().over(Window.partitionBy("class_id").orderBy("pos")) - 1),
        "jaccard-prefixes",
    )

    tried = links = None
    for _ in range(2):
        pairs = _star_pairs(_labelled(entries, links), t)
        pairs = stage(pairs if tried is None else pairs.join(tried, ["src", "dst"], "left_anti"), "jaccard-stars")
        tried = pairs if tried is None else tried.union(pairs)
        found = _linked(pairs, classes, texts, words, t)
        links = stage(found if links is None else links.union(found), "jaccard-links")
    pairs = _meetings(_labelled(entries, links), t).distinct().join(tried, ["src", "dst"], "left_anti")
    links = links.union(_linked(stage(pairs, "jaccard-rest"), classes, texts, words, t))

    roots = stage(component_edges(links).toDF("class_id", "root"), "jaccard-roots")
    grouped = classes.select("class_id", "first_id").join(roots, "class_id", "left").withColumn(
        "root", F.coalesce("root", "class_id")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("class_id", "component_id", F.col("root").alias("group_id"))
    return rows.join(named, "class_id", "left").select(
        "doc_id",
        F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("class_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "group_id",
        "text_key",
    )


def keep_representatives(
    docs: DataFrame, words: int = WORDS, similarity: Fraction = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each group of near duplicates, all columns unchanged.

    The row with the smallest id stays (one with a null id only where no other
    is left).  A text without words is in no group and stays.  Rows with equal
    ids and texts count as one document.
    """
    groups = similar_groups(docs, words, similarity, id_col, text_col)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("row")
    of_groups = groups.where("group_id is not null").groupBy("group_id").agg(first).select("row.doc_id", "row.text_key")
    alone = groups.where("group_id is null").select("doc_id", "text_key").distinct()
    stays = of_groups.union(alone).select(F.xxhash64("doc_id", "text_key").alias("_row_key"))
    rows = docs.withColumn("_row_key", F.xxhash64(F.col(id_col), F.xxhash64(F.col(text_col))))
    return rows.join(stays, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, n_shingles, component_id]: near-duplicate groups of all documents."""
    return similar_groups(read_table(spark, data_dir, "documents", "doc_id", "text")).drop("group_id", "text_key")
