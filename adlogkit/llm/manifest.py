"""A Merkle manifest of a data set: one digest for all rows, a short proof for each.

Every row is a leaf.  The leaves of a group, in order, form a tree whose nodes
are digests of up to ``ARITY`` neighbours; the groups' roots form one more tree.
With its proof (the digests beside its way to the root) a single row can be
checked without reading any other.

A level is built by joining its nodes with themselves: each node computes the
indices of its siblings and picks up their digests, and the first node of every
run emits the parent.  Texts are hashed where they are read and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.operators.relational import row_index
from adlogkit.session import stage
from adlogkit.sources.tables import read_table

ARITY = 8

_STEPS = "array<struct<before: binary, after: binary>>"


def field(value: Column) -> Column:
    """A value that cannot run into its neighbours: byte count, colon, text; null is a hyphen."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    """The SHA-256 of a row's values, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*map(field, values)), 256)


def _node(*children: Column) -> Column:
    """The digest of digests on end, which are hashed as hexadecimal text but kept as bytes."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*children))), 256))


def sibling_indices(index: str, arity: int) -> Column:
    """The indices of the other places in a node's run: its own XOR 1, or slot offsets from its own."""
    at = F.col(index)
    if arity == 2:
        return F.array(at.bitwiseXOR(F.lit(1).cast("long")))
    slot = at % arity
    return F.transform(F.sequence(F.lit(1), F.lit(arity - 1)), lambda offset: at - slot + (slot + offset) % arity)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """The nodes with all digests ``before`` and ``after`` them in their run.

    The join is dealt by run, so that the grouping after it finds its rows in
    place: a level is moved once.
    """
    nodes = nodes.withColumn("run", F.floor(F.col("index") / arity))
    asking = nodes.withColumn("siblings", sibling_indices("index", arity))
    asked = nodes.select(
        F.col("tree").alias("its_tree"), F.col("run").alias("its_run"), F.col("index").alias("sibling"), F.col("digest").alias("beside")
    )
    met = (F.col("tree") == F.col("its_tree")) & (F.col("run") == F.col("its_run")) & F.array_contains("siblings", F.col("sibling"))
    found = F.array_sort(F.collect_list(F.when(F.col("sibling").isNotNull(), F.struct("sibling", "beside"))))
    own = [F.first(c).alias(c) for c in nodes.columns if c not in ("tree", "run", "index")]
    grouped = asking.join(asked, met, "left").groupBy("tree", "run", "index").agg(*own, found.alias("found"))

    def on_end(side: Column) -> Column:
        return F.aggregate(side, F.lit(b""), lambda text, s: F.concat(text, s["beside"]))

    return grouped.select(
        *nodes.columns,
        on_end(F.filter("found", lambda s: s["sibling"] < F.col("index"))).alias("before"),
        on_end(F.filter("found", lambda s: s["sibling"] > F.col("index"))).alias("after"),
    )


def _climb(nodes: DataFrame, largest: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels, lowest first, and the roots [tree, digest].

    ``nodes`` has [tree, index, size, digest, row], where size is the number of a
    tree's nodes on the level.  A tree that has come down to one node is
    carried along unchanged until the largest has.
    """
    levels = []
    while True:
        levels.append(stage(_with_siblings(nodes, arity), "manifest-level"))
        first = levels[-1].where(F.col("index") % arity == 0)
        parent = F.when(F.col("size") == 1, F.col("digest")).otherwise(_node(F.col("digest"), F.col("after")))
        nodes = first.select("tree", F.col("run").alias("index"), F.ceil(F.col("size") / arity).alias("size"), parent.alias("digest"))
        largest = -(-largest // arity)
        if largest <= 1:
            return levels, nodes.select("tree", "digest")


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """[tree, digest, row, steps] of the lowest level: what lies beside each way up, nearest first.

    ``above`` has the steps from each tree's root on.
    """
    below = above.withColumn("index", F.lit(0).cast("long"))
    for level in reversed(levels):
        parents = below.select(F.col("tree").alias("its_tree"), F.col("index").alias("parent"), F.col("steps").alias("higher"))
        steps = F.when(F.col("size") == 1, F.col("higher")).otherwise(F.concat(F.array(F.struct("before", "after")), "higher"))
        met = level.join(parents, (F.col("tree") == F.col("its_tree")) & (F.col("run") == F.col("parent")))
        below = met.select(*(c for c in ("tree", "index", "digest", "row") if c in level.columns), steps.alias("steps"))
    return below


def folded(leaf_digest: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the digests beside its way."""
    return F.lower(F.hex(F.aggregate(steps, F.unhex(leaf_digest), lambda node, s: _node(s["before"], node, s["after"]))))


def proof_digest(steps: Column) -> Column:
    """The SHA-256 of all digests beside a leaf's way, nearest first."""
    beside = F.aggregate(steps, F.lit(b""), lambda text, s: F.concat(text, s["before"], s["after"]))
    return F.lower(F.hex(_node(beside)))


def manifest(
    rows: DataFrame, group_col: str = "lang", id_col: str = "doc_id", leaf_col: str = "leaf", arity: int = ARITY
) -> DataFrame:
    """[row, subroot, root, steps]: each row, whole, with its way to the root of all rows.

    ``leaf_col`` holds the row's digest.  Leaves ascend by id within their
    group, null first and equal ids by digest; groups ascend likewise.  While a
    tree has several nodes, every ``arity`` neighbours become one; a single
    leaf is its own root.  ``steps`` lists, for each level on the way, the digests
    before and after the node (see ``folded``).  An empty table gives no rows.
    """
    leaves = rows.select(
        F.col(group_col).alias("part"), F.col(id_col).alias("id"), F.unhex(leaf_col).alias("digest"), F.struct("*").alias("row")
    )
    # Ordering samples its input first; stored leaves keep it from reading and hashing all texts twice.
    placed = row_index(stage(leaves, "manifest-leaves"), ["part", "id", "digest"], "place")
    # A tree is named by the place of its first leaf, which keeps the order of groups.
    trees = stage(placed.groupBy("part").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")), "manifest-trees")
    n, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    its = trees.withColumnRenamed("part", "its_part")
    nodes = placed.join(its, F.col("part").eqNullSafe(F.col("its_part")))
    levels, roots = _climb(nodes.select("tree", (F.col("place") - F.col("tree")).alias("index"), "size", "digest", "row"), largest, arity)
    zero = F.lit(0).cast("long")
    tops = row_index(roots, ["tree"], "index").select(
        zero.alias("tree"), "index", F.lit(n).cast("long").alias("size"), "digest", F.struct("tree").alias("row")
    )
    top_levels, root = _climb(tops, n, arity)
    whole = root.select("tree", F.lower(F.hex("digest")).alias("root"))
    ways = _descend(top_levels, whole.select("tree", F.array().cast(_STEPS).alias("steps")))
    ways = stage(ways.join(whole, "tree").select("row.tree", "steps", F.lower(F.hex("digest")).alias("subroot"), "root"), "manifest-roots")
    return _descend(levels, ways).join(ways.drop("steps"), "tree").select("row", "subroot", "root", "steps")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, leaf, subroot, root, proof_sha256, folded_root, verified] of all documents.

    Every document is checked against the root by its proof.  To show that
    changes are noticed, those whose id's CRC-32 is divisible by 3 are checked with
    the capitals of their text made small.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "source", "lang", "n_chars", "text")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select(
        "doc_id", "lang", leaf(*head, F.col("text")).alias("leaf"), leaf(*head, F.when(changed, small).otherwise(F.col("text"))).alias("seen")
    )
    proven = manifest(rows).withColumn("folded_root", folded(F.col("row.seen"), F.col("steps")))
    return proven.select(
        "row.doc_id", "row.leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
