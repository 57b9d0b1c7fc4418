"""Relational building blocks shared by the jobs.

Everything here is a composition of DataFrame operators, so Catalyst can push
filters into the scans, prune columns and pick the join strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlogkit.session import stage

def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    method: str = "row_number",
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the best n rows of each group with their rank.

    ``row_number`` gives exactly n rows (order must break ties); ``rank`` and
    ``dense_rank`` keep every row tied within the limit.  Spark plans a group
    limit on both sides of the shuffle, so each task sends only its local
    top n per group.
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= n)


def ranked_list(
    df: DataFrame, keys: Sequence[str], rank_col: str, values: Sequence[str]
) -> DataFrame:
    """One row per key with one array per value column, in rank order.

    Meant for the output of ``top_n_per_group``, so each list is short.
    """
    packed = F.array_sort(F.collect_list(F.struct(F.col(rank_col), *[F.col(v) for v in values])))
    out = df.groupBy(*keys).agg(packed.alias("_items"))
    return out.select(*keys, *[F.col(f"_items.{v}").alias(v) for v in values])


def cogroup(
    tables: Sequence[tuple[DataFrame, str, str, str]], key_name: str
) -> DataFrame:
    """For every key in any table, one sorted list of values per table.

    ``tables`` holds (df, key column, value column, output list name).  The
    tables are tagged and unioned, then grouped once; a list is empty when the
    key is absent from that table.  NULL keys are left out.
    """
    parts = []
    n = len(tables)
    for i, (df, key, value, _) in enumerate(tables):
        cols = [F.col(key).alias(key_name)]
        for j, (_, _, v, name) in enumerate(tables):
            cols.append((F.col(value) if i == j else F.lit(None)).alias(f"_v{j}"))
        parts.append(df.select(*cols).where(F.col(key_name).isNotNull()))
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p, allowMissingColumns=False)
    aggs = [F.sort_array(F.collect_list(f"_v{j}")).alias(tables[j][3]) for j in range(n)]
    return unioned.groupBy(key_name).agg(*aggs)


def range_join(points: DataFrame, ranges: DataFrame, x: str, lo: str, hi: str) -> DataFrame:
    """Inner join of points to every range with ``lo <= x <= hi``, all whole numbers.

    Space is divided into blocks of every power of two.  A range is put into the one
    or two blocks that it touches at the smallest block size not below its
    own, a point looks into its block of every size in use, and the bounds decide.
    So the join is an equi-join instead of a nested loop, a wide range costs no more
    rows than a narrow one, and no pair is produced twice.
    """
    bits = F.when(F.col(hi) > F.col(lo), F.length(F.bin(F.col(hi) - F.col(lo)))).otherwise(0)
    sized = ranges.where(F.col(lo) <= F.col(hi)).withColumn("_bits", bits)
    ends = F.array_distinct(F.array(*(F.call_function("shiftright", F.col(end).cast("long"), F.col("_bits")) for end in (lo, hi))))
    r = sized.withColumn("_block", F.explode(ends))
    # At most 64 sizes, whatever the number of ranges.
    sizes = sorted(row[0] for row in sized.select("_bits").distinct().collect())
    blocks = [F.struct(F.lit(b).alias("_bits"), F.shiftright(F.col(x).cast("long"), b).alias("_block")) for b in sizes or [0]]
    p = points.select("*", F.inline(F.array(*blocks)))
    joined = p.join(r, ["_bits", "_block"]).where((F.col(x) >= F.col(lo)) & (F.col(x) <= F.col(hi)))
    return joined.drop("_bits", "_block")


def row_index(
    df: DataFrame, order: Sequence[str], idx_col: str = "idx", partitions: int | None = None
) -> DataFrame:
    """Add a gap-free 0-based index in the order of ``order`` (must be unique).

    The rows are range-partitioned and sorted, and the layout is written as a
    table under the checkpoint folder so that it cannot change between
    evaluations.  Within a
    partition, ``monotonically_increasing_id`` holds the partition number in
    its upper bits and the position in the lower 33 bits; each partition's
    offset is the number of rows in the partitions before it, computed over a
    table with one row per partition.
    """
    spark = df.sparkSession
    # Range partitions as many as shuffle partitions: that setting is sized
    # for the data (see session.recommended_settings), the core count is not.
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    laid = stage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id()),
        "row-index",
    )
    laid = laid.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND((1 << 33) - 1)
    )
    sizes = laid.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition: a size bound known in advance, so broadcast it.
    out = laid.join(F.broadcast(offsets), "_part")
    return out.withColumn(idx_col, F.col("_offset") + F.col("_pos")).drop(
        "_mid", "_part", "_pos", "_offset"
    )


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[str],
    right_order: Sequence[str],
    k_col: str = "k",
) -> DataFrame:
    """Pair the k-th row of each side (0-based), by a row index on each."""
    li = row_index(left, left_order, k_col)
    ri = row_index(right, right_order, k_col)
    return li.join(ri, k_col)


def explode_range(df: DataFrame, col: str, out_col: str = "step") -> DataFrame:
    """One row per value 0..x of column x; negative or NULL x gives no rows."""
    x = F.col(col)
    return df.where(x >= 0).withColumn(out_col, F.explode(F.sequence(F.lit(0), x.cast("int"))))
