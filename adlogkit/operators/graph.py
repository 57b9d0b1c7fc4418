"""Connected components over DataFrames of vertices and edges.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converge in a number of rounds
logarithmic in the graph size, where plain label propagation needs as many
rounds as the graph is wide.  Each step is a grouped minimum and a join, so a
vertex of very high degree is handled by partial aggregation and adaptive
skew-join splitting rather than by one task.  Spark can only split a join whose
sides it shuffles for the join alone, so the minima are stored before it.  Every round is written as a
table under the checkpoint folder: computed once, it cuts the lineage and
survives lost executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogkit.session import scratch_path, stage


def _canonical(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    return e.select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    ).distinct()


def _large_star(e: DataFrame, minima: str) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    # Only vertices with a larger neighbour hand on their minimum; most have none.
    mins = both.groupBy("u").agg(F.min("v").alias("_mv"), F.max(F.col("v") > F.col("u")).alias("_hub")).where("_hub")
    mins = stage(mins.select("u", F.least("u", "_mv").alias("m")), "cc-minima", minima)
    out = both.join(mins, "u").where(F.col("v") > F.col("u"))
    # At most one row per input edge; repeats are removed by the small-star
    # step's final distinct, so no shuffle is spent on them here.
    return out.select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _small_star(e: DataFrame, minima: str) -> DataFrame:
    mins = stage(e.groupBy("hi").agg(F.min("lo").alias("m")), "cc-minima", minima)
    joined = e.join(mins, "hi")
    to_min = joined.select("hi", F.col("m").alias("lo"))
    neighbours = joined.where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo")
    )
    return to_min.unionByName(neighbours).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a vertex to its root and each vertex has one.

    One aggregation per vertex: how many edges it starts (as the larger end)
    and whether it is also some edge's root end.  The job stops at the first
    violation.
    """
    ends = e.select(F.col("hi").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        e.select(F.col("lo").alias("v"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    per_vertex = ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    bad = per_vertex.where((F.col("up") > 1) | ((F.col("up") >= 1) & (F.col("down") == 1)))
    return bad.limit(1).count() == 0


def component_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges (hi, lo) from every non-root vertex to the smallest vertex it reaches.

    Rounds are written to two folders in turn: a round reads only the other
    folder, so each write replaces a table nothing reads any more, and the
    storage used stays at two edge tables however many rounds run.
    """
    spark = edges.sparkSession
    folders = [scratch_path(spark, "cc-edges-a"), scratch_path(spark, "cc-edges-b")]
    e = stage(_canonical(edges, src, dst), "cc-edges", folders[0])
    # Small star reads the large star's edges twice, so they are stored in between.
    large, minima = scratch_path(spark, "cc-large"), scratch_path(spark, "cc-minima")
    for i in count(1):
        grown = stage(_large_star(e, minima), "cc-large", large)
        e = stage(_small_star(grown, minima), "cc-edges", folders[i % 2])
        if _is_star_forest(e):
            return e


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    id_col: str = "id",
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """[id, component]: each vertex with the smallest id it can reach.

    Direction is ignored, duplicate edges change nothing and an isolated
    vertex is its own component.  Ids may be numbers or strings (compared in
    binary order).
    """
    stars = component_edges(edges, src, dst)
    v = vertices.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    labelled = v.join(stars, v["id"] == stars["hi"], "left")
    return labelled.select("id", F.coalesce(F.col("lo"), F.col("id")).alias("component"))


def component_members(
    labels: DataFrame, attributes: DataFrame, id_col: str, value_col: str
) -> DataFrame:
    """[component, members, n]: the sorted attribute values of each component."""
    joined = labels.join(attributes.select(F.col(id_col).alias("id"), value_col), "id")
    return joined.groupBy("component").agg(
        F.sort_array(F.collect_list(value_col)).alias("members"),
        F.count(F.lit(1)).alias("n"),
    )
