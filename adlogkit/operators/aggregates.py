"""Aggregates: seeded folds, summary statistics and a sampled mean estimate."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.operators.samples import stored_draw

_FOLD_OPS = {
    "sum": lambda seed, v: F.lit(seed) + F.coalesce(F.sum(v), F.lit(0)),
    "count": lambda seed, v: F.lit(seed) + F.count(v),
    "min": lambda seed, v: F.least(F.lit(seed), F.min(v)),
    "max": lambda seed, v: F.greatest(F.lit(seed), F.max(v)),
}


def seeded_fold(
    df: DataFrame, keys: Sequence[str], bucket: str, value: str, seed: int, op: str, name: str
) -> DataFrame:
    """Fold each (key, bucket) from a start value with ``op``, then add the buckets.

    ``op`` is "sum", "count", "min" or "max": the bucket's fold is the seed
    combined with the bucket's values.  The outer fold adds the bucket results
    per key, as merging partial folds of a keyed fold does.
    """
    inner = df.groupBy(*keys, bucket).agg(_FOLD_OPS[op](seed, F.col(value)).alias("_fold"))
    return inner.groupBy(*keys).agg(F.sum("_fold").cast("long").alias(name))


def seeded_fold_by_key(
    df: DataFrame, keys: Sequence[str], bucket: str, value: str, seed: int
) -> DataFrame:
    """Two-level keyed folds with a start value applied once per (key, bucket).

    Per key and bucket with rows: fold = seed + row count, agg = min(seed,
    smallest value).  Per key: fold_sum and min_sum add those over buckets.
    The bucket column makes the result independent of physical layout.
    """
    inner = df.groupBy(*keys, bucket).agg(
        (F.lit(seed) + F.count(F.lit(1))).alias("_fold"),
        F.least(F.lit(seed), F.min(value)).alias("_agg"),
    )
    return inner.groupBy(*keys).agg(
        F.sum("_fold").cast("long").alias("fold_sum"), F.sum("_agg").cast("long").alias("min_sum")
    )


def seeded_fold_global(
    df: DataFrame, buckets: DataFrame, bucket: str, value: str, seed: int
) -> DataFrame:
    """Whole-table folds with a start value per bucket (empty ones too) and at the merge.

    fold_sum = seed + sum over buckets of (seed + sum of values);
    max_sum = seed + sum over buckets of max(seed, largest value).
    Rows in no listed bucket are ignored.
    """
    per = df.groupBy(bucket).agg(F.sum(value).alias("_s"), F.max(value).alias("_mx"))
    allb = buckets.join(per, bucket, "left")
    return allb.agg(
        (F.lit(seed) + F.sum(F.lit(seed) + F.coalesce("_s", F.lit(0)))).cast("long").alias("fold_sum"),
        (F.lit(seed) + F.sum(F.greatest(F.lit(seed), F.coalesce("_mx", F.lit(seed))))).cast("long").alias("max_sum"),
    )


def global_stats(df: DataFrame, value: str, tie_col: str, tie_alias: str) -> DataFrame:
    """Sum, count, mean, min, max of a column, and the ``tie_col`` of the largest
    (value, tie_col) pair compared field by field."""
    best = F.max(F.struct(F.col(value).alias("v"), F.col(tie_col).alias("t")))
    return df.agg(
        F.sum(value).alias("total"),
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.min(value).alias("min_price"),
        F.max(value).alias("max_price"),
        best["t"].alias(tie_alias),
    )


STATISTICS = ["count", "mean", "stddev", "min", "max"]


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """[summary, cols...]: count, mean, sample stddev, min and max as doubles.

    One pass computes every statistic; the single result row is unpivoted.
    """
    aggs: list[Column] = []
    for c in cols:
        aggs += [
            F.count(c).cast("double").alias(f"count__{c}"),
            F.avg(c).alias(f"mean__{c}"),
            F.stddev_samp(c).alias(f"stddev__{c}"),
            F.min(c).cast("double").alias(f"min__{c}"),
            F.max(c).cast("double").alias(f"max__{c}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(s).alias("summary"), *[F.col(f"{s}__{c}").alias(c) for c in cols])
        for s in STATISTICS
    ]
    return wide.select(F.inline(F.array(*rows)))


# Two-sided normal quantiles for common confidence levels.
Z_SCORES = {0.90: 1.6448536269514722, 0.95: 1.959963984540054, 0.99: 2.5758293035489004}


def approx_mean(
    df: DataFrame,
    value: str,
    where: Column | None = None,
    seed: int = 42,
    confidence: float = 0.95,
    sample_rows: int = 200_000,
    draw: Column | None = None,
) -> DataFrame:
    """[mean, low, high]: mean of ``value`` estimated from a seeded sample.

    Of N rows that pass ``where`` the share ``sample_rows / (sample_rows + N)``
    is drawn: most of a small table, and never more than ``sample_rows`` rows on
    average.  200,000 rows put the mean within about half a percent of a
    standard deviation.  ``draw`` gives each row its number in [0, 1); with
    ``stored_draw`` the sample does not depend on how the scan is split.  The
    interval is mean ± z·s/√n with the finite-population correction, widened by
    a relative 1e-12 for sums made in another order.
    """
    z = Z_SCORES[confidence]
    if where is not None:
        df = df.where(where)
    fraction = sample_rows / (sample_rows + df.count())
    sample = df.where((F.rand(seed) if draw is None else draw) < fraction)
    stats = sample.agg(
        F.avg(value).alias("m"), F.stddev_samp(value).alias("s"), F.count(value).alias("n")
    )
    fpc = math.sqrt(max(0.0, 1.0 - fraction))
    half = F.coalesce(F.lit(z) * F.col("s") / F.sqrt(F.col("n")) * F.lit(fpc), F.lit(0.0))
    half = F.greatest(half, F.abs(F.col("m")) * F.lit(1e-12))
    return stats.select(
        F.col("m").alias("mean"), (F.col("m") - half).alias("low"), (F.col("m") + half).alias("high")
    )


#: Files sampled of a table that has more.
SAMPLE_FILES = 200


def pick_files(files: Sequence[str], n: int, seed: int) -> list[str]:
    """n of the files, all sets alike likely, whatever order they come in."""
    return random.Random(seed).sample(sorted(files), n)


def approx_mean_of_table(
    spark: SparkSession,
    path: str,
    value: str,
    where: Column | None = None,
    seed: int = 42,
    confidence: float = 0.95,
    sample_files: int = SAMPLE_FILES,
) -> DataFrame:
    """[mean, low, high]: mean of ``value`` over a stored table, read only in part.

    Of a table with more files than ``sample_files`` so many are drawn, and no other
    is opened.  Rows of one file are often alike, so the interval comes from how the
    files' sums stray from the common mean (ratio estimate of a cluster sample) and not
    from the number of rows.  A table of fewer files is sampled by rows instead.
    """
    # With a schema given, listing the files opens none.
    files = [unquote(f) for f in spark.read.schema("listed int").parquet(path).inputFiles()]
    if len(files) <= sample_files:
        return approx_mean(spark.read.parquet(path), value, where, seed, confidence, draw=stored_draw(seed))
    picked = spark.read.option("basePath", path).parquet(*pick_files(files, sample_files, seed))
    rows = picked if where is None else picked.where(where)
    per_file = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.sum(value).cast("double").alias("y"), F.count(value).alias("n"))
    # Sums over the files of products, from which the squared deviations follow for any mean.
    sums = per_file.agg(
        F.sum("y").alias("y"), F.sum("n").alias("n"),
        F.sum(F.col("y") ** 2).alias("yy"), F.sum(F.col("y") * F.col("n")).alias("yn"), F.sum(F.col("n") ** 2).alias("nn"),
    )
    mean = F.col("y") / F.nullif(F.col("n"), F.lit(0))
    strayed = F.greatest(F.col("yy") - 2 * mean * F.col("yn") + mean**2 * F.col("nn"), F.lit(0.0))
    unread = (1 - sample_files / len(files)) * sample_files / max(1, sample_files - 1)
    half = Z_SCORES[confidence] * F.sqrt(strayed * unread) / F.nullif(F.col("n"), F.lit(0))
    half = F.greatest(half, F.abs(mean) * F.lit(1e-12))
    return sums.select(mean.alias("mean"), (mean - half).alias("low"), (mean + half).alias("high"))
