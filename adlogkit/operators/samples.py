"""Seeded random samples that do not depend on how a table is split into tasks.

Each row of a stored table draws its number from the seed, its file's name and its
place in the file.  The same rows are therefore taken whatever the layout of the
scan, and when an executor is lost.  Tables that are not read straight from files are
written first; then their draws hold for that copy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlogkit.operators.relational import range_join
from adlogkit.session import stage

#: Draws are whole multiples of 2**-52, which doubles hold exactly.
DRAW_BITS = 52
#: Each pass over the draws narrows the search for the last one taken by this many bits.
BITS_PER_PASS = 12
#: Poisson counts are drawn for means of at most this and added up.
MEAN_PER_DRAW = 8.0


_FILE = "_metadata.file_name"


def _draw_number(seed: int, file: Column) -> Column:
    place = F.xxhash64(F.lit(seed), file, F.col("_metadata.row_index"))
    return F.pmod(place, F.lit(1 << DRAW_BITS))


def stored_draw(seed: int, file: Column | None = None) -> Column:
    """A number in [0, 1) for each row of a stored table, from its file and place there."""
    return _draw_number(seed, F.col(_FILE) if file is None else file) / float(1 << DRAW_BITS)


def _stored(df: DataFrame, stored: bool) -> tuple[DataFrame, Column]:
    """The rows read from files, and what names a file the same way in every run."""
    # A copy's files have random names, but for the number of the task that wrote them.
    return (df, F.col(_FILE)) if stored else (stage(df, "sampled"), F.split_part(F.col(_FILE), F.lit("-"), F.lit(2)))


def _poisson(mean: float, seed: int, file: Column) -> Column:
    """A Poisson count from a row's draws: how many cumulative chances they exceed."""
    parts = max(1, math.ceil(mean / MEAN_PER_DRAW))
    chance, total, limits = math.exp(-mean / parts), 0.0, []
    # The last step from which a draw below 1 could still exceed the total.
    while total + chance > total and total < 1:
        total += chance
        limits.append(total)
        chance *= mean / parts / len(limits)
    steps = F.array(*map(F.lit, limits))

    def count(draw: Column) -> Column:
        return F.size(F.filter(steps, lambda limit: limit <= draw))

    counts = [count(stored_draw(s, file)) for s in range(seed, seed + parts)]
    return sum(counts[1:], counts[0])


def _copies(rows: DataFrame, times: Column) -> DataFrame:
    names = rows.columns
    return rows.select(*names, F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("_copy")).select(*names)


def sample_fraction(df: DataFrame, fraction: float, seed: int, replace: bool = False, stored: bool = False) -> DataFrame:
    """Each row with a chance of ``fraction``, or with replacement ``fraction`` times on average.

    ``stored`` says that ``df`` is read straight from files.
    """
    rows, file = _stored(df, stored)
    return _copies(rows, _poisson(fraction, seed, file)) if replace else rows.where(stored_draw(seed, file) < fraction)


def sample_exact(df: DataFrame, n: int, seed: int, replace: bool = False, stored: bool = False) -> DataFrame:
    """n rows chosen at random (all if there are fewer), or n draws with replacement.

    Without replacement the rows with the n smallest draws are taken; with it, n
    places of the table are drawn and a row comes once for each draw of its
    place.  No task holds the whole sample.  ``stored`` says that ``df`` is a whole
    table read straight from files.
    """
    rows, file = _stored(df, stored)
    return _drawn_places(rows, n, seed) if replace else _smallest_draws(rows, n, _draw_number(seed, file))


def _smallest_draws(rows: DataFrame, n: int, draw: Column) -> DataFrame:
    """Rows up to the n-th smallest draw, which is found by counting draws in ever finer steps."""
    low, bits, wanted = 0, DRAW_BITS, n
    while bits:
        bits = max(0, bits - BITS_PER_PASS)
        step = F.shiftright(draw - low, bits)
        counts = rows.where((draw >= low) & (step < 1 << BITS_PER_PASS)).groupBy(step.alias("step")).count().orderBy("step").collect()
        for row in counts:
            if wanted < row["count"]:
                low += row["step"] << bits
                break
            wanted -= row["count"]
        else:
            # Everything counted is wanted: the table is no larger than the sample.
            return rows if low == 0 else rows.where(step < 1 << BITS_PER_PASS)
        if wanted == 0:
            return rows.where(draw < low)
    # Rows that share the last draw taken; of these any will do.
    return rows.where(draw < low).unionAll(rows.where(draw == low).limit(wanted))


def _drawn_places(rows: DataFrame, n: int, seed: int) -> DataFrame:
    spark, names = rows.sparkSession, rows.columns
    files = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("size"))
    # One line a file: numbering them on the driver needs no window over one task.
    ends, total = [], 0
    for file, size in sorted(files.collect()):
        ends.append((file, total, total + size - 1))
        total += size
    if not total:
        return rows
    ranges = spark.createDataFrame(ends, "file string, first long, last long")
    drawn = spark.range(n).groupBy(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(total)).alias("at")).agg(F.count(F.lit(1)).alias("times"))
    places = range_join(drawn, ranges, "at", "first", "last").select(
        F.col("file").alias("_file"), (F.col("at") - F.col("first")).alias("_row"), F.col("times").alias("_times")
    )
    placed = rows.select(*names, F.col("_metadata.file_path").alias("_in_file"), F.col("_metadata.row_index").alias("_at_row"))
    hit = placed.join(places, (F.col("_in_file") == F.col("_file")) & (F.col("_at_row") == F.col("_row")))
    return _copies(hit, F.col("_times")).select(*names)
