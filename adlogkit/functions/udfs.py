"""Bringing user Python into jobs: scalar functions, aggregates, batch maps.

Together with ``plans.tags.python_tagger`` these are the only places where
Python code runs inside tasks.  All of them exchange Arrow batches with the
JVM (pandas UDFs, ``mapInPandas``); none works a row at a time.

A user aggregate is mergeable: ``reduce`` folds a batch of rows into partial
states per key, ``merge`` combines partial states of equal keys and
``finish`` turns a state into the result.  Partial states are computed per
partition before the shuffle, so a key holding a third of all rows sends only
one small state row per task, never the whole group to one worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from adlogkit.session import ship_package


def normalize_text(s: pd.Series) -> pd.Series:
    """Upper case with surrounding whitespace removed; None stays None."""
    return s.str.strip().str.upper()


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str):
    """Register a Series-to-Series function under ``name`` for SQL and return it."""
    ship_package(spark)
    udf = pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def register_aggregate(spark: SparkSession, name: str, fn: Callable[[pd.Series], float], return_type: str = "double"):
    """Register a Series-to-scalar pandas function as a SQL aggregate ``name``.

    Spark hands each group to it whole, without partial results, so it suits
    groups of bounded size; for large or skewed groups use ``aggregate`` with
    a ``UserAggregate``, which merges partial states.
    """
    ship_package(spark)
    udf = pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def series_mean(values: pd.Series) -> float:
    """Mean of the non-NULL values, NULL when there are none."""
    return float(values.mean()) if values.notna().any() else None


@dataclass(frozen=True)
class UserAggregate:
    """A mergeable aggregate written in pandas.

    ``inputs`` are the columns ``reduce`` reads; ``state`` is the DDL of the
    partial state columns; ``result`` the DDL of the result column.
    """

    name: str
    inputs: Sequence[str]
    state: str
    result: str
    reduce: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    merge: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    finish: Callable[[pd.DataFrame], pd.Series]


def _ddl_names(ddl: str) -> list[str]:
    return [part.strip().split()[0] for part in ddl.split(",")]


def aggregate(df: DataFrame, keys: Sequence[str], agg: UserAggregate) -> DataFrame:
    """Apply a user aggregate per group of ``keys``: [keys..., agg.name]."""
    ship_package(df.sparkSession)
    keys = list(keys)
    key_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema)
    state_schema = f"{key_types}, {agg.state}" if keys else agg.state
    state_cols = _ddl_names(agg.state)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [agg.reduce(b, keys) for b in batches if len(b)]
        if parts:
            yield agg.merge(pd.concat(parts, ignore_index=True), keys)

    partials = df.select(*keys, *agg.inputs).mapInPandas(partial, state_schema)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        merged = agg.merge(pd.concat(parts, ignore_index=True), keys)
        out = merged[keys].copy() if keys else pd.DataFrame(index=merged.index)
        out[agg.name] = agg.finish(merged[state_cols]).to_numpy()
        yield out

    result_schema = f"{key_types}, {agg.name} {agg.result}" if keys else f"{agg.name} {agg.result}"
    # All partial states of a key meet in one partition, where one vectorized
    # merge handles every key of that partition.
    gathered = partials.repartition(*keys) if keys else partials.coalesce(1)
    return gathered.mapInPandas(final, result_schema)


def _sum_count_merge(states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    if not keys:
        return pd.DataFrame({"sum": [states["sum"].sum()], "count": [states["count"].sum()]})
    return states.groupby(keys, dropna=False, as_index=False)[["sum", "count"]].sum()


def mean_of(column: str, name: str = "mean") -> UserAggregate:
    """Mean of a double column: sum and count of non-NULL values; NULL when none."""

    def reduce(batch: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        v = batch[column].astype("float64")
        frame = batch[keys].copy()
        frame["sum"] = v.fillna(0.0)
        frame["count"] = v.notna().astype("int64")
        return _sum_count_merge(frame, keys)

    def finish(states: pd.DataFrame) -> pd.Series:
        return (states["sum"] / states["count"]).where(states["count"] > 0)

    return UserAggregate(name, [column], "sum double, count bigint", "double", reduce, _sum_count_merge, finish)


def mean_bid_aggregator(name: str = "mean_bid") -> UserAggregate:
    """Over whole bid records: each record with isbid = 1 adds its bid price."""

    def reduce(batch: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        bids = batch[batch["isbid"] == 1]
        frame = bids[keys].copy()
        frame["sum"] = bids["bidprice"].astype("float64")
        frame["count"] = 1
        return _sum_count_merge(frame, keys)

    def finish(states: pd.DataFrame) -> pd.Series:
        return (states["sum"] / states["count"]).where(states["count"] > 0)

    return UserAggregate(
        name, ["isbid", "bidprice"], "sum double, count bigint", "double", reduce, _sum_count_merge, finish
    )


# Whitespace as the JVM counts it, so both parsers agree on blank words.
_BLANK = re.compile("[\t-\r\x1c-\x20\u1680\u2000-\u2006\u2008-\u200a\u2028\u2029\u205f\u3000]*\\Z")
_DIGITS14 = re.compile(r"^[0-9]{14}$")


def _compact_times(text: pd.Series) -> pd.Series:
    """yyyyMMddHHmmss as UTC times of any year; missing where no such time exists."""
    given = pa.array(text, pa.string(), from_pandas=True)
    times = pc.strptime(given, format="%Y%m%d%H%M%S", unit="us", error_is_null=True)
    # Dates and seconds past their end roll over, so only exact round trips count.
    y, m, d, h, mi, s = (f(times) for f in (pc.year, pc.month, pc.day, pc.hour, pc.minute, pc.second))
    number = y
    for part in (m, d, h, mi, s):
        number = pc.add(pc.multiply(number, 100), part)
    same = pc.equal(number, pc.cast(given, pa.int64()))
    return pd.Series(pc.if_else(same, times, None).to_pandas().to_numpy(), index=text.index).dt.tz_localize("UTC")


def parse_search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse tab-separated search records a batch at a time.

    The set-up (split and time parsing rules) is done once per batch, and all
    work is vectorized over the batch.
    """
    for b in batches:
        fields = b["value"].str.split("\t", regex=False)
        n = fields.str.len()
        ts_text = fields.str[0]
        ok_ts = ts_text.str.match(_DIGITS14).fillna(False).astype(bool)
        ts = _compact_times(ts_text.where(ok_ts))
        word = fields.str[2]
        blank = word.isna() | word.fillna("").str.match(_BLANK).astype(bool)
        keep = (n >= 3) & ts.notna() & ~blank
        out = pd.DataFrame(
            {
                "topic": b["topic"][keep],
                "kpartition": b["kpartition"][keep],
                "offset": b["offset"][keep],
                "ts": ts[keep],
                "user_id": fields.str[1][keep],
                "word": word[keep],
                "day": ts_text[keep].str[:8],
            }
        )
        yield out


PARSED_SCHEMA = "topic string, kpartition int, offset bigint, ts timestamp, user_id string, word string, day string"


def map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Transform a partition a batch at a time with a pandas function."""
    ship_package(df.sparkSession)
    return df.mapInPandas(fn, schema)
