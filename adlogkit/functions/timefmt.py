"""Parsing the time formats found in the logs.  All times are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlogkit.functions.text import col_of

# Compact form used by the search, access and tower logs: 20260301001613.
COMPACT_FORMAT = "yyyyMMddHHmmss"
# Form of the ad log's requestdate: 2026-03-01 00:16:13.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_compact(c: Column | str) -> Column:
    """yyyyMMddHHmmss text to a timestamp, NULL when it does not parse."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{14}\z"), F.try_to_timestamp(c, F.lit(COMPACT_FORMAT)))


def parse_datetime(c: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss text to a timestamp, NULL when it does not parse."""
    c = col_of(c)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(c, F.lit(DATETIME_FORMAT)),
    )


def from_epoch_millis(c: Column | str) -> Column:
    return F.timestamp_millis(col_of(c))


def day_key(ts: Column | str) -> Column:
    """The UTC date of a timestamp as 8-digit text, such as 20260303."""
    return F.date_format(col_of(ts), "yyyyMMdd")


def seconds(ts: Column | str) -> Column:
    return F.unix_timestamp(col_of(ts))
