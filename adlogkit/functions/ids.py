"""Device ids of an ad-log event, in priority order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlogkit.functions.text import is_blank

# The fifteen device-id columns, highest priority first: plain ids, then their
# md5 hashes, then their sha1 hashes.
ID_COLUMNS = [
    "imei", "mac", "idfa", "openudid", "androidid",
    "imeimd5", "macmd5", "idfamd5", "openudidmd5", "androididmd5",
    "imeisha1", "macsha1", "idfasha1", "openudidsha1", "androididsha1",
]
# Prefix of each kind of id, repeated for the plain, md5 and sha1 groups.
ID_PREFIXES = ["IM", "MC", "ID", "OD", "AD"]
# User id given to an event without any device id ("other").
NO_USER_ID = "其他"


def _prefixed(position: int, name: str) -> Column:
    prefix = ID_PREFIXES[position % len(ID_PREFIXES)]
    return F.when(~is_blank(name), F.concat(F.lit(prefix), F.col(name)))


def prefixed_ids() -> Column:
    """array<string> of the event's non-blank ids with prefixes, first place kept."""
    parts = [_prefixed(i, name) for i, name in enumerate(ID_COLUMNS)]
    return F.array_distinct(F.array_compact(F.array(*parts)))


def primary_id() -> Column:
    """The event's first non-blank prefixed id, or NULL."""
    return F.coalesce(*[_prefixed(i, name) for i, name in enumerate(ID_COLUMNS)])


def primary_user_id() -> Column:
    return F.coalesce(primary_id(), F.lit(NO_USER_ID))
