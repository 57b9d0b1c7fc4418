"""Geohash and IPv4 arithmetic as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlogkit.functions.text import col_of

# The geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Box of coordinates treated as valid for mainland cells: longitude, latitude.
CHINA_LON = (73.0, 136.0)
CHINA_LAT = (3.0, 53.0)


def lenient_double(c: Column | str) -> Column:
    """Decimal text to double; NULL or unparsable text counts as 0."""
    return F.coalesce(col_of(c).try_cast("double"), F.lit(0.0))


def _grid(value: Column, low: float, span: float, bits: int) -> Column:
    cells = 1 << bits
    idx = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(cells))).cast("long")
    return F.least(F.greatest(idx, F.lit(0)), F.lit(cells - 1))


def geohash(lon: Column | str, lat: Column | str, precision: int = 6) -> Column:
    """Standard geohash text of (lon, lat), longitude taking the first bit.

    The precision*5 bits interleave longitude and latitude bits; each group of
    five bits picks one character of the base-32 alphabet.
    """
    total = precision * 5
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    x = _grid(col_of(lon), -180.0, 360.0, lon_bits)
    y = _grid(col_of(lat), -90.0, 180.0, lat_bits)
    chars = []
    for ch in range(precision):
        value = None
        for k in range(5):
            p = ch * 5 + k
            if p % 2 == 0:
                bit = F.shiftright(x, lon_bits - 1 - p // 2).bitwiseAND(1)
            else:
                bit = F.shiftright(y, lat_bits - 1 - p // 2).bitwiseAND(1)
            term = F.shiftleft(bit, 4 - k)
            value = term if value is None else value.bitwiseOR(term)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (value + 1).cast("int"), 1))
    return F.concat(*chars)


def ipv4_number(ip: Column | str) -> Column:
    """Dotted IPv4 text to its big-endian number, NULL unless valid.

    Valid means four dot-separated decimal parts of 0 to 255, no spaces.
    """
    ip = col_of(ip)
    parts = F.split(ip, r"\.", -1)
    valid = ip.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z")
    octets = [F.try_element_at(parts, F.lit(i + 1)).cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = (
        F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8) + octets[3]
    )
    return F.when(valid & in_range, number)
