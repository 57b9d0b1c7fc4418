"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adlogkit.functions.geo import geohash, ipv4_number
from adlogkit.functions.ids import NO_USER_ID, prefixed_ids, primary_user_id
from adlogkit.functions.text import is_blank, split_drop_trailing, split_on_whitespace_chars
from adlogkit.functions.timefmt import parse_compact, parse_datetime
from adlogkit.sources.adlog import ADLOG_FIELDS, ingest_adlog, lenient_double, lenient_int
from adlogkit.sources.writers import decimal_text


def _values(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_detection(spark):
    got = _values(spark, [None, "", " ", "\t", " x ", "x"], is_blank)
    assert got == [True, True, True, True, False, False]


def test_split_drops_only_trailing_empty_pieces(spark):
    got = _values(spark, ["a b", "a  b", " a", "a b  ", "   ", "", "ab", None], lambda c: split_drop_trailing(c, " "))
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], ["a", "b"], [], [""], ["ab"], None]


def test_split_on_pipe(spark):
    got = _values(spark, ["a|b||", "|a", "||"], lambda c: split_drop_trailing(c, "|"))
    assert got == [["a", "b"], ["", "a"], []]


def test_split_on_each_whitespace_keeps_empty_fields(spark):
    got = _values(spark, ["a\tb  c"], split_on_whitespace_chars)
    assert got == [["a", "b", "", "c"]]


def test_lenient_int_edge_cases(spark):
    got = _values(spark, ["7", "+3", " 3", "1.5", "2147483648", "", "-2147483648", "abc"], lenient_int)
    assert got == [7, 3, 0, 0, 0, 0, -2147483648, 0]


def test_lenient_double(spark):
    got = _values(spark, ["2680", "0.013", "abc", "", "-5"], lenient_double)
    assert got == [2680.0, 0.013, 0.0, 0.0, -5.0]


def test_ingest_keeps_85_field_lines_only(spark):
    n = len(ADLOG_FIELDS)
    full = ",".join(["1"] * n)
    short = ",".join(["1"] * (n - 1))
    longer = full + ",extra"
    empty_last = ",".join(["1"] * (n - 1)) + ","
    lines = spark.createDataFrame([(full,), (short,), (longer,), (empty_last,), ("",)], "value string")
    rows = ingest_adlog(lines).select("sessionid", "mediatype").collect()
    assert sorted((r[0], r[1]) for r in rows) == [("1", 0), ("1", 1), ("1", 1)]


def test_geohash_known_cells(spark):
    df = spark.createDataFrame([(116.310003, 39.991957), (10.40744, 57.64911), (180.0, 90.0)], "lon double, lat double")
    got = [r[0] for r in df.select(geohash("lon", "lat")).collect()]
    assert got[:2] == ["wx4ew8", "u4pruy"]
    assert got[2] == "zzzzzz"


def test_ipv4_numbers(spark):
    got = _values(spark, ["1.0.1.0", "255.255.255.255", "1.2.3", "256.1.1.1", "", " 1.2.3.4", "0.0.0.0"], ipv4_number)
    assert got == [16777472, 4294967295, None, None, None, None, 0]


def test_time_parsing(spark):
    got = _values(spark, ["20260301001613", "2026030100161", "20260230000000", "abc"], parse_compact)
    assert got[0] == dt.datetime(2026, 3, 1, 0, 16, 13)
    assert got[1:] == [None, None, None]
    got = _values(spark, ["2026-03-01 00:02:22", "", "2026-03-01"], parse_datetime)
    assert got == [dt.datetime(2026, 3, 1, 0, 2, 22), None, None]


def test_decimal_text_has_no_exponent(spark):
    got = _values(spark, [1205.769, 2.0, 0.0001, 12345678.5, 0.0, -3.5, 1e-10], decimal_text, "v double")
    assert got == ["1205.769", "2.0", "0.0001", "12345678.5", "0.0", "-3.5", "0.0000000001"]


def test_user_ids_priority_prefix_and_dedup(spark):
    from adlogkit.functions.ids import ID_COLUMNS

    blank = {c: "" for c in ID_COLUMNS}
    rows = [
        {**blank, "mac": "m1", "idfamd5": "h1", "imeisha1": "\t"},
        {**blank, "imei": "x", "imeimd5": "x"},
        blank,
    ]
    # Each hash column here gets made-up values; prefixes repeat per group.
    df = spark.createDataFrame([tuple(r[c] for c in ID_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in ID_COLUMNS))
    got = df.select(prefixed_ids().alias("ids"), primary_user_id().alias("uid")).collect()
    assert got[0]["ids"] == ["MCm1", "IDh1"] and got[0]["uid"] == "MCm1"
    assert got[1]["ids"] == ["IMx"] and got[1]["uid"] == "IMx"
    assert got[2]["ids"] == [] and got[2]["uid"] == NO_USER_ID


def test_ids_of_unicode_blanks_are_no_ids(spark):
    from adlogkit.functions.ids import ID_COLUMNS

    rows = [("\u3000", "\u2003\t", "x"), ("\u3000 a", None, ""), ("", " ", "\u2028")]
    columns = [F.col(c) if c in ("imei", "mac", "idfa") else F.lit("").alias(c) for c in ID_COLUMNS]
    df = spark.createDataFrame(rows, "imei string, mac string, idfa string").select(*columns)
    assert [tuple(r) for r in df.select(prefixed_ids(), primary_user_id()).collect()] == [(["IDx"], "IDx"), (["IM\u3000 a"], "IM\u3000 a"), ([], NO_USER_ID)]
