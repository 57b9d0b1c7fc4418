"""Job semantics on small tables built here, with the odd rows the logs contain."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlogkit.functions.ids import ID_COLUMNS
from adlogkit.plans.funnel import LOOSE, STRICT, funnel_lines, funnel_report
from adlogkit.plans.geo import poi_type_tags, reply_areas
from adlogkit.plans.profiles import read_profiles, resolve_identities, store_profiles, user_profiles, with_ids
from adlogkit.plans.tags import apply_taggers, ad_slot_tags, keyword_tags
from adlogkit.plans.towers import dwell_time
from adlogkit.plans.words import document_lines, word_count, words_per_line
from adlogkit.sources import writers

FUNNEL_SCHEMA = (
    "provincename string, cityname string, requestmode int, processnode int, iseffective int, "
    "isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double"
)


def test_strict_and_loose_funnels_differ_where_documented(spark):
    rows = [
        ("p", "c", 1, 4, 0, 0, 0, 0, 0, 0.0, 0.0),
        ("p", "c", 2, 0, 1, 1, 0, 1, 5, 2000.0, 3000.0),
    ]
    df = spark.createDataFrame(rows, FUNNEL_SCHEMA)
    strict = funnel_report(df, ["provincename", "cityname"], STRICT).first().asDict()
    loose = funnel_report(df, ["provincename", "cityname"], LOOSE).first().asDict()
    assert (strict["raw_requests"], strict["valid_requests"], strict["ad_requests"]) == (0, 0, 0)
    assert (loose["raw_requests"], loose["valid_requests"], loose["ad_requests"]) == (1, 1, 0)
    assert strict["wins"] == 0 and strict["win_spend"] == 0.0
    assert loose["wins"] == 1 and loose["win_spend"] == 2.0 and loose["ad_payment"] == 3.0
    assert strict["impressions"] == 1


def test_funnel_text_lines(spark):
    rows = [("广东", "", 1, 3, 1, 1, 1, 1, 1, 1500.0, 12.5)]
    df = spark.createDataFrame(rows, FUNNEL_SCHEMA)
    report = funnel_report(df, ["provincename", "cityname"], STRICT)
    line = funnel_lines(report, ["provincename", "cityname"]).first()["value"]
    assert line == "广东,,1,1,1,0,0,1,1,1.5,0.0125"


def test_dwell_time_seconds_and_raw(spark):
    rows = [
        ("p1", "20160327082400", "s", "1"),
        ("p1", "20160327170000", "s", "0"),
        ("p2", "20160327082400", "s", "1"),
        ("p2", "bad", "s", "0"),
        ("p3", "20160327082400", "s", "1"),
        ("p3", "20160327090000", "s", "2"),
        ("p3", "20160327090000", "s", "2"),
    ]
    df = spark.createDataFrame(rows, "phone string, ts string, station string, event_type string")
    got = {r["phone"]: (r["dwell"], r["raw_dwell"]) for r in dwell_time(df).collect()}
    assert got["p1"] == (30960, 87600)
    assert got["p2"] == (None, -20160327082400)
    assert got["p3"][0] is None


def test_ad_slot_and_keyword_tags(spark):
    rows = [("e1", 0, ""), ("e2", 9, "banner"), ("e3", 10, " "), ("e4", 123, None)]
    df = spark.createDataFrame(rows, "sessionid string, adspacetype int, adspacetypename string")
    tags = sorted((r[0], r[1]) for r in apply_taggers(df, [ad_slot_tags()], ["sessionid"], None).collect())
    assert tags == [("e2", "LC09"), ("e2", "LNbanner"), ("e3", "LC10"), ("e4", "LC123")]
    kw = spark.createDataFrame([("e", "ab|abc|abc|abcdefgh|abcdefghi|stop"), ("n", None)], "sessionid string, keywords string")
    stops = spark.createDataFrame([("stop",), (" abc",)], "word string")
    got = sorted(r["tag"] for r in apply_taggers(kw, [keyword_tags()], ["sessionid"], stops).collect())
    assert got == ["Kabc", "Kabc", "Kabcdefgh"]


def _events(spark, id_sets, extra=None):
    rows = []
    for i, ids in enumerate(id_sets):
        r = {c: "" for c in ID_COLUMNS}
        r.update(ids)
        rows.append(tuple([f"s{i}"] + [r[c] for c in ID_COLUMNS]))
    schema = "sessionid string, " + ", ".join(f"{c} string" for c in ID_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_identity_resolution_links_shared_ids(spark):
    # Made-up device ids for the test.
    df = _events(spark, [{"imei": "a", "mac": "b"}, {"mac": "b", "idfa": "c"}, {"imei": "d"}, {}])
    got = {r["device_id"]: r["user_id"] for r in resolve_identities(with_ids(df)).collect()}
    assert got == {"IMa": "IDc", "MCb": "IDc", "IDc": "IDc", "IMd": "IMd"}


@pytest.fixture()
def tiny_dims(spark):
    folder = tempfile.mkdtemp(prefix="adlogkit-dims-")
    # A made-up one-app dictionary and stop-word list.
    spark.createDataFrame([("1\tName\tc\tpkg\tA1\tu",)], "value string").write.parquet(os.path.join(folder, "app_dict.parquet"))
    spark.createDataFrame([("stop",)], "word string").write.parquet(os.path.join(folder, "stop_words.parquet"))
    return folder


def _tag_columns(df):
    defaults = {
        "adspacetype": F.lit(0), "adspacetypename": F.lit(""), "appid": F.lit("A1"), "appname": F.lit(""),
        "client": F.lit(1), "networkmannername": F.lit("Wifi"), "ispname": F.lit(""), "keywords": F.lit(None).cast("string"),
        "provincename": F.lit(""), "cityname": F.lit(""),
    }
    return df.select("*", *[v.alias(k) for k, v in defaults.items()])


def test_user_profiles_count_each_event_once(spark, tiny_dims):
    df = _tag_columns(_events(spark, [{"imei": "a", "mac": "b"}, {"mac": "b", "idfa": "c"}, {"imei": "d"}, {}]))
    prof = {(r["user_id"], r["tag"]): r["weight"] for r in user_profiles(spark, tiny_dims, df).collect()}
    assert prof[("IDc", "APPName")] == 2
    assert prof[("IMd", "APPName")] == 1
    assert prof[("IDc", "IMa")] == 0 and prof[("IDc", "MCb")] == 0
    assert prof[("IDc", "D00010001")] == 2
    assert {u for u, _ in prof} == {"IDc", "IMd"}


def test_profile_store_replaces_only_rerun_day(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="adlogkit-store-"), "profiles")
    day1 = spark.createDataFrame([("2026-03-01", "u", "t", 1), ("2026-03-02", "u", "t", 2)], "day string, user_id string, tag string, weight long").withColumn("day", F.to_date("day"))
    store_profiles(day1, path)
    rerun = spark.createDataFrame([("2026-03-02", "u", "t", 5)], "day string, user_id string, tag string, weight long").withColumn("day", F.to_date("day"))
    before = read_profiles(spark, path)
    store_profiles(rerun, path)
    store_profiles(rerun, path)
    # A reader that began before the rerun still sees the whole old state.
    assert sorted(r["weight"] for r in before.collect()) == [1, 2]
    got = sorted((str(r["day"]), r["weight"]) for r in read_profiles(spark, path).collect())
    assert got == [("2026-03-01", 1), ("2026-03-02", 5)]


def test_reply_parsing(spark):
    # Made-up geocoder replies: valid, failed status, truncated, empty regeocode.
    bodies = [
        (1, '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[],{"name":"x"},{"id":2}]},"pois":[{"type":"a;b;"},"s",{"type":"c"}]}}'),
        (2, '{"status":0,"regeocode":{"addressComponent":{"businessAreas":[{"name":"y"}]}}}'),
        (3, '{"status":1,"regeocode":{"addre'),
        (4, '{"status":1,"regeocode":[]}'),
    ]
    df = spark.createDataFrame(bodies, "reply_id long, body string")
    areas = {r[0]: r[1] for r in df.select("reply_id", reply_areas(F.col("body"))).collect()}
    assert areas == {1: ["x"], 2: [], 3: [], 4: []}
    tags = sorted((r["reply_id"], r["tag"]) for r in poi_type_tags(df).collect())
    assert tags == [(1, "a"), (1, "b"), (1, "c")]


def test_words_per_line_rules(spark):
    docs = spark.createDataFrame([(1, "a b  c\n\n   \nx  ")], "doc_id long, text string")
    lines = document_lines(docs)
    got = sorted((r["line_no"], r["n_words"]) for r in words_per_line(lines).collect())
    assert got == [(1, 4), (2, 1), (3, 0), (4, 1)]
    counts = {r["word"]: r["n"] for r in word_count(lines).collect()}
    assert counts == {"a": 1, "b": 1, "": 2, "c": 1, "x": 1}


def test_file_roundtrips_keep_text_and_nulls(spark):
    # Made-up click rows with awkward text.
    rows = [
        (1, 'a,"b"', None, "u\n1", ""),
        (2, "上海", "", " spaced ", "ad_1"),
        (3, None, "c", "u3", "x\\y"),
    ]
    schema = "ts bigint, province string, city string, user_id string, ad_id string"
    df = spark.createDataFrame(rows, schema)
    base = tempfile.mkdtemp(prefix="adlogkit-files-")
    csv_back = writers.csv_roundtrip(df, os.path.join(base, "csv"), schema)
    assert sorted(map(tuple, csv_back.collect()), key=repr) == sorted(rows, key=repr)
    json_back = writers.json_roundtrip(df, os.path.join(base, "json")).select(*df.columns)
    assert sorted(map(tuple, json_back.collect()), key=repr) == sorted(rows, key=repr)
    pq_back = writers.parquet_roundtrip(df, os.path.join(base, "pq"))
    assert sorted(map(tuple, pq_back.collect()), key=repr) == sorted(rows, key=repr)


def test_save_modes(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="adlogkit-modes-"), "t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert writers.save(df, target, "errorifexists")
    assert not writers.save(df, target, "errorifexists")
    writers.save(df, target, "append")
    writers.save(df, target, "ignore")
    assert spark.read.parquet(target).count() == 4
    writers.save(df.limit(1), target, "overwrite")
    assert spark.read.parquet(target).count() == 1


def test_funnel_text_report_reads_back_as_the_funnel(spark):
    from adlogkit.plans.funnel import FUNNEL_BY_REGION_SQL, funnel_text_report_job
    from table_compare import data_root, duckdb_rows

    data_dir = os.path.join(data_root(), "sf0.01")
    lines = [r["value"] for r in funnel_text_report_job(spark, data_dir).collect()]
    want = {(r[0], r[1]): r[2:] for r in duckdb_rows(data_dir, FUNNEL_BY_REGION_SQL)}
    plain = [ln for ln in lines if ln.count(",") == 10]
    assert len(lines) == len(want)
    for ln in plain:
        f = ln.split(",")
        key = (f[0], f[1])
        counts = tuple(int(x) for x in f[2:9])
        assert counts == tuple(want[key][:7])
        for got, exp in zip(f[9:], want[key][7:]):
            assert "e" not in got.lower()
            assert abs(float(got) - exp) <= 1e-9 * max(1.0, abs(exp))


def test_excluded_placeholder_ids_do_not_merge_users(spark):
    # Made-up device ids; "0000" plays a placeholder shared by two devices.
    df = _events(spark, [{"imei": "0000", "mac": "a"}, {"imei": "0000", "mac": "b"}])
    merged = {r["user_id"] for r in resolve_identities(with_ids(df)).collect()}
    assert len(merged) == 1
    apart = {r["device_id"]: r["user_id"] for r in resolve_identities(with_ids(df, exclude=["IM0000"])).collect()}
    assert apart == {"MCa": "MCa", "MCb": "MCb"}


def test_hour_in_a_time_zone(spark):
    from adlogkit.plans.clicks import with_hour

    df = spark.createDataFrame([(1772323507785,)], "ts long")
    assert with_hour(df).first()["hour"] == 0
    assert with_hour(df, "Asia/Shanghai").first()["hour"] == 8


def test_profiles_can_include_business_areas(spark, tiny_dims):
    df = _tag_columns(_events(spark, [{"imei": "a"}, {"imei": "a"}, {"imei": "b"}]))
    df = df.withColumn("long", F.lit("116.310003")).withColumn("lat", F.lit("39.991957"))
    # Made-up area names for the test's cell.
    cache = spark.createDataFrame([("wx4ew8", ["Zhongguancun", "Haidian"])], "geohash string, areas array<string>")
    prof = {(r["user_id"], r["tag"]): r["weight"] for r in user_profiles(spark, tiny_dims, df, area_cache=cache).collect()}
    assert prof[("IMa", "Zhongguancun")] == 2 and prof[("IMb", "Haidian")] == 1
    plain = {(r["user_id"], r["tag"]) for r in user_profiles(spark, tiny_dims, df).collect()}
    assert ("IMa", "Zhongguancun") not in plain
