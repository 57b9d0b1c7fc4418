"""Empty inputs and a few rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from datetime import date

from pyspark.sql import functions as F

from adlogkit.operators.aggregates import approx_mean, describe_columns, seeded_fold_global
from adlogkit.operators.graph import connected_components
from adlogkit.operators.relational import row_index
from adlogkit.operators.samples import sample_exact
from adlogkit.plans.clicks import top_ads
from adlogkit.plans.funnel import STRICT, funnel_report
from adlogkit.plans.geo import poi_type_tags, reply_areas
from adlogkit.plans.payments import weekly_avg_close
from adlogkit.plans.profiles import read_profiles, store_profiles
from adlogkit.plans.tags import apply_taggers, keyword_tags
from adlogkit.plans.towers import dwell_time
from adlogkit.plans.words import document_lines, word_count
from adlogkit.sources.writers import csv_roundtrip
from test_jobs import FUNNEL_SCHEMA


def test_empty_inputs(spark):
    empty_funnel = spark.createDataFrame([], FUNNEL_SCHEMA)
    assert funnel_report(empty_funnel, ["provincename"], STRICT).count() == 0
    assert top_ads(spark.createDataFrame([], "province string, ad_id string"), ["province"]).count() == 0
    assert dwell_time(spark.createDataFrame([], "phone string, ts string, station string, event_type string")).count() == 0
    assert word_count(document_lines(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
    assert row_index(spark.createDataFrame([], "k long"), ["k"]).count() == 0
    assert sample_exact(spark.createDataFrame([], "k long"), 10, 1).count() == 0
    assert sample_exact(spark.createDataFrame([], "k long"), 10, 1, replace=True).count() == 0
    mean = approx_mean(spark.createDataFrame([], "x double"), "x").first()
    assert mean["mean"] is None
    stats = {r["summary"]: r["x"] for r in describe_columns(spark.createDataFrame([], "x double"), ["x"]).collect()}
    assert stats["count"] == 0.0 and stats["mean"] is None
    buckets = spark.createDataFrame([(d,) for d in range(7)], "b int")
    folds = seeded_fold_global(spark.createDataFrame([], "b int, v long"), buckets, "b", "v", 100).first()
    assert (folds["fold_sum"], folds["max_sum"]) == (800, 800)
    lonely = connected_components(spark.createDataFrame([(1,), (2,)], "id long"), spark.createDataFrame([], "src long, dst long"))
    assert sorted(map(tuple, lonely.collect())) == [(1, 1), (2, 2)]


def test_iso_week_numbers_group_across_years(spark):
    prices = spark.createDataFrame(
        [(dt.date(1999, 1, 1), 10.0), (dt.date(1999, 1, 4), 20.0), (dt.date(1999, 12, 31), 30.0), (dt.date(1998, 12, 31), 99.0)],
        "date date, close double",
    )
    got = {r["week"]: r["avg_close"] for r in weekly_avg_close(prices, 1999).collect()}
    assert got == {53: 10.0, 1: 20.0, 52: 30.0}


def test_keyword_length_counts_characters_not_code_units(spark):
    # Made-up keywords: three emoji are three characters (six UTF-16 units).
    df = spark.createDataFrame([("e", "\U0001F600\U0001F600\U0001F600|ab|\U0001F600\U0001F600")], "sessionid string, keywords string")
    got = [r["tag"] for r in apply_taggers(df, [keyword_tags()], ["sessionid"], None).collect()]
    assert got == ["K\U0001F600\U0001F600\U0001F600"]


def test_geocoder_replies_are_read_by_type(spark):
    # Made-up replies.
    def area(item, status='"1"', tail=""):
        return f'{{"status":{status},"regeocode":{{"addressComponent":{{"businessAreas":[{item}]}}}}}}{tail}'

    cases = [
        (area('{"name":"a"},{"name":"b"}'), ["a", "b"]),
        (area('{"name":5,"x":{"name":"inner"}}'), []),
        (area('"{\\"name\\":\\"text\\"}",{"name":"a"},null,[]'), ["a"]),
        (area('{"name":"a"}', tail=" more"), []),
        (area('{"name":"a"}', tail="}"), []),
        (area('{"name":"a"}', tail="]"), []),
        (area('{"name":"a"}', tail=" \n"), ["a"]),
        (area('{"name":"a"}', status="0"), []),
        (area('{"name":"a"}', status="1"), ["a"]),
        (None, []),
        ("", []),
    ]
    rows = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(cases)], "reply_id long, body string")
    got = rows.select("reply_id", reply_areas(F.col("body"))).orderBy("reply_id").collect()
    assert [r[1] for r in got] == [want for _, want in cases]
    pois = '{"status":1,"regeocode":{"pois":[{"type":""},{"type":"x;;y;;"},{"type":7}]}}'
    tags = poi_type_tags(spark.createDataFrame([(1, pois)], "reply_id long, body string"))
    assert [r.tag for r in tags.collect()] == ["x", "", "y"]


def test_csv_keeps_control_characters(spark, tmp_path):
    texts = ["a\rb", "a\nb", "a\r\nb", "\u0000", "", None, ' "q", ']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string")
    got = csv_roundtrip(df, str(tmp_path / "csv"), df.schema).orderBy("i").collect()
    assert [r.x for r in got] == texts


def test_a_rerun_without_rows_empties_its_day(spark, tmp_path):
    first, second = date(2026, 3, 3), date(2026, 3, 4)
    rows = [(first, "u", "t", 1), (second, "u", "t", 1)]
    df = spark.createDataFrame(rows, "day date, user_id string, tag string, weight long")
    path = str(tmp_path / "profiles")
    store_profiles(df, path)
    store_profiles(df.limit(0), path, days=[second])
    assert [r.day for r in read_profiles(spark, path).collect()] == [first]
