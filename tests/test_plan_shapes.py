"""Physical plans have the shape meant for large inputs."""

from __future__ import annotations

import os

import pytest

from adlogkit.plans import (
    adlog_reports,
    apps,
    clicks,
    funnel,
    geo,
    profiles,
    tags,
    towers,
    web,
    words,
)
from adlogkit.sources.tables import read_table
from table_compare import data_root

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny(spark):
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        funnel.funnel_by_region_loose_job,
        funnel.funnel_by_day_job,
        geo.geohash_cell_funnel_job,
        apps.app_traffic_coverage_job,
        adlog_reports.region_hour_grid_job,
        adlog_reports.top2_winprice_by_province_job,
        clicks.top_ads_by_province_hour_job,
        web.ip_province_counts_job,
        web.top_pages_by_host_job,
        towers.top_stations_by_user_job,
        words.word_count_job,
        tags.user_context_tags_job,
        geo.geohash_cells_job,
        geo.tag_poi_types_job,
    ],
)
def test_no_python_in_built_in_jobs(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES)


def test_funnel_reads_only_its_columns_and_shuffles_once(spark, tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    adlog = read_table(spark, tiny, "ad_log")
    report = funnel.funnel_report(adlog, ["provincename", "cityname"], funnel.STRICT)
    plan = _plan(report)
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "sessionid" not in schema and "title" not in schema
    for col in funnel.FUNNEL_COLUMNS:
        assert col in schema
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan or "partial_sum" in plan


def test_range_join_plan_is_an_equi_join(spark, tiny):
    plan = _plan(web.ip_province_counts_job(spark, tiny))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_top_n_limits_each_group_before_the_shuffle(spark, tiny):
    df = clicks.top_ads_by_province_job(spark, tiny)
    df.collect()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan(spark, tiny):
    plan = _plan(adlog_reports.price_range_by_adspace_job(spark, tiny))
    assert "PushedFilters: [IsNotNull(isbid), EqualTo(isbid,1)]" in plan


def test_repeated_addresses_are_dropped_before_they_meet(spark):
    one, two = (spark.createDataFrame([(ip,)] * 3, "ip string") for ip in ("1.1.1.1", "2.2.2.2"))
    plan = web.common_ips(one, two)._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan.split("Join LeftSemi", 1)[1]
    assert below_join.count("Aggregate [ip") == 2


def test_profile_tags_are_shuffled_once(spark, tiny):
    profiles_plan = _plan(profiles.user_profiles(spark, tiny, read_table(spark, tiny, "ad_log")))
    assert len([line for line in profiles_plan.splitlines() if "Exchange hashpartitioning(" in line and " tag#" in line]) == 1
