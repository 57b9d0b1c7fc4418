"""Reports on people against plain Python over the stored tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from statistics import median

import pytest

from adlogkit.functions.ids import ID_COLUMNS, ID_PREFIXES
from adlogkit.plans import audience
from adlogkit.plans.profiles import _adlog, identity_resolution_job, user_profiles
from table_compare import data_root, duckdb_rows, normalize_rows

EVENTS_SQL = "SELECT advertisersid, requestmode, iseffective, epoch(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S'))::BIGINT, {} FROM ad_log"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark):
    """The folder, the events with their prefixed ids, and the user of each id."""
    data_dir = os.path.join(data_root(), request.param)
    events = []
    for advertiser, mode, effective, at, *values in duckdb_rows(data_dir, EVENTS_SQL.format(", ".join(ID_COLUMNS))):
        values = [v if v and v.strip() else None for v in values]
        ids = [ID_PREFIXES[k % 5] + v for k, v in enumerate(values) if v]
        events.append((advertiser, mode if effective == 1 else None, at, ids, values))
    return data_dir, events, {r.device_id: r.user_id for r in identity_resolution_job(spark, data_dir).collect()}


def test_reach(spark, log):
    data_dir, events, users = log
    seen = defaultdict(Counter)
    for advertiser, mode, _, ids, _ in events:
        if mode == 2:
            seen[advertiser][users[ids[0]] if ids else None] += 1
    want = []
    for advertiser, counts in seen.items():
        anonymous = counts.pop(None, 0)
        named = sum(counts.values())
        want.append((advertiser, named + anonymous, anonymous, len(counts), named / len(counts) if counts else None))
    assert normalize_rows(map(tuple, audience.advertiser_reach_job(spark, data_dir).collect())) == normalize_rows(want)


def test_audience(spark, log):
    data_dir, events, users = log
    tags = defaultdict(set)
    for r in user_profiles(spark, data_dir, _adlog(spark, data_dir)).where("weight > 0").collect():
        tags[r.tag].add(r.user_id)
    clickers = {users[ids[0]] for _, mode, _, ids, _ in events if mode == 3 and ids}
    share = len(clickers) / len(set(users.values()))
    want = [(t, len(u), len(u & clickers), len(u & clickers) / len(u) / share) for t, u in tags.items()]
    assert normalize_rows(map(tuple, audience.audience_by_tag_job(spark, data_dir).collect())) == normalize_rows(want)


def test_attribution(spark, log):
    data_dir, events, users = log
    shown, delays = defaultdict(list), defaultdict(list)
    known = [(a, mode, at, users[ids[0]]) for a, mode, at, ids, _ in events if ids and at is not None]
    for advertiser, mode, at, user in known:
        if mode == 2:
            shown[advertiser, user].append(at)
    for advertiser, mode, at, user in known:
        if mode == 3:
            delays[advertiser].append(min((at - t for t in shown[advertiser, user] if t <= at), default=None))
    want = []
    for advertiser, found in delays.items():
        credited = [d for d in found if d is not None]
        want.append((advertiser, len(found), len(credited), float(median(credited)) if credited else None))
    assert normalize_rows(map(tuple, audience.click_attribution_job(spark, data_dir).collect())) == normalize_rows(want)


def test_shared_ids(spark, log):
    data_dir, events, _ = log
    values, carried = defaultdict(set), Counter()
    for *_, ids, columns in events:
        for device_id in set(ids):
            carried[device_id] += 1
            for k, v in enumerate(columns):
                if v:
                    values[device_id, k].add(v)
    most = Counter()
    for (device_id, _), found in values.items():
        most[device_id] = max(most[device_id], len(found))
    want = sorted((i, n, carried[i]) for i, n in most.items() if n > 1)
    assert sorted(map(tuple, audience.shared_device_ids_job(spark, data_dir).collect())) == want


def test_reports_on_an_empty_log(spark):
    fields = ", ".join(["advertisersid int, requestmode int, iseffective int, requestdate string", *(f"{c} string" for c in ID_COLUMNS)])
    empty = spark.createDataFrame([], fields)
    assert [f(empty).count() for f in (audience.advertiser_reach, audience.click_attribution, audience.shared_device_ids)] == [0, 0, 0]
