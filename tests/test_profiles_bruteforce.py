"""Identity resolution and profiles against a plain union-find over the stored tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from adlogkit.plans.profiles import (
    EVENT_IDS_AND_TAGS_SQL,
    identity_resolution_job,
    profile_store_day_upsert_job,
    rolling_user_profiles_job,
    user_profiles,
)
from adlogkit.plans.profiles import _adlog as profile_input
from table_compare import data_root, duckdb_rows


def _expected(data_dir, day=None, dated=False):
    rows = duckdb_rows(data_dir, EVENT_IDS_AND_TAGS_SQL)
    events = [e[:3] for e in rows if (day is None or e[3] == day) and not (dated and e[3] is None)]
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, ids, _ in events:
        for i in ids:
            find(i)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                # Keep the smallest id (binary order) as the root.
                lo, hi = sorted([a, b], key=lambda s: s.encode())
                parent[hi] = lo
    users = {i: find(i) for i in parent}
    weights: Counter = Counter()
    for _, ids, tags in events:
        if ids:
            for t in tags:
                weights[(users[ids[0]], t)] += 1
    for i, u in users.items():
        weights[(u, i)] += 0
    return users, weights


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_resolution_and_profiles(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    users, weights = _expected(data_dir)
    got_users = {r["device_id"]: r["user_id"] for r in identity_resolution_job(spark, data_dir).collect()}
    assert got_users == users
    prof = user_profiles(spark, data_dir, profile_input(spark, data_dir)).collect()
    got = {(r["user_id"], r["tag"]): r["weight"] for r in prof}
    assert len(got) == len(prof)
    assert got == dict(weights)


def test_profile_store_equals_union_of_daily_profiles(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    days = sorted({e[3] for e in duckdb_rows(data_dir, EVENT_IDS_AND_TAGS_SQL) if e[3] is not None})
    want = {}
    for day in days:
        _, weights = _expected(data_dir, day)
        for (user, tag), w in weights.items():
            want[(day, user, tag)] = w
    rows = profile_store_day_upsert_job(spark, data_dir).collect()
    got = {(r["day"], r["user_id"], r["tag"]): r["weight"] for r in rows}
    assert len(got) == len(rows)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_profiles_equal_those_of_all_days(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    users, weights = _expected(data_dir, dated=True)
    last = {}
    for _, ids, tags, day in duckdb_rows(data_dir, EVENT_IDS_AND_TAGS_SQL):
        if day is not None and ids:
            for tag in [*ids, *tags]:
                key = users[ids[0]], tag
                last[key] = max(day, last.get(key, day))
    rows = rolling_user_profiles_job(spark, data_dir).collect()
    assert len(rows) == len(weights)
    assert {(r.user_id, r.tag): (r.weight, r.last_day) for r in rows} == {k: (w, last[k]) for k, w in weights.items()}
