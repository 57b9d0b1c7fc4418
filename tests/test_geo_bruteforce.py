"""Business areas, the cache refresh and POI tags against plain Python JSON parsing."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pytest

from adlogkit.plans import geo
from table_compare import data_root, duckdb_rows


def _reply(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict) or "status" not in doc:
        return None
    status = doc["status"]
    if isinstance(status, bool):
        return None
    if isinstance(status, str):
        if not re.fullmatch(r"-?[0-9]+", status):
            return None
        status = int(status)
    if not isinstance(status, int) or status == 0:
        return None
    return doc


def _areas(body):
    doc = _reply(body)
    if doc is None:
        return []
    reg = doc.get("regeocode")
    comp = reg.get("addressComponent") if isinstance(reg, dict) else None
    items = comp.get("businessAreas") if isinstance(comp, dict) else None
    if not isinstance(items, list):
        return []
    return [i["name"] for i in items if isinstance(i, dict) and isinstance(i.get("name"), str)]


def _poi_tags(body):
    doc = _reply(body)
    if doc is None or not isinstance(doc.get("regeocode"), dict):
        return []
    pois = doc["regeocode"].get("pois")
    if not isinstance(pois, list):
        return []
    out = []
    for p in pois:
        if isinstance(p, dict) and isinstance(p.get("type"), str):
            parts = p["type"].split(";")
            while parts and parts[-1] == "" and len(parts) > 1:
                parts.pop()
            if p["type"] and all(x == "" for x in parts):
                parts = []
            out += parts
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replies_and_cache_refresh(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    replies = duckdb_rows(
        data_dir,
        f"SELECT reply_id, fetched_at, body, {geo._geohash_sql('coalesce(try_cast(lon AS DOUBLE), 0.0)', 'coalesce(try_cast(lat AS DOUBLE), 0.0)')} FROM geo_replies",
    )
    got_areas = {r["reply_id"]: r["areas"] for r in geo.business_areas_job(spark, data_dir).collect()}
    assert got_areas == {rid: _areas(body) for rid, _, body, _ in replies}

    got_tags = Counter((r["reply_id"], r["tag"]) for r in geo.tag_poi_types_job(spark, data_dir).collect())
    want_tags = Counter((rid, t) for rid, _, body, _ in replies for t in _poi_tags(body))
    assert got_tags == want_tags

    cells = {r[0] for r in duckdb_rows(data_dir, "SELECT geohash FROM (" + geo.GEOHASH_CELLS_SQL + ")")}
    old = {g: (a.split(",") if a != "" else []) for g, a in duckdb_rows(data_dir, "SELECT geohash, areas FROM area_cache")}
    want = dict(old)
    best = {}
    for rid, fetched, body, cell in replies:
        if cell in cells and cell not in old:
            key = (fetched, -rid)
            if cell not in best or key > best[cell][0]:
                best[cell] = (key, body)
    for cell, (_, body) in best.items():
        names = _areas(body)
        if names:
            want[cell] = names
    got = {r["geohash"]: r["areas"] for r in geo.business_cache_refresh_job(spark, data_dir).collect()}
    assert got == want
