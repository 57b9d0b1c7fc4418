"""Each job with an expected-result SQL constant returns exactly what DuckDB computes."""

from __future__ import annotations

import importlib
import os

import pytest

from table_compare import assert_same_rows, data_root

MODULES = [
    "adlogkit.plans.funnel",
    "adlogkit.plans.apps",
    "adlogkit.plans.adlog_reports",
    "adlogkit.plans.clicks",
    "adlogkit.plans.web",
    "adlogkit.plans.towers",
    "adlogkit.plans.words",
    "adlogkit.plans.tags",
    "adlogkit.plans.profiles",
    "adlogkit.plans.geo",
    "adlogkit.plans.dimensions",
    "adlogkit.plans.user_functions",
    "adlogkit.sources.adlog",
    "adlogkit.streaming.searches",
]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower() + "_job", None)
                if job is not None:
                    out.append(pytest.param(job, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_expected_sql(spark, job, sql, scale):
    data_dir = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
