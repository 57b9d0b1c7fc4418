"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os
import tempfile

import pytest

from adlogkit.__main__ import available_jobs, main
from adlogkit.streaming.searches import read_latest_top
from table_compare import data_root


def test_every_job_is_listed_with_a_description(capsys):
    jobs = available_jobs()
    assert {"funnel_by_region", "user_profiles", "stream_top_searches", "adlog_ingest"} <= set(jobs)
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(line.split(": ", 1)[1] for line in out.strip().splitlines())


def test_run_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="adlogkit-cli-"), "funnel")
    assert main(["run", "funnel_by_region_loose", "--data", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_stream_command_works_off_a_folder(spark):
    base, data = tempfile.mkdtemp(prefix="adlogkit-cli-"), os.path.join(data_root(), "sf0.001", "search_log.parquet")
    spark.read.parquet(data).repartition(3).write.parquet(f"{base}/in")
    main(["stream", "top", "--folder", f"{base}/in", "--per-batch", "1", "--out", f"{base}/top", "--checkpoint", f"{base}/ck", "--k", "4"])
    assert [r.rank for r in read_latest_top(spark, f"{base}/top").orderBy("rank").collect()] == [1, 2, 3, 4]
    with pytest.raises(SystemExit):
        main(["stream", "top", "--servers", "broker:9092", "--out", f"{base}/top", "--checkpoint", f"{base}/ck"])
