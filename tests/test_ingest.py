"""Landing files from an origin folder: statuses, idempotence, backfill years."""

from __future__ import annotations

import datetime
import os

import pytest

T = datetime.datetime


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def test_zone_seed_csv_keeps_text(spark, scratch):
    from cabflow.sources.seeds import read_csv_seed

    root = _local(scratch)
    os.makedirs(root, exist_ok=True)
    path = os.path.join(root, "zones.csv")
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n1,"EWR","Newark Airport","EWR"\n264,"Unknown","N/A","N/A"\n265,"N/A","Outside, far",""\n')
    rows = [tuple(r) for r in read_csv_seed(spark, path).orderBy("locationid").collect()]
    assert rows == [(1, "EWR", "Newark Airport", "EWR"), (264, "Unknown", "N/A", "N/A"), (265, "N/A", "Outside, far", None)]


def test_command_line_runs_a_job_and_writes_parquet(spark, sf001, scratch, capsys):
    from cabflow import run

    assert "business_performance" in run.job_names() and "build_all_models" in run.job_names()
    assert run.main(["--list"], spark=spark) == 0
    assert "stage_trips" in capsys.readouterr().out
    out = f"{scratch}/bp"
    assert run.main(["business_performance", sf001, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == jobs_count(spark, sf001)


def jobs_count(spark, d):
    from cabflow import jobs

    return jobs.business_performance(spark, d).count()
