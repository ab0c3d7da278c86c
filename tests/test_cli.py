"""The command line runs jobs and the monitor and prints a JSON summary."""

from __future__ import annotations

import json

import pytest

from growthwatch.__main__ import main
from growthwatch.session import OUTPUT_ROOT_KEY


@pytest.fixture(autouse=True)
def keep_output_root(spark):
    before = spark.conf.get(OUTPUT_ROOT_KEY)
    yield
    spark.conf.set(OUTPUT_ROOT_KEY, before)


def test_job_command(spark, sf001, capsys, scratch):
    assert main(["--output-root", scratch, "job", "shared_tax_ids", "--data", sf001]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary == {"command": "job", "job": "shared_tax_ids", "rows": 0}


def test_monitor_command(spark, sf001, capsys, scratch):
    args = ["--output-root", scratch, "monitor", "--data", sf001, "--month", "2026-11", "--metrics", "purchases", "--persist", "all", "--threshold", "0.30", "--codes", "8,9"]
    assert main(args) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    counts = summary["counts"]
    assert summary["month"] == "2026-11"
    assert counts["measured"] == counts["persisted"] + counts["rejected"]


def test_unknown_job(spark, sf001, capsys, scratch):
    assert main(["--output-root", scratch, "job", "no_such_job", "--data", sf001]) == 2
