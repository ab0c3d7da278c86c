"""The monthly cycle, two-rule messages and the repair of gaps, on hand-made tables and replays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from growthwatch.jobs import history, monitoring
from growthwatch.plans import monitor
from growthwatch.plans.gap_fill import fill_gaps
from growthwatch.plans.monitor import MonitorPaths, MonitorSettings, full_history


def test_cycle_stopped_between_messages_and_snapshots_runs_again(spark, sf001, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    clean = sorted(map(tuple, monitoring.monthly_monitor_cycle(spark, sf001).collect()), key=str)
    with monkeypatch.context() as patched:
        patched.setattr(monitor, "_persist", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            monitoring.monthly_monitor_cycle(spark, sf001)
    assert sorted(map(tuple, monitoring.monthly_monitor_cycle(spark, sf001).collect()), key=str) == clean
    assert {row[-1] for row in clean} == {True, False}


def test_messages_cover_both_rules(spark, sf01):
    found = {row.metric: row for row in monitoring.two_rule_digests(spark, sf01).collect()}
    assert found
    for row in found.values():
        assert row.body.count("<tr>") == 1 + row.alerts_first + row.alerts_last
    only_last = monitoring.two_rule_digests(spark, sf01, {"metric_rules": {"purchases": ("vs_last",)}, "thresholds": {"sales": Decimal("1000000")}}).collect()
    changed = {row.metric: row for row in only_last}
    assert changed["purchases"].alerts_first == 0 and changed["purchases"].alerts_last == found["purchases"].alerts_last
    assert "sales" not in changed or changed["sales"].alerts_last < found["sales"].alerts_last
    with pytest.raises(ValueError, match="does not measure"):
        MonitorSettings("r", "2026-12-01 00:00:00", ("sales",), guarded=("purchases",))


def test_gaps_are_filled_once(spark, scratch):
    day = dt.date
    stamps = [(n, "purchases", "A", Decimal(5), dt.datetime(2026, month, 1)) for n, month in enumerate((2, 3, 6))]
    snapshot = spark.createDataFrame([*stamps, (9, "purchases", "B", None, dt.datetime(2026, 2, 1)), (10, "purchases", "B", None, dt.datetime(2026, 4, 1))], "snapshot_id long, metric string, tax_id string, value decimal(18,2), snapshot_ts timestamp_ntz")
    company = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "company_id long, tax_id string")
    purchase = spark.createDataFrame([(1, day(2026, 3, 5), Decimal(7)), (1, day(2026, 3, 9), Decimal(1)), (2, day(2026, 4, 1), None), (1, day(2026, 5, 1), Decimal(3)), (3, day(2026, 2, 1), Decimal(2))], "company_id long, doc_date date, amount decimal(18,2)")
    registry = spark.createDataFrame([("A",)], "tax_id string")
    paths = MonitorPaths(scratch)

    def repair(run_id: str) -> list[tuple]:
        rows = fill_gaps(spark, full_history(spark, snapshot, paths), {"purchases": purchase}, company, registry, paths, run_id, "2026-12-01 00:00:00")
        return sorted((row.company_id, row.period, row.value, row.snapshot_ts) for row in rows.collect())

    expected = [(1, day(2026, 3, 1), Decimal(8), dt.datetime(2026, 4, 1)), (2, day(2026, 4, 1), None, dt.datetime(2026, 5, 1))]
    assert repair("first") == expected
    assert repair("first") == expected
    assert repair("second") == []
    assert spark.read.parquet(f"{scratch}/rejects/run_id=first").count() == 1


def test_gap_fill_job_repeats_its_rows(spark, sf001):
    first, again = (sorted(map(tuple, history.snapshot_gap_fill(spark, sf001).collect()), key=str) for _ in range(2))
    assert first == again
