"""Physical plan checks: built-in expressions only, no cartesian products,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from growthwatch.jobs import analysis, extracts, history, monitoring, registry
from growthwatch.jobs.params import Tables
from growthwatch.operators.analytics import backfill_rows, headcount_history

PURE_JOBS = [
    monitoring.growth_comparison,
    monitoring.alerts_both_rules,
    monitoring.three_metric_overview,
    analysis.monthly_growth_series,
    analysis.growth_streaks,
    analysis.alert_threshold_backtest,
    analysis.sales_to_purchases_ratio,
    analysis.approx_invoice_counts,
    history.snapshot_baselines,
    extracts.active_headcount,
    extracts.headcount_ranking,
    registry.registry_diff,
    registry.tax_id_company_groups,
]


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{job.__name__}: {node}"


def test_date_range_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(monitoring.growth_comparison(spark, sf001))
    scan = [line for line in plan.splitlines() if "purchase.parquet" in line][0]
    pushed = scan[scan.index("PushedFilters:"):]
    assert "GreaterThanOrEqual(doc_date,2026-11-01)" in pushed and "LessThanOrEqual(doc_date,2026-11-30)" in pushed
    assert "ReadSchema: struct<company_id:bigint,doc_date:date,amount:decimal(18,2)>" in scan


def test_history_cut_reaches_the_scan(spark, sf001):
    plan = _plan(history.snapshot_baselines(spark, sf001))
    scan = [line for line in plan.splitlines() if "snapshot.parquet" in line][0]
    pushed = scan[scan.index("PushedFilters:"):]
    assert "LessThan(snapshot_ts,2026-12-01T00:00)" in pushed and "EqualTo(metric,purchases)" in pushed


def test_headcount_history_scans_employees_once(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(headcount_history(t.employee, t.employee_leave, t.company, "2026-01-01", "2026-10-31"))
    assert sum("employee.parquet" in line for line in plan.splitlines()) == 1


def test_backfill_range_reaches_the_scan(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(backfill_rows(t.purchase, t.company, "purchases", "2026-01-01", "2026-10-31"))
    scan = [line for line in plan.splitlines() if "purchase.parquet" in line]
    assert len(scan) == 1 and "GreaterThanOrEqual(doc_date,2026-01-01)" in scan[0]
