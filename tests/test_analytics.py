"""Analyses on hand-made rows: streaks, late postings, workforce flow, backtest."""

from __future__ import annotations

from decimal import Decimal

from growthwatch.operators import analytics
from tests.frames import frame

COMPANY = "company_id bigint, tax_id string"
FACT = "company_id bigint, doc_date date, posted_ts timestamp_ntz, amount decimal(18,2)"


def test_longest_streak_and_its_latest_end(spark):
    # 20% in February and March, a fall in April, 20% in May and June, then a missing month.
    series = frame(
        spark,
        "company_id bigint, period date, value decimal(18,2)",
        "1|2026-01-01|100\n1|2026-02-01|120\n1|2026-03-01|144\n1|2026-04-01|100\n1|2026-05-01|120\n1|2026-06-01|150\n1|2026-08-01|900\n2|2026-01-01|5",
    )
    rows = analytics.growth_streaks(analytics.month_over_month(series)).collect()
    assert [(r["company_id"], r["longest"], str(r["ends"])) for r in rows] == [(1, 2, "2026-06-01")]


def test_rows_posted_after_their_month_was_measured(spark):
    # January is measured during February, so only postings from 1 March on are late.
    fact = frame(
        spark,
        FACT,
        "1|2026-01-31|2026-02-28 23:59:59|1\n1|2026-01-31|2026-03-01 00:00:00|2\n1|2026-01-01|2026-05-01 00:00:00|4\n9|2026-01-01|2026-05-01 00:00:00|8\n1||2026-05-01 00:00:00|16",
    )
    rows = analytics.late_postings(frame(spark, COMPANY, "1|001"), purchase=fact).collect()
    assert [(r["source"], r["company_id"], str(r["period"]), r["late_rows"], r["late_value"]) for r in rows] == [("purchase", 1, "2026-01-01", 2, Decimal("6.00"))]


def test_workforce_flow_counts_the_first_separation(spark):
    employee = frame(spark, "company_id bigint, employee_id bigint, admission_date date", "1|1|2026-01-05\n1|2|2026-01-20\n9|1|2026-01-01")
    leave = frame(
        spark,
        "company_id bigint, employee_id bigint, leave_code int, start_date date, end_date date",
        "1|1|8|2026-03-01|\n1|1|8|2026-02-10|\n1|2|3|2026-02-01|\n1|7|8|2026-02-01|",
    )
    rows = analytics.workforce_flow(employee, leave, frame(spark, COMPANY, "1|001")).collect()
    assert {(str(r["period"]), r["admissions"], r["separations"]) for r in rows} == {("2026-01-01", 2, 0), ("2026-02-01", 0, 1)}


def test_backtest_uses_the_snapshot_of_its_own_time(spark):
    fact = frame(spark, FACT, "1|2026-01-10|2026-01-10 00:00:00|125\n1|2026-02-10|2026-02-10 00:00:00|130\n1|2026-03-10|2026-03-10 00:00:00|150")
    # The second snapshot is stamped on 1 March: too late for February, which is checked at that moment.
    history = frame(spark, "snapshot_id bigint, tax_id string, value decimal(18,2), snapshot_ts timestamp_ntz", "1|001|100|2026-01-01 00:00:00\n2|001|140|2026-03-01 00:00:00")
    rows = analytics.threshold_backtest(fact, frame(spark, COMPANY, "1|001"), history, "2026-01-01", "2026-03-01", [Decimal("0.20"), Decimal("0.30")]).collect()
    got = {(r["period"].month, str(r["threshold"])): r["alerts"] for r in rows}
    assert got == {(1, "0.20"): 1, (1, "0.30"): 0, (2, "0.20"): 1, (2, "0.30"): 1, (3, "0.20"): 0, (3, "0.30"): 0}
