"""Extractors on hand-made rows: headcount, monthly totals, daily sales, listing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from growthwatch.jobs import extracts
from growthwatch.jobs.params import Tables
from growthwatch.operators import measures
from growthwatch.operators.analytics import backfill_rows, headcount_history
from growthwatch.sources.sinks import read_delimited
from tests.frames import frame

COMPANY = "company_id bigint, tax_id string, legal_name string, name string, city string, municipality_id int, status string"
COMPANIES = """
1|001|Alfa Ltda|Alfa|Recife|10|A
2|002|Beta & Filhos|Beta|Natal|99|A
3|003|Gama SA|Gama|Recife|10|I
4|004|Delta Sul|Delta S|Santos|20|A
5|004|Delta Norte|Delta N|Olinda|10|A
"""


def test_active_headcount_needs_both_keys(spark):
    company = frame(spark, COMPANY, COMPANIES)
    # Employee ids repeat across companies; company 77 is unknown.
    employee = frame(
        spark,
        "company_id bigint, employee_id bigint, admission_date date",
        "1|1|2020-01-01\n1|2|2020-01-01\n1|3|2020-01-01\n2|1|2020-01-01\n3|1|2020-01-01\n77|1|2020-01-01",
    )
    # A repeated separation row, a leave of another kind, and a separation
    # of company 2's only employee.
    leave = frame(
        spark,
        "company_id bigint, employee_id bigint, leave_code int, start_date date, end_date date",
        "1|2|8|2021-01-01|\n1|2|8|2021-01-01|\n1|3|3|2021-01-01|2021-02-01\n2|1|8|2021-01-01|",
    )
    got = {r["company_id"]: r["value"] for r in measures.active_headcount(employee, leave, company).collect()}
    assert got == {1: 2, 3: 1}


def test_monthly_totals_range_nulls_and_repeats(spark):
    purchase = frame(
        spark,
        "company_id bigint, doc_date date, amount decimal(18,2)",
        """
        1|2026-01-31|999.00
        1|2026-02-01|70.00
        1|2026-02-28|50.00
        1|2026-02-28|50.00
        1|2026-03-01|999.00
        2|2026-02-10|
        3||10.00
        4|2026-02-10|-5.00
        """,
    )
    rows = {(r["company_id"], r["period"]): r["value"] for r in measures.monthly_totals(purchase, "2026-02-01", "2026-02-28").collect()}
    assert rows == {
        (1, dt.date(2026, 2, 1)): Decimal("170.00"),
        (2, dt.date(2026, 2, 1)): None,
        (4, dt.date(2026, 2, 1)): Decimal("-5.00"),
    }
    assert measures.monthly_totals(purchase, "2026-02-28", "2026-02-01").count() == 0


SALES = """
1|10|2026-01-05|10.00
1|10|2026-01-05|5.00
1|11|2026-01-05|20.00
1|12|2026-01-30|1.00
1|13|2026-01-31|99.00
2|10|2026-01-05|7.00
"""
SALE = "company_id bigint, invoice_id bigint, doc_date date, amount decimal(18,2)"


def test_daily_sales_counts_distinct_invoices(spark):
    sale = frame(spark, SALE, SALES)
    got = [tuple(r) for r in measures.daily_sales(sale, 1, "2026-01-01", "2026-01-30").collect()]
    assert got == [(dt.date(2026, 1, 5), 2, Decimal("35.00")), (dt.date(2026, 1, 30), 1, Decimal("1.00"))]


def test_monthly_sales_of_january(spark):
    sale, company = frame(spark, SALE, SALES), frame(spark, COMPANY, COMPANIES)
    got = {r["company_id"]: r["value"] for r in measures.monthly_report(sale, company, "2026-01-01", "2026-01-31").collect()}
    assert got == {1: Decimal("135.00"), 2: Decimal("7.00")}


def test_sales_listing_is_ordered_and_bounded(spark):
    sale, company = frame(spark, SALE, SALES), frame(spark, COMPANY, COMPANIES)
    got = measures.sales_lines(sale, company, 1, "2026-01-01", "2026-01-30").collect()
    assert [(r["doc_date"].day, r["invoice_id"]) for r in got] == [(5, 10), (5, 10), (5, 11), (30, 12)]
    assert {r["name"] for r in got} == {"Alfa"}


def test_headcount_and_purchases_order(spark):
    company = frame(spark, COMPANY, COMPANIES)
    employee = frame(spark, "company_id bigint, employee_id bigint, admission_date date", "1|1|2020-01-01\n4|1|2020-01-01\n3|1|2020-01-01\n3|2|2020-01-01")
    leave = frame(spark, "company_id bigint, employee_id bigint, leave_code int, start_date date, end_date date", "9|9|8|2021-01-01|")
    assert [r["company_id"] for r in measures.active_headcount(employee, leave, company).collect()] == [3, 1, 4]
    purchase = frame(spark, "company_id bigint, doc_date date, amount decimal(18,2)", "2|2026-02-01|1.00\n1|2026-02-01|1.00\n3|2026-01-01|1.00\n1|2025-12-01|1.00")
    report = measures.monthly_report(purchase, company, "2025-01-01", "2026-12-31").collect()
    assert [(r["year"], r["month"], r["company_id"]) for r in report] == [(2025, 12, 1), (2026, 1, 3), (2026, 2, 1), (2026, 2, 2)]


def test_backfill_takes_only_documents_of_the_span(spark):
    purchase = frame(spark, "company_id bigint, doc_date date, amount decimal(18,2)", "1|2026-01-09|1.00\n1|2026-01-10|2.00\n1|2026-02-15|4.00\n1|2026-02-16|8.00")
    rows = backfill_rows(purchase, frame(spark, COMPANY, COMPANIES), "purchases", "2026-01-10", "2026-02-15").collect()
    assert {(r["period"].month, r["value"], r["snapshot_ts"].month) for r in rows} == {(1, Decimal("2.00"), 2), (2, Decimal("4.00"), 3)}


def test_headcount_history_by_month(spark):
    employee = frame(
        spark,
        "company_id bigint, employee_id bigint, admission_date date",
        "1|1|2020-05-05\n1|2|2026-02-10\n1|3|2019-01-01\n2|1|2026-03-01\n2|2|2026-09-01\n3|1|",
    )
    # Company 1: one leaves in April, one left before the span. Company 2: a record before the admission.
    leave = frame(
        spark,
        "company_id bigint, employee_id bigint, leave_code int, start_date date, end_date date",
        "1|1|8|2026-04-30|\n1|1|8|2026-05-30|\n1|3|8|2020-01-01|\n2|1|8|2026-01-01|\n1|2|3|2026-03-01|",
    )
    rows = headcount_history(employee, leave, frame(spark, COMPANY, COMPANIES), "2026-01-01", "2026-05-31").collect()
    assert {(r["company_id"], r["period"].month): int(r["value"]) for r in rows} == {(1, 1): 1, (1, 2): 2, (1, 3): 2, (1, 4): 1, (1, 5): 1}


def test_exports_for_a_company_and_period(spark, sf001):
    path = extracts.export_extract(spark, sf001, "purchases", "2026-01-01", "2026-06-30", 1)
    got = read_delimited(spark, path, "year int, month int, company_id bigint, city string, tax_id string, name string, value decimal(18,2)")
    t = Tables(spark, sf001)
    expected = measures.monthly_report(t.purchase, t.company, "2026-01-01", "2026-06-30").where("company_id = 1")
    assert got.collect() == expected.collect()
    assert extracts.export_extract(spark, sf001, "invoices", "1990-01-01", "1990-12-31", 1) is None
