"""ERP extracts: headcount, monthly purchases and sales, daily sales, invoice listing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.jobs.params import NOVEMBER_2026, Tables, output_dir
from growthwatch.operators import measures
from growthwatch.operators.companies import orphan_rows
from growthwatch.operators.ranking import descending_rank
from growthwatch.schemas import MONEY
from growthwatch.operators.compare import compare
from growthwatch.operators.history import as_history, history_before
from growthwatch.sources.sinks import computed_once, export_delimited, read_delimited

P = NOVEMBER_2026
# Spans of the standing reports: the whole ERP period, and one company's
# 2025 invoice listing.
REPORT_START, REPORT_END = "2024-01-01", "2026-12-31"
LISTING_COMPANY, LISTING_START, LISTING_END = 1, "2025-01-01", "2025-12-31"


def active_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees per company with name and tax id, largest first."""
    t = Tables(spark, data_dir)
    return measures.active_headcount(t.employee, t.employee_leave, t.company, P.codes)


def headcount_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies ranked by active headcount; ties share a rank (1 + companies with more)."""
    counts = computed_once(active_headcount(spark, data_dir).select("company_id", "value"))
    return descending_rank(counts, "value").select("company_id", "value", "rank").orderBy(F.desc("value"), "company_id")


def active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows with no separation record."""
    t = Tables(spark, data_dir)
    return measures.active_employees(t.employee, t.employee_leave, P.codes).select(
        "company_id", "employee_id", "admission_date"
    )


def separated_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with at least one separation record, with how many and the first start."""
    t = Tables(spark, data_dir)
    return measures.separated_employees(t.employee, t.employee_leave, P.codes)


def monthly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per company and calendar month over the report span, with city, tax id, name."""
    t = Tables(spark, data_dir)
    return measures.monthly_report(t.purchase, t.company, REPORT_START, REPORT_END)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per company and calendar month over the report span."""
    t = Tables(spark, data_dir)
    return measures.monthly_report(t.sale, t.company, REPORT_START, REPORT_END, with_city=False)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company 1's sales per day: distinct invoices and value."""
    t = Tables(spark, data_dir)
    return measures.daily_sales(t.sale, LISTING_COMPANY, REPORT_START, REPORT_END)


def sales_invoice_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company 1's 2025 sale lines, exported with a header (nothing when empty)."""
    t = Tables(spark, data_dir)
    listing = computed_once(measures.sales_lines(t.sale, t.company, LISTING_COMPANY, LISTING_START, LISTING_END))
    export_delimited(listing, output_dir(spark, "sales_invoice_listing", data_dir, "export"))
    return listing.withColumn("amount", F.col("amount").cast(MONEY))


# Extracts that can be exported for any period, and for one company or all.
EXTRACTS = ("purchases", "sales", "invoices")


def export_extract(spark: SparkSession, data_dir: str, extract: str, start: str, end: str, company_id: int | None = None) -> str | None:
    """Export monthly ``purchases`` or ``sales``, or one company's ``invoices``, with a header.

    Both dates are included. Each export gets a folder of its own, whose path
    is returned; without rows nothing is written and the path is None.
    """
    t = Tables(spark, data_dir)
    if extract == "invoices":
        if company_id is None:
            raise ValueError("an invoice listing needs a company")
        rows = measures.sales_lines(t.sale, t.company, company_id, start, end)
    elif extract in EXTRACTS:
        fact = t.purchase if extract == "purchases" else t.sale
        if company_id is not None:
            fact = fact.where(F.col("company_id") == F.lit(company_id))
        rows = measures.monthly_report(fact, t.company, start, end, with_city=extract == "purchases")
    else:
        raise ValueError(f"unknown extract {extract}; known: {', '.join(EXTRACTS)}")
    path = output_dir(spark, "extracts", data_dir, extract, uuid.uuid4().hex)
    return path if export_delimited(computed_once(rows), path) else None


def orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose company id is not in the company master, per source and company."""
    t = Tables(spark, data_dir)
    return orphan_rows(t.company, employee=t.employee, purchase=t.purchase, sale=t.sale)


def _exported(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Export ``rows`` and return what the file holds; without rows nothing is written."""
    rows = computed_once(rows)
    if not export_delimited(rows, path):
        return rows
    return read_delimited(spark, path, rows.schema)


def purchases_extract_export(spark: SparkSession, data_dir: str, start: str = "2026-02-01", end: str = "2026-02-28") -> DataFrame:
    """Export monthly purchases per company from ``start`` to ``end`` with a header; return what the file holds."""
    t = Tables(spark, data_dir)
    rows = measures.monthly_report(t.purchase, t.company, start, end)
    return _exported(spark, rows, output_dir(spark, "purchases_extract_export", data_dir, f"{start}_{end}"))


def alert_document_extract(spark: SparkSession, data_dir: str, start: str = P.start, end: str = P.end, company_id: int | None = None) -> DataFrame:
    """Export the documents behind the run's purchases and sales alerts, or those of one company; return what the file holds."""
    t = Tables(spark, data_dir)
    facts = {"purchases": t.purchase, "sales": t.sale}
    if company_id is None:
        seen = history_before(as_history(t.snapshot), P.run_ts)
        alerting = computed_once(compare(t.measures(tuple(facts), P), seen, P.threshold).where("status = 'alert'").select("metric", "company_id", "name"))
        chosen = {metric: alerting.where(F.col("metric") == metric).drop("metric") for metric in facts}
    else:
        chosen = dict.fromkeys(facts, t.company.where(F.col("company_id") == company_id).select("company_id", "name"))
    purchases, sales = (measures.documents_of(metric, fact, chosen[metric], start, end) for metric, fact in facts.items())
    rows = purchases.unionByName(sales).orderBy("metric", "company_id", "doc_date", "document_id")
    return _exported(spark, rows, output_dir(spark, "alert_document_extract", data_dir, f"{start}_{end}_{company_id or 'alerts'}"))
