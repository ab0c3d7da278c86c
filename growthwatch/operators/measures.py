"""Extractors: the metric values the monitor watches, and their building blocks.

Every extractor aggregates the fact table by ``company_id`` before it joins
the company master. The aggregation runs partially on the map side, so a
company holding a large share of the facts is reduced to one row per input
partition before anything is shuffled, and the join then sees one row per
company (and month) instead of one per fact row. ``company_id`` is unique in
the company master, so aggregating first gives the same result as joining
first.

Date ranges are inclusive at both ends and written as range predicates on
the raw date column, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.functions import month_start, to_decimal

SEPARATION_CODES = (8,)


def _date(d: str | dt.date) -> F.Column:
    return F.lit(dt.date.fromisoformat(d) if isinstance(d, str) else d)


def in_range(col: str, start: str | dt.date, end: str | dt.date) -> F.Column:
    """``start <= col <= end``; a reversed range selects nothing."""
    return (F.col(col) >= _date(start)) & (F.col(col) <= _date(end))


def separated_keys(leave: DataFrame, codes: Iterable[int] = SEPARATION_CODES) -> DataFrame:
    """Distinct (company_id, employee_id) pairs holding a separation record."""
    return (
        leave.where(F.col("leave_code").isin(list(codes)))
        .select("company_id", "employee_id")
        .distinct()
    )


def active_employees(
    employee: DataFrame, leave: DataFrame, codes: Iterable[int] = SEPARATION_CODES
) -> DataFrame:
    """Employee rows with no separation record for the same company and employee.

    Employee ids restart in each company, so both keys take part in the anti
    join. Leave records of any date count; other leave codes do not matter.
    """
    return employee.join(separated_keys(leave, codes), ["company_id", "employee_id"], "left_anti")


def separated_employees(employee: DataFrame, leave: DataFrame, codes: Iterable[int] = SEPARATION_CODES) -> DataFrame:
    """Employees with at least one separation record: how many, and the first start."""
    records = (
        leave.where(F.col("leave_code").isin(list(codes)))
        .groupBy("company_id", "employee_id")
        .agg(F.count(F.lit(1)).alias("records"), F.min("start_date").alias("first_start"))
    )
    return employee.select("company_id", "employee_id").join(records, ["company_id", "employee_id"])


def active_headcount(
    employee: DataFrame,
    leave: DataFrame,
    company: DataFrame,
    codes: Iterable[int] = SEPARATION_CODES,
) -> DataFrame:
    """Active employees per known company, with name and tax id, largest first.

    Companies whose employees have all left get no row; inactive companies are
    still counted; employees of unknown companies drop out.
    """
    counts = active_employees(employee, leave, codes).groupBy("company_id").agg(F.count(F.lit(1)).alias("value"))
    return (
        counts.join(company.select("company_id", "name", "tax_id"), "company_id")
        .select("company_id", "name", "tax_id", "value")
        .orderBy(F.desc("value"), "company_id")
    )


def headcount_values(employee: DataFrame, leave: DataFrame, codes=SEPARATION_CODES) -> DataFrame:
    """Active headcount per company id as (metric, company_id, period, value); no period."""
    counts = active_employees(employee, leave, codes).groupBy("company_id").agg(F.count(F.lit(1)).alias("value"))
    return counts.select(
        F.lit("headcount").alias("metric"),
        "company_id",
        F.lit(None).cast("date").alias("period"),
        to_decimal("value").alias("value"),
    )


def monthly_values(metric: str, fact: DataFrame, start, end) -> DataFrame:
    """Monthly totals per company id as (metric, company_id, period, value)."""
    return monthly_totals(fact, start, end).select(F.lit(metric).alias("metric"), "company_id", "period", "value")


def with_company(values: DataFrame, company: DataFrame) -> DataFrame:
    """Attach tax id and name to measured values; unknown company ids drop out.

    Several metrics are unioned before this join, so the company master is
    scanned and joined once per run whatever the number of metrics.
    """
    return values.join(company.select("company_id", "tax_id", "name"), "company_id").select(
        "metric", "company_id", "tax_id", "name", "period", "value"
    )


def headcount_measure(employee: DataFrame, leave: DataFrame, company: DataFrame, codes=SEPARATION_CODES) -> DataFrame:
    """Active headcount in the monitor's measure shape (no period)."""
    return with_company(headcount_values(employee, leave, codes), company)


def monthly_totals(fact: DataFrame, start, end) -> DataFrame:
    """Sum of ``amount`` per company and calendar month of ``doc_date`` in range.

    NULL amounts are ignored (a month of only NULL amounts sums to NULL),
    repeated rows count each time, negative amounts are included, NULL dates
    fall out of the range test.
    """
    return (
        fact.where(in_range("doc_date", start, end))
        .groupBy("company_id", month_start("doc_date").alias("period"))
        .agg(to_decimal(F.sum("amount")).alias("value"))
    )


def monthly_measure(metric: str, fact: DataFrame, company: DataFrame, start, end) -> DataFrame:
    """Monthly totals of a fact table in the monitor's measure shape."""
    return with_company(monthly_values(metric, fact, start, end), company)


def monthly_report(fact: DataFrame, company: DataFrame, start, end, *, with_city: bool = True) -> DataFrame:
    """Monthly totals per company as a report: year, month, company details, value."""
    details = ["company_id"] + (["city"] if with_city else []) + ["tax_id", "name"]
    return (
        monthly_totals(fact, start, end)
        .join(company.select(*details), "company_id")
        .select(
            F.year("period").alias("year"),
            F.month("period").alias("month"),
            *details,
            "value",
        )
        .orderBy("year", "month", "company_id")
    )


def daily_sales(sale: DataFrame, company_id: int, start, end) -> DataFrame:
    """One company's sales per day: distinct invoices and total value.

    The distinct count is a two-level aggregation (invoice level, then day
    level), so one busy day is never gathered into a single task.
    """
    lines = sale.where((F.col("company_id") == F.lit(company_id)) & in_range("doc_date", start, end))
    per_invoice = lines.groupBy("doc_date", "invoice_id").agg(F.sum("amount").alias("amount"))
    return (
        per_invoice.groupBy("doc_date")
        .agg(F.count("invoice_id").alias("invoices"), to_decimal(F.sum("amount")).alias("amount"))
        .orderBy("doc_date")
    )


def documents_of(metric: str, fact: DataFrame, companies: DataFrame, start, end) -> DataFrame:
    """The purchase entries or sale lines of ``companies`` (company_id, name) in a date range, as stored."""
    number = "entry_id" if metric == "purchases" else "invoice_id"
    return fact.where(in_range("doc_date", start, end)).join(companies, "company_id").select(
        F.lit(metric).alias("metric"), "company_id", "name", "doc_date", F.col(number).alias("document_id"), "amount"
    )


def sales_lines(sale: DataFrame, company: DataFrame, company_id: int, start, end) -> DataFrame:
    """One company's sale lines in a date range with the company name, by date and invoice."""
    lines = sale.where((F.col("company_id") == F.lit(company_id)) & in_range("doc_date", start, end))
    names = company.where(F.col("company_id") == F.lit(company_id)).select("company_id", "name")
    return lines.join(names, "company_id").select("doc_date", "name", "company_id", "invoice_id", "amount").orderBy(
        "doc_date", "invoice_id"
    )
