"""Analyses: growth series and streaks, regional view, late postings, backtests, sketches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.jobs.params import NOVEMBER_2026, Tables, paths_for
from growthwatch.operators import analytics, audits, sketches
from growthwatch.operators.compare import compare
from growthwatch.operators.history import as_history, history_before
from growthwatch.operators.reports import address, alert_rows, digests
from growthwatch.plans.monitor import write_outbox
from growthwatch.sources.sinks import computed_once

P = NOVEMBER_2026
# Months the threshold backtest replays, and the thresholds it compares.
BACKTEST_FIRST, BACKTEST_LAST = "2024-02-01", "2026-11-01"
# Yearly sales that tax regimes set limits at.
REVENUE_LIMITS = (Decimal("81000.00"), Decimal("360000.00"), Decimal("4800000.00"))
BACKTEST_THRESHOLDS = (Decimal("0.10"), Decimal("0.20"), Decimal("0.30"), Decimal("0.50"))


def _purchases_comparison(t: Tables) -> DataFrame:
    seen = history_before(as_history(t.snapshot), P.run_ts, "purchases")
    return compare(t.measure("purchases", P), seen, P.threshold)


def monthly_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month purchases growth per company over the whole span."""
    t = Tables(spark, data_dir)
    return analytics.month_over_month(analytics.monthly_series(t.purchase, t.company))


def growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive months of 20%+ month-over-month purchases growth."""
    return analytics.growth_streaks(monthly_growth_series(spark, data_dir), P.threshold)


def regional_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """November purchases growth and alerts per state."""
    t = Tables(spark, data_dir)
    return analytics.regional_summary(_purchases_comparison(t), t.company, t.municipality, t.federal_unit)


def top_growth_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies with the highest purchases growth against their last snapshot."""
    return analytics.top_growth(_purchases_comparison(Tables(spark, data_dir)), 10)


def late_posted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and sale value posted after its month was measured."""
    t = Tables(spark, data_dir)
    return analytics.late_postings(t.company, purchase=t.purchase, sale=t.sale)


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase alerts per month of the history for several thresholds."""
    t = Tables(spark, data_dir)
    history = as_history(t.snapshot).where("metric = 'purchases'")
    return analytics.threshold_backtest(
        t.purchase, t.company, history, BACKTEST_FIRST, BACKTEST_LAST, BACKTEST_THRESHOLDS
    )


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company and month of the backtest span whose purchases reached 20% over its baseline."""
    t = Tables(spark, data_dir)
    history = as_history(t.snapshot).where("metric = 'purchases'")
    return analytics.alert_history(t.purchase, t.company, history, BACKTEST_FIRST, BACKTEST_LAST, P.threshold)


def sales_to_purchases_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales over monthly purchases per company."""
    t = Tables(spark, data_dir)
    return analytics.sales_to_purchases(t.sale, t.purchase, t.company)


def monthly_workforce_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions and separations per company and month."""
    t = Tables(spark, data_dir)
    return analytics.workforce_flow(t.employee, t.employee_leave, t.company, P.codes)


def approx_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct invoices per company and month."""
    return sketches.approx_distinct_invoices(Tables(spark, data_dir).sale)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of sale line amounts per company."""
    return sketches.approx_amount_quantiles(Tables(spark, data_dir).sale)


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies holding at least 1% of all sale lines, with their share."""
    return sketches.heavy_sellers(Tables(spark, data_dir).sale, 0.01)


def restated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase alerts of 2024-02 to 2026-11 that late-posted documents would have changed."""
    t = Tables(spark, data_dir)
    return analytics.restated_alerts(t.purchase, t.company, t.snapshot.where("metric = 'purchases'"), BACKTEST_FIRST, BACKTEST_LAST, P.threshold)


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored purchases and sales snapshots beside the documents they should sum up."""
    t = Tables(spark, data_dir)
    return audits.reconcile_history(history_before(t.snapshot, P.run_ts), t.company, purchases=t.purchase, sales=t.sale)


def revenue_band_watch(spark: SparkSession, data_dir: str, limits=REVENUE_LIMITS, first: str = "2025-01-01", last: str = "2026-11-01") -> DataFrame:
    """Yearly limits that each company's sales of twelve months exceed, by month.

    Companies that exceed another limit in the last month are listed in one
    message to the sales route; without any there is no message.
    """
    t = Tables(spark, data_dir)
    bands = computed_once(audits.revenue_bands(t.sale, t.company, limits, first, last))
    message = digests(alert_rows(audits.band_rises(bands, t.company, last)), last[:7]).withColumn("metric", F.lit("sales"))
    write_outbox(spark, address(message, t.alert_route), paths_for(spark, "revenue_band_watch", data_dir).table("outbox"), last[:7], {})
    return bands.drop("prev_sales")
