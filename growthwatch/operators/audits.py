"""Checks of stored snapshots against documents, and of yearly sales against limits."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.functions import growth, month_start, to_decimal


def reconcile_history(history: DataFrame, company: DataFrame, **facts: DataFrame) -> DataFrame:
    """Each snapshot beside the documents of the month before the one it was written in.

    ``facts`` maps a metric to its documents. ``total_then`` counts what was
    posted before the snapshot was written, ``total_now`` everything. Snapshots
    written at the same time share one sum per company, and documents are summed
    by posting time before they meet the snapshots, so a company with very many
    documents stays spread over tasks.
    """
    owners = company.select("tax_id", "company_id")
    stored = history.where(F.col("metric").isin(*facts)).select("snapshot_id", "metric", "tax_id", "value", "snapshot_ts")
    stored = stored.withColumn("period", F.add_months(month_start("snapshot_ts"), -1)).join(owners, "tax_id", "left")
    key = ["metric", "company_id", "period"]
    posted = None
    for metric, fact in facts.items():
        dated = fact.where("amount IS NOT NULL AND doc_date IS NOT NULL")
        summed = dated.groupBy(F.lit(metric).alias("metric"), "company_id", month_start("doc_date").alias("period"), "posted_ts").agg(F.sum("amount").alias("amount"))
        posted = summed if posted is None else posted.unionByName(summed)
    written = stored.where("company_id IS NOT NULL").select(*key, "snapshot_ts").distinct()
    totals = written.join(posted, key).groupBy(*key, "snapshot_ts").agg(
        to_decimal(F.sum(F.when(F.col("posted_ts") < F.col("snapshot_ts"), F.col("amount")))).alias("total_then"),
        to_decimal(F.sum("amount")).alias("total_now"),
    )
    agrees = F.coalesce(F.col("value") == F.col("total_then"), F.lit(False)) | F.coalesce(F.col("value") == F.col("total_now"), F.lit(False))
    verdict = F.when(F.col("company_id").isNull(), "no_company").when(F.col("total_now").isNull(), "no_documents").when(agrees, "agrees").otherwise("differs")
    return stored.join(totals, [*key, "snapshot_ts"], "left").select(
        "snapshot_id", "metric", "company_id", "tax_id", "period", "value", "total_then", "total_now", verdict.alias("verdict")
    )


def revenue_bands(sale: DataFrame, company: DataFrame, limits: Sequence[Decimal], first: str, last: str) -> DataFrame:
    """Sales of the twelve months up to each month from ``first`` to ``last``, and how many ``limits`` they exceed.

    Both are first days of months. Monthly sums are added to each of the
    thirteen windows they can matter for, so no company's documents are sorted.
    ``prev_band`` and ``prev_sales`` are those of the month before, NULL without sales in its year.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    dated = sale.where((F.col("doc_date") >= F.add_months(start, -12)) & (F.col("doc_date") < F.add_months(end, 1)))
    monthly = dated.where("amount IS NOT NULL").groupBy("company_id", month_start("doc_date").alias("month")).agg(F.sum("amount").alias("amount"))
    # A month is in the year of its own period and of the eleven after it, and in the year before the twelfth.
    spread = monthly.select("company_id", "amount", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("later"), "month")
    spread = spread.withColumn("period", F.add_months("month", F.col("later"))).where(F.col("period").between(start, end))
    years = spread.groupBy("company_id", "period").agg(
        to_decimal(F.sum(F.when(F.col("later") < 12, F.col("amount")))).alias("year_sales"),
        to_decimal(F.sum(F.when(F.col("later") > 0, F.col("amount")))).alias("prev_sales"),
    )

    def band(total: str):
        exceeded = [F.when(F.col(total) > F.lit(limit), 1).otherwise(0) for limit in limits]
        return F.when(F.col(total).isNotNull(), sum(exceeded[1:], exceeded[0]))

    return years.where("year_sales IS NOT NULL").join(company.select("company_id", "tax_id"), "company_id").select(
        "company_id", "period", "tax_id", "year_sales", band("year_sales").alias("band"), band("prev_sales").alias("prev_band"), "prev_sales"
    )


def band_rises(bands: DataFrame, company: DataFrame, month: str) -> DataFrame:
    """Alert rows of the companies that exceed more limits in ``month`` than a month before; without earlier sales, than none."""
    risen = bands.where((F.col("period") == F.lit(month).cast("date")) & (F.col("band") > F.coalesce("prev_band", F.lit(0))))
    return risen.join(company.select("company_id", "name"), "company_id").select(
        F.lit("revenue_band").alias("metric"), "company_id", "period", "tax_id", "name", F.col("year_sales").alias("value"),
        F.col("prev_sales").alias("base_value"), growth("year_sales", "prev_sales").alias("growth"), F.lit("yearly_limit").alias("rule"),
    )
