"""Repair of missed monthly runs: the snapshots they would have stored are rebuilt from the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.operators.analytics import all_monthly_totals
from growthwatch.operators.history import history_before, snapshot_gaps
from growthwatch.plans.monitor import MonitorPaths, guard_rows, stored_history
from growthwatch.sources.sinks import write_partition


def missing_snapshots(history: DataFrame, facts: dict[str, DataFrame], company: DataFrame) -> DataFrame:
    """Rows for the months missing inside each history: what a run in that month would have stored.

    A run in month S stores the total of the month before. Companies that
    share a tax id get a row each; one without documents in that month gets
    none. ``facts`` holds the documents by metric.
    """
    gaps = snapshot_gaps(history.where(F.col("metric").isin(*facts)))
    months = gaps.select("metric", "tax_id", F.explode(F.sequence("gap_start", "gap_end", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    missing = months.select("metric", "tax_id", F.add_months("month", -1).alias("period"), F.col("month").cast("timestamp_ntz").alias("snapshot_ts"))
    totals = None
    for metric, fact in facts.items():
        own = all_monthly_totals(fact).withColumn("metric", F.lit(metric))
        totals = own if totals is None else totals.unionByName(own)
    known = totals.join(company.select("company_id", "tax_id"), "company_id")
    return known.join(missing, ["metric", "tax_id", "period"]).select("metric", "company_id", "tax_id", "period", "value", "snapshot_ts")


def fill_gaps(
    spark: SparkSession, history: DataFrame, facts: dict[str, DataFrame], company: DataFrame, registry: DataFrame, paths: MonitorPaths, run_id: str, run_ts: str
) -> DataFrame:
    """Add the missing snapshots to the history below ``paths`` and return them.

    ``history`` is the whole readable history, earlier repairs included, so
    another repair finds no gap where this one added rows. A replay with the
    same ``run_id`` replaces its own rows. Existing snapshots stay as they are;
    rows whose tax id is not in the registry go to the rejects.
    """
    seen = history_before(history, run_ts, exclude_run=run_id)
    accepted, rejected = guard_rows(missing_snapshots(seen, facts, company), registry)
    write_partition(rejected, paths.table("rejects"), {"run_id": run_id})
    for metric in facts:
        rows = accepted.where(F.col("metric") == F.lit(metric)).withColumn("snapshot_id", F.lit(None).cast("bigint"))
        write_partition(rows, paths.table("history"), {"metric": metric, "run_id": run_id})
    return stored_history(spark, paths).where(F.col("run_id") == F.lit(run_id)).select("metric", "company_id", "tax_id", "period", "value", "snapshot_ts")
