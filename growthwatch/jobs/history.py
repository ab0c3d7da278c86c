"""History jobs: the history a run sees, baselines, reruns and a rebuilt history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.jobs.params import NOVEMBER_2026, Tables, output_dir, paths_for
from growthwatch.operators.analytics import backfill_rows, headcount_history, rerun_traces
from growthwatch.operators.compare import compare
from growthwatch.operators.history import as_history, attach_baselines, baselines, history_before, snapshot_gaps as gaps, snapshot_pick
from growthwatch.plans.gap_fill import fill_gaps
from growthwatch.plans.monitor import full_history

P = NOVEMBER_2026
# The span a purchases history is rebuilt for: all months before the
# November 2026 run's month that the ERP holds.
BACKFILL_START, BACKFILL_END = "2024-01-01", "2026-10-31"


def _seen(t: Tables, metric: str | None = None) -> DataFrame:
    return history_before(as_history(t.snapshot), P.run_ts, metric)


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases history as the November 2026 run sees it, rows as stored."""
    t = Tables(spark, data_dir)
    return history_before(t.snapshot, P.run_ts, "purchases").select("snapshot_id", "tax_id", "value", "snapshot_ts")


def last_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored value per tax id and metric before the run."""
    return snapshot_pick(_seen(Tables(spark, data_dir)), "last")


def first_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest stored value per tax id and metric before the run."""
    return snapshot_pick(_seen(Tables(spark, data_dir)), "first")


def snapshot_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """November purchase totals with their first and last stored values."""
    t = Tables(spark, data_dir)
    joined = attach_baselines(t.measure("purchases", P), baselines(_seen(t, "purchases")))
    return joined.select("company_id", "period", "tax_id", "value", "first_value", "prev_value", "has_history")


def companies_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies measured in November without purchases history yet."""
    t = Tables(spark, data_dir)
    joined = attach_baselines(t.measure("purchases", P), baselines(_seen(t, "purchases")))
    return joined.where(~F.col("has_history")).select("company_id", "tax_id", "name").distinct()


def rows_to_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows a purchases load stores, new companies included, with their comparison figures."""
    t = Tables(spark, data_dir)
    rows = compare(t.measure("purchases", P), _seen(t, "purchases"), P.threshold)
    return rows.select(
        "company_id", "period", "tax_id", "value", "first_value", "prev_value", "growth_first", "growth_prev"
    )


def duplicate_snapshot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax ids written more than once for a metric in one month."""
    return rerun_traces(Tables(spark, data_dir).snapshot)


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the purchases history from the facts and store it partitioned by metric."""
    t = Tables(spark, data_dir)
    rows = backfill_rows(t.purchase, t.company, "purchases", BACKFILL_START, BACKFILL_END)
    path = output_dir(spark, "history_backfill", data_dir, "history")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("metric").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path).where(F.col("metric") == "purchases")
    return stored.select("metric", "company_id", "tax_id", "period", "value", "snapshot_ts")


def headcount_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild month-end headcount history from admissions and separations; store it by metric."""
    t = Tables(spark, data_dir)
    rows = headcount_history(t.employee, t.employee_leave, t.company, BACKFILL_START, BACKFILL_END, P.codes)
    path = output_dir(spark, "headcount_history_backfill", data_dir, "history")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("metric").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path).where(F.col("metric") == "headcount")
    return stored.select("metric", "company_id", "tax_id", "period", "value", "snapshot_ts")


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing inside each tax id's history of each metric, as the run sees it."""
    return gaps(_seen(Tables(spark, data_dir)))


def snapshot_gap_fill(spark: SparkSession, data_dir: str, run_id: str = f"repair-{P.run_id}") -> DataFrame:
    """Add the purchases and sales snapshots that missed runs would have stored; return those added."""
    t = Tables(spark, data_dir)
    paths = paths_for(spark, "snapshot_gap_fill", data_dir)
    facts = {"purchases": t.purchase, "sales": t.sale}
    return fill_gaps(spark, full_history(spark, t.snapshot, paths), facts, t.company, t.registry, paths, run_id, P.run_ts)
