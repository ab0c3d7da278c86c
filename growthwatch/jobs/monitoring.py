"""Monitor jobs of the November 2026 run: comparisons, alerts, messages, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.functions import ntz, percent_text
from growthwatch.jobs.params import METRICS, NOVEMBER_2026, RunParams, Tables, output_dir, paths_for
from growthwatch.operators.compare import VS_FIRST, VS_LAST, alerts, compare
from growthwatch.operators.history import as_history, history_before
from growthwatch.operators.reports import alert_rows, digests, run_summary as summarize
from growthwatch.plans.monitor import PERSIST_ALL, MonitorSettings, full_history, run_monitor
from growthwatch.plans.registry_sync import SyncPaths, current_registry, sync_registry

P = NOVEMBER_2026
COMPARISON = ["company_id", "period", "tax_id", "value", "first_value", "prev_value", "growth_first", "growth_prev", "status"]


def _seen(t: Tables) -> DataFrame:
    return history_before(as_history(t.snapshot), P.run_ts)


def _comparison(t: Tables, metrics=("purchases",)) -> DataFrame:
    return compare(t.measures(metrics, P), _seen(t), P.threshold)


def growth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit row per company and month of November purchases: values, growths, status."""
    return _comparison(Tables(spark, data_dir)).select(*COMPARISON)


def alerts_vs_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose November purchases reach 20% over their last snapshot."""
    found = alerts(_comparison(Tables(spark, data_dir)), (VS_LAST,), P.threshold)
    return found.select("company_id", "period", "tax_id", "value", "prev_value", "growth_prev", "rule")


def alerts_vs_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose November purchases reach 20% over their first snapshot."""
    found = alerts(_comparison(Tables(spark, data_dir)), (VS_FIRST,), P.threshold)
    return found.select("company_id", "period", "tax_id", "value", "first_value", "growth_first", "rule")


def alerts_both_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount alerts of both rules in one list; a company may appear once per rule."""
    found = alerts(_comparison(Tables(spark, data_dir), ("headcount",)), (VS_LAST, VS_FIRST), P.threshold)
    return found.select("company_id", "rule", "tax_id", "value", "base_value", "growth")


def growth_percent_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth against the last snapshot as the percent text shown in alerts."""
    rows = _comparison(Tables(spark, data_dir)).where(F.col("growth_prev").isNotNull())
    return rows.select("company_id", "period", "growth_prev", percent_text("growth_prev").alias("pct"))


def alert_row_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One escaped display line per purchases alert."""
    found = alerts(_comparison(Tables(spark, data_dir)), (VS_LAST,), P.threshold)
    return alert_rows(found).select("company_id", "period", "line")


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One digest per metric of the run listing its alerting companies."""
    found = alerts(_comparison(Tables(spark, data_dir), METRICS), (VS_LAST,), P.threshold)
    return digests(alert_rows(found), P.run_id).select("metric", "run_id", "alerts", "body")


def _run(spark, data_dir, job: str, metrics, p: RunParams = P, registry: DataFrame | None = None, **settings):
    t = Tables(spark, data_dir)
    paths = paths_for(spark, job, data_dir)
    s = MonitorSettings(run_id=p.run_id, run_ts=p.run_ts, metrics=tuple(metrics), **{"threshold": p.threshold, **settings})
    history = full_history(spark, t.snapshot, paths)
    routes = t.alert_route if s.notify != "none" else None
    registry = (registry or t.registry) if s.guard else None
    return run_monitor(spark, t.measures(metrics, p), history, s, paths, routes=routes, registry=registry)


def monitor_month(spark: SparkSession, data_dir: str, month: str, metrics=METRICS, job: str = "monitor", codes: tuple[int, ...] = P.codes, **settings):
    """Run the monitor for calendar month ``YYYY-MM`` with the same code as the scheduled run.

    ``settings`` are :class:`MonitorSettings` fields (``persist``, ``guard``,
    ``notify``, ``rules``, ``threshold``, ...); ``codes`` are the leave codes
    that end an employment. The snapshots a persisting run stores go to
    the job's own history, so running the months in order builds a history
    each later month compares against. Returns the :class:`MonitorResult`.
    """
    return _run(spark, data_dir, job, metrics, RunParams.for_month(month, codes=codes), **settings)


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest messages of the run for all three metrics, addressed and written to the outbox."""
    result = _run(spark, data_dir, "alert_outbox", METRICS)
    return result.messages.select("metric", "run_id", "sender", "recipients", "subject", "body")


def per_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outbox message per purchases alert instead of a digest."""
    result = _run(spark, data_dir, "per_alert_outbox", ("purchases",), notify="per_alert")
    return result.messages.select("company_id", "period", "sender", "recipients", "subject", "body")


def _checked(result) -> DataFrame:
    return result.alerts.where(F.col("rule") == VS_LAST)


def purchases_alert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """November purchases against the last snapshot; alerts go out as one digest."""
    result = _run(spark, data_dir, "purchases_alert_check", ("purchases",))
    return _checked(result).select("company_id", "tax_id", "name", "period", "value", "prev_value", "growth_prev")


def sales_alert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """November sales against the last snapshot; alerts go out as one digest."""
    result = _run(spark, data_dir, "sales_alert_check", ("sales",))
    return _checked(result).select("company_id", "tax_id", "name", "period", "value", "prev_value", "growth_prev")


def headcount_alert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active headcount against the last headcount snapshot; alerts go out as one digest."""
    result = _run(spark, data_dir, "headcount_alert_check", ("headcount",))
    return _checked(result).select("company_id", "tax_id", "name", "value", "prev_value", "growth_prev")


def headcount_check_and_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount check with one message per alert, then every company's headcount is stored."""
    result = _run(
        spark, data_dir, "headcount_check_and_persist", ("headcount",), notify="per_alert", persist=PERSIST_ALL
    )
    return result.messages.select("company_id", "sender", "recipients", "subject", "body")


def headcount_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store current headcount for companies that already have headcount history."""
    result = _run(
        spark, data_dir, "headcount_snapshot_refresh", ("headcount",), notify="none", persist=PERSIST_ALL, seed_new=False
    )
    return result.comparison.where(F.col("has_history") & F.col("tax_id").isNotNull()).select(
        "company_id",
        "tax_id",
        "value",
        "first_value",
        "prev_value",
        "growth_first",
        "growth_prev",
        ntz(P.run_ts).alias("snapshot_ts"),
    )


def _load(spark, data_dir, job: str, metric: str):
    return _run(spark, data_dir, job, (metric,), notify="none", persist=PERSIST_ALL, guard=True)


def _stored(result) -> DataFrame:
    return result.persisted.select("metric", "tax_id", "company_id", "period", "value", "snapshot_ts", "run_id")


def purchases_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append November purchase totals for registered tax ids; report what was appended."""
    return _stored(_load(spark, data_dir, "purchases_snapshot_load", "purchases"))


def sales_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append November sales totals for registered tax ids; report what was appended."""
    return _stored(_load(spark, data_dir, "sales_snapshot_load", "sales"))


def snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the run's headcount to the history without a registry check."""
    result = _run(spark, data_dir, "snapshot_append", ("headcount",), notify="none", persist=PERSIST_ALL)
    return result.persisted.select("metric", "tax_id", "company_id", "value", "snapshot_ts", "run_id")


def snapshot_append_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append November purchases for registered tax ids; every measured row is reported."""
    result = _load(spark, data_dir, "snapshot_append_guarded", "purchases")
    accepted = result.persisted.select(
        "company_id", "period", "tax_id", "value", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    )
    rejected = result.rejects.select(
        "company_id", "period", "tax_id", "value", F.lit(False).alias("accepted"), "reason"
    )
    return accepted.unionByName(rejected)


def monitor_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full monitor run over headcount, purchases and sales; the comparison is returned."""
    result = _run(spark, data_dir, "monitor_all_metrics", METRICS)
    return result.comparison.select(
        "metric", "company_id", "period", "tax_id", "value", "first_value", "prev_value",
        "growth_first", "growth_prev", "status",
    )


def monitor_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the purchases load, then replay it with the same run id; the stored run is unchanged."""
    for _ in range(2):
        result = _run(
            spark, data_dir, "monitor_run_replay", ("purchases",), persist=PERSIST_ALL, guard=True
        )
    return result.persisted.select("tax_id", "company_id", "period", "value", "run_id")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per metric of the run: measured, with history, alerts, accepted by the guard."""
    t = Tables(spark, data_dir)
    return summarize(_comparison(t, METRICS), t.registry)


def _all_metrics(t: Tables) -> DataFrame:
    return _comparison(t, METRICS)


def three_metric_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: value and growth of the three metrics side by side."""
    rows = _all_metrics(Tables(spark, data_dir))
    cols = []
    for m in METRICS:
        this = F.col("metric") == F.lit(m)
        cols.append(F.max(F.when(this, F.col("value"))).alias(f"{m}_value"))
        cols.append(F.max(F.when(this, F.col("growth_prev"))).alias(f"{m}_growth"))
    flags = [F.max(F.when((F.col("metric") == F.lit(m)) & (F.col("status") == "alert"), 1).otherwise(0)) for m in METRICS]
    alerting = sum(flags[1:], flags[0]).cast("int")
    return rows.groupBy("company_id").agg(*cols, alerting.alias("alerting_metrics"))


def multi_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies alerting on two or more metrics in the same run."""
    rows = _all_metrics(Tables(spark, data_dir)).where(F.col("status") == "alert")
    # A company has at most one alerting row per metric, so the set holds at most three names.
    per = rows.groupBy("company_id").agg(F.sort_array(F.collect_set("metric")).alias("metrics"))
    return per.where(F.size("metrics") >= 2)


def monitor_run_for_month(spark: SparkSession, data_dir: str, month: str = "2026-02") -> DataFrame:
    """The monitor run of any month over all metrics; the comparison is returned, and no snapshots are stored."""
    result = monitor_month(spark, data_dir, month, job="monitor_run_for_month")
    return result.comparison.select("metric", *COMPARISON)


def two_rule_digests(spark: SparkSession, data_dir: str, settings: dict | None = None) -> DataFrame:
    """One message per metric with the growth against the last and the first snapshot.

    ``settings`` may give ``thresholds`` and ``metric_rules`` for single metrics.
    A metric with alerts but no route is written to the outbox as unrouted.
    """
    result = _run(spark, data_dir, "two_rule_digests", METRICS, rules=(VS_FIRST, VS_LAST), **(settings or {}))
    counts = result.alerts.groupBy("metric").agg(
        F.count_if(F.col("rule") == VS_FIRST).alias("alerts_first"), F.count_if(F.col("rule") == VS_LAST).alias("alerts_last")
    )
    return result.messages.join(counts, "metric").select("metric", "sender", "recipients", "subject", "alerts_first", "alerts_last", "body")


def monthly_monitor_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monthly routine: sync the registry, check all metrics, send the digests, then store the values.

    Purchases and sales are stored only for tax ids of the synced registry,
    headcount for every tax id. Each step replaces its own earlier attempt, so
    a cycle that stopped anywhere can run again.
    """
    t = Tables(spark, data_dir)
    sync = SyncPaths(output_dir(spark, "monthly_monitor_cycle", data_dir, "sync"))
    registry = sync_registry(spark, t.company, t.municipality, t.federal_unit, current_registry(spark, sync, P.run_id, t.registry), sync, P.run_id)
    result = _run(
        spark, data_dir, "monthly_monitor_cycle", METRICS, registry=registry, persist=PERSIST_ALL, guard=True, guarded=("purchases", "sales")
    )
    stored = result.persisted.select("metric", "company_id", F.lit(True).alias("stored"))
    return result.comparison.join(stored, ["metric", "company_id"], "left").select(
        "metric", "company_id", "period", "tax_id", "value", "prev_value", "growth_prev", "status", F.coalesce("stored", F.lit(False)).alias("stored")
    )
