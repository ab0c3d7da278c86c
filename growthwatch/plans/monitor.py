"""One monitor run: compare, alert, notify and (optionally) persist.

The same function serves every metric and every job flavour; the flavours
differ only in their settings:

=================  ===========  ==========  =========  ===============
job                alerts       persists    new cos.   registry guard
=================  ===========  ==========  =========  ===============
alert check        digest       no          --         --
snapshot refresh   none         yes         not seeded no
check and persist  one each     yes         seeded     no
snapshot load      none         yes         seeded     yes
=================  ===========  ==========  =========  ===============

Outputs are tables below ``paths.root``, each keyed by ``run_id`` so a replay
replaces the earlier attempt:

* ``comparison/run_id=R`` - the audit rows of the run (also the lineage cut:
  alerts, messages and snapshots are all derived from this written table, so
  they agree with each other and nothing upstream is recomputed);
* ``alerts/run_id=R``; ``outbox/run_id=R/status=sent`` and
  ``outbox/run_id=R/status=no_route`` (messages of a metric without a route);
* ``history/metric=M/run_id=R`` - appended snapshots;
* ``rejects/run_id=R`` - rows the registry guard (or a NULL tax id) refused;
* ``run_log/run_id=R`` - one row with the run's settings and row counts,
  written last.

The outbox is written before the snapshots, so a run that stops in between
re-sends (replacing) its messages on replay and then stores its snapshots.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthwatch.functions import audit_line, ntz
from growthwatch.operators.compare import DEFAULT_THRESHOLD, VS_LAST, alerts, compare
from growthwatch.operators.history import as_history, history_before
from growthwatch.operators.reports import NO_ROUTE, SENT, address, alert_rows, digests, per_alert_messages
from growthwatch.schemas import MONEY
from growthwatch.sources.sinks import read_or_empty, write_partition

PERSIST_NONE = "none"
PERSIST_ALERTED = "alerted"
PERSIST_ALL = "all"

STORE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("value", MONEY),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("metric", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)


NOTIFY_CHOICES = ("digest", "per_alert", "none")
PERSIST_CHOICES = (PERSIST_NONE, PERSIST_ALERTED, PERSIST_ALL)


@dataclass(frozen=True)
class MonitorSettings:
    """How one run behaves.

    ``notify``: one digest per metric, one message per alert, or none.
    ``persist``: store no rows, only alerting rows, or every measured row.
    ``seed_new``: also store companies without history. ``guard``: store only
    tax ids present in the registry.

    ``thresholds`` and ``metric_rules`` replace ``threshold`` and ``rules`` for
    single metrics. ``guarded`` names the metrics that the guard applies to; by
    default it applies to all.
    """

    run_id: str
    run_ts: str
    metrics: tuple[str, ...]
    threshold: Decimal = DEFAULT_THRESHOLD
    rules: tuple[str, ...] = (VS_LAST,)
    notify: str = "digest"
    persist: str = PERSIST_NONE
    seed_new: bool = True
    guard: bool = False
    thresholds: Mapping[str, Decimal] = field(default_factory=dict)
    metric_rules: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    guarded: tuple[str, ...] | None = None

    def threshold_of_metric(self) -> Column:
        """The threshold of each row's metric."""
        found = F.lit(self.threshold)
        for metric, threshold in self.thresholds.items():
            found = F.when(F.col("metric") == F.lit(metric), F.lit(threshold)).otherwise(found)
        return found

    def rules_of_metrics(self) -> dict[str, tuple[str, ...]]:
        return {metric: tuple(self.metric_rules.get(metric, self.rules)) for metric in self.metrics}

    def __post_init__(self):
        if self.notify not in NOTIFY_CHOICES:
            raise ValueError(f"notify must be one of {NOTIFY_CHOICES}, not {self.notify!r}")
        if self.persist not in PERSIST_CHOICES:
            raise ValueError(f"persist must be one of {PERSIST_CHOICES}, not {self.persist!r}")
        unknown = ({*self.thresholds, *self.metric_rules, *(self.guarded or ())}) - {*self.metrics}
        if unknown:
            raise ValueError(f"settings for metrics that the run does not measure: {sorted(unknown)}")
        if not self.metrics:
            raise ValueError("a run measures at least one metric")


@dataclass(frozen=True)
class MonitorPaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


@dataclass
class MonitorResult:
    comparison: DataFrame
    alerts: DataFrame
    messages: DataFrame
    persisted: DataFrame | None = None
    rejects: DataFrame | None = None
    counts: dict = field(default_factory=dict)


def stored_history(spark: SparkSession, paths: MonitorPaths) -> DataFrame:
    """Snapshots appended by earlier monitor runs below ``paths``."""
    return read_or_empty(spark, paths.table("history"), STORE_SCHEMA).select(
        "snapshot_id", "metric", "tax_id", "company_id", "period", "value", "snapshot_ts", "run_id"
    )


def full_history(spark: SparkSession, imported: DataFrame, paths: MonitorPaths) -> DataFrame:
    """Imported history plus everything the monitor has appended since."""
    return as_history(imported).unionByName(stored_history(spark, paths))


def _write_and_read(
    spark: SparkSession, df: DataFrame, base: str, run_id: str, counts: dict | None = None, name: str = ""
) -> DataFrame:
    """Write one run partition and read it back (the lineage cut).

    With ``counts``, the number of rows written is observed on the write job
    itself (no extra pass) and stored under ``name``.
    """
    observation = None
    if counts is not None:
        observation = Observation(name or base)
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    path = write_partition(df, base, {"run_id": run_id})
    if observation is not None:
        counts[name] = observation.get["rows"]
    return spark.read.parquet(path).withColumn("run_id", F.lit(run_id))


def run_monitor(
    spark: SparkSession,
    measure: DataFrame,
    history: DataFrame,
    settings: MonitorSettings,
    paths: MonitorPaths,
    *,
    routes: DataFrame | None = None,
    registry: DataFrame | None = None,
) -> MonitorResult:
    """Run the monitor for ``measure`` (one or more metrics) against ``history``.

    ``history`` is the whole readable history (imported plus stored); the run
    only sees rows stamped before ``run_ts`` and never its own earlier attempt.
    """
    s = settings
    counts: dict[str, int] = {}
    seen = history_before(history, s.run_ts, exclude_run=s.run_id)
    threshold, rules = s.threshold_of_metric(), s.rules_of_metrics()
    audited = compare(measure, seen, threshold).withColumn("audit", audit_line())
    comparison = _write_and_read(spark, audited, paths.table("comparison"), s.run_id, counts, "measured")

    per_metric = Observation(f"alerts_by_metric_{s.run_id}")
    every_rule = sorted({rule for own in rules.values() for rule in own})
    wanted = reduce(or_, [(F.col("metric") == F.lit(metric)) & F.col("rule").isin(*own) for metric, own in rules.items()])
    found_rows = alerts(comparison, every_rule, threshold).where(wanted).observe(
        per_metric, *[F.count_if(F.col("metric") == F.lit(m)).alias(m) for m in s.metrics]
    )
    found = _write_and_read(spark, found_rows, paths.table("alerts"), s.run_id, counts, "alerts")
    counts["alerts_by_metric"] = dict(per_metric.get)

    messages = _notify(spark, found, s, paths, routes, counts)
    result = MonitorResult(comparison=comparison, alerts=found, messages=messages, counts=counts)
    if s.persist != PERSIST_NONE:
        result.persisted, result.rejects = _persist(spark, comparison, s, paths, registry, counts)
    write_run_log(spark, s, counts, paths)
    return result


RUN_LOG_SCHEMA = (
    "run_ts timestamp_ntz, metrics string, threshold decimal(10,4), rules string, notify string, "
    "persist string, guard boolean, measured bigint, alerts bigint, messages bigint, unrouted bigint, "
    "rejected bigint, persisted bigint"
)


def write_run_log(spark: SparkSession, s: MonitorSettings, counts: dict, paths: MonitorPaths) -> None:
    """One row per run: its settings and the row counts observed on its writes.

    Written last, under the run id, so a replay replaces it and a run that
    stopped early has no log row.
    """
    row = [
        (
            None,
            ",".join(s.metrics),
            s.threshold,
            ",".join(s.rules),
            s.notify,
            s.persist,
            s.guard,
            counts.get("measured"),
            counts.get("alerts"),
            counts.get("messages"),
            counts.get("unrouted"),
            counts.get("rejected"),
            counts.get("persisted"),
        )
    ]
    log = spark.createDataFrame(row, RUN_LOG_SCHEMA).withColumn("run_ts", ntz(s.run_ts))
    write_partition(log, paths.table("run_log"), {"run_id": s.run_id})


def _notify(
    spark, found: DataFrame, s: MonitorSettings, paths: MonitorPaths, routes: DataFrame | None, counts: dict
) -> DataFrame:
    if s.notify == "none":
        return found.limit(0)
    lines = alert_rows(found)
    if s.notify == "per_alert":
        messages = per_alert_messages(lines, s.run_id)
    else:
        messages = digests(lines, s.run_id)
    if routes is None:
        return _write_and_read(spark, messages, paths.table("outbox"), s.run_id, counts, "messages")
    return write_outbox(spark, address(messages, routes), paths.table("outbox"), s.run_id, counts)


def write_outbox(spark, messages: DataFrame, base: str, run_id: str, counts: dict) -> DataFrame:
    """Write a run's messages in one job, partitioned by delivery status; return the sent ones.

    The run's folder is replaced as a whole, so a replay cannot keep a status
    partition of an earlier attempt.
    """
    observation = Observation(f"outbox_{run_id}")
    data = messages.drop("run_id").observe(
        observation,
        F.count_if(F.col("status") == F.lit(SENT)).alias("sent"),
        F.count_if(F.col("status") == F.lit(NO_ROUTE)).alias("unrouted"),
    )
    path = f"{base.rstrip('/')}/run_id={run_id}"
    data.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("status").parquet(path)
    seen = observation.get
    counts["messages"], counts["unrouted"] = seen["sent"], seen["unrouted"]
    stored = read_or_empty(spark, path, data.schema)
    return stored.where(F.col("status") == F.lit(SENT)).withColumn("run_id", F.lit(run_id))


def snapshot_rows(comparison: DataFrame, run_ts: str) -> DataFrame:
    """History rows for measured rows: the current value stamped with ``run_ts``."""
    return comparison.select(
        F.lit(None).cast("bigint").alias("snapshot_id"),
        "tax_id",
        "company_id",
        "period",
        "value",
        ntz(run_ts).alias("snapshot_ts"),
        "metric",
    )


def guard_rows(rows: DataFrame, registry: DataFrame | None, metrics: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected with reason).

    A NULL tax id is always rejected; with a registry, a tax id must equal one
    of its tax ids as exact text, for all metrics or for those given. Accepted
    plus rejected rows are the input.
    """
    guarded = F.lit(True) if metrics is None else F.col("metric").isin(*metrics)
    if registry is None:
        flagged = rows.withColumn(
            "reason", F.when(F.col("tax_id").isNull(), F.lit("null_tax_id")).otherwise(F.lit(None).cast("string"))
        )
    else:
        known = registry.select("tax_id").where(F.col("tax_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
        flagged = rows.join(known, "tax_id", "left").select(
            *rows.columns,
            F.when(F.col("tax_id").isNull(), F.lit("null_tax_id"))
            .when(F.col("_known").isNull() & guarded, F.lit("not_in_registry"))
            .otherwise(F.lit(None).cast("string"))
            .alias("reason"),
        )
    accepted = flagged.where(F.col("reason").isNull()).drop("reason")
    rejected = flagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def _persist(spark, comparison: DataFrame, s: MonitorSettings, paths: MonitorPaths, registry, counts: dict):
    rows = comparison
    if s.persist == PERSIST_ALERTED:
        rows = rows.where(F.col("status") == F.lit("alert"))
    if not s.seed_new:
        rows = rows.where(F.col("has_history"))
    accepted, rejected = guard_rows(rows, registry if s.guard else None, s.guarded)
    rejects = _write_and_read(spark, rejected, paths.table("rejects"), s.run_id, counts, "rejected")
    new_rows = snapshot_rows(accepted, s.run_ts)
    stored = 0
    for metric in s.metrics:
        observation = Observation(f"persisted_{metric}")
        write_partition(
            new_rows.where(F.col("metric") == F.lit(metric)).observe(observation, F.count(F.lit(1)).alias("rows")),
            paths.table("history"),
            {"metric": metric, "run_id": s.run_id},
        )
        stored += observation.get["rows"]
    counts["persisted"] = stored
    persisted = stored_history(spark, paths).where(F.col("run_id") == F.lit(s.run_id))
    return persisted, rejects

