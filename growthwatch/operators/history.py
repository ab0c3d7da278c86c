"""The snapshot history as one run sees it, and the per-key baselines.

A run at ``run_ts`` sees only rows stamped strictly before ``run_ts``. That
cut keeps rows written later (and the run's own new rows) out of its
baselines, so companies sharing a tax id all compare against the history as
it was before the run.

The first and the last snapshot per (metric, tax id) come from one
aggregation: ``min`` and ``max`` of the struct (stamp, snapshot id, period,
company id, value). Struct comparison follows field order, so the stamp
decides, the unique snapshot id breaks ties between imported rows, and
period and company id break ties between rows of one monitor run. Partial
aggregation reduces every input partition to one row per key before the
shuffle, so a tax id holding a large share of the history never lands whole
in one task. The value rides along as the last field, so a NULL value on the
winning row is returned as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthwatch.functions import ntz

_ORDER_FIELDS = ("snapshot_ts", "snapshot_id", "period", "company_id", "value")


def as_history(snapshot: DataFrame, *, run_id: str | None = None) -> DataFrame:
    """Bring an imported snapshot table to the history row shape.

    Imported rows have no period, company id or run id; those columns are
    NULL (or ``run_id``) so imported and monitor-written rows union cleanly.
    """
    cols = set(snapshot.columns)

    def pick(name: str, dtype: str):
        return F.col(name) if name in cols else F.lit(None).cast(dtype).alias(name)

    return snapshot.select(
        pick("snapshot_id", "bigint"),
        "metric",
        "tax_id",
        pick("company_id", "bigint"),
        pick("period", "date"),
        "value",
        "snapshot_ts",
        F.col("run_id") if "run_id" in cols else F.lit(run_id).cast("string").alias("run_id"),
    )


def history_before(history: DataFrame, run_ts, metric: str | None = None, exclude_run: str | None = None) -> DataFrame:
    """History rows a run at ``run_ts`` may see (optionally one metric only).

    ``exclude_run`` also drops the rows of a run being rewritten, so a replay
    never compares against its own earlier attempt.
    """
    cut = history.where(F.col("snapshot_ts") < ntz(run_ts))
    if metric is not None:
        cut = cut.where(F.col("metric") == F.lit(metric))
    if exclude_run is not None and "run_id" in history.columns:
        cut = cut.where(F.col("run_id").isNull() | (F.col("run_id") != F.lit(exclude_run)))
    return cut


def _order_struct(df: DataFrame) -> F.Column:
    cols = set(df.columns)
    fields = []
    for name in _ORDER_FIELDS:
        if name in cols:
            fields.append(F.col(name).alias(name))
        else:
            fields.append(F.lit(None).cast("bigint" if name != "period" else "date").alias(name))
    return F.struct(*fields)


def baselines(history: DataFrame) -> DataFrame:
    """First and last snapshot per (metric, tax_id) of an already cut history.

    Columns: metric, tax_id, first (struct), last (struct). A NULL tax id
    matches nothing later, so it is dropped here.
    """
    keyed = history.where(F.col("tax_id").isNotNull())
    order = _order_struct(keyed)
    return keyed.groupBy("metric", "tax_id").agg(F.min(order).alias("first"), F.max(order).alias("last"))


def snapshot_pick(history: DataFrame, which: str) -> DataFrame:
    """The first or last snapshot row per (metric, tax_id), flattened."""
    side = "first" if which == "first" else "last"
    b = baselines(history)
    return b.select(
        "metric",
        "tax_id",
        F.col(f"{side}.snapshot_id").alias("snapshot_id"),
        F.col(f"{side}.value").alias("value"),
        F.col(f"{side}.snapshot_ts").alias("snapshot_ts"),
    )


def attach_baselines(measure: DataFrame, base: DataFrame) -> DataFrame:
    """Left join measured rows to the baselines of the same metric and tax id.

    Adds first_value, prev_value and has_history (true when a snapshot exists,
    even one whose value is NULL). The baseline side has one row per key, so
    the join never multiplies measured rows.
    """
    joined = measure.join(base, ["metric", "tax_id"], "left")
    return joined.select(
        *measure.columns,
        F.col("first.value").alias("first_value"),
        F.col("last.value").alias("prev_value"),
        F.col("last").isNotNull().alias("has_history"),
    )


def snapshot_gaps(history: DataFrame) -> DataFrame:
    """Months missing inside each (metric, tax id) history, one row per gap.

    When a month has no snapshot, the next run compares against an older
    value, so growth then spans several months. The history is first reduced
    to its distinct stamp months per key (a partial aggregation), so the
    window that pairs each month with the previous one holds at most one row
    per month of the span.
    """
    months = (
        history.where(F.col("tax_id").isNotNull())
        .select("metric", "tax_id", F.trunc(F.col("snapshot_ts").cast("date"), "month").alias("month"))
        .distinct()
    )
    previous = F.lag("month").over(Window.partitionBy("metric", "tax_id").orderBy("month"))
    paired = months.select("metric", "tax_id", "month", previous.alias("prev_month"))
    missing = (F.months_between("month", "prev_month").cast("int") - 1).alias("missing_months")
    return paired.where(F.col("prev_month").isNotNull()).select(
        "metric",
        "tax_id",
        F.add_months("prev_month", 1).alias("gap_start"),
        F.add_months("month", -1).alias("gap_end"),
        missing,
    ).where(F.col("missing_months") > 0)
