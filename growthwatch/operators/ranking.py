"""Ranks over a whole table without gathering it in one task.

A rank in descending order is 1 + the number of rows with a larger value
(ties share a rank). A window ordered over the whole table would move every
row to one task. Here the distinct values are cut into value ranges
(``buckets``) at approximate quantiles; within a range a running sum gives
the rows above each value, and a second running sum over the handful of
range totals gives the rows in higher ranges. The boundaries only affect how
evenly the work is spread: the ranks are exact whatever they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_of(value: F.Column, boundaries: list) -> F.Column:
    """Index of the value range: how many boundaries lie at or below the value."""
    if not boundaries:
        return F.lit(0)
    edges = F.array(*[F.lit(b) for b in boundaries])
    return F.size(F.filter(edges, lambda b: b <= value))


def descending_rank(df: DataFrame, value: str, buckets: int = 64) -> DataFrame:
    """``df`` with ``rank`` = 1 + number of rows whose ``value`` is larger.

    Rows with a NULL value get a NULL rank.
    """
    per_value = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    boundaries = sorted(set(per_value.approxQuantile(value, probs, 0.01))) if buckets > 1 else []
    keyed = per_value.withColumn("_bucket", _bucket_of(F.col(value), boundaries))

    higher_in_bucket = F.coalesce(
        F.sum("_n").over(
            Window.partitionBy("_bucket").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    local = keyed.select(value, "_bucket", higher_in_bucket.alias("_above_local"))
    totals = keyed.groupBy("_bucket").agg(F.sum("_n").alias("_total"))
    # At most ``buckets`` rows: one running sum over the range totals.
    higher_buckets = F.coalesce(
        F.sum("_total").over(Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = totals.select("_bucket", higher_buckets.alias("_above_buckets"))
    ranks = local.join(F.broadcast(offsets), "_bucket").select(
        value, (F.col("_above_buckets") + F.col("_above_local") + 1).cast("bigint").alias("rank")
    )
    return df.join(ranks, value, "left")
