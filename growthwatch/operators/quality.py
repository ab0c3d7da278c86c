"""Row validation of the raw inputs against their declared schemas.

A row is set aside when a column declared non-NULL is NULL, or when its
declared key repeats with different values (exact repeats are legal rows and
are kept). Values are never trimmed or changed. Types are checked per column
when the table is read (a missing or mistyped column stops the job).

The key check is one aggregation per table: the smallest and the largest
whole row per key. They differ exactly when the key holds two different
rows. Partial aggregation keeps a key repeated millions of times from
gathering in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.schemas import TableSpec


def tag_invalid(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with a ``reason`` column: NULL for valid rows, else why the row is set aside."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in spec.not_null]
    tagged = df
    if spec.key:
        whole = F.struct(*[F.col(c) for c in spec.columns])
        extremes = df.groupBy(*spec.key).agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
        conflicts = extremes.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(
            *spec.key, F.lit(True).alias("_conflict")
        )
        tagged = df.join(conflicts, list(spec.key), "left").select(*spec.columns, "_conflict")
        checks.append(F.when(F.col("_conflict").isNotNull(), F.lit("key_conflict")))
    reason = F.coalesce(*checks) if len(checks) > 1 else (checks[0] if checks else F.lit(None).cast("string"))
    return tagged.select(*spec.columns, reason.alias("reason"))
