"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped whole to every task. Beyond it the join
# is left to Spark's planner (sort-merge, or a runtime broadcast chosen by
# adaptive execution from the measured size).
BROADCAST_MAX_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check is one cheap job over a dimension table (Parquet answers the
    count from its footers). A table above the bound gets no hint.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
