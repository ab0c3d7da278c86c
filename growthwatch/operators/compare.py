"""Comparison of measured values with their baselines, and the alert rules.

The comparison holds one audit row per measured row: current, first and
previous values, both growth figures and a status (``no_history``, ``alert``
or ``ok``). The status follows the last-snapshot rule; the first-snapshot
rule is optional and only used when asked for.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.functions import growth, reaches
from growthwatch.functions.text import FIRST_RULE
from growthwatch.operators.history import attach_baselines, baselines

DEFAULT_THRESHOLD = Decimal("0.20")
VS_LAST = "vs_last"
VS_FIRST = FIRST_RULE
_RULE_BASE = {VS_LAST: ("prev_value", "growth_prev"), VS_FIRST: ("first_value", "growth_first")}


def compare(measure: DataFrame, history: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Audit rows: ``measure`` plus first/prev values, growths and status.

    ``history`` must already be cut to what the run may see.
    """
    with_base = attach_baselines(measure, baselines(history))
    return with_base.select(
        *measure.columns,
        "first_value",
        "prev_value",
        growth("value", "first_value").alias("growth_first"),
        growth("value", "prev_value").alias("growth_prev"),
        "has_history",
        F.when(~F.col("has_history"), F.lit("no_history"))
        .when(reaches("value", "prev_value", threshold), F.lit("alert"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )


def alerts(comparison: DataFrame, rules: Sequence[str] = (VS_LAST,), threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """One row per (measured row, rule) whose value reaches the threshold.

    Each rule is a struct in an array that is exploded in place, so several
    rules cost one pass over the comparison instead of one scan per rule.
    Adds ``rule``, ``base_value`` and ``growth`` (the growth against that base).
    """
    unknown = [r for r in rules if r not in _RULE_BASE]
    if unknown:
        raise ValueError(f"unknown alert rules: {unknown}")
    options = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.col(_RULE_BASE[rule][0]).alias("base_value"),
                F.col(_RULE_BASE[rule][1]).alias("growth"),
            )
            for rule in rules
        ]
    )
    exploded = comparison.select("*", F.explode(options).alias("_rule"))
    return exploded.where(reaches("value", "_rule.base_value", threshold)).select(
        *comparison.columns,
        F.col("_rule.rule").alias("rule"),
        F.col("_rule.base_value").alias("base_value"),
        F.col("_rule.growth").alias("growth"),
    )
