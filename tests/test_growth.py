"""Growth figure, threshold test and percent text on hand-checked cases.

The cases cover the inclusive boundary, a value just below it, the float
trap (1.00 -> 1.20 is exactly 20%), a fall, zero baselines, negative
baselines (no abs: -100 -> -150 is +50%), a rounding tie and NULLs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from growthwatch.functions import growth, percent_text, reaches
from tests.frames import frame

CASES = """
5.00|6.00|20.00%|true
10000000.00|11999999.99|20.00%|false
1.00|1.20|20.00%|true
100.00|50.00|-50.00%|false
0.00|7.00|100.00%|true
0.00|0.00|100.00%|true
-100.00|-150.00|50.00%|true
-100.00|50.00|-150.00%|false
32.00|41.00|28.12%|true
|5.00||false
0.00|||false
"""


def test_growth_threshold_and_percent(spark):
    df = frame(spark, "base decimal(18,2), cur decimal(18,2), pct string, alert boolean", CASES)
    out = df.select(
        "pct",
        "alert",
        percent_text(growth("cur", "base")).alias("got_pct"),
        reaches("cur", "base", Decimal("0.20")).alias("got_alert"),
    ).collect()
    for row in out:
        assert row["got_pct"] == row["pct"], row
        assert row["got_alert"] == row["alert"], row


def test_growth_values(spark):
    df = frame(spark, "base decimal(18,2), cur decimal(18,2)", "1.00|1.20\n0.00|9.00\n-100.00|-150.00\n|3.00")
    got = [r[0] for r in df.select(growth("cur", "base")).collect()]
    assert abs(got[0] - 0.2) < 1e-12
    assert got[1] == 1.0
    assert got[2] == 0.5
    assert got[3] is None


def test_threshold_is_exact_where_double_ratio_is_not(spark):
    df = frame(spark, "base decimal(18,2), cur decimal(18,2)", "1.00|1.20")
    row = df.select(growth("cur", "base").alias("g"), reaches("cur", "base", Decimal("0.20")).alias("r")).first()
    assert (1.20 - 1.00) / 1.00 < 0.2  # the trap: 0.19999999999999996 in plain doubles
    assert row["g"] == 0.2  # the difference is taken in decimals before dividing
    assert row["r"] is True


def test_percent_text_of_null_is_null(spark):
    df = spark.range(1).select(F.lit(None).cast("double").alias("g"))
    assert df.select(percent_text("g")).first()[0] is None
