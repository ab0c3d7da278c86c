"""Descending ranks without a single-task window, against a brute-force rank."""

from __future__ import annotations

import numpy as np
import pytest

from growthwatch.operators.ranking import descending_rank


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_ranks_match_brute_force(spark, buckets):
    rng = np.random.default_rng(3)
    # Heavy ties at small values, a long tail, and a few NULLs.
    values = [int(v) for v in rng.zipf(1.6, 3000) % 500] + [None] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "company_id bigint, value bigint")
    got = {r["company_id"]: r["rank"] for r in descending_rank(df, "value", buckets).collect()}
    for i, v in enumerate(values):
        expected = None if v is None else 1 + sum(1 for u in values if u is not None and u > v)
        assert got[i] == expected, (i, v)
