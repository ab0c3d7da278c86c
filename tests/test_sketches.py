"""Approximate aggregates against brute-force answers computed in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from growthwatch.operators import sketches
from growthwatch.sources.tables import read_table, table_path


@pytest.fixture(params=["sf01", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _sales(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, "sale"))


def test_invoice_counts_within_error_and_exact_when_small(spark, data_dir):
    sale = _sales(data_dir).dropna(subset=["doc_date"])
    sale["period"] = pd.to_datetime(sale["doc_date"]).dt.to_period("M").dt.start_time.dt.date
    truth = sale.groupby(["company_id", "period"])["invoice_id"].nunique()
    got = sketches.approx_distinct_invoices(read_table(spark, data_dir, "sale")).toPandas()
    got = got.set_index(["company_id", "period"])["invoices"]
    assert set(got.index) == set(truth.index)
    est = got.reindex(truth.index)
    small = truth < 100
    assert (est[small] == truth[small]).all()
    rel = (est - truth).abs() / truth
    assert (rel <= 0.05).mean() >= 0.95


def test_amount_quantiles_rank_error(spark, data_dir):
    sale = _sales(data_dir).dropna(subset=["amount"])
    got = sketches.approx_amount_quantiles(read_table(spark, data_dir, "sale")).toPandas().set_index("company_id")
    groups = sale.groupby("company_id")["amount"]
    assert set(got.index) == set(groups.groups)
    for company_id, amounts in groups:
        values = np.sort(amounts.astype(float).to_numpy())
        n = len(values)
        row = got.loc[company_id]
        assert row["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = float(row[col])
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            # some rank the value occupies lies within 1% of n of the true rank
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n + 1, (company_id, q, v)


def test_top_sellers_membership_and_share(spark, data_dir):
    sale = _sales(data_dir)
    share = sale.groupby("company_id").size() / len(sale)
    got = sketches.heavy_sellers(read_table(spark, data_dir, "sale"), 0.01).toPandas().set_index("company_id")["share"]
    assert set(share[share >= 0.01].index) <= set(got.index)
    assert not (set(got.index) & set(share[share < 0.005].index))
    for company_id, s in got.items():
        assert abs(s - share[company_id]) <= 0.001


def test_invoice_counts_exact_for_many_small_groups(spark):
    from pyspark.sql import functions as F

    # 20,000 company-months holding 1..99 distinct invoices, each invoice on three lines.
    groups = spark.range(20_000).select(F.col("id").alias("company_id"), (F.col("id") % 99 + 1).alias("n"))
    lines = groups.select(
        "company_id", "n", F.explode(F.sequence(F.lit(1), F.col("n") * 3)).alias("k")
    ).select(
        "company_id",
        "n",
        F.xxhash64("company_id", (F.col("k") % F.col("n"))).alias("invoice_id"),
        F.lit("2026-11-05").cast("date").alias("doc_date"),
    )
    got = sketches.approx_distinct_invoices(lines.drop("n")).join(groups, "company_id")
    assert got.where(F.col("invoices") != F.col("n")).count() == 0
