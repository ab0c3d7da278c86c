"""Ingest: schema checks and row validation."""

from __future__ import annotations

import os

import pytest

from growthwatch.operators.quality import tag_invalid
from growthwatch.plans.ingest import ingest, typed_copy
from growthwatch.schemas import COMPANY, PURCHASE
from growthwatch.sources.tables import SchemaMismatch, check_schema
from tests.frames import frame


def test_mistyped_or_missing_column_fails(spark):
    wrong = spark.createDataFrame([(1, "x")], "company_id string, tax_id string")
    with pytest.raises(SchemaMismatch) as err:
        check_schema(wrong, COMPANY)
    assert "company_id is string" in str(err.value) and "missing column legal_name" in str(err.value)


def test_rows_set_aside_for_nulls_and_key_conflicts(spark):
    # Entry 1 repeats exactly (kept), entry 2 repeats with another amount
    # (both copies set aside), entry 3 lacks its company.
    rows = frame(
        spark,
        PURCHASE.schema,
        """
        1|10|2026-11-02|5.00|2026-11-03 10:00:00
        1|10|2026-11-02|5.00|2026-11-03 10:00:00
        2|10|2026-11-02|5.00|2026-11-03 10:00:00
        2|10|2026-11-02|6.00|2026-11-03 10:00:00
        3||2026-11-02|5.00|2026-11-03 10:00:00
        4|11||5.00|2026-11-03 10:00:00
        """,
    )
    got = sorted((r["entry_id"], r["reason"]) for r in tag_invalid(rows, PURCHASE).collect())
    assert got == [
        (1, None),
        (1, None),
        (2, "key_conflict"),
        (2, "key_conflict"),
        (3, "null_company_id"),
        (4, None),
    ]


def test_ingest_counts_and_typed_copies(spark, scratch, odd_dir):
    counts = {r["table_name"]: tuple(r)[1:] for r in ingest(spark, odd_dir, scratch, ["purchase", "company"]).collect()}
    for name in ("purchase", "company"):
        rows_in, valid, rejected = counts[name]
        assert rows_in == valid + rejected
        assert typed_copy(spark, scratch, name).count() == valid
    assert os.path.isdir(os.path.join(scratch, "purchase", "quality=valid"))
    assert typed_copy(spark, scratch, "purchase").columns == PURCHASE.columns


def test_table_without_rows_is_ingested(spark, scratch, sf001):
    spark.read.parquet(f"{sf001}/snapshot.parquet").limit(0).write.parquet(f"{scratch}/in/snapshot.parquet")
    counts = ingest(spark, f"{scratch}/in", f"{scratch}/out", ["snapshot"]).collect()
    assert [tuple(row) for row in counts] == [("snapshot", 0, 0, 0)]
    assert typed_copy(spark, f"{scratch}/out", "snapshot").count() == 0
