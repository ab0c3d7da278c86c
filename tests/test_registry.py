"""Registry sync on hand-checked rows.

001 is overwritten and loses its phone, 002 has no municipality, 003 is
inactive, 004 is shared by two active companies (the last in extract order
wins), and 009 is left alone.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from growthwatch.operators import registry as reg
from growthwatch.plans.registry_sync import SyncPaths, sync_registry
from growthwatch.schemas import REGISTRY
from growthwatch.sources.sinks import export_delimited, latest_version, publish_version, read_delimited, read_version
from tests.frames import frame
from tests.rows import assert_same_rows
from tests.test_extracts import COMPANIES, COMPANY

MUNICIPALITY = "municipality_id int, state_id int, name string"
FEDERAL_UNIT = "state_id int, state_code string, name string"
# Phone numbers below are made up for the test.
OLD_REGISTRY = "001|Old Alfa|SP|Santos|555-0100\n009|Kept|PE|Recife|555-0101"
EXPECTED = [
    ("001", "Alfa Ltda", "PE", "Recife", ""),
    ("002", "Beta & Filhos", None, "Natal", ""),
    ("004", "Delta Sul", "SP", "Santos", ""),
    ("009", "Kept", "PE", "Recife", "555-0101"),
]


def _inputs(spark):
    company = frame(spark, COMPANY, COMPANIES)
    municipality = frame(spark, MUNICIPALITY, "10|1|Recife\n20|2|Santos")
    federal_unit = frame(spark, FEDERAL_UNIT, "1|PE|Pernambuco\n2|SP|Sao Paulo")
    registry = frame(spark, REGISTRY.schema, OLD_REGISTRY)
    return company, municipality, federal_unit, registry


def test_upsert_matches_hand_result(spark):
    company, municipality, federal_unit, registry = _inputs(spark)
    rows = reg.dedupe(reg.conform(reg.active_companies(company, municipality, federal_unit)))
    merged = reg.upsert(registry, rows)
    assert_same_rows(merged.collect(), EXPECTED, "upsert")
    # Running it again on its own output changes nothing.
    assert_same_rows(reg.upsert(merged, rows).collect(), EXPECTED, "second upsert")


def test_preserve_keeps_existing_phone(spark):
    company, municipality, federal_unit, registry = _inputs(spark)
    rows = reg.dedupe(reg.conform(reg.active_companies(company, municipality, federal_unit)))
    merged = {r["tax_id"]: r["phone"] for r in reg.upsert(registry, rows, preserve=["phone"]).collect()}
    assert merged["001"] == "555-0100"
    assert merged["002"] == ""


def test_diff_lists_changed_columns(spark):
    company, municipality, federal_unit, registry = _inputs(spark)
    rows = reg.dedupe(reg.conform(reg.active_companies(company, municipality, federal_unit)))
    got = {r["tax_id"]: (r["change"], r["changed_columns"]) for r in reg.diff(registry, rows).collect()}
    assert got["001"] == ("update", ["name", "state_code", "city", "phone"])
    assert got["002"] == ("insert", [])
    assert got["004"] == ("insert", [])


def test_stale_entries(spark):
    company, _, _, registry = _inputs(spark)
    got = [tuple(r) for r in reg.stale_entries(registry, company).collect()]
    assert got == [("009", "Kept", False)]


def test_sync_publishes_version_and_exports_extract(spark, scratch):
    company, municipality, federal_unit, registry = _inputs(spark)
    paths = SyncPaths(scratch)
    published = sync_registry(spark, company, municipality, federal_unit, registry, paths, "2026-11")
    assert_same_rows(published.collect(), EXPECTED, "published")
    exported = read_delimited(spark, paths.extract("2026-11"), "legal_name string, tax_id string, state_code string, city string")
    assert exported.count() == 4
    # A second sync of the same version replaces it with the same rows.
    again = sync_registry(spark, company, municipality, federal_unit, published, paths, "2026-11")
    assert_same_rows(again.collect(), EXPECTED, "replayed")


def test_next_sync_starts_from_the_published_version(spark, scratch):
    from growthwatch.plans.registry_sync import current_registry

    company, municipality, federal_unit, registry = _inputs(spark)
    paths = SyncPaths(scratch)
    assert current_registry(spark, paths, "2026-11", registry) is registry
    sync_registry(spark, company, municipality, federal_unit, registry, paths, "2026-11")
    # The December sync starts from November's version; November's replay
    # still starts from the imported registry.
    december_base = current_registry(spark, paths, "2026-12", registry)
    assert_same_rows(december_base.collect(), EXPECTED, "december base")
    assert current_registry(spark, paths, "2026-11", registry) is registry
    sync_registry(spark, company, municipality, federal_unit, december_base, paths, "2026-12")
    assert current_registry(spark, paths, "2027-01", registry).count() == 4


def test_conform_adds_phone_and_turns_nan_into_null(spark):
    extract = spark.createDataFrame(
        [(1, "001", "Alfa", "PE", "Recife", "Alfa", float("nan"))],
        "company_id bigint, tax_id string, legal_name string, state_code string, city string, sort_name string, score double",
    )
    row = reg.conform(extract.withColumnRenamed("score", "phone_score")).first()
    assert row["phone"] == "" and row["name"] == "Alfa"
    nan_row = reg.nan_to_null(extract).first()
    assert nan_row["score"] is None


def test_failed_publish_keeps_the_version_before(spark, scratch):
    schema = "id bigint, name string"
    read = lambda: [tuple(row) for row in read_version(spark, scratch, "007", schema).collect()]
    publish_version(spark.createDataFrame([(1, "a")], schema), scratch, "007")
    broken = spark.createDataFrame([(2, "b")], schema).withColumn("name", F.raise_error(F.lit("stopped on purpose")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish_version(broken, scratch, "007")
    assert read() == [(1, "a")] and latest_version(spark, scratch) == "007"
    publish_version(spark.createDataFrame([(3, "c")], schema), scratch, "007")
    assert read() == [(3, "c")] and latest_version(spark, scratch, before="007") is None


def test_export_reads_back_line_breaks_quotes_and_blanks(spark, scratch):
    rows = [('a "quoted", name', "007"), ("two\nlines", " padded "), ("back\\slash", "1")]
    export_delimited(spark.createDataFrame(rows, "name string, code string"), f"{scratch}/export")
    assert sorted(map(tuple, read_delimited(spark, f"{scratch}/export", "name string, code string").collect())) == sorted(rows)
