"""Registry jobs: active-company extract, export, conform, dedupe, upsert, diff, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthwatch.jobs.params import METRICS, NOVEMBER_2026, Tables, output_dir
from growthwatch.operators import registry as reg
from growthwatch.operators.analytics import coverage
from growthwatch.operators.companies import linked_groups, shared_tax_ids as shared, tax_id_format_issues as format_issues
from growthwatch.plans.registry_sync import EXTRACT_COLUMNS, SyncPaths, current_registry, export_extract, sync_registry
from growthwatch.schemas import REGISTRY
from growthwatch.sources.sinks import computed_once, publish_version, read_delimited, read_version

P = NOVEMBER_2026


def _extract(t: Tables) -> DataFrame:
    return reg.active_companies(t.company, t.municipality, t.federal_unit)


def active_companies_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active companies with tax id, legal name, state code and city, in extract order."""
    return _extract(Tables(spark, data_dir)).select("company_id", "legal_name", "tax_id", "state_code", "city")


def company_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active-company extract with a header; return what the file holds."""
    path = output_dir(spark, "company_extract_export", data_dir, "export")
    written = export_extract(computed_once(_extract(Tables(spark, data_dir))), path)
    schema = ", ".join(f"{c} string" for c in EXTRACT_COLUMNS)
    if not written:
        return spark.createDataFrame([], schema)
    return read_delimited(spark, path, schema)


def registry_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract in registry shape (name from the legal name, empty phone)."""
    return reg.conform(_extract(Tables(spark, data_dir))).select(
        "company_id", "tax_id", "name", "state_code", "city", "phone"
    )


def _deduped(t: Tables) -> DataFrame:
    return reg.dedupe(reg.conform(_extract(t)))


def registry_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One source row per tax id: the last in extract order."""
    return _deduped(Tables(spark, data_dir)).select("tax_id", "company_id", "name", "state_code", "city", "phone")


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deduplicated rows into the registry and publish it as a new version."""
    t = Tables(spark, data_dir)
    merged = reg.upsert(t.registry, _deduped(t))
    base = output_dir(spark, "registry_upsert", data_dir, "registry")
    publish_version(merged, base, P.run_id)
    return read_version(spark, base, P.run_id, REGISTRY.schema)


def registry_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a sync would change: inserted tax ids and updated ones with the differing columns."""
    t = Tables(spark, data_dir)
    return reg.diff(t.registry, _deduped(t))


def registry_stale_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry tax ids no active company carries any more."""
    t = Tables(spark, data_dir)
    return reg.stale_entries(t.registry, t.company)


def registry_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full sync: export the extract, merge into the registry, publish the new version."""
    t = Tables(spark, data_dir)
    paths = SyncPaths(output_dir(spark, "registry_sync", data_dir))
    base = current_registry(spark, paths, P.run_id, t.registry)
    return sync_registry(spark, t.company, t.municipality, t.federal_unit, base, paths, P.run_id)


def shared_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax ids used by more than one company id."""
    return shared(Tables(spark, data_dir).company)


def tax_id_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies linked through equal tax ids (as text or digits), one group each."""
    return linked_groups(Tables(spark, data_dir).company)


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric of the run: measured companies, those registered, those without tax id."""
    t = Tables(spark, data_dir)
    return coverage(t.measures(METRICS, P), t.registry)



def tax_id_format_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose tax id carries punctuation or blanks, and where its other forms are stored."""
    t = Tables(spark, data_dir)
    return format_issues(t.company, t.registry, t.snapshot)
