"""Registry sync: bring the client registry in line with the ERP's active companies.

Steps: extract the active companies with their state, export the extract
with a header, conform it to the registry schema, keep the last row per tax
id, merge into the current registry (insert new, overwrite existing, delete
nothing) and publish the result as a new registry version. The previous
version stays untouched and current until Spark commits the new one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from growthwatch.operators.registry import active_companies, conform, dedupe, upsert
from growthwatch.schemas import REGISTRY
from growthwatch.sources.sinks import computed_once, export_delimited, latest_version, publish_version, read_version

EXTRACT_COLUMNS = ["legal_name", "tax_id", "state_code", "city"]


@dataclass(frozen=True)
class SyncPaths:
    root: str

    @property
    def registry(self) -> str:
        return f"{self.root.rstrip('/')}/registry"

    def extract(self, version: str) -> str:
        return f"{self.root.rstrip('/')}/extract/version={version}"


def export_extract(extract: DataFrame, path: str) -> bool:
    """Write the active-company extract as delimited text with a header; nothing when empty."""
    return export_delimited(extract.select(*EXTRACT_COLUMNS), path)


def current_registry(spark: SparkSession, paths: SyncPaths, version: str, imported: DataFrame) -> DataFrame:
    """The registry a sync of ``version`` starts from.

    That is the newest version published before ``version``, or the imported
    registry when none was published yet. A replay of ``version`` therefore
    starts from the same registry as its first attempt and never reads the
    folder it is about to replace.
    """
    previous = latest_version(spark, paths.registry, before=version)
    if previous is None:
        return imported
    return read_version(spark, paths.registry, previous, REGISTRY.schema)


def sync_registry(
    spark: SparkSession,
    company: DataFrame,
    municipality: DataFrame,
    federal_unit: DataFrame,
    registry: DataFrame,
    paths: SyncPaths,
    version: str,
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Run the sync and return the published registry version."""
    extract = computed_once(active_companies(company, municipality, federal_unit))
    export_extract(extract, paths.extract(version))
    merged = upsert(registry, dedupe(conform(extract)), preserve)
    publish_version(merged, paths.registry, version)
    return read_version(spark, paths.registry, version, REGISTRY.schema)
