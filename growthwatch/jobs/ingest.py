"""ERP ingest job: typed copies of every input table with invalid rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthwatch.jobs.params import output_dir
from growthwatch.plans.ingest import ingest


TABLES = ["company", "municipality", "federal_unit", "employee", "employee_leave", "purchase", "sale", "registry", "snapshot"]


def erp_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the ERP tables, the registry and the history; rows in, valid and rejected per table."""
    return ingest(spark, data_dir, output_dir(spark, "erp_ingest", data_dir), TABLES)
