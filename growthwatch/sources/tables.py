"""Typed scans of the input tables.

Every input is read against its declared schema: a missing column or a
column of another type stops the job before any work is scheduled, and the
scan projects exactly the declared columns so later column pruning and filter
pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthwatch.schemas import INPUTS, TableSpec


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate ``df`` against ``spec`` and project the declared columns in order."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for expected in spec.schema.fields:
        actual = found.get(expected.name)
        if actual is None:
            problems.append(f"missing column {expected.name}")
        elif actual != expected.dataType:
            problems.append(
                f"column {expected.name} is {actual.simpleString()}, "
                f"declared {expected.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{spec.name}: " + "; ".join(problems))
    return df.select(*spec.columns)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as Parquet below ``base_dir``."""
    spec = INPUTS[name]
    return check_schema(spark.read.parquet(table_path(base_dir, name)), spec)


def read_input(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables at once, in the order given."""
    return [read_table(spark, base_dir, n) for n in names]


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    *,
    table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read input table ``name`` straight from the ERP over JDBC.

    With ``partition_column`` and bounds the scan is split into
    ``num_partitions`` range queries run in parallel by the executors; filters
    written on the result are pushed into the SQL Spark sends.
    """
    options = dict(properties or {})
    options["url"] = url
    options["dbtable"] = table or name
    # The declared time stamps have no time zone.
    options["preferTimestampNTZ"] = "true"
    if partition_column:
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return check_schema(spark.read.format("jdbc").options(**options).load(), INPUTS[name])
