"""Distributed writes: run partitions, published versions and delimited exports.

Re-running a job must replace what the earlier attempt wrote, never add to
it. Runs are therefore written into their own partition folder with Spark's
overwrite mode, so a replay (after a stop at any point) leaves exactly the
rows of one clean run. Registry versions are immutable folders; a new one
appears only when it is recorded as published.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthwatch.session import shared_dir


def _partition_path(base: str, partition: dict[str, str]) -> str:
    suffix = "/".join(f"{k}={v}" for k, v in partition.items())
    return f"{base.rstrip('/')}/{suffix}"


def write_partition(df: DataFrame, base: str, partition: dict[str, str]) -> str:
    """Replace one partition of a Hive-style partitioned Parquet table.

    ``partition`` maps partition columns to values, e.g.
    ``{"metric": "purchases", "run_id": "2026-11"}``. The partition columns
    are dropped from ``df`` and restored from the folder names on read. An
    empty ``df`` still replaces the partition (with an empty file), so a
    replay that measures nothing cannot leave stale rows behind.
    """
    path = _partition_path(base, partition)
    data = df.drop(*[c for c in partition if c in df.columns])
    data.write.mode("overwrite").parquet(path)
    return path


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet folder, or an empty frame of ``schema`` if nothing is there yet.

    ``schema`` is a StructType or a DDL string such as ``"id bigint, v string"``.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


PUBLISHED = "version string, attempt string, published_at bigint"


def _published(spark: SparkSession, base: str) -> DataFrame:
    return read_or_empty(spark, f"{base.rstrip('/')}/published", PUBLISHED)


def publish_version(df: DataFrame, base: str, version: str) -> str:
    """Write ``df`` as version ``version`` of a versioned table below ``base``.

    Every attempt gets a folder of its own and counts only once it is recorded
    in the table ``published``, so a failed one leaves all versions as they
    were. Labels sort in publication order. Publishing a label again replaces
    that version for later readers.
    """
    attempt = uuid.uuid4().hex
    path = f"{base.rstrip('/')}/attempts/{attempt}"
    df.write.parquet(path)
    record = df.sparkSession.createDataFrame([(version, attempt, time.time_ns())], PUBLISHED)
    record.coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/published")
    return path


def latest_version(spark: SparkSession, base: str, before: str | None = None) -> str | None:
    """Label of the newest published version below ``base`` (older than ``before``), or None."""
    versions = _published(spark, base)
    if before is not None:
        versions = versions.where(F.col("version") < F.lit(before))
    return versions.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, base: str, version: str, schema: T.StructType) -> DataFrame:
    """Read one published version with its declared schema."""
    attempts = _published(spark, base).where(F.col("version") == F.lit(version))
    attempt = attempts.agg(F.max_by("attempt", "published_at")).first()[0]
    if attempt is None:
        raise ValueError(f"no version {version!r} below {base}")
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/attempts/{attempt}")


def computed_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` and keep its rows, in their order, in the shared checkpoint folder for all later uses."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def export_delimited(df: DataFrame, path: str, *, sep: str = ",") -> bool:
    """Write ``df`` as delimited text with one header line; skip an empty frame.

    Leading and trailing blanks are kept (Spark trims them by default when
    writing CSV). NULL is written as an empty field, an empty string as an
    empty quoted one. Returns whether anything
    was written.
    """
    if df.isEmpty():
        return False
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )
    return True


# Stands for an empty field, so that an empty quoted one is read as an empty string. No text holds it.
EMPTY_FIELD = "\x00"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, *, sep: str = ",") -> DataFrame:
    """Read back an export written by :func:`export_delimited`."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", EMPTY_FIELD)
        .option("multiLine", True)
        .csv(path)
    )
