"""Typed copies of the raw ERP and history tables, with invalid rows set aside.

Each table is written once, partitioned by ``quality`` (``valid`` /
``rejected``): the valid partition is the typed copy, the rejected one keeps
the rows with their reason. The counts are read back from what was written.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthwatch.operators.quality import tag_invalid
from growthwatch.schemas import INPUTS
from growthwatch.sources.tables import read_table


def ingest_table(spark: SparkSession, data_dir: str, name: str, out_root: str) -> str:
    """Validate one input table and write its typed copy and rejects below ``out_root``."""
    spec = INPUTS[name]
    tagged = tag_invalid(read_table(spark, data_dir, name), spec)
    quality = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    path = f"{out_root.rstrip('/')}/{name}"
    (
        tagged.withColumn("quality", quality)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("quality")
        .parquet(path)
    )
    return path


def ingest(
    spark: SparkSession, data_dir: str, out_root: str, names: Iterable[str] | None = None, parallel: int = 4
) -> DataFrame:
    """Ingest every input table; return rows in, valid and rejected per table.

    The tables are independent, so their jobs are submitted from ``parallel``
    threads and share the cluster instead of running one after another.
    """
    names = list(names or INPUTS)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        paths = list(pool.map(lambda n: ingest_table(spark, data_dir, n, out_root), names))
    counts = None
    for name, path in zip(names, paths):
        # With a schema, a table without rows can be read as well.
        written = spark.read.schema("quality string").parquet(path).groupBy().agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("quality") == "valid").alias("rows_valid"),
            F.count_if(F.col("quality") == "rejected").alias("rows_rejected"),
        )
        per = written.select(F.lit(name).alias("table_name"), "rows_in", "rows_valid", "rows_rejected")
        counts = per if counts is None else counts.unionByName(per)
    return counts


def typed_copy(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The valid rows of an ingested table, with its declared columns."""
    spec = INPUTS[name]
    schema = T.StructType([*spec.schema.fields, T.StructField("quality", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out_root.rstrip('/')}/{name}").where(F.col("quality") == "valid").select(*spec.columns)
