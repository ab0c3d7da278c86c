"""Contiguous shards of equal size, cut from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from growthwatch.session import shared_dir

def contiguous_shards(rows: DataFrame, size: str, group: str, order: list[str], shards: int) -> DataFrame:
    """Cut rows, sorted by ``group`` and then ``order``, into ``shards`` runs of nearly equal total ``size``.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0
    without gaps). ``size`` must be a column without nulls or negative values.
    Rows of one group stay together, in the shard of the group's middle, unless
    the group is larger than a shard; such groups are cut like any other rows.
    Existing columns ``shard`` and ``slot`` are replaced. Equal rows may take
    each other's slots. No rows give no shards, and with fewer
    rows than shards some shards stay empty.

    Each task sums its own sorted range; only those totals, one per range,
    meet on the driver to give every range its start.
    """
    shared_dir(rows.sparkSession)
    keys = [group, *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = sorted(ranged.groupBy("_range").agg(F.sum(size), F.count("*")).collect())
    starts, at, row = {}, 0, 0
    for part, part_size, part_rows in totals:
        starts[part] = (at, row)
        at, row = at + part_size, row + part_rows
    everything = at

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = first = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if before is None:
                before, first = starts[batch.column("_range")[0].as_py()]
            sizes = batch.column(size).to_numpy().astype(np.int64)
            ends = before + np.cumsum(sizes)
            middle = (ends - sizes / 2) / max(everything, 1)
            shard = np.minimum((middle * shards).astype(np.int32), shards - 1)
            numbers = first + np.arange(len(sizes), dtype=np.int64)
            before, first = int(ends[-1]), first + len(sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard), pa.array(middle), pa.array(numbers)], [*batch.schema.names, "_shard", "_middle", "_row"])

    schema = StructType([*ranged.schema.fields, StructField("_shard", IntegerType()), StructField("_middle", DoubleType()), StructField("_row", LongType())])
    placed = ranged.mapInArrow(place, schema)
    # At most one group crosses each cut, so this holds fewer rows than there are shards.
    crossing = (
        placed.groupBy(F.col(group).alias("_group"))
        .agg(F.min("_shard").alias("_low"), F.max("_shard").alias("_high"), F.sum(size).alias("_size"), ((F.min("_middle") + F.max("_middle")) / 2 * shards).alias("_at"))
        .where((F.col("_low") < F.col("_high")) & (F.col("_size") <= everything / shards))
        .select("_group", F.least(F.floor("_at").cast("int"), F.lit(shards - 1)).alias("_own"))
    )
    placed = placed.join(F.broadcast(crossing), F.col(group).eqNullSafe(F.col("_group")), "left")
    placed = placed.withColumn("shard", F.coalesce("_own", "_shard")).drop("_group", "_own", "_shard", "_middle")
    firsts = placed.groupBy(F.col("shard").alias("_of")).agg(F.min("_row").alias("_first"))
    placed = placed.join(F.broadcast(firsts), F.col("shard") == F.col("_of"))
    return placed.withColumn("slot", F.col("_row") - F.col("_first")).drop("_range", "_row", "_of", "_first")
