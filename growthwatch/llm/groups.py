"""Connected components and comparisons inside groups, both without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growthwatch.session import shared_dir

# Members of a group that one task compares with as many others.
BLOCK_MEMBERS = 256


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns a and b) can reach: columns node and component.

    Alternates large-star and small-star steps until nothing changes, which
    takes few rounds and never holds more edges than at the start. Edges with
    a null or from a node to itself are ignored; no edges give no rows.
    """
    shared_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b"), F.col("b")).distinct())
        state = seen
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select("b", "low").where("b <> low")
        links = lowest.union(small).toDF("a", "b").distinct().checkpoint()


def compare_groups(rows: DataFrame, group: str, member: str, compare: Callable[[pa.Table, pa.Table | None], pa.Table], schema: StructType) -> DataFrame:
    """Call ``compare`` so that any two members of a group meet exactly once.

    A group is dealt into blocks of about BLOCK_MEMBERS by the hash of
    ``member``. ``compare`` gets two blocks of one group, or one block and None
    to compare its members with each other.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("_blocks"))
    dealt = rows.join(sizes, group).withColumn("_block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    dealt = dealt.withColumns({"_low": F.least("_block", "_other"), "_high": F.greatest("_block", "_other")}).drop("_other", "_blocks")

    def meet(table: pa.Table) -> pa.Table:
        low, high = table.column("_low")[0].as_py(), table.column("_high")[0].as_py()
        if low == high:
            return compare(table, None)
        block = table.column("_block").to_numpy()
        return compare(table.filter(pa.array(block == low)), table.filter(pa.array(block == high)))

    return dealt.groupBy(group, "_low", "_high").applyInArrow(meet, schema)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, a column of long, in tables that never cut a group; nulls go with the smallest keys."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        keys = pc.fill_null(table.column(key), -(2**63)).to_numpy()
        earlier = np.flatnonzero(keys != keys[-1])
        cut = int(earlier[-1]) + 1 if len(earlier) else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None:
        yield held


def chains(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the lowest index that each index can reach."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, labels[None, :], len(labels)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def block_links(left: Iterable, right: Iterable | None, linked: np.ndarray) -> tuple[list, list]:
    """The fewest edges that connect what ``linked`` (left by right) connects."""
    left = list(left)
    if right is None:
        names, square = left, linked | linked.T
    else:
        names = left + list(right)
        square = np.zeros((len(names), len(names)), bool)
        square[: len(left), len(left) :] = linked
        square |= square.T
    labels = chains(square)
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return [names[i] for i in moved], [names[i] for i in labels[moved]]
