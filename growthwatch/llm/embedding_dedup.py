"""Near copies among embeddings, found with a neighbour graph refined by NN-descent."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthwatch.llm.groups import compare_groups, components, whole_groups
from growthwatch.session import shared_dir

SIMILARITY = 0.98
NEIGHBOURS = 10
# Each round also links vectors that lie together on one of these random directions.
DIRECTIONS, RUN = 4, 256
# About so many vectors of a component are placed there, so that others come to lie beside it.
PLACED = 16
# New neighbours that one comparison may propose for a vector.
PROPOSED = 4
# The search ends when this share of a vector's links is found, on average over so many audited vectors with links.
RECALL, WITH_LINKS = 0.97, 64
# Vectors of the first audit and, while too few have links, of the largest; others they are compared with at a time.
AUDITED, MOST_AUDITED, SLICE = 256, 4096, 1024
# After so many rounds the audit goes on until the share is reached or all vectors are compared.
MOST_ROUNDS = 6
# Steps in which the audit takes its share of the vectors.
STEPS = 1 << 40


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 in double precision; those without a direction are left out."""
    for batch in batches:
        kept, packed = [], []
        for row, value in enumerate(batch.column("embedding")):
            if not value.is_valid or value.values.null_count or not len(value.values):
                continue
            vector = value.values.to_numpy().astype(np.float64)
            largest = np.abs(vector).max()
            if not np.isfinite(largest) or largest == 0:
                continue
            vector = vector / largest
            vector /= np.linalg.norm(vector)
            kept.append(row)
            packed.append(vector.tobytes())
        part = batch.take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([part.column("row"), part.column("label"), pa.array(packed, pa.binary())], ["row", "label", "unit"])


def unpack(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.frombuffer(value.as_buffer()) for value in column])


def edges(a: list, b: list, cosine: list) -> pa.RecordBatch:
    columns = [np.concatenate(part) if part else np.zeros(0) for part in (a, b, cosine)]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, np.float64), strict=True)], ["a", "b", "cosine"])


def best_pairs(nodes: np.ndarray, component: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """For each node its ``count`` most similar others; those of its own component get a cosine of -2."""
    cosines = np.where(component[:, None] == component, -2, vectors @ vectors.T)
    count = min(count, len(nodes) - 1)
    top = np.argpartition(-cosines, count - 1, axis=1)[:, :count] if count > 0 else np.zeros((len(nodes), 0), np.int64)
    rows = np.repeat(np.arange(len(nodes)), count)
    return nodes[rows], nodes[top.ravel()], cosines[rows, top.ravel()]


def places(seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the places of each vector on random directions."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = {}
        for batch in batches:
            found = []
            for value in batch.column("unit"):
                vector = np.frombuffer(value.as_buffer())
                if len(vector) not in directions:
                    directions[len(vector)] = np.random.default_rng(seed).standard_normal((DIRECTIONS, len(vector)))
                found.append(directions[len(vector)] @ vector)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))], [*batch.schema.names, "places"])

    return place


def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors that lie together on a direction."""
    for batch in batches:
        nodes, space, component = (batch.column(name).to_numpy() for name in ("node", "space", "component"))
        cuts = np.flatnonzero(np.diff(space)) + 1
        found = []
        for group in np.split(np.arange(len(nodes)), cuts):
            for first in range(0, len(group), RUN):
                part = group[first : first + RUN]
                a, b, cosine = best_pairs(nodes[part], component[part], unpack(batch.column("unit").take(pa.array(part))), NEIGHBOURS)
                outside = cosine > -2
                found.append((a[outside], b[outside], cosine[outside]))
        yield edges(*zip(*found, strict=True))


def first_neighbours(nodes: DataFrame, seed: int) -> DataFrame:
    """Vectors of other components that lie near each vector on a random direction."""
    sizes = nodes.groupBy("component").agg(F.count("*").alias("size"))
    chosen = nodes.join(sizes, "component").where(F.pmod(F.xxhash64("node", F.lit(seed)), F.col("size")) < PLACED)
    chosen = chosen.select("node", "space", "component", "unit").mapInArrow(places(seed), "node long, space long, component long, unit binary, places array<double>")
    lines = chosen.select("node", "space", "component", "unit", F.posexplode("places").alias("direction", "place"))
    lines = lines.repartitionByRange("direction", "space", "place").sortWithinPartitions("direction", "space", "place")
    return lines.mapInArrow(beside, "a long, b long, cosine double")


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all neighbours of each vector with each other."""
    for table in whole_groups(batches, "a"):
        owner, nodes, component, floor = (table.column(name).to_numpy() for name in ("a", "b", "component", "floor"))
        vectors = unpack(table.column("unit"))
        found = []
        for group in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1):
            a, b, cosine = best_pairs(nodes[group], component[group], vectors[group], PROPOSED)
            better = cosine > np.repeat(floor[group], len(cosine) // len(group))
            found.append((a[better], b[better], cosine[better]))
        yield edges(*zip(*found, strict=True))


def nearest(graph: DataFrame, grouped: DataFrame) -> DataFrame:
    """The most similar neighbours of each vector in its own component, and as many in others."""
    of = lambda name: grouped.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    best = graph.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).join(of("a"), "a", "left").join(of("b"), "b", "left")
    best = best.select("a", "b", "cosine", F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False)).alias("inside"))
    rank = F.row_number().over(Window.partitionBy("a", "inside").orderBy(F.desc("cosine"), "b"))
    return best.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).drop("rank").checkpoint()


def refine(graph: DataFrame, nodes: DataFrame, grouped: DataFrame) -> DataFrame:
    """One round of NN-descent: neighbours of a vector, in either direction, may be neighbours of each other."""
    back = Window.partitionBy("b", "inside").orderBy(F.desc("cosine"), "a")
    reverse = graph.withColumn("back", F.row_number().over(back)).where(F.col("back") <= NEIGHBOURS).select("b", "a")
    pairs = graph.select("a", "b").union(reverse).union(nodes.select("node", "node")).distinct()
    floor = graph.where("not inside").groupBy("a").agg(F.when(F.count("*") == NEIGHBOURS, F.min("cosine")).otherwise(-1.5).alias("floor"))
    known = nodes.select(F.col("node").alias("b"), "unit", "component").join(floor.withColumnRenamed("a", "b"), "b", "left").fillna(-1.5, ["floor"])
    together = pairs.join(known, "b").repartition("a").sortWithinPartitions("a")
    return nearest(graph.select("a", "b", "cosine").union(together.mapInArrow(compare_neighbours, "a long, b long, cosine double")), grouped)


def count_links(left: pa.Table, right: pa.Table | None) -> pa.Table:
    """Linked vectors in the other block of each vector."""
    a, b = unpack(left.column("unit")), unpack((right or left).column("unit"))
    linked = a @ b.T >= SIMILARITY
    if right is None:
        np.fill_diagonal(linked, False)
    counts = [linked @ (right or left).column("copies").to_numpy()]
    nodes = [left.column("node").to_numpy()]
    if right is not None:
        counts.append(left.column("copies").to_numpy() @ linked)
        nodes.append(right.column("node").to_numpy())
    return pa.table({"node": np.concatenate(nodes), "links": np.concatenate(counts).astype(np.int64)})


def audit(nodes: DataFrame, first: float, last: float) -> DataFrame:
    """Compare a share of the vectors, dealt by hash, with every vector.

    Rows with a = b hold the links of an audited vector, and how many of them
    lie in its component; the others name two components that a link connects.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(STEPS))
    picked = nodes.where((place >= int(first * STEPS)) & (place < int(last * STEPS))).toArrow()
    shared = nodes.sparkSession.sparkContext.broadcast(picked)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Only vectors of equal length can be multiplied.
            for size in pc.unique(pc.binary_length(batch.column("unit"))).to_pylist():
                asked, others = (rows.filter(pc.equal(pc.binary_length(rows.column("unit")), size)) for rows in (shared.value, batch))
                if not asked.num_rows:
                    continue
                vectors = unpack(asked.column("unit"))
                node, space, component = (asked.column(name).to_numpy() for name in ("node", "space", "component"))
                for start in range(0, others.num_rows, SLICE):
                    part = others.slice(start, SLICE)
                    row, other = np.nonzero(vectors @ unpack(part.column("unit")).T >= SIMILARITY)
                    linked = (space[row] == part.column("space").to_numpy()[other]) & (node[row] != part.column("node").to_numpy()[other])
                    row, other = row[linked], other[linked]
                    copies, own, its = part.column("copies").to_numpy()[other], component[row], part.column("component").to_numpy()[other]
                    true, found = (np.bincount(row, weights, len(node)).astype(np.int64) for weights in (copies, copies * (own == its)))
                    some = np.flatnonzero(true)
                    apart = np.unique(np.stack([own, its], 1)[own != its], axis=0)
                    none = np.zeros(len(apart), np.int64)
                    columns = [(node[some], apart[:, 0]), (node[some], apart[:, 1]), (found[some], none), (true[some], none)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["a", "b", "found", "true"])

    compared = nodes.mapInArrow(compare, "a long, b long, found long, true long")
    return compared.groupBy("a", "b").agg(F.sum("found").alias("found"), F.sum("true").alias("true")).checkpoint()


def linked_components(nodes: DataFrame) -> DataFrame:
    """The component of each vector that has links (columns node and component).

    Vectors that are found to be linked form a component, and from then on
    each looks for its nearest neighbours outside of it. So a list never fills
    up with the closest copies, however many there are.
    """
    total = max(nodes.count(), 1)
    grouped = components(nodes.select(F.col("node").alias("a"), F.col("node").alias("b")))
    graph, audited, size = None, 0.0, AUDITED

    def join(links: DataFrame) -> DataFrame:
        return components(grouped.select("node", "component").union(links.select("a", "b")).toDF("a", "b")).toDF("node", "component")

    def placed() -> DataFrame:
        return nodes.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))

    for turn in count(1):
        seeds = first_neighbours(placed(), turn)
        graph = nearest(seeds if graph is None else graph.select("a", "b", "cosine").union(seeds), grouped)
        graph = refine(graph, placed(), grouped)
        links = graph.where((F.col("cosine") >= SIMILARITY) & ~F.col("inside"))
        if not links.isEmpty():
            grouped = join(links)
            if turn < MOST_ROUNDS:
                continue
        shares, missed = [], []
        while audited < 1 and (len(shares) < WITH_LINKS or (turn >= MOST_ROUNDS and np.mean(shares) < RECALL)):
            until = min(1.0, audited + size / total)
            compared = audit(placed(), audited, until)
            shares += [row.found / row.true for row in compared.where("a = b").select("found", "true").collect()]
            missed.append(compared.where("a <> b"))
            audited, size = until, min(4 * size, MOST_AUDITED)
        for links in missed:
            if not links.isEmpty():
                grouped = join(links)
        if audited >= 1 or np.mean(shares) >= RECALL:
            return grouped


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal label whose cosine is SIMILARITY or more.

    Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (the smallest vec_id that links lead to) and kept
    (vec_id is that one). A vector that is null, empty, zero or has a null or
    infinite part, and one without a label, links with nothing. Only vectors
    of equal length and label are compared.

    Equal vectors take part in the search once. The components that it finds
    are compared in blocks. The links of some vectors are audited against all
    others, and the search goes on until enough of them are found. Where few
    vectors have links, the audit compares all, which takes time with the
    square of their number.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding", "label").checkpoint()
    prepared = rows.where("label is not null").mapInArrow(units, f"row long, label {rows.schema['label'].dataType.simpleString()}, unit binary")
    # Vectors of one label and length form a space.
    prepared = prepared.withColumn("space", F.xxhash64("label", F.length("unit"))).checkpoint()
    nodes = prepared.groupBy("space", "unit").agg(F.min("row").alias("node"), F.count("*").alias("copies")).checkpoint()
    grouped = linked_components(nodes)
    members = nodes.select("node", "unit", "copies").join(grouped, "node")
    links = compare_groups(members, "component", "node", count_links, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    of_node = nodes.join(links, "node", "left").join(grouped, "node", "left")
    of_node = of_node.select("space", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    of_row = prepared.select("row", "space", "unit").join(of_node, ["space", "unit"]).select("row", "n_links", "component")
    placed = rows.select("row", "vec_id").join(of_row, "row", "left").withColumn("component", F.coalesce("component", "row"))
    lowest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(lowest, "component").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
