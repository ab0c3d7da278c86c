"""Join of texts whose word n-grams overlap, with Bayesian pruning of candidates."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.llm.groups import block_links, compare_groups, components
from growthwatch.llm.hashing import U64, Block, blocks, mix, runs, words
from growthwatch.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 128 MinHash values; a pair at the threshold shares none of the 25 bands of 5 in 5 of 100,000 cases.
HASHES = 128
BANDS, BAND_HASHES = 25, 5
# MinHash values compared at a time, and the posterior probability below which a pair is dropped.
STEP = 16
TOLERANCE = 1e-4
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) * U64(2) + U64(1)
# Shingles that the exact comparison counts at a time.
COLUMNS = 4096


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of SHINGLE_WORDS words and the text of each; a shorter text is one shingle."""
    found = words(block)
    grams = runs(found.hashes, SHINGLE_WORDS)
    own = found.text[: len(grams)] == found.text[SHINGLE_WORDS - 1 :]
    counts = np.bincount(found.text, minlength=block.count)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    firsts = np.searchsorted(found.text, short)
    whole = np.zeros(len(short), U64)
    for k in range(SHINGLE_WORDS - 1):
        more = counts[short] > k
        whole[more] = mix(whole[more] + found.hashes[firsts[more] + k])
    text = np.concatenate([found.text[: len(grams)][own], short])
    grams = np.concatenate([grams[own], whole])
    order = np.argsort(text, kind="stable")
    return grams[order], text[order]


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """MinHash values of each text, packed, and the keys of its bands; both null for a text without words."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            grams, text = shingles(block)
            some, firsts = np.unique(text, return_index=True)
            values = np.empty((len(some), HASHES), np.uint32)
            for k, multiplier in enumerate(MULTIPLIERS if len(some) else []):
                values[:, k] = np.minimum.reduceat(grams * multiplier, firsts) >> U64(32)
            keys = np.zeros((len(some), BANDS), U64)
            for k in range(BAND_HASHES):
                keys = mix(keys + values[:, k : BANDS * BAND_HASHES : BAND_HASHES] + np.arange(1, BANDS + 1, dtype=U64))
            packed, bands = [None] * block.count, [None] * block.count
            for row, at in enumerate(some):
                packed[at], bands[at] = values[row].tobytes(), keys[row].view(np.int64)
            part = batch.slice(block.first, block.count)
            columns = [part.column("doc_id"), part.column("copy"), pa.array(packed, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "signature", "bands"])


def least_matches(similarity: float, tolerance: float) -> dict[int, int]:
    """How many of the first n values must agree, by n, for a pair to stay.

    With no prior knowledge of the similarity, the posterior probability that
    it reaches the threshold after m of n agreements is the chance of at most m
    successes in n + 1 draws at the threshold.
    """
    needed = {}
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed[n] = m
    return needed


NEEDED = least_matches(SIMILARITY, TOLERANCE)


def matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.stack([np.frombuffer(value.as_buffer(), kind) for value in column])


def likely(left: pa.Table, right: pa.Table | None) -> pa.Table:
    """Edges between texts whose MinHash values leave the threshold within reach."""
    a = matrix(left.column("signature"), np.uint32)
    b = a if right is None else matrix(right.column("signature"), np.uint32)
    i, j = np.triu_indices(len(a), 1) if right is None else np.indices((len(a), len(b))).reshape(2, -1)
    agree = np.zeros(len(i), np.int16)
    for n, needed in NEEDED.items():
        agree += (a[i, n - STEP : n] == b[j, n - STEP : n]).sum(axis=1, dtype=np.int16)
        stay = agree >= needed
        i, j, agree = i[stay], j[stay], agree[stay]
    linked = np.zeros((len(a), len(b)), bool)
    linked[i, j] = True
    names = left.column("copy").to_pylist()
    return pa.table(dict(zip("ab", block_links(names, right and right.column("copy").to_pylist(), linked), strict=True)), EDGE)


EDGE = pa.schema([("a", pa.string()), ("b", pa.string())])


def overlaps(sets: list[np.ndarray], split: int) -> np.ndarray:
    """Common values of each of the first ``split`` sets with each other set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[counts[column[order]] > 1]
    owner, column = owner[order], column[order]
    starts = np.flatnonzero(np.diff(column, prepend=-1))
    column = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(column)))
    total = np.zeros((split, len(sets) - split), np.float32)
    for first in range(0, len(starts), COLUMNS):
        low, high = np.searchsorted(column, [first, first + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[low:high], column[low:high] - first] = 1
        total += holds[:split] @ holds[split:].T
    return total


def verified(left: pa.Table, right: pa.Table | None) -> pa.Table:
    """Exact links: for each text its linked texts and documents in the other block, and edges that connect the same texts."""
    a = [np.frombuffer(value.as_buffer(), U64) for value in left.column("shingles")]
    b = a if right is None else [np.frombuffer(value.as_buffer(), U64) for value in right.column("shingles")]
    common = overlaps(a + b, len(a))
    sizes = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :]
    linked = common >= SIMILARITY * (sizes - common)
    if right is None:
        np.fill_diagonal(linked, False)
    names, others = left.column("copy").to_pylist(), right and right.column("copy").to_pylist()
    weight = left.column("copies").to_numpy(), (right or left).column("copies").to_numpy()
    rows = [(name, name, int(n), int(d)) for name, n, d in zip(names, linked.sum(1), linked @ weight[1], strict=True) if n]
    if right:
        rows += [(name, name, int(n), int(d)) for name, n, d in zip(others, linked.sum(0), weight[0] @ linked, strict=True) if n]
    rows += [(x, y, 0, 0) for x, y in zip(*block_links(names, others, linked), strict=True)]
    return pa.Table.from_pylist([dict(zip(("a", "b", "texts", "documents"), row, strict=True)) for row in rows], LINKS)


LINKS = pa.schema([("a", pa.string()), ("b", pa.string()), ("texts", pa.int64()), ("documents", pa.int64())])


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text, packed."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            grams, text = shingles(block)
            edges = np.searchsorted(text, np.arange(block.count + 1))
            packed = [np.unique(grams[low:high]).tobytes() for low, high in zip(edges, edges[1:], strict=False)]
            part = batch.slice(block.first, block.count)
            yield pa.RecordBatch.from_arrays([part.column("copy"), part.column("copies"), part.column("group"), pa.array(packed, pa.binary())], ["copy", "copies", "group", "shingles"])


def with_copy_key(documents: DataFrame) -> DataFrame:
    """Add ``copy``, which equal texts share; a null text counts as empty."""
    return documents.withColumn("copy", F.md5(F.coalesce("text", F.lit(""))))


def similar_texts(documents: DataFrame) -> DataFrame:
    """Find all pairs of different texts whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per distinct text of ``documents`` (columns doc_id and
    text): copy (its key, see with_copy_key), class_id (the smallest doc_id with
    that text), copies, text_links and document_links (other texts, and their
    documents, that are linked directly), group_id (the smallest doc_id that
    links lead to) and group (the smallest copy that they lead to). A text without words links with no other text, one of
    fewer than five words is a single shingle, and a null doc_id only counts
    where no other document has the text.

    Texts are grouped by MinHash bands, pairs are dropped as soon as their
    MinHash values make the threshold improbable, and what stays is verified on
    the shingle sets. Equal texts take part once, and groups are compared in
    blocks, so that no task holds a group and no pair becomes a row.
    """
    shared_dir(documents.sparkSession)
    keyed = with_copy_key(documents.select("doc_id", "text"))
    signed = keyed.mapInArrow(signatures, "doc_id long, copy string, signature binary, bands array<long>")
    texts = signed.groupBy("copy").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands")).checkpoint()
    members = texts.select("copy", F.explode("bands").alias("bucket"))
    # Buckets with the same members are compared once.
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("copy")).alias("content")).where("n > 1")
    buckets = buckets.groupBy("n", "content").agg(F.min("bucket").alias("bucket")).select("bucket")
    candidates = members.join(buckets, "bucket").join(texts.select("copy", "signature"), "copy")
    grouped = components(compare_groups(candidates, "bucket", "copy", likely, "a string, b string"))
    grouped = grouped.select(F.col("node").alias("copy"), F.col("component").alias("group"))
    chosen = texts.select("copy", "class_id", "copies").join(grouped, "copy").withColumnRenamed("copy", "key")
    sets = keyed.join(chosen, (F.col("copy") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("class_id"))).select("copy", "text", "copies", "group")
    sets = sets.mapInArrow(shingle_sets, "copy string, copies long, group string, shingles binary").dropDuplicates(["copy"])
    links = compare_groups(sets, "group", "copy", verified, "a string, b string, texts long, documents long").checkpoint()
    counts = links.where("a = b").groupBy(F.col("a").alias("copy")).agg(F.sum("texts").alias("text_links"), F.sum("documents").alias("document_links"))
    joined = components(links.select("a", "b")).toDF("copy", "joined")
    result = texts.drop("signature", "bands").join(counts, "copy", "left").join(joined, "copy", "left")
    lowest = result.where("joined is not null").groupBy("joined").agg(F.min("class_id").alias("lowest"))
    result = result.join(lowest, "joined", "left").withColumn("group_id", F.coalesce("lowest", "class_id"))
    return result.select("copy", "class_id", "copies", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("text_links", "document_links")], "group_id", F.coalesce("joined", "copy").alias("group"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of texts that links connect, only one with the smallest doc_id stays.

    Groups are told apart by their texts, so null and repeated doc_ids join nothing.
    """
    last = F.lit(2**63 - 1)
    keyed = with_copy_key(documents.select("doc_id", "text", F.struct("*").alias("row")))
    unique = keyed.groupBy(F.col("copy").alias("key")).agg(F.min_by("row", F.coalesce("doc_id", last)).alias("row"))
    kept = similar_texts(documents).groupBy("group").agg(F.min_by("copy", F.struct(F.coalesce("class_id", last), "copy")).alias("copy"))
    return unique.join(kept, F.col("key") == F.col("copy"), "left_semi").select("row.*")
