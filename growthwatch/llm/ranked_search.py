"""Ranked search for whole items of text, with range-maximum tables over posting lists.

The documents of a task form shards. A shard has a posting list for each term
of the items, with what the term adds to the score of each document, and a
sparse table that finds the largest such impact in any run of documents. The
sum of these maxima bounds the score of every document in an interval. The
search starts with the whole shard, takes the intervals that can reach most
first and splits them at the document of largest impact, until no interval can
reach the results found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthwatch.llm.hashing import PUNCTUATION, HashIndex, blocks, ranges, words
from growthwatch.session import shared_dir

# Words of items that are searched for in one pass over the documents.
ITEM_WORDS = 4_000_000
# Postings in a shard, and documents of an interval that are scored without another split.
SHARD_POSTINGS = 1 << 19
SCORED_TOGETHER = 64
# Intervals split at a time.
WAVE = 32
NO_ID = 2**63 - 1

INDEX = "docs array<long>, sizes array<int>, term array<int>, doc array<int>, count array<int>, n_docs long, n_terms long"
INDEX_FIELDS = [field.split()[0] for field in INDEX.split(", ")]


def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each item and how often it has them."""
    for batch in batches:
        item = batch.column("item").to_numpy()
        for block in blocks(batch.column("text")):
            found = words(block, PUNCTUATION)
            pairs, counts = np.unique(np.stack([found.text.astype(np.uint64), found.hashes]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(item[block.first + pairs[0].astype(np.int64)]), pa.array(pairs[1].view(np.int64)), pa.array(counts.astype(np.int64))], ["item", "term", "repeats"])


class Shard:
    """Posting lists of some documents, in order of term and document, with a sparse table over their impacts."""

    def __init__(self, docs: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        self.ids, self.doc, self.impact = docs, doc, impact
        self.keys = term.astype(np.int64) * len(docs) + doc
        longest = int(np.unique(term, return_counts=True)[1].max()) if len(term) else 1
        # Row k has, for each posting, the place of the largest impact among the 2**k postings from there on.
        self.table = [np.arange(len(doc), dtype=np.int32)]
        while 2 << (len(self.table) - 1) <= longest:
            low, reach = self.table[-1], 1 << (len(self.table) - 1)
            first, second = low[:-reach], low[reach:]
            self.table.append(np.append(np.where(impact[first] >= impact[second], first, second), low[len(low) - reach :]))
        self.table = np.stack(self.table)

    def spans(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of each term for the documents from ``low`` up to ``high`` start and end: interval by term."""
        base = terms * len(self.ids)
        return np.searchsorted(self.keys, base + low[:, None]), np.searchsorted(self.keys, base + high[:, None])

    def largest(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the largest impact in each run of postings; 0 for empty runs."""
        sizes = ends - starts
        level = np.frexp(np.maximum(sizes, 1))[1] - 1
        first = self.table[level, np.minimum(starts, len(self.doc) - 1)]
        second = self.table[level, np.maximum(ends - (1 << level), 0)]
        place = np.where(self.impact[first] >= self.impact[second], first, second)
        return place, np.where(sizes > 0, self.impact[place], 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray, count: int) -> np.ndarray:
        """Merge the documents of this shard into ``best``: rows of score and id, the highest first, equal ones by id."""
        low, high = np.array([0]), np.array([len(self.ids)])
        bound = split = np.zeros(0, np.int64)
        waiting = np.zeros((4, 0), np.int64)
        while True:
            if len(low):
                starts, ends = self.spans(terms, low, high)
                few = high - low <= SCORED_TOGETHER
                if few.any():
                    best = self.scored(starts[few], ends[few], weights, best, count)
                starts, ends, low, high = starts[~few], ends[~few], low[~few], high[~few]
                place, value = self.largest(starts, ends)
                value = value * weights
                split = self.doc[place[np.arange(len(low)), value.argmax(axis=1)]] if len(low) else np.zeros(0, np.int64)
                bound = value.sum(axis=1)
                waiting = np.concatenate([waiting, np.stack([bound, low, high, split])], axis=1)
            # An equal score may still belong to a smaller id.
            least = max(int(best[-1, 0]), 1) if len(best) == count else 1
            waiting = waiting[:, waiting[0] >= least]
            if not waiting.shape[1]:
                return best
            order = np.argsort(-waiting[0], kind="stable")
            _, low, high, split = waiting[:, order[:WAVE]]
            waiting = waiting[:, order[WAVE:]]
            low, high = np.concatenate([low, split, split + 1]), np.concatenate([split, split + 1, high])
            low, high = low[low < high], high[low < high]

    def scored(self, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, best: np.ndarray, count: int) -> np.ndarray:
        """Score all documents of some intervals and merge them into ``best``."""
        places = ranges(starts.ravel(), ends.ravel())
        if not len(places):
            return best
        weight = np.repeat(np.broadcast_to(weights, starts.shape).ravel(), np.maximum(ends - starts, 0).ravel())
        docs, at = np.unique(self.doc[places], return_inverse=True)
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, at, self.impact[places] * weight)
        found = np.stack([scores, self.ids[docs]], axis=1)[scores > 0]
        if len(best) == count:
            found = found[found[:, 0] >= best[-1, 0]]
        both = np.concatenate([best, found])
        return both[np.lexsort((both[:, 1], -both[:, 0]))[:count]]


def search(documents: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` documents (doc_id, text) that score highest for each item (item_id, text).

    Terms are runs of ASCII letters, digits and other characters beyond ASCII,
    with A-Z as a-z. A term weighs more the fewer documents have it, and adds
    less with each repetition and in longer documents. All sums are exact
    whole numbers. Returns item_id, rank (from 1), doc_id and score; equal
    scores come by doc_id, null last. Documents without any term of an item
    score 0 and are left out, so an item may have fewer rows or none. Null texts
    are empty, equal item rows count once, and other columns are left out.

    Items are searched for in passes of about ITEM_WORDS words, each of which
    reads all documents once; only the terms of one pass go to every task.
    """
    shared_dir(documents.sparkSession)
    numbered = items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()).checkpoint()
    terms = numbered.select("item", "text").mapInArrow(item_terms, "item long, term long, repeats long").checkpoint()
    passes = math.ceil((terms.count() or 1) / ITEM_WORDS)
    found = [search_pass(documents, terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == part), count) for part in range(passes)]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.join(numbered, "item").select("item_id", "rank", F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "score")


def search_pass(documents: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """The best documents of each task for the items of one pass: item, doc, score."""
    context = documents.sparkSession.sparkContext
    wanted = terms.toArrow()
    names, place = np.unique(wanted.column("term").to_numpy(), return_inverse=True)
    index = context.broadcast(HashIndex(names.view(np.uint64)))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Posting lists of the wanted terms, a shard at a time."""
        parts, held, docs, totals = [], 0, 0, np.zeros(2, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                words_ = words(block, PUNCTUATION)
                sizes = np.bincount(words_.text, minlength=block.count)
                totals += [np.count_nonzero(sizes), sizes.sum()]
                term = index.value.find(words_.hashes)
                keys, counts = np.unique(words_.text[term >= 0] * len(names) + term[term >= 0], return_counts=True)
                texts, term = np.divmod(keys, max(len(names), 1))
                own, doc = np.unique(texts, return_inverse=True)
                ids = batch.column("doc").to_numpy()[block.first + own]
                parts.append((ids, sizes[own], term, doc + docs, counts))
                held, docs = held + len(keys), docs + len(own)
                if held >= SHARD_POSTINGS:
                    yield packed(parts, totals)
                    parts, held, docs, totals = [], 0, 0, np.zeros(2, np.int64)
        if parts:
            yield packed(parts, totals)

    keyed = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    shards = keyed.mapInArrow(build, INDEX).checkpoint()
    n, total = shards.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = shards.select("term").mapInArrow(count_holders, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held_by = np.zeros(len(names), np.int64)
    held_by[holders.column("term").to_numpy()] = holders.column("n").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held_by.tolist()], np.int64)
    item = wanted.column("item").to_numpy()
    order = np.lexsort((place, item))
    edges = [*np.flatnonzero(np.diff(item[order], prepend=-1)).tolist(), len(order)]
    queries = context.broadcast((item[order], place[order], (weight[place] * wanted.column("repeats").to_numpy())[order], edges))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, terms, weights, edges = queries.value
        best = {}
        for batch in batches:
            for row in range(batch.num_rows):
                docs, sizes, term, doc, counts = (batch.column(name)[row].values.to_numpy().astype(np.int64) for name in INDEX_FIELDS[:5])
                if not len(docs):
                    continue
                long = 25 + 75 * sizes * n // total
                shard = Shard(docs, term, doc, 1_000_000_000 * counts // (1000 * counts + 8 * long[doc]))
                here = np.zeros(len(weight), bool)
                here[term] = True
                for low, high in zip(edges, edges[1:], strict=False):
                    own = low + np.flatnonzero(here[terms[low:high]] & (weights[low:high] > 0))
                    if len(own):
                        best[low] = shard.search(terms[own], weights[own], best.get(low, np.zeros((0, 2), np.int64)), count)
        for low, rows in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), item[low])), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["item", "doc", "score"])

    return shards.mapInArrow(run, "item long, doc long, score long")


def packed(parts: list[tuple], totals: np.ndarray) -> pa.RecordBatch:
    """One row of INDEX: ids and sizes of documents, and postings by term and document."""
    docs, sizes, term, doc, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.lexsort((doc, term))
    lists = [pa.array([docs.astype(np.int64)]), *(pa.array([values.astype(np.int32)]) for values in (sizes, term[order], doc[order], counts[order]))]
    return pa.RecordBatch.from_arrays([*lists, *(pa.array([int(value)]) for value in totals)], INDEX_FIELDS)


def count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of these shards have each term."""
    for batch in batches:
        term, n = np.unique(batch.column("term").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int32)), pa.array(n)], ["term", "n"])
