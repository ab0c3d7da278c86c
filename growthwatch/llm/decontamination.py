"""Finds passages of benchmark items in training texts, edited ones too."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthwatch.llm.hashing import PUNCTUATION, U64, blocks, runs, words

# Items whose seeds are looked up in one pass over the texts; more items take more passes.
ITEMS_PER_PASS = 20_000
# A seed is the shortest run of words whose chance to stand at any given place is below this.
SEED_CHANCE = 1e-9
SEED_WORDS = range(2, 9)
# Matching words less other and missing ones, as a share of the item's words.
LEAST_SCORE = 0.5


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman score of the best local alignment and its end in ``text``; a match is 1, a change or gap -1."""
    place = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        after = np.maximum(row - 1, 0)
        after[1:] = np.maximum(after[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(after + place) - place
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


class Seeds:
    """Rare word runs of a set of items, and their places there."""

    def __init__(self, items: list[np.ndarray], chances: dict[int, float], rarest: float):
        self.items = items
        found: dict[int, list] = {}
        for number, item in enumerate(items):
            chance = np.array([chances.get(int(word), rarest) for word in item])
            grams = {size: runs(item, size) for size in SEED_WORDS}
            for at in range(len(item)):
                sizes = [size for size in SEED_WORDS if at + size <= len(item)]
                size = next((size for size in sizes if chance[at : at + size].prod() < SEED_CHANCE), None)
                if size is None and at == 0 and len(item):
                    # An item of common words is sought by its longest run.
                    size = sizes[-1] if sizes else None
                if size:
                    found.setdefault(size, []).append((grams[size][at], number, at))
        self.tables = {}
        for size, rows in found.items():
            hashes = np.array([row[0] for row in rows], U64)
            order = np.argsort(hashes, kind="stable")
            maybe = np.zeros(1 << 22, bool)
            maybe[(hashes >> U64(42)).astype(np.int64)] = True
            self.tables[size] = (maybe, hashes[order], np.array([row[1:] for row in rows])[order])

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of (word in the block, item, word in the item) for each seed in a block."""
        rows = [np.zeros((0, 3), np.int64)]
        for size, (maybe, seeds, places) in self.tables.items():
            grams = runs(hashes, size)
            at = np.flatnonzero(maybe[(grams >> U64(42)).astype(np.int64)])
            low, high = np.searchsorted(seeds, grams[at], "left"), np.searchsorted(seeds, grams[at], "right")
            count = high - low
            which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            rows.append(np.column_stack([np.repeat(at, count), places[which]]))
        return np.concatenate(rows)


def matches(hashes: np.ndarray, text: np.ndarray, seeds: Seeds) -> Iterator[tuple[int, int, float, int, int]]:
    """Text, item, score, first and last word of the best passage for each text and item of a block."""
    hits = seeds.hits(hashes)
    tried = np.unique(np.column_stack([text[hits[:, 0]], hits[:, 1], hits[:, 0] - hits[:, 2]]), axis=0)
    best: dict[tuple[int, int], tuple] = {}
    last = None
    for number, item, start in tried.tolist():
        words_ = seeds.items[item]
        slack = len(words_) // 4 + 4
        # The last window also holds passages that start a little later.
        if last and last[:2] == (number, item) and start - last[2] <= slack // 2:
            continue
        last = (number, item, start)
        first, end = np.searchsorted(text, [number, number + 1])
        low, high = max(first, start - slack), min(end, start + len(words_) + 2 * slack)
        score, stop = align(words_, hashes[low:high])
        share = score / len(words_)
        if share >= LEAST_SCORE and share > best.get((number, item), (0,))[0]:
            _, back = align(words_[::-1], hashes[low : low + stop][::-1])
            best[number, item] = (share, low + stop - back, low + stop - 1)
    for (number, item), found in best.items():
        yield number, item, *found


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that align with an item of ``benchmark`` (item_id, text).

    One row for each document and item with a match: doc_id, item_id, score
    (0.5 to 1) and the passage as byte offsets first_byte and end_byte. Words
    are compared without case and ASCII punctuation. Null and empty texts and
    items match nothing, nor do items of a single word. Repeated rows of a
    document give repeated rows. doc_id may have any simple type.
    """
    items = benchmark.select("item_id", "text").where("text is not null").dropDuplicates()
    results = [one_pass(documents.select("doc_id", "text"), part) for part in batched(items.toLocalIterator(), ITEMS_PER_PASS, strict=False)]
    empty = documents.sparkSession.createDataFrame([], matches_schema(documents))
    return reduce(DataFrame.union, results, empty)


def matches_schema(documents: DataFrame) -> str:
    return f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id long, score double, first_byte long, end_byte long"


def one_pass(documents: DataFrame, items: tuple) -> DataFrame:
    context = documents.sparkSession.sparkContext
    found = [[words(block, PUNCTUATION).hashes for block in blocks(pa.array([row.text]))][0] for row in items]
    vocabulary = np.unique(np.concatenate(found))
    known = context.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often the items' words occur; word 0 stands for all words."""
        total, counts = 0, np.zeros(len(known.value) + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes = words(block, PUNCTUATION).hashes
                place = np.searchsorted(known.value, hashes)
                place[place == len(known.value)] = 0
                hit = known.value[place] == hashes if len(known.value) else np.zeros(len(hashes), bool)
                counts[:-1] += np.bincount(place[hit], minlength=len(known.value))
                total += len(hashes)
        counts[-1] = total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])

    counts = dict(documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    total = max(counts.get(len(vocabulary), 0), 1)
    chances = {int(word): max(counts.get(at, 0), 0.5) / total for at, word in enumerate(vocabulary)}
    seeds = context.broadcast(Seeds(found, chances, 0.5 / total))
    names = [row.item_id for row in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column("text")):
                in_block = words(block, PUNCTUATION)
                for number, item, score, first, last in matches(in_block.hashes, in_block.text, seeds.value):
                    start = int(block.offsets[number])
                    rows.append((batch.column("doc_id")[block.first + number].as_py(), names[item], float(score), int(in_block.starts[first]) - start, int(in_block.ends[last]) - start))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [batch.schema.field("doc_id").type, pa.int64(), pa.float64(), pa.int64(), pa.int64()], strict=True)], ["doc_id", "item_id", "score", "first_byte", "end_byte"])

    return documents.mapInArrow(search, matches_schema(documents))
