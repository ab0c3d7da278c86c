"""Class-based bigram model with Brown clusters, to score texts.

The probability of a word is that of its class after the class before it,
times that of the word in its class. Counts cover the whole corpus.

Words are clustered by exchange in two steps. The most frequent ones start the
classes: each moves, one at a time, to the class that gives neighbouring
classes the most mutual information. Then all words that occur more than once
move together, for some rounds: tasks count the classes before and after each
word, and put it where such neighbours are likeliest. Words that occur once
share a class.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.llm.hashing import U64, Block, HashIndex, blocks, mix, words
from growthwatch.session import job_dir

# Words that start the classes, the number of classes, and the sweeps over those words.
CLUSTERED = 2048
CLASSES = 64
SWEEPS = 6
# Rounds in which all recurring words move.
ROUNDS = 2
# Labels beyond the classes: one for each power of two of the count of words not placed yet, and one for rare words.
BANDS = 62
ONCE, RARE = CLASSES, CLASSES + BANDS
LABELS = CLASSES + BANDS + 1
# One count of a word beside a label: the label before it, or LABELS + the label after it, which fits a byte.
CELL = np.dtype([("near", "u1"), ("n", "<u4")])
# Words that one task places at a time, and neighbour counts it gathers before it sums them up.
PLACED, GATHERED = 1 << 13, 1 << 21
# The most frequent words, whose counts every task holds. Rarer ones are joined.
COMMON = 1 << 20
# Pseudo-count that classes get after a class, spread by their share of the corpus.
SMOOTHING = 20.0
# Of the base model: what each word's count is raised by.
ADDED = 0.1
# The hash that stands for the end of a text.
END = U64(0x5EED0E4D)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, then its end, and the text of each."""
    found = words(block)
    ends = np.searchsorted(found.text, np.arange(block.count), "right")
    return np.insert(found.hashes, ends, END), np.insert(found.text, ends, np.arange(block.count))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [tokens(block)[0] for block in blocks(batch.column("text"))]
        found, counts = np.unique(np.concatenate(parts), return_counts=True) if parts else (np.zeros(0, U64), np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])


def exchange(pairs: np.ndarray, start: np.ndarray, movable: int, classes: int) -> np.ndarray:
    """Move the first ``movable`` items between the first ``classes`` classes while that raises mutual information.

    ``pairs`` counts how often one item follows another.
    """
    label, count = start.copy(), int(start.max()) + 1
    member = np.zeros((len(pairs), count))
    member[np.arange(len(pairs)), label] = 1
    after, before = pairs @ member, pairs.T @ member  # of each item: classes that follow and precede
    between = member.T @ after
    weight = lambda n: n * np.log(np.maximum(n, 1))
    for _ in range(SWEEPS):
        moved = 0
        for item in range(movable):
            old, own = label[item], pairs[item, item]
            right, left = after[item].copy(), before[item].copy()
            right[old] -= own
            left[old] -= own
            between[old] -= right
            between[:, old] -= left
            between[old, old] -= own
            rows, columns = between.sum(1), between.sum(0)
            total_right, total_left = right.sum() + own, left.sum() + own
            some = slice(0, classes)
            gain = (weight(between[some] + right) - weight(between[some])).sum(1) + (weight(between[:, some] + left[:, None]) - weight(between[:, some])).sum(0)
            same = np.arange(classes)
            diagonal = between[same, same]
            gain += weight(diagonal + right[some] + left[some] + own) - weight(diagonal + right[some]) - weight(diagonal + left[some]) + weight(diagonal)
            gain -= weight(rows[some] + total_right) - weight(rows[some]) + weight(columns[some] + total_left) - weight(columns[some])
            new = int(gain.argmax())
            between[new] += right
            between[:, new] += left
            between[new, new] += own
            if new != old:
                label[item], moved = new, moved + 1
                after[:, old] -= pairs[:, item]
                after[:, new] += pairs[:, item]
                before[:, old] -= pairs[item]
                before[:, new] += pairs[item]
        if not moved:
            break
    return label


class Model:
    """Common words with their counts and classes, and the probabilities of classes after each other.

    ``context`` labels a word for the one after it, ``label`` for the word itself.
    """

    def __init__(self, common: pa.Table, total: int, distinct: int, once: int):
        order = np.argsort(-common.column("n").to_numpy(), kind="stable")
        self.n = common.column("n").to_numpy()[order]
        self.total, self.distinct = total, distinct
        # Good-Turing: words never seen are as likely together as those seen once.
        self.unseen = min(max(once, 1) / max(total, 1), 0.5)
        self.index = HashIndex(common.column("word").to_numpy()[order].view(U64))
        self.base = np.log10((self.n + ADDED) / self.norm)
        # The most frequent words by themselves, then the labels of all others.
        bands = CLUSTERED + np.log2(np.maximum(self.n, 1)).astype(np.int64)
        self.context = np.append(np.where(np.arange(len(self.n)) < CLUSTERED, np.arange(len(self.n)), bands), CLUSTERED + BANDS)

    def start(self, pairs: np.ndarray) -> None:
        """Cluster the most frequent words by how often they follow each other."""
        start = np.append(np.arange(CLUSTERED) % CLASSES, CLASSES + np.arange(BANDS + 1))
        self.context = exchange(pairs, start, min(CLUSTERED, len(self.n)), CLASSES)[self.context].astype(np.int16)

    def move(self, placed: pa.Table) -> None:
        """Take over the classes of the common words in ``placed`` (word, label)."""
        at = self.index.find(placed.column("word").to_numpy().view(U64))
        self.label = np.full(len(self.n) + 1, RARE, np.int16)
        self.label[at[at >= 0]] = placed.column("label").to_numpy()[at >= 0]

    def learn(self, between: np.ndarray) -> None:
        """Probabilities from how often a label follows the context of another."""
        self.counts = np.maximum(between.sum(0), 1)
        share = between.sum(0) / max(between.sum(), 1)
        chance = (between + SMOOTHING * share) / (between.sum(1, keepdims=True) + SMOOTHING)
        self.follows = np.log10(np.maximum(chance, 1e-300)) + np.log10(1 - self.unseen)
        self.within = np.log10(self.n / self.counts[self.label[:-1]])

    @property
    def norm(self) -> float:
        return self.total + ADDED * (self.distinct + 1)


def neighbours(items: np.ndarray, text: np.ndarray, end: int) -> np.ndarray:
    """The item before each token; a text begins after an end."""
    before = np.empty_like(items)
    before[1:] = items[:-1]
    before[np.flatnonzero(np.diff(text, prepend=-1))] = end
    return before


def count_pairs(texts: DataFrame, model: Model, size: int) -> np.ndarray:
    """How often each context of ``model`` follows each other one, as a matrix."""
    shared = texts.sparkSession.sparkContext.broadcast((model.index, model.context))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (index, context), pairs = shared.value, None
        end = context[index.find(np.array([END]))][0]
        for batch in batches:
            pairs = np.zeros(size**2, np.int64) if pairs is None else pairs
            for block in blocks(batch.column("text")):
                hashes, text = tokens(block)
                items = context[index.find(hashes)].astype(np.int64)
                cells, n = np.unique(neighbours(items, text, end) * size + items, return_counts=True)
                pairs[cells] += n
        if pairs is not None:
            cells = np.flatnonzero(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(pairs[cells])], ["cell", "n"])

    found = texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    pairs = np.zeros(size**2)
    pairs[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return pairs.reshape(size, size)


def place_words(texts: DataFrame, model: Model, *columns: str) -> DataFrame:
    """Move every recurring word to the class whose members have the likeliest neighbours for it.

    Returns ``columns`` out of word, n, label, and how ``often`` the word comes after each context in ``before``.
    """
    between = count_pairs(texts, model, LABELS)
    # Of each class: the chance of labels before, then after its members.
    beside = np.concatenate([between, between.T])[:, :CLASSES]
    share = np.concatenate([between.sum(1), between.sum(0)])[:, None] / max(between.sum(), 1)
    chance = np.log((beside + share + 1e-9) / (beside[:LABELS].sum(0) + 1))
    shared = texts.sparkSession.sparkContext.broadcast((model.index, model.context))

    def count_beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (index, context), held, size = shared.value, [], 0
        end = context[index.find(np.array([END]))][0]
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, text = tokens(block)
                labels = context[index.find(hashes)]
                first = np.flatnonzero(np.diff(text, prepend=-1))
                after = np.append(labels[1:], 0)
                after[np.append(first[1:], len(text)) - 1] = labels[first]  # the next text begins after an end
                moves = labels != ONCE  # the others only need what comes before them
                near = np.concatenate([neighbours(labels, text, end), LABELS + after[moves]]).astype(np.uint8)
                held.append(pa.table({"word": np.concatenate([hashes, hashes[moves]]).view(np.int64), "near": near, "n": np.ones(len(near), np.uint32)}))
                size += len(near)
                if size > GATHERED:
                    held = [summed(held)]
                    size = len(held[0])
                    if size > GATHERED // 2:
                        yield from packed(held[0])
                        held, size = [], 0
        if held:
            yield from packed(summed(held))
        del held
        pa.default_memory_pool().release_unused()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Choose classes for words that arrive in order."""
        held, size = [], 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(unpacked(batch))
            size += len(held[-1])
            if size > GATHERED:
                cells = summed(held)
                goes_on = pc.equal(cells.column("word"), batch.column("word")[-1])
                yield from choose(cells.filter(pc.invert(goes_on)))
                held = [cells.filter(goes_on)]
                size = len(held[0])
        if held:
            yield from choose(summed(held))

    def choose(cells: pa.Table) -> Iterator[pa.RecordBatch]:
        word, near, n = (cells.column(name).to_numpy() for name in ("word", "near", "n"))
        starts = np.flatnonzero(np.diff(word, prepend=word[:1] - 1))
        for first in range(0, len(starts), PLACED):
            own = starts[first : first + PLACED]
            part = slice(own[0], starts[first + PLACED] if first + PLACED < len(starts) else len(word))
            row = np.repeat(np.arange(len(own)), np.diff(np.append(own, part.stop)))
            counts = np.zeros((len(own), 2 * LABELS))
            counts[row, near[part]] = n[part]
            times = counts[:, :LABELS].sum(1).astype(np.int64)
            label = np.where(times > 1, (counts @ chance).argmax(1), ONCE).astype(np.int32)
            before = near[part] < LABELS
            offsets = np.append(0, np.cumsum(np.bincount(row[before], minlength=len(own)))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values[part][before])) for values in (near.astype(np.int32), n)]
            yield pa.RecordBatch.from_arrays([pa.array(word[own]), pa.array(times), pa.array(label), *lists], ["word", "n", "label", "before", "often"])

    cells = texts.mapInArrow(count_beside, "word long, cells binary").repartition("word").sortWithinPartitions("word")
    placed = stored(cells.mapInArrow(place, "word long, n long, label int, before array<int>, often array<long>").select(*columns))
    shared.destroy()
    return placed


def summed(cells: list[pa.Table]) -> pa.Table:
    """The counts added up, in order of words and labels."""
    found = pa.concat_tables(cells, promote_options="permissive").group_by(["word", "near"]).aggregate([("n", "sum")]).sort_by([("word", "ascending"), ("near", "ascending")])
    return pa.table({"word": found.column("word"), "near": found.column("near"), "n": found.column("n_sum").cast(pa.int64())})


def packed(cells: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row for each word, with its counts as bytes."""
    word = cells.column("word").to_numpy()
    data = np.empty(len(word), CELL)
    data["near"], data["n"] = cells.column("near").to_numpy(), cells.column("n").to_numpy()
    starts = np.flatnonzero(np.diff(word, prepend=word[:1] - 1))
    ends = (np.append(starts, len(word)) * CELL.itemsize).astype(np.int32)
    values = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    yield from pa.table({"word": word[starts], "cells": values}).to_batches(max_chunksize=1 << 16)


def unpacked(batch: pa.RecordBatch) -> pa.Table:
    cells = batch.column("cells")
    sizes = pc.binary_length(cells).to_numpy() // CELL.itemsize
    data = np.frombuffer(b"".join(cells.to_pylist()), CELL)
    word = np.repeat(batch.column("word").to_numpy(), sizes)
    return pa.table({"word": word, "near": np.ascontiguousarray(data["near"]), "n": np.ascontiguousarray(data["n"])})


def stored(table: DataFrame) -> DataFrame:
    """The table, written to the shared folder and read back; smaller there than a checkpoint."""
    path = job_dir(table.sparkSession, "language_model", uuid.uuid4().hex)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def fit(documents: DataFrame) -> tuple[Model, DataFrame]:
    """Learn from all texts of ``documents``; returns the model and all words with count and class (word, n, label)."""
    texts = documents.select("text")
    counts = stored(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    # Counts in steps of about 5%: from which one on at most COMMON words remain.
    step = F.floor(F.log("n") * 20)
    least, room = None, COMMON
    for size, words_ in sorted(counts.groupBy(step).count().collect(), reverse=True):
        room -= words_
        if room < 0:
            break
        least = size
    is_common = F.floor(F.log("n") * 20) >= least if least is not None else F.lit(False)
    model = Model(counts.where(is_common).toArrow(), total, distinct, once)
    model.start(count_pairs(texts, model, CLUSTERED + BANDS + 1))
    for turn in range(ROUNDS):
        if turn:
            model.context = model.label
        beside = ("before", "often") if turn == ROUNDS - 1 else ()
        placed = place_words(texts, model, "word", "n", "label", *beside)
        model.move(placed.where(is_common).select("word", "label").toArrow())
    follows = placed.select("label", F.explode(F.arrays_zip("before", "often")).alias("pair"))
    between = np.zeros((LABELS, LABELS))
    for before, label, n in follows.groupBy("pair.before", "label").agg(F.sum("pair.often")).collect():
        between[before, label] = n
    model.learn(between)
    return model, placed.select("word", "n", "label")


SCORES = "row long, doc_id long, word long, n_tokens long, n_known long, base double, score double, before long"


def score(documents: DataFrame, learned_from: Column) -> DataFrame:
    """Log10 probability of each whole text, by a model of the documents for which ``learned_from`` holds.

    Words are runs without blanks, tabs and line ends, A-Z as a-z, and each
    text ends with one more token. Returns for each row of ``documents``
    (doc_id, text): doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (single words, each count raised by ADDED) and
    score. A null text is an empty one. Unseen words count as one word in both
    scores.
    """
    model, counts = fit(documents.where(learned_from))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the sums over common words for each text, and one for each rare word in it."""
        model = shared.value
        end = model.context[model.index.find(np.array([END]))][0]
        for batch in batches:
            for block in blocks(batch.column("text")):
                part = batch.slice(block.first, block.count)
                row, doc_id = part.column("row").to_numpy(), part.column("doc_id")
                hashes, text = tokens(block)
                place = model.index.find(hashes)
                before = neighbours(model.context[place], text, end)
                follows, common = model.follows[before, model.label[place]], place >= 0
                sums = [np.bincount(text[common], values[place[common]] + more[common], block.count).astype(float) for values, more in ((model.base, np.zeros(len(text))), (model.within, follows))]
                known = np.bincount(text[common], minlength=block.count)
                yield scores(row, doc_id, mix(row.view(U64)), np.bincount(text, minlength=block.count), known, *sums, np.full(block.count, -1))
                rare = ~common
                nothing = np.zeros(int(rare.sum()))
                yield scores(row[text[rare]], pa.nulls(len(nothing), pa.int64()), hashes[rare], nothing, nothing, nothing, nothing, before[rare])

    keyed = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    # Rare words find their class, and with it their chance after the word before, in tables.
    before, label = (places.ravel() for places in np.indices(model.follows.shape))
    chances = pa.table({"before": before, "label": label.astype(np.int32), "chance": (model.follows - np.log10(model.counts)).ravel()})
    found = keyed.mapInArrow(run, SCORES).join(counts, "word", "left")
    found = found.join(F.broadcast(documents.sparkSession.createDataFrame(chances)), ["before", "label"], "left")
    is_rare, seen = F.col("before") >= 0, F.col("n").isNotNull()
    return (
        found.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.when(is_rare, seen.cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
            F.lit(model.total).cast("long").alias("train_tokens"),
            F.sum(F.when(is_rare, F.log10((F.coalesce("n", F.lit(0)) + ADDED) / model.norm)).otherwise(F.col("base"))).alias("base_score"),
            F.sum(F.when(is_rare & seen, F.col("chance") + F.log10("n")).when(is_rare, F.lit(float(np.log10(model.unseen)))).otherwise(F.col("score"))).alias("score"),
        )
        .drop("row")
    )


def scores(row, doc_id, word, n_tokens, n_known, base, score, before) -> pa.RecordBatch:
    whole = [pa.array(values.astype(np.int64)) for values in (n_tokens, n_known)]
    columns = [pa.array(row), doc_id, pa.array(word.view(np.int64)), *whole, pa.array(base), pa.array(score), pa.array(before.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCORES.split(", ")])
