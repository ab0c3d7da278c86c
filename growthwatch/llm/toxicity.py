"""Toxicity by the nearest labelled examples under TF-IDF cosine, found with a block-max index.

Every word of the examples is in the index. Words that go with one label weigh
more, so that they decide which examples are near.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from growthwatch.llm.hashing import PUNCTUATION, U64, Block, HashIndex, blocks, mix, ranges, words
from growthwatch.session import shared_dir

# About so many labelled texts are learned from.
EXAMPLES = 3000
# A term weighs at least this part of its TF-IDF weight, and one more for each so much evidence (chi-square)
# that it goes with one label, up to a limit. Less evidence than CHANCE is none.
CHANCE = 4.0
PLAIN_WEIGHT, EVIDENCE, MOST_EVIDENCE = 0.07, 50.0, 2.0
# Besides whole words, their first 5 bytes are terms, for words with changing endings.
STEMS = (5,)
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
# Blocks compared before the first neighbours are judged.
FIRST_BLOCKS = 2
# Votes that the share of toxic examples counts for, and the distance added to each neighbour's.
PRIOR_VOTES = 0.5
NEAREST = 0.05


def terms_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word and stem of a block."""
    found = words(block, PUNCTUATION)
    texts, hashes = [found.text], [found.hashes]
    for size in STEMS:
        longer = found.ends - found.starts > size
        texts.append(found.text[longer])
        hashes.append(mix(found.prefix.span(found.starts[longer], found.starts[longer] + size) + U64(size)))
    return np.concatenate(texts), np.concatenate(hashes)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that hold a term, summed by block."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            text, term = terms_of(block)
            toxic = batch.column("toxic").to_numpy()[block.first : block.first + block.count]
            pairs = np.unique(np.stack([term, text.astype(U64)], 1), axis=0) if len(text) else np.zeros((0, 2), U64)
            names, place = np.unique(pairs[:, 0], return_inverse=True)
            labels = toxic[pairs[:, 1].astype(np.int64)]
            counts = [np.bincount(place, labels == label, len(names)).astype(np.int64) for label in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *map(pa.array, counts)], ["term", "toxic", "clean"])


@dataclass
class Model:
    """Examples in blocks, as posting lists by term and block with the largest weight of each block. All sizes are bounded by EXAMPLES."""

    index: HashIndex
    term_weights: np.ndarray
    first: np.ndarray  # of each term: where its entries start
    block: np.ndarray  # of each entry: block, largest weight and where its postings start
    largest: np.ndarray
    postings: np.ndarray
    example: np.ndarray  # of each posting: example and weight
    weight: np.ndarray
    toxic: np.ndarray  # of each example
    doc_ids: np.ndarray
    share: float

    def vectors(self, block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number, terms and weights (of length 1) of each text that holds a known term."""
        return unit_vectors(block, self.index, self.term_weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact nearest examples and their cosines, from the blocks that can hold one."""
        sizes = self.first[terms + 1] - self.first[terms]
        entries, factor = ranges(self.first[terms], self.first[terms + 1]), np.repeat(weights, sizes)
        in_block = self.block[entries]
        reach = np.bincount(in_block, factor * self.largest[entries], len(self.toxic) // BLOCK_EXAMPLES + 1)
        first = np.zeros(len(reach), bool)
        first[np.argpartition(-reach, min(FIRST_BLOCKS, len(reach) - 1))[:FIRST_BLOCKS]] = True
        cosines = self.cosines(entries, factor, first[in_block])
        least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0
        # Sums may be rounded differently, hence the margin.
        others = ~first & (reach > 0) & (reach >= least - 1e-6)
        if others.any():
            cosines += self.cosines(entries, factor, others[in_block])
        near = np.argpartition(-cosines, NEIGHBOURS)[:NEIGHBOURS] if len(cosines) > NEIGHBOURS else np.arange(len(cosines))
        near = near[cosines[near] > 0]
        near = near[np.lexsort((near, -cosines[near]))]
        return near, cosines[near]

    def cosines(self, entries: np.ndarray, factor: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The cosines of the examples in the chosen entries; 0 for all others."""
        low, high = self.postings[entries[chosen]], self.postings[entries[chosen] + 1]
        places = ranges(low, high)
        return np.bincount(self.example[places], self.weight[places] * np.repeat(factor[chosen], high - low), len(self.toxic))

    def score(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Votes weighted by closeness, and the doc_ids of the examples that voted."""
        near, cosines = self.nearest(terms, weights)
        # An example that shares nothing has no vote.
        closeness = 1 / (1 - np.minimum(cosines, 1) + NEAREST) - 1 / (1 + NEAREST)
        return float((closeness @ self.toxic[near] + PRIOR_VOTES * self.share) / (closeness.sum() + PRIOR_VOTES)), self.doc_ids[near]


def unit_vectors(block: Block, index: HashIndex, term_weights: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    text, term = terms_of(block)
    place = index.find(term)
    keys, counts = np.unique(text[place >= 0] * len(term_weights) + place[place >= 0], return_counts=True)
    if not len(keys):
        return
    text, place = np.divmod(keys, len(term_weights))
    weights = (1 + np.log(counts)) * term_weights[place]
    edges = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
    norms = np.sqrt(np.add.reduceat(weights**2, edges[:-1]))
    for low, high, norm in zip(edges, edges[1:], norms, strict=False):
        yield int(text[low]), place[low:high], weights[low:high] / norm


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from the documents (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    Takes about EXAMPLES labelled documents, picked by the hash of doc_id.
    How rare a term is gets counted over all documents. Labels that are null or
    that contradict each other for one doc_id are left out. Without labels
    every score is one half.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    clear = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most")
    counts = {int(row.toxic): row["count"] for row in clear.groupBy("toxic").count().collect()}
    labelled = sum(counts.values())
    picked = clear.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, EXAMPLES / max(labelled, 1))).select("doc_id", F.col("toxic").cast("long"))
    # The sample's size is bounded, so it can go to every task.
    examples = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").checkpoint()
    by_label = examples.mapInArrow(count_terms, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()
    index = HashIndex(by_label.column("term").to_numpy().view(U64))
    toxic, clean = (by_label.column(name).to_numpy() for name in ("toxic", "clean"))
    size = {int(row.toxic): row["count"] for row in examples.groupBy("toxic").count().collect()}
    known = spark.sparkContext.broadcast(index)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each known term; the last place is for all documents."""
        counts = np.zeros(len(known.value.order) + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                text, term = terms_of(block)
                place = known.value.find(term)
                pairs = np.unique(text[place >= 0] * len(counts) + place[place >= 0])
                counts += np.bincount(pairs % len(counts), minlength=len(counts))
            counts[-1] += batch.num_rows
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["place", "n"])

    found = documents.select("text").mapInArrow(count_documents, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    holders = np.ones(len(toxic) + 1)
    holders[found.column("place").to_numpy()] = found.column("n").to_numpy()
    weights = np.log(1 + holders[-1] / holders[:-1]) * label_weights(toxic, clean, size.get(1, 0), size.get(0, 0))
    return indexed(examples, index, weights, counts.get(1, 0) / labelled if labelled else 0.5)


def label_weights(toxic: np.ndarray, clean: np.ndarray, toxic_texts: int, clean_texts: int) -> np.ndarray:
    """How much more a term weighs for going with one label, from the texts of each label that hold it."""
    total = max(toxic_texts + clean_texts, 1)
    texts = toxic + clean
    expected = texts * toxic_texts / total
    evidence = (toxic - expected) ** 2 / (expected * (1 - texts / (total + 1)) * clean_texts / total + 1e-9)
    return PLAIN_WEIGHT + np.clip((evidence - CHANCE) / EVIDENCE, 0, MOST_EVIDENCE)


def indexed(examples: DataFrame, index: HashIndex, term_weights: np.ndarray, share: float) -> Model:
    """Put the vectors of the examples into posting lists."""
    shared = examples.sparkSession.sparkContext.broadcast((index, term_weights))

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                for row, terms, weights in unit_vectors(block, *shared.value):
                    own = batch.slice(block.first + row, 1)
                    yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("toxic"), pa.array([terms]), pa.array([weights.astype(np.float32)])], ["doc_id", "toxic", "terms", "weights"])

    found = examples.mapInArrow(embed, "doc_id long, toxic long, terms array<long>, weights array<float>").toArrow()
    terms, weights = ([row.values.to_numpy() for row in found.column(name)] for name in ("terms", "weights"))
    doc_ids = found.column("doc_id").to_numpy()
    # Examples with the same heaviest term share blocks, which keeps their largest weights apart.
    order = np.lexsort((doc_ids, [int(t[w.argmax()]) for t, w in zip(terms, weights, strict=True)]))
    sizes = [len(terms[row]) for row in order]
    example = np.repeat(np.arange(len(order)), sizes)
    term = np.concatenate([terms[row] for row in order]) if len(order) else np.zeros(0, np.int64)
    weight = np.concatenate([weights[row] for row in order]) if len(order) else np.zeros(0, np.float32)
    by_term = np.lexsort((example, term))
    example, term, weight = example[by_term].astype(np.int32), term[by_term], weight[by_term]
    entry = np.flatnonzero(np.diff(term * (len(order) + 1) + example // BLOCK_EXAMPLES, prepend=-1))
    largest = np.maximum.reduceat(weight, entry) if len(entry) else weight
    first = np.searchsorted(term[entry], np.arange(len(term_weights) + 1))
    return Model(
        index, term_weights, first, (example[entry] // BLOCK_EXAMPLES).astype(np.int32), largest, np.append(entry, len(term)), example, weight,
        found.column("toxic").to_numpy()[order].astype(float), doc_ids[order], share,
    )


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add toxicity (0 to 1) and evidence (doc_ids of the nearest examples) to each document, from its whole text alone.

    A text without any known term, an empty or a null one gets the share of
    toxic examples. Existing columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("toxicity", "evidence")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, evidence = np.full(batch.num_rows, model.share), [[]] * batch.num_rows
            for block in blocks(batch.column("text")):
                for row, terms, weights in model.vectors(block):
                    scores[block.first + row], evidence[block.first + row] = model.score(terms, weights)
            columns = [pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "toxicity", "evidence"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("toxicity", DoubleType()), StructField("evidence", ArrayType(LongType()))]))
