"""Text operators against brute force and exact round trips, on invented rows with odd ones among them."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from growthwatch.llm import bpe, class_lm, decontamination, jaccard, sharding, suffix_dedup, toxicity
from growthwatch.llm.hashing import blocks

DOCS = "doc_id long, text string, doc string, copy string"


def sentence(seed: int, words: int) -> str:
    picked = random.Random(seed)
    return " ".join("".join(picked.choices("abcdefghij", k=picked.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = sentence(1, 120)
    edited = base.replace(base.split()[60], "changed", 1)
    passage = sentence(2, 30)
    rows = [base, base, edited, sentence(3, 80) + " " + passage + " " + sentence(4, 40), passage + ". " + sentence(5, 60)]
    rows += [None, "", "  ", "one two", "one two", "äöü 🙂 " * 60, "the " * 300, sentence(6, 20_000)]
    return [(number, text, "x", "y") for number, text in enumerate(rows)] + [(None, "no id", "x", "y"), (3, rows[3], "x", "y")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3)


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_bpe_equals_the_public_tokenizer(ranks):
    table = bpe.read_ranks(ranks)
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    odd = ["", " ", "a  b", "a   b", " a", "a\n  b\n\n c", "it's we'll DON'T", "x\x1cy \x1c z", "½²Ⅷ3 一二", "aaaa" * 50, "\x85 a", "<|endoftext|>"]
    assert [list(memoryview(ids).cast("i")) for ids in bpe.TextEncoder(table).encode(odd)] == [public.encode_ordinary(text) for text in odd]


def test_bpe_appends_and_edits_are_exact(ranks):
    encoder = bpe.PrefixEncoder(bpe.read_ranks(ranks))
    last = encoder.extend(b" unbeliev", [])
    assert encoder.extend(b" unbelievably", list(last)) == encoder.extend(b" unbelievably", [])
    assert encoder.extend(b" unbent", last[:5]) == encoder.extend(b" unbent", [])


def test_bpe_round_trip(documents, ranks):
    for row in bpe.decode(bpe.encode(documents, ranks), ranks).collect():
        assert bytes(row.decoded).decode() == (row.text or "")


def test_shards_are_balanced_and_gapless(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 97).alias("size"), F.floor(F.col("id") / 3).alias("copy"))
    placed = sharding.contiguous_shards(rows, "size", "copy", ["id"], 8).collect()
    totals = {shard: sum(row["size"] for row in placed if row.shard == shard) for shard in range(8)}
    assert len(placed) == 5000 and max(totals.values()) - min(totals.values()) < 600
    assert len({(row.copy, row.shard) for row in placed}) == len({row.copy for row in placed})
    for shard in range(8):
        slots = sorted(row.slot for row in placed if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_no_rows_give_no_shards(spark):
    rows = spark.range(0).select("id", F.lit(1).alias("size"), F.lit(1).alias("copy"))
    assert sharding.contiguous_shards(rows, "size", "copy", ["id"], 8).count() == 0


def test_similar_texts_equal_brute_force(documents, texts):
    found = {row.class_id: row for row in jaccard.similar_texts(documents).collect()}

    def grams(text: str) -> set:
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    distinct = {}
    for number, text, *_ in texts:
        distinct.setdefault(text or "", number)
    for text, number in distinct.items():
        links = 0
        for other in distinct:
            a, b = grams(text), grams(other)
            links += other != text and bool(a and b) and len(a & b) >= 0.8 * len(a | b)
        assert found[number].text_links == links, number
    assert found[2].group_id == 0 and found[0].copies == 2


def test_one_of_each_group_stays(documents):
    kept = jaccard.one_of_each_group(documents)
    assert kept.columns == documents.columns
    ids = [row.doc_id for row in kept.collect()]
    assert 0 in ids and not {1, 2, 9} & set(ids) and ids.count(3) == 1


def test_unlike_texts_stay_whatever_their_ids(spark, scratch):
    clean = [(None, sentence(40, 50)), (None, sentence(41, 50)), (7, sentence(42, 50)), (7, sentence(43, 50)), (8, sentence(44, 50))]
    documents = spark.createDataFrame([*clean, (None, clean[0][1])], "doc_id long, text string")
    assert sorted(row.text for row in jaccard.one_of_each_group(documents).collect()) == sorted(text for _, text in clean)
    item = sentence(45, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leaking = spark.createDataFrame([*clean, (None, f"{item} more"), (7, f"some {item}")], "doc_id long, text string")
    assert sorted(row.text for row in corpus_pipeline.drop_benchmark_leaks(spark, leaking, scratch).collect()) == sorted(text for _, text in clean)


def test_sorting_many_small_groups_takes_little_memory():
    same = [sentence(seed, 60).encode()[:250] for seed in range(5000)]
    rows = [(gram, doc, 0, 0, 100, b"%04d" % (gram + doc) + piece) for gram, piece in enumerate(same) for doc in (1, 2)]
    batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), suffix_dedup.BYTES, strict=True)], schema=suffix_dedup.BYTES)
    tracemalloc.start()
    found = pa.Table.from_batches(suffix_dedup.sort_differing(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.select(["doc", "low", "high"]).to_pylist() == [{"doc": 2, "low": 4, "high": 4 + len(piece)} for piece in same]
    assert peak < 150e6


def test_anchors_of_many_texts_take_little_memory():
    # The last text is too short for an anchor and comes alone in its block.
    texts = [*(sentence(seed, 2000) for seed in range(150)), sentence(0, 80_000), "short"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array([0] * len(texts), pa.int16()), pa.array(texts)], ["doc", "part", "text"])
    tracemalloc.start()
    found = pa.Table.from_batches(suffix_dedup.find_anchors(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    single = pa.Table.from_batches(found for row in range(len(texts)) for found in suffix_dedup.find_anchors(iter([batch.slice(row, 1)])))
    known = found.filter(found.column("gram").is_valid()).select(["gram", "context"]).to_pylist()
    assert {tuple(row.values()) for row in known} == {tuple(row.values()) for row in single.filter(single.column("gram").is_valid()).select(["gram", "context"]).to_pylist()}
    assert peak < 60e6


def test_repeats_equal_brute_force(documents, texts):
    expected, seen = {}, set()
    for number, text, *_ in sorted({row for row in texts if row[0] is not None}, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - suffix_dedup.LENGTH + 1):
            piece = data[start : start + suffix_dedup.LENGTH]
            if piece in seen:
                gone[start : start + suffix_dedup.LENGTH] = [True] * suffix_dedup.LENGTH
            seen.add(piece)
        expected[number] = bytes(byte for byte, out in zip(data, gone, strict=True) if not out)
    got = suffix_dedup.without_repeats(documents).where("doc_id is not null").collect()
    assert len(got) == len(texts) - 1
    for row in got:
        assert bytes(row.kept) == expected[row.doc_id], row.doc_id
        assert row.n_removed == len((row.text or "").encode()) - len(row.kept)


def test_benchmark_passages_are_found(spark):
    items = [(1, sentence(20, 40)), (2, sentence(21, 30)), (3, None), (4, ""), (5, "word")]
    words = items[1][1].split()
    words[4], words[17] = "other", "edited"
    rows = [(1, f"{sentence(30, 200)} {items[0][1].upper()} end"), (2, f"{' '.join(words)} {sentence(31, 50)}"), (3, sentence(32, 300)), (4, None), (5, "the " * 50)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(1, 1), (2, 2)]
    exact = next(row for row in found if row.doc_id == 1)
    assert exact.score == 1 and rows[0][1][exact.first_byte : exact.end_byte].lower() == items[0][1]


def test_toxicity_learns_words_with_changing_endings(spark):
    # The insults are made up for the test.
    insults = ["grobnak", "grobnuf", "grobnil", "zwitt"]
    rows = [(n, sentence(n, 30) + (f" {insults[n % 4]}{'aeiou'[n % 5]}" if n % 3 == 0 else "")) for n in range(300)]
    documents = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {row.doc_id: row.toxicity for row in toxicity.score(documents, toxicity.fit(documents, labels)).collect()}
    assert all((scores[n] >= 0.5) == (n % 3 == 0) for n in range(200, 300))
    assert scores[900] == scores[901] < 0.5


def test_nearest_examples_equal_an_exhaustive_search(spark):
    # The insults are made up for the test.
    insults = ["grobnak", "grobnuf", "zwitt"]
    rows = [(n, sentence(n % 290, 40) + " the and of" + (f" {insults[n % 2]}" if n % 3 == 0 else "")) for n in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(documents, spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(500)], "doc_id long, toxic int"))
    assert len(model.toxic) == 500
    block = next(blocks(pa.array([text for _, text in rows] + ["the", "unheard"])))
    vectors = {number: (terms, weights) for number, terms, weights in model.vectors(block)}
    assert len(vectors) == 601
    dense = np.zeros((602, len(model.term_weights)))
    for number, (terms, weights) in vectors.items():
        dense[number, terms] = weights
    cosines = dense @ dense.T
    for number, (terms, weights) in vectors.items():
        near, found = model.nearest(terms, weights)
        exact = np.sort(cosines[number, :500])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(found, exact[exact > 0], atol=1e-5)
        assert np.allclose(cosines[number, model.doc_ids[near]], found, atol=1e-5)


def test_class_model_beats_single_words(spark):
    # Two made-up kinds of words that always take turns.
    picked = random.Random(5)
    rows = [(n, " ".join(f"{'ab'[k % 2]}{picked.randint(0, 40)}" for k in range(60))) for n in range(200)]
    documents = spark.createDataFrame(rows + [(900, None), (901, "unheard of")], "doc_id long, text string")
    scored = {row.doc_id: row for row in class_lm.score(documents, F.col("doc_id") < 150).collect()}
    held_out = [scored[n] for n in range(150, 200)]
    assert sum(row.score for row in held_out) > 0.9 * sum(row.base_score for row in held_out)
    assert (scored[900].n_tokens, scored[900].n_known) == (1, 1) and (scored[901].n_tokens, scored[901].n_known) == (3, 1)
