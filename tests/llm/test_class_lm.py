"""The class-based model on made-up texts: base scores by brute force, and classes of rare words."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from growthwatch.llm import class_lm


def tokens(text):
    lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", lowered) + [None]


@pytest.mark.parametrize("common", [1 << 20, 30])
def test_base_scores_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(class_lm, "COMMON", common)
    picked = random.Random(3)
    texts = [" ".join(f"W{int(picked.paretovariate(0.6)) % 900}" for _ in range(picked.randint(0, 50))) for _ in range(80)]
    rows = list(enumerate([*texts, None, "", " \t\n", "Élan ÉLAN élan", texts[0], "never seen"]))
    documents = spark.createDataFrame([(n, text, "x") for n, text in rows], "doc_id long, text string, label string")
    count = Counter(token for n, text in rows if n != 85 for token in tokens(text))
    total = sum(count.values())
    norm = total + 0.1 * (len(count) + 1)
    found = {row.doc_id: row for row in class_lm.score(documents, F.col("doc_id") != 85).collect()}
    assert len(found) == len(rows)
    for n, text in rows:
        own = tokens(text)
        assert (found[n].n_tokens, found[n].n_known, found[n].train_tokens) == (len(own), sum(t in count for t in own), total)
        assert found[n].base_score == pytest.approx(sum(math.log10((count[t] + 0.1) / norm) for t in own))
        assert found[n].score < 0


def test_every_recurring_word_is_placed_by_its_neighbours(spark, monkeypatch):
    # Two made-up kinds of words that take turns; most are too rare to start a class.
    monkeypatch.setattr(class_lm, "CLUSTERED", 16)
    monkeypatch.setattr(class_lm, "COMMON", 200)
    picked = random.Random(5)
    rows = [(" ".join(f"{'ab'[k % 2]}{int(picked.paretovariate(0.5)) % 400}" for k in range(60)),) for _ in range(300)]
    model, words = class_lm.fit(spark.createDataFrame(rows, "text string"))
    found = words.where("n > 1").collect()
    assert len(found) > 300 and all(row.label < class_lm.CLASSES for row in found)
    assert all(row.label == class_lm.ONCE for row in words.where("n = 1").collect())
    kinds = {}
    for text, in rows:
        for word in text.split():
            kinds.setdefault(word[0], set()).add(word)
    hashes = {kind: {row.word for row in hashed(spark, kinds[kind]).collect()} for kind in "ab"}
    weight = Counter()
    for row in found:
        for kind in "ab":
            if row.word in hashes[kind]:
                weight[row.label, kind] += 1
    mixed = sum(min(weight[label, "a"], weight[label, "b"]) for label in range(class_lm.CLASSES))
    assert mixed < 0.05 * len(found)


def hashed(spark, words):
    """The hashes of ``words``, without that of the end of a text."""
    texts = spark.createDataFrame([(word,) for word in words], "text string")
    return texts.mapInArrow(class_lm.count_words, "word long, n long").where(F.col("word") != int(class_lm.END)).select("word").distinct()


def test_no_texts_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {row.doc_id: row.n_known for row in class_lm.score(documents, F.lit(False)).collect()} == {1: 0, 2: 0}
    assert class_lm.score(documents.limit(0), F.lit(True)).count() == 0
