"""Ranked search against the expected SQL, and intervals against a search through all documents."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from growthwatch.llm import queries, ranked_search


def expected(documents: str, benchmark: str) -> list[tuple]:
    base = duckdb.connect()
    for name, source in (("documents", documents), ("benchmark", benchmark)):
        base.sql(f"create view {name} as {source}")
    return sorted(base.sql(queries.RANKED_SEARCH_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_whole_tables_equal_expected_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = sorted(map(tuple, queries.benchmark_search(spark, path).collect()))
    assert found and found == expected(*(f"select * from '{path}/{name}.parquet'" for name in ("documents", "benchmark")))


def test_odd_texts_and_ties(spark):
    texts = [(9, "red fox"), (3, "Red-fox!"), (5, "red red red"), (1, ""), (None, None), (7, "ßtraße fox " * 3000), (8, "…"), (None, "fox")]
    items = [("a", "The RED fox"), ("b", "nothing"), ("c", None), ("a", "The RED fox")]
    documents = spark.createDataFrame([(*row, 0) for row in texts], "doc_id long, text string, score int")
    found = ranked_search.search(documents, spark.createDataFrame(items, "item_id string, text string"), 5).orderBy("item_id", "rank").collect()
    assert [(row.item_id, row["rank"], row.doc_id) for row in found] == [("a", 1, 3), ("a", 2, 9), ("a", 3, 5), ("a", 4, 7), ("a", 5, None)]
    assert found[0].score == found[1].score
    assert ranked_search.search(documents.limit(0), spark.createDataFrame(items, "item_id string, text string")).count() == 0
    assert ranked_search.search(documents, spark.createDataFrame([], "item_id string, text string")).count() == 0


def test_intervals_find_what_a_full_search_finds():
    random = np.random.default_rng(2)
    docs, terms = 5000, 30
    has = random.random((terms, docs)) < random.random((terms, 1)) ** 3
    has[:, 1000:1100] = has[:, :1] | has[:, 1000:1100]
    impacts = np.where(has, random.integers(1, 9, (terms, docs)) * 100_000, 0)
    term, doc = np.nonzero(impacts)
    ids = random.permutation(docs)
    shard = ranked_search.Shard(ids, term, doc, impacts[term, doc])
    for _ in range(50):
        own = np.sort(random.permutation(terms)[: random.integers(1, terms)])
        own = own[np.isin(own, term)]
        weights = random.integers(1, 5, len(own))
        scores = weights @ impacts[own]
        order = np.lexsort((ids, -scores))[:10]
        order = order[scores[order] > 0]
        found = shard.search(own, weights, np.zeros((0, 2), np.int64), 10)
        assert found.tolist() == np.stack([scores[order], ids[order]], axis=1).tolist()
