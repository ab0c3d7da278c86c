"""The corpus pipeline on invented documents with odd rows, and columns named like its own."""

from __future__ import annotations

import random

import corpus_pipeline

NAMES = ["copy", "doc", "part", "ids", "n_tokens", "others", "decoded", "toxicity", "kept", "row", "key"]


def sentence(seed: int, words: int) -> str:
    picked = random.Random(seed)
    return " ".join("".join(picked.choices("abcdefghij", k=picked.randint(2, 9))) for _ in range(words))


def test_every_stage_takes_effect_and_keeps_all_columns(spark, scratch):
    passage, item = sentence(901, 60), sentence(902, 40)
    # The insults are made up for the test.
    toxic = {n: f"{sentence(n, 40)} grobnak zwitt grobnak" for n in range(100, 140)}
    clean = {n: sentence(n, 50) for n in [*range(40), *range(400, 800)]}
    copy = clean[3].replace(clean[3].split()[25], "changed", 1)
    special = {200: f"{sentence(200, 30)} {passage}", 201: f"{passage} {sentence(201, 30)}", 202: f"{sentence(202, 60)} {item}", 203: clean[4], 204: copy, 205: None, 206: "", 207: "äöü 🙂"}
    rows = [*(clean | toxic | special).items(), (None, sentence(300, 50)), (None, sentence(301, 50)), (7, clean[7])]
    table = spark.createDataFrame([(n, text, "en", None if text is None else len(text), *[str(n)] * len(NAMES)) for n, text in rows], f"doc_id long, text string, lang string, n_chars long, {', '.join(f'`{name}` string' for name in NAMES)}")
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(n, int(n in toxic)) for n in (clean | toxic) if n % 4], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    kept = [name for name in table.columns if name not in ("ids", "n_tokens")]
    assert result.columns == [*kept, "ids", "n_tokens"]
    found = {row.doc_id: row for row in result.collect() if row.doc_id is not None}
    assert not toxic.keys() & found.keys() and not {202, 203, 204} & found.keys()
    assert {n: found[n].text for n in clean} == clean
    assert found[200].text == special[200] and passage[:90] not in found[201].text and found[201].text.endswith(sentence(201, 30))
    assert result.where("doc_id is null").count() == 2
    assert all(row.n_tokens == len(row.ids) and (row.n_chars or 0) == len(row.text) and row.copy == str(row.doc_id) and row.key == row.copy for row in found.values())


def test_empty_tables_give_no_documents(spark, scratch):
    for name, columns in {"documents": "doc_id long, text string", "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
