"""Prepares a document table for training: five stages, each written before the next one reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.llm import bpe, decontamination, jaccard, suffix_dedup, toxicity
from growthwatch.llm.queries import held_out, table, vocabulary
from growthwatch.session import job_dir, shared_dir


def set_aside(docs: DataFrame) -> DataFrame:
    """The doc_id and text, with all other columns in one, whose names can then clash with nothing."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("nothing"), *(name for name in docs.columns if name not in ("doc_id", "text"))).alias("others"))


def restored(docs: DataFrame, names: list[str], *added: str) -> DataFrame:
    """The columns ``names`` as they were before ``set_aside``, and those ``added`` since."""
    return docs.select(*(name if name in ("doc_id", "text") else F.col("others")[name].alias(name) for name in names), *added)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose nearest labelled examples are mostly toxic."""
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(~held_out(5)))
    return restored(toxicity.score(set_aside(docs), model).where("toxicity < 0.5"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document or place; a document of which nothing is left goes."""
    cut = suffix_dedup.without_repeats(set_aside(docs), as_text=True)
    cut = cut.where((F.col("n_removed") == 0) | (F.trim("kept") != ""))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    found = restored(cut.withColumn("text", text), docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, edited or not; they are told by their text, as ids may be null or repeated."""
    keyed = jaccard.with_copy_key(set_aside(docs))
    leaks = decontamination.contaminated(keyed.select(F.col("copy").alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    clean = keyed.join(leaks.select(F.col("doc_id").alias("copy")).distinct(), "copy", "left_anti")
    return restored(clean, docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add, or replace, the token ids and their number; the text is the one that the ids decode to.

    The ids are stored before they are decoded, so that a task runs one Python
    worker at a time and a lost decoding task does not encode again.
    """
    ranks = vocabulary()
    shared_dir(spark)
    coded = bpe.decode(bpe.encode(set_aside(docs), ranks).drop("text").checkpoint(), ranks)
    names = [name for name in docs.columns if name not in ("ids", "n_tokens")]
    coded = coded.select("doc_id", F.col("decoded").cast("string").alias("text"), "others", "ids", F.size("ids").cast("long").alias("n_tokens"))
    return restored(coded, names, "ids", "n_tokens")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("cut repeated passages", cut_repeated_passages),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the tables between them stay in a new folder of the output root."""
    docs = table(spark, data_dir, "documents")
    folder = job_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
