"""Jobs that apply each operator, with production settings, to a whole table.

Every job is a function of (spark, data_dir) where data_dir holds the input
tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthwatch.llm import bpe, chat, class_lm, decontamination, embedding_dedup, jaccard, licenses, page_text, ranked_search, sharding, suffix_dedup, toxicity

SHARDS = 24
# What ``benchmark_search`` returns, in SQL for DuckDB, as a test of it.
RANKED_SEARCH_SQL = Path(__file__).with_name("ranked_search.sql").read_text()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary() -> bytes:
    """The rank file of the byte-level BPE in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def held_out(share: int) -> Column:
    """Whether a document is kept from learning: one in ``share``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == 0, F.lit(False))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document, to compare tokenizer runs."""
    ranks = vocabulary()
    coded = bpe.decode(bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for every document, so that all shards hold nearly equal bytes and equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    sized = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copy")
    )
    placed = sharding.contiguous_shards(sized, "size", "copy", ["doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, group and number of near copies of every document: other documents that share 80% of its 5-word runs."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    texts = jaccard.similar_texts(documents)
    keys = jaccard.with_copy_key(documents).select("doc_id", "copy")
    return keys.join(texts, "copy").select(
        "doc_id", "class_id", (F.col("document_links") + F.col("copies") - 1).alias("n_links"), "text_links", F.col("group_id").alias("component_id")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and runs removed from every document because an earlier place has the same 100 bytes, and a digest of the rest."""
    cut = suffix_dedup.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fifth."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, table(spark, data_dir, "labels").where(~held_out(5)))
    scored = toxicity.score(documents, model)
    return scored.select("doc_id", held_out(5).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the benchmark, exact or edited, in any document."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a class-based model of all documents outside the held-out tenth."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = class_lm.score(documents, ~held_out(10))
    return scored.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every page: its own notice, or that of the nearest directory that states one."""
    return licenses.scan_licenses(table(spark, data_dir, "pages"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation, with its role repaired and rendered for training."""
    return chat.format_chats(table(spark, data_dir, "conversations"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, components and kept rows among embeddings of equal label with a cosine of 0.98 or more."""
    return embedding_dedup.linked_vectors(table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices and other boilerplate."""
    found = page_text.extract_text(table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
