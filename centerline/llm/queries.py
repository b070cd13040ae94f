"""The operators applied to stored tables, each with its production parameters.

Every function takes the session and the folder of the tables and reads whole
tables; outputs are digests and counts that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from centerline.llm import (byte_bpe, conversations, encoding, hard_negatives, packing, pii, quality, simhash,
                            suffix_array, suffix_tree, toxicity, vector_search, whitening)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    encoded = encoding.encode_documents(read(spark, tables, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id", F.expr("length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def byte_encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's byte-level ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_bytes(read(spark, tables, "documents"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 2048."""
    return packing.pack_documents(read(spark, tables, "documents"), tokenizer_file())


def suffix_deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes removed from every document as repeats, and a digest of what remains."""
    kept = suffix_array.remove_repeats(read(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def first_seen_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document as seen in earlier ones, and a digest of what remains."""
    kept = suffix_tree.remove_seen_passages(read(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the smallest document that it is a near copy of."""
    found = simhash.near_duplicates(read(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


#: From this score on a document counts as toxic.
TOXIC_FROM = 0.7


def held_out() -> Column:
    """A third of the ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    labels = read(spark, tables, "labels").where(~held_out())
    return toxicity.fit_toxicity(read(spark, tables, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, by a model of the labels that are not held out."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, tables))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality counts and whether it is kept."""
    judged = quality.judge_quality(read(spark, tables, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def rendered_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation that is not a snapshot or copy of another, as one text."""
    return conversations.render_conversations(read(spark, tables, "conversations"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by exact inner product."""
    vectors = read(spark, tables, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def mined_hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with every seventh label moved on to the next class."""
    vectors = read(spark, tables, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector on its four strongest components, each scaled to unit variance."""
    return whitening.whiten(read(spark, tables, "embeddings"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, counted by kind."""
    found = pii.personal_data(read(spark, tables, "documents").select("doc_id", "text"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{k}'))").cast("bigint").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        pii.listed(F.concat("base", "more")).alias("spans"))
