"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept. ``run`` writes
each stage's result as a table in the shared checkpoint folder and reads it
again, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from centerline.llm import packing, pii, queries, simhash, suffix_array, toxicity
from centerline.operators.ordering import stored


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is one, follows the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without the documents that the classifier, fitted on the tables' labels, takes for toxic."""
    labels = queries.read(spark, tables, "labels").where(~queries.held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.drop_toxic(docs, model, queries.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without the passages that occur more than once."""
    return _with_length(suffix_array.without_repeats(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return _with_length(pii.redact(docs))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``tables``."""
    docs = queries.read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
