"""Encoding documents with a word-level BPE tokenizer, and decoding them.

A lexicon of the corpus's frequent words, compiled with their ids into a
shared-suffix automaton, answers most words; the rest are merged exactly.
The lexicon only saves time: ids never depend on what it holds.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from centerline.llm.lexicon import Lexicon, compile_lexicon
from centerline.llm.texts import map_texts
from centerline.llm.word_bpe import WordBpe

#: Words in the lexicon: a fixed bound, so that it fits every worker.
LEXICON_WORDS = 100_000
#: A task reports a word to the corpus count from this many occurrences on.
FREQUENT_IN_TASK = 20

_ENCODERS: dict[tuple, WordBpe] = {}


def tokenizer_text(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def worker_encoder(tokenizer_json, lexicon_file: str | None = None) -> WordBpe:
    """This worker process's encoder, built once; ``tokenizer_json`` is a broadcast value."""
    key = (tokenizer_json.value, lexicon_file)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordBpe(key[0], Lexicon(SparkFiles.get(lexicon_file)) if lexicon_file else None)
    return _ENCODERS[key]


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The corpus's most frequent words, at most ``limit``, counted over all texts."""
    def make():
        counts: Counter = Counter()

        def count(texts):
            nonlocal counts
            for text in texts:
                counts.update((text or "").split())
            frequent = [(w, n) for w, n in counts.items() if n >= FREQUENT_IN_TASK]
            if frequent:
                counts = Counter()
            rows = [frequent] + [None] * (len(texts) - 1)
            return {"words": rows}
        return count

    counted = (map_texts(docs.select("text"), make, "words array<struct<word: string, n: bigint>>")
               .select(F.inline("words")).groupBy("word").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "word").limit(limit))
    return [row.word for row in counted.select("word").collect()]


def ship_lexicon(spark: SparkSession, docs: DataFrame, tokenizer_json: str,
                 limit: int = LEXICON_WORDS) -> str:
    """Compiles the lexicon of ``docs`` and sends it to every executor; returns its file name."""
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex}.bin")
    compile_lexicon(WordBpe(tokenizer_json).encode_words(frequent_words(docs, limit)), path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``ids`` holds little-endian unsigned 32-bit integers, the same as the
    tokenizers library gives without special tokens; ``decoded`` is the text
    they stand for. A null text is encoded as an empty one; repeated rows and
    null ids stay as they are; other columns are not read.
    """
    spark = docs.sparkSession
    tokenizer_json = tokenizer_text(tokenizer_file)
    docs = docs.select("doc_id", "text")
    lexicon = ship_lexicon(spark, docs, tokenizer_json)
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def make():
        encoder = worker_encoder(shared, lexicon)

        def encode(texts):
            ids = list(encoder.encode(texts))
            return {"ids": ids, "decoded": [encoder.decode(i) for i in ids]}
        return encode

    return map_texts(docs, make, "ids binary, decoded string")
