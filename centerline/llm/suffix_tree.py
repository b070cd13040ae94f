"""Removing passages seen in earlier documents, with prefix-partitioned suffix trees.

A suffix is the word sequence from some word on; only its first 13 words
matter here. Anchors (``anchors.py``) first tell which suffixes can share 13
words with another. Where whole stretches of text are equal, their suffixes
hang below the same node all along, and the smallest document id of the
stretch decides. The suffixes of the other stretches, where a repeat begins
or ends, are split by prefixes as long as needed for a group to fit in
memory. Each group's tree is built one word deeper at a time, and an
internal node 13 words deep is a repeat: its suffixes in all but the first
document are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from centerline.llm.anchors import (KEY, NO_ID, equal_classes, keyed, powers_of, runs, scramble, sorted_groups,
                                    stretch_rows)
from centerline.operators.ordering import stored

#: Words of a repeated sequence.
WIDTH = 13
#: Words of an anchor's leading string.
LEAD = 5
#: Suffixes of one prefix that a task holds at once; longer prefixes split larger groups.
GROUP = 200_000

_BYTE_CODES = np.random.default_rng(13).integers(0, 1 << 64, 256, np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in UTF-8 bytes: runs without space, tab or line break."""
    return runs(~_SPACE[raw])


def word_codes(text: str) -> np.ndarray:
    """A 64-bit code for each word of a text."""
    raw = np.frombuffer(text.encode(), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    start, end = word_spans(raw)
    powers, inverse = powers_of(1 << max(12, len(raw).bit_length()))
    before = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * powers[:len(raw)], out=before[1:])
    return scramble((before[end] - before[start]) * inverse[start])


def _open_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each suffix of a document's undecided stretches: its first 13 word codes."""
    for batch in batches:
        for row in batch.to_pylist():
            codes = word_codes(row["text"])
            at = np.concatenate([np.arange(f["start"], f["start"] + f["windows"]) for f in row["open"]])
            words = np.lib.stride_tricks.sliding_window_view(codes, WIDTH)[at]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(at), row["_id"])), pa.array(np.full(len(at), row["_copy"], np.int32)),
                pa.array(at), pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(8 * WIDTH), len(at), [None, pa.py_buffer(words.tobytes())]).cast(pa.binary())],
                [*KEY, "start", "words"])


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, start, end) of the suffixes below a deep internal node that an earlier document reaches too."""
    for table in sorted_groups(batches, "prefix"):
        table = table.combine_chunks()
        words = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint8)
        node = equal_classes(words, np.arange(table.num_rows) * 8 * WIDTH, 8 * WIDTH)
        ids = table.column("_id").to_numpy()
        first = np.full(node.max() + 2, NO_ID)  # alone at their leaf: node -1, the last
        np.minimum.at(first, node, ids)
        later = np.flatnonzero((node >= 0) & (first[node] < ids))
        start = table.column("start").to_numpy()[later]
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[later]), pa.array(table.column("_copy").to_numpy()[later]),
            pa.array(start), pa.array(start + WIDTH)], [*KEY, "start", "end"])


def with_prefixes(suffixes: DataFrame, group: int = GROUP) -> DataFrame:
    """``suffixes`` with a ``prefix``: a hash of as many first words as make groups of at most ``group``.

    Prefixes too common are extended by a word until none is left or the
    suffixes are equal to the end. At most 1 in ``group`` of the suffixes'
    number are too common at a time, which bounds the list of them.
    """
    prefix = lambda n: F.xxhash64(F.expr(f"substring(words, 1, {8 * n})"))
    out, rest = None, suffixes.withColumn("prefix", prefix(1))
    for n in range(2, WIDTH + 1):
        common = [r.prefix for r in rest.groupBy("prefix").count().where(F.col("count") > group).collect()]
        if not common:
            break
        longer = F.col("prefix").isin(common)
        fits = rest.where(~longer)
        out = fits if out is None else out.union(fits)
        rest = rest.where(longer).withColumn("prefix", prefix(n))
    return rest if out is None else out.union(rest)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(_id, _copy, start, end): the words of keyed ``docs`` in sequences that an earlier document has."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = stretch_rows(docs, word_codes, WIDTH, LEAD, later_only=True)
    same_lead, same = Window.partitionBy("lead"), Window.partitionBy("lead", "whole")
    ordered = stored(
        suffixes.select(*KEY, F.inline("found")).repartition(parts, "lead")
        .withColumn("_earliest", F.min("_id").over(same))
        .withColumn("_one", (F.min("whole").over(same_lead) == F.max("whole").over(same_lead)))
        .where("copies = 0 or _earliest < _id or not _one"), "stretches")
    whole = ordered.where("copies = 0 or _earliest < _id").select(
        *KEY, "start", (F.col("start") + F.col("windows") + WIDTH - 1).alias("end"))
    undecided = (ordered.where("copies > 0 and not _one and _earliest = _id").groupBy(*KEY)
                 .agg(F.collect_list(F.struct("start", "windows")).alias("open")))
    open_suffixes = stored(
        docs.select(*KEY, "text").dropDuplicates(KEY).join(undecided, [*KEY])
        .mapInArrow(_open_suffixes, "_id bigint, _copy int, start bigint, words binary"), "suffixes")
    inside = (with_prefixes(open_suffixes).repartition(parts, "prefix").sortWithinPartitions("prefix")
              .mapInArrow(_grow_trees, "_id bigint, _copy int, start bigint, end bigint"))
    return whole.union(inside)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, words, removed = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            raw = text.encode()
            start, end = word_spans(np.frombuffer(raw, np.uint8))
            gone = np.zeros(len(start) + 1, np.int64)
            for f in found or ():
                gone[f["start"]] += 1
                gone[f["end"]] -= 1
            stays = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
            kept.append(b" ".join([raw[a:b] for a, b in zip(start[stays].tolist(), end[stays].tolist())]))
            words.append(len(start))
            removed.append(len(start) - len(stays))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()),
             pa.array(words, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "kept", "n_words", "n_removed"])


def remove_seen_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) for every row of ``docs`` (doc_id, text).

    Every word goes that lies in a sequence of 13 words which a document with
    a smaller id has too; ``kept`` is the rest, joined by single spaces. A
    null text has no words; a null id counts as the largest; rows with the
    same id remove nothing from each other. Other columns are not read.
    """
    docs = keyed(docs.select("doc_id", "text"))
    spans = repeated_spans(docs).groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("found"))
    joined = docs.join(spans, [*KEY], "left").select("doc_id", "text", "found")
    return joined.mapInArrow(_remove, "doc_id bigint, kept string, n_words bigint, n_removed bigint")
