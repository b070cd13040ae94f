"""Removing passages that occur more than once, with a distributed suffix array.

Suffixes start at content-defined anchors (``anchors.py``). Sampled splitters
range-partition them by their leading token, the code of the first bytes at
the anchor; within a bucket they are sorted by it and by the code of their
whole stretch. Neighbors that agree in both repeat each other all along.
Where neighbors share the leading token only, a repeat begins or ends inside
the stretch: those few stretches are fetched as bytes, and the suffixes at
each of their positions sorted by multikey quicksort. Splitters never fall
between equal leading tokens, so no match is lost at a bucket's boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from centerline.llm.anchors import KEY, equal_classes, keyed, runs, sorted_groups, stretch_rows
from centerline.operators.ordering import stored

#: Bytes from which on a repeated string is removed.
WIDTH = 200
#: Bytes of the leading token.
LEAD = 32
#: Suffixes sorted at once inside a bucket.
SORTED_AT_ONCE = 100_000

_BYTE_CODES = np.random.default_rng(200).integers(0, 1 << 64, 256, np.uint64)


def _codes(text: str) -> np.ndarray:
    return _BYTE_CODES[np.frombuffer(text.encode(), np.uint8)]


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each undecided stretch of a document."""
    for batch in batches:
        for row in batch.to_pylist():
            raw, found = row["text"].encode(), row["open"]
            yield pa.RecordBatch.from_pydict({
                "_id": pa.array([row["_id"]] * len(found), pa.int64()),
                "_copy": pa.array([row["_copy"]] * len(found), pa.int32()),
                "lead": pa.array([f["lead"] for f in found], pa.int64()),
                "start": pa.array([f["start"] for f in found], pa.int64()),
                "bytes": pa.array([raw[f["start"]:f["start"] + f["windows"] + WIDTH - 1] for f in found], pa.binary())})


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, start, end) of the parts of a bucket's stretches that occur elsewhere."""
    for table in sorted_groups(batches, "lead"):
        table = table.combine_chunks()
        pieces = table.column("bytes").to_pylist()
        lengths = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        first = np.cumsum(lengths) - lengths
        windows = lengths - WIDTH + 1
        repeated = np.zeros(len(data), bool)
        # Equal strings have their leading token at the same place, but stretches may begin
        # at different distances from it, so all windows of a leading token meet here.
        lead = table.column("lead").to_numpy()
        cuts = np.append(np.flatnonzero(np.diff(lead, prepend=lead[0] - 1)), len(lead))
        total = np.append(0, np.cumsum(windows))
        begin = 0
        for k in range(1, len(cuts)):
            if k + 1 < len(cuts) and total[cuts[k + 1]] - total[cuts[begin]] <= SORTED_AT_ONCE:
                continue
            rows = slice(cuts[begin], cuts[k])
            n = windows[rows]
            at = np.repeat(first[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            repeated[at[equal_classes(data, at, WIDTH) >= 0]] = True
            begin = k
        start, end = runs(repeated)
        row = np.searchsorted(first, start, side="right") - 1
        begins = table.column("start").to_numpy()[row] + start - first[row]
        yield pa.RecordBatch.from_arrays([
            pa.array(table.column("_id").to_numpy()[row]), pa.array(table.column("_copy").to_numpy()[row]),
            pa.array(begins), pa.array(begins + end - start + WIDTH - 1)], ["_id", "_copy", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(_id, _copy, start, end): the byte ranges of keyed ``docs`` that strings found elsewhere cover."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = stored(stretch_rows(docs, _codes, WIDTH, LEAD), "suffixes")
    same_lead, same = Window.partitionBy("lead"), Window.partitionBy("lead", "whole")
    ordered = stored(
        suffixes.select(*KEY, F.inline("found")).repartitionByRange(parts, "lead")
        .withColumn("_equal", F.sum("copies").over(same))
        .withColumn("_one", (F.min("whole").over(same_lead) == F.max("whole").over(same_lead)))
        .withColumn("_first", F.row_number().over(same.orderBy(*KEY, "start")) == 1)
        .where("copies = 0 or _equal > 1 or not _one"), "ordered")
    whole = ordered.where("copies = 0 or _equal > 1").select(
        *KEY, "start", (F.col("start") + F.col("windows") + WIDTH - 1).alias("end"))
    undecided = (ordered.where("not _one and _first").groupBy(*KEY)
                 .agg(F.collect_list(F.struct("lead", "start", "windows")).alias("open")))
    pieces = (docs.select(*KEY, "text").dropDuplicates(KEY).join(undecided, [*KEY])
              .mapInArrow(_cut_stretches, "_id bigint, _copy int, lead bigint, start bigint, bytes binary"))
    inside = (pieces.repartition(parts, "lead").sortWithinPartitions("lead")
              .mapInArrow(_sort_bucket, "_id bigint, _copy int, start bigint, end bigint"))
    return whole.union(inside)


def _cut(raw: bytes, found: list[dict]) -> tuple[bytes, int]:
    """``raw`` without the found ranges, and the number of runs that this removes."""
    out, last, runs_cut = [], 0, 0
    for start, end in sorted((f["start"], f["end"]) for f in found):
        if start > last or not runs_cut:
            out.append(raw[last:start])
            runs_cut += 1
        last = max(last, end)
    return b"".join([*out, raw[last:]]), runs_cut


def _with_spans(docs: DataFrame) -> DataFrame:
    docs = keyed(docs)
    spans = repeated_spans(docs).groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("_found"))
    return docs.join(spans, [*KEY], "left").drop(*KEY)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes, a null text is empty. Every byte goes that is
    covered by a 200-byte string which starts anywhere else too, in the same
    document or another; ``kept`` is what remains, ``n_spans`` the number of
    removed runs. Repeated rows are copies of each other; null ids are kept.
    Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = [t.encode() for t in batch.column("text").to_pylist()]
            cut = [_cut(raw, found or ()) for raw, found in zip(raws, batch.column("_found").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([c[0] for c in cut], pa.binary()),
                 pa.array([len(raw) for raw in raws], pa.int64()),
                 pa.array([len(raw) - len(c[0]) for raw, c in zip(raws, cut)], pa.int64()),
                 pa.array([c[1] for c in cut], pa.int64())], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return _with_spans(docs.select("doc_id", "text")).select("doc_id", "text", "_found").mapInArrow(
        run, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, ``text`` without the repeated passages that ``remove_repeats`` finds.

    A character that a passage cuts through goes as a whole; a null text becomes an empty one.
    """
    names = docs.columns
    joined = _with_spans(docs).select(*names, "_found")
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_cut(t.encode(), found)[0].decode(errors="ignore") if found else t for t, found in
                     zip(batch.column("text").to_pylist(), batch.column("_found").to_pylist())]
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(run, docs.schema)
