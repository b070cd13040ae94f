"""Exact top-k inner products with a bit-sliced index.

Vectors are integers in blocks. A block keeps, for each attribute, one bitmap
per bit of its quantised values. A query's scores for a whole block are then
sums of these bitmaps, with adders made of AND and XOR; the k-th best sum is
found from the most significant slice downward. The quantisation error of
every row is bounded, so only rows within that bound of the k-th best can
belong to the result, and those few are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from centerline.llm.anchors import sorted_groups
from centerline.operators.ordering import stored

#: Rows of a candidate block, and queries of a query block.
ROWS, QUERIES = 4096, 2048
#: Queries that a task handles at once.
AT_ONCE = 256
#: Bits of a quantised attribute, and of a quantised weight without its sign.
BITS, WEIGHT_BITS = 6, 5

_BLOCK = "ids binary, width int, vectors binary"


def usable(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, v) with v = floor(scale * component); without null or non-finite vectors and null ids."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _block(ids: np.ndarray, column: pa.Array) -> dict:
    """One row for many vectors; missing last components are 0."""
    sizes = np.asarray(column.value_lengths())
    width = int(sizes.max(initial=0))
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return {"ids": ids.astype(np.int64).tobytes(), "width": width, "vectors": matrix.tobytes()}


def _candidate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS):
            some = batch.slice(k, ROWS)
            block = _block(some.column("vec_id").to_numpy(), some.column("v"))
            yield pa.RecordBatch.from_pylist([block], pa.schema(
                [("ids", pa.binary()), ("width", pa.int32()), ("vectors", pa.binary())]))


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in sorted_groups(batches, "part"):
        parts = table.column("part").to_numpy()
        for part in np.unique(parts):
            some = table.filter(pa.array(parts == part)).combine_chunks()
            block = _block(some.column("vec_id").to_numpy(), some.column("v").combine_chunks())
            yield pa.RecordBatch.from_pylist([{"part": part, **block}], pa.schema(
                [("part", pa.int32()), ("ids", pa.binary()), ("width", pa.int32()), ("vectors", pa.binary())]))


def _add(total: list[np.ndarray], addend: list[np.ndarray], shift: int = 0) -> None:
    """``total`` += ``addend`` << ``shift``, over bitmaps from the least significant slice on."""
    carry = None
    for k in range(shift, max(len(total), shift + len(addend)) + 1):
        if k - shift >= len(addend) and carry is None:
            return
        terms = [t for t in (addend[k - shift] if k - shift < len(addend) else None, carry) if t is not None]
        while len(total) <= k:
            total.append(np.zeros_like(addend[0]))
        carry = None
        for term in terms:
            over = total[k] & term
            total[k] = total[k] ^ term
            carry = over if carry is None else carry | over


class BitSlices:
    """The index of one block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.rows = vectors, len(vectors)
        self.low = vectors.min(axis=0, initial=0)
        reach = int((vectors - self.low).max(initial=0))
        self.step = max(0, reach.bit_length() - BITS)
        quantised = (vectors - self.low) >> self.step
        middle = ((1 << self.step) - 1) / 2
        lost = vectors - self.low - (quantised << self.step) - middle
        self.error = np.sqrt((lost ** 2).sum(axis=1)).max(initial=0)
        self.size = np.sqrt(((quantised.astype(float) * 2.0 ** self.step) ** 2).sum(axis=1)).max(initial=0)
        padded = np.zeros((-(-self.rows // 64) * 64, vectors.shape[1]), np.int64)
        padded[:self.rows] = quantised
        self.slices = [[np.packbits((padded[:, d] >> b) & 1, bitorder="little").view(np.uint64) for b in range(BITS)]
                       for d in range(vectors.shape[1])]
        self.real = np.packbits(np.arange(len(padded)) < self.rows, bitorder="little").view(np.uint64)

    def candidates(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query, which rows can be among its k best (a matrix of truth values)."""
        reach = int(np.abs(queries).max(initial=0))
        step = max(0, reach.bit_length() - WEIGHT_BITS)
        weights = np.sign(queries) * (np.abs(queries) >> step)
        full = np.uint64(2 ** 64 - 1)
        total: list[np.ndarray] = [np.zeros((len(queries), len(self.real)), np.uint64)]
        for bit in range(WEIGHT_BITS):
            level: list[np.ndarray] = [np.zeros_like(total[0])]
            for d, slices in enumerate(self.slices):
                on = np.where((np.abs(weights[:, d]) >> bit) & 1, full, np.uint64(0))[:, None]
                # A negative weight adds the complement; that shifts all of a query's sums alike.
                flip = np.where(weights[:, d] < 0, full, np.uint64(0))[:, None]
                if on.any():
                    _add(level, [(s ^ flip) & on for s in slices])
            _add(total, level, bit)
        threshold = self._kth(total, k)
        # Twice what quantising the row and the query can change in a score, in units of the sums.
        norm = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        lost = np.sqrt(((queries - (weights << step)).astype(float) ** 2).sum(axis=1))
        margin = 2 * (norm * self.error + lost * self.size) / 2.0 ** (self.step + step)
        return self._at_least(total, np.maximum(threshold - np.ceil(margin).astype(np.int64) - 1, 0))

    def _kth(self, total: list[np.ndarray], k: int) -> np.ndarray:
        """The k-th largest sum of each query (0 if there are fewer rows)."""
        above, level = np.zeros_like(total[0]), np.broadcast_to(self.real, total[0].shape)
        value = np.zeros(len(above), np.int64)
        for b in reversed(range(len(total))):
            ones = level & total[b]
            enough = np.bitwise_count(above | ones).sum(axis=1) >= k
            value += enough.astype(np.int64) << b
            above = np.where(enough[:, None], above, above | ones)
            level = np.where(enough[:, None], ones, level & ~total[b])
        return value

    def _at_least(self, total: list[np.ndarray], value: np.ndarray) -> np.ndarray:
        more, equal = np.zeros_like(total[0]), np.broadcast_to(self.real, total[0].shape)
        for b in reversed(range(len(total))):
            one = ((value >> b) & 1).astype(bool)[:, None]
            more = np.where(one, more, more | (equal & total[b]))
            equal = equal & np.where(one, total[b], ~total[b])
        return np.unpackbits((more | equal).view(np.uint8), axis=1, bitorder="little")[:, :self.rows].astype(bool)


def best_rows(index: BitSlices, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query id, vector id, score) of each query's k best rows in a block, its own id left out."""
    own = int(np.unique(ids, return_counts=True)[1].max(initial=0))  # rows that a query may have to skip
    for start in range(0, len(queries), AT_ONCE):
        some = queries[start:start + AT_ONCE]
        for q, mask in enumerate(index.candidates(some, k + own)):
            rows = np.flatnonzero(mask & (ids != query_ids[start + q]))
            scores = index.vectors[rows] @ some[q]
            best = np.lexsort((ids[rows], -scores))[:k]
            yield np.full(len(best), query_ids[start + q]), ids[rows[best]], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query, exactly.

    Both tables hold (vec_id, embedding); components count as floor(1024 x).
    Ties go to the smaller id. A query skips rows of its own id. Vectors that
    are null or hold null or non-finite components take no part, nor do null
    ids; of repeated query rows one is used; other columns are not read.
    """
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = stored(usable(queries).dropDuplicates(["vec_id"]), "queries")
    groups = max(1, -(-queries.count() // QUERIES))
    asked = (queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
             .repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_query_blocks, f"part int, {_BLOCK}")
             .toDF("part", "q_ids", "q_width", "q_vectors"))
    blocks = (usable(vectors).mapInArrow(_candidate_blocks, _BLOCK)
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                width = max(row["width"], row["q_width"])
                both = [np.pad(np.frombuffer(row[v], np.int64).reshape(len(i), row[w]), ((0, 0), (0, width - row[w])))
                        for i, v, w in ((ids, "vectors", "width"), (query_ids, "q_vectors", "q_width"))]
                for found in best_rows(BitSlices(both[0]), ids, query_ids, both[1], k):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = blocks.join(asked, "part").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
