"""Hard negatives for contrastive training, by exact inner products.

An anchor's positives are its best rows of the same label. Its hard negatives
are the best rows of other labels whose scores lie within a band below a
positive's score. Both searches work alike: vectors are read in blocks, and each
vector is summarised by the mean and deviation of its segments. The product of
two means, plus or minus the product of the deviations, bounds a score; bounds
of finer segments replace those of coarser ones as long as rows remain, and only
rows that can still enter the result are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from centerline.llm.vectors import integer_matrix, product, widened
from centerline.operators.ordering import stored

#: Segments per vector, from coarse to fine.
SEGMENTS = (4, 16)
#: Anchors sent to all executors at once, anchors compared at once, and rows of a block.
ANCHORS, AT_ONCE, ROWS = 20_000, 256, 4096
#: No score is beyond these.
LOWEST, HIGHEST = -2 ** 62, 2 ** 62


class Summaries:
    """Integer vectors with their segments' means and deviations, scaled by the root of the segments' length."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = widened(vectors, -(-vectors.shape[1] // SEGMENTS[-1]) * SEGMENTS[-1])
        self.levels = []
        for count in SEGMENTS:
            parts = self.vectors.reshape(len(vectors), count, -1).astype(float)
            mean = parts.mean(axis=2)
            deviation = np.sqrt(((parts - mean[..., None]) ** 2).sum(axis=2))
            self.levels.append((mean * np.sqrt(parts.shape[2]), deviation))
        self.longest = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1)).max(initial=0)


class Anchors:
    """Anchors with, for each, the bands of scores in which rows are sought."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.ids, self.labels, self.low, self.high = ids, labels, low, high
        self.summaries = [Summaries(vectors[k:k + AT_ONCE]) for k in range(0, len(ids), AT_ONCE)]


class Best:
    """The best ``k`` rows seen so far in every band of every anchor."""

    def __init__(self, anchors: Anchors, k: int):
        self.k, self.floor = k, anchors.low.copy()
        self.found = np.zeros((0, 4), np.int64)  # anchor, band, vector id, score

    def add(self, new: np.ndarray) -> None:
        rows = np.concatenate([self.found, new])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 3], rows[:, 1], rows[:, 0]))]
        group = rows[:, 0] * self.floor.shape[1] + rows[:, 1]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        place = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
        self.found = rows[place < self.k]
        full = rows[place == self.k - 1]
        self.floor[full[:, 0], full[:, 1]] = full[:, 3]  # equal scores still count: a smaller id may follow


def search_block(anchors: Anchors, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                 same_label: bool) -> None:
    """Adds the rows of one block to ``best``."""
    block = Summaries(vectors)
    for part, some in enumerate(anchors.summaries):
        at = slice(part * AT_ONCE, part * AT_ONCE + len(some.vectors))
        floor, high = best.floor[at], anchors.high[at]
        left = ((anchors.labels[at, None] == labels) == same_label) & (anchors.ids[at, None] != ids)
        rounding = 0.5 + 1e-12 * some.longest * block.longest
        rows = np.arange(len(ids))
        least, most = floor.min(axis=1)[:, None] - rounding, high.max(axis=1)[:, None] + rounding
        for (mean, deviation), (own_mean, own_deviation) in zip(block.levels, some.levels):
            middle, reach = own_mean @ mean[rows].T, own_deviation @ deviation[rows].T
            left &= (middle + reach >= least) & (middle - reach <= most)
            alive = left.any(axis=0)
            rows, left = rows[alive], left[:, alive]
        if not len(rows):
            continue
        scores = product(some.vectors, block.vectors[rows].T)
        new = []
        for band in range(floor.shape[1]):
            fits = left & (scores >= floor[:, band, None]) & (scores <= high[:, band, None])
            if len(rows) > best.k:  # the block's own k-th best score bounds what is kept of it
                kth = np.partition(np.where(fits, scores, scores.dtype.type(LOWEST)), -best.k, axis=1)[:, -best.k]
                fits &= scores >= kth[:, None]
            anchor, row = np.nonzero(fits)
            new.append(np.column_stack([anchor + at.start, np.full(len(row), band), ids[rows[row]],
                                        scores[anchor, row].astype(np.int64)]))
        best.add(np.concatenate(new))


def _search(rows: DataFrame, anchors: Anchors, k: int, scale: int, same_label: bool) -> DataFrame:
    """(anchor_id, band, rank, vec_id, score) of the best ``k`` rows in each band of each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = Best(asked, k)
        width = asked.summaries[0].vectors.shape[1]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                some = batch.slice(start, ROWS)
                usable, vectors = integer_matrix(some.column("embedding"), scale)
                # Components beyond the anchors' width meet zeros only.
                search_block(asked, best, some.column("vec_id").to_numpy()[usable], some.column("label").to_numpy()[usable],
                             widened(vectors, width)[:, :width], same_label)
        anchor, band, ids, scores = best.found.T
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked.ids[anchor]), pa.array(band.astype(np.int32)), pa.array(ids), pa.array(scores)],
            ["anchor_id", "band", "vec_id", "score"])

    found = rows.mapInArrow(run, "anchor_id bigint, band int, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), best negatives first.

    Both tables hold (vec_id, embedding, label); components count as
    floor(``scale`` * x). A negative's score is within ``band`` percent of the
    positive's. Ties go to the smaller id. Rows with a null id or label, a null
    vector or a null or non-finite component take no part; of anchors with one
    id the least row is used, and rows with the anchor's id are never its
    partners; other columns are not read. Anchors are handled in groups of
    bounded size, each compared with all rows.
    """
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    rows = vectors.where(known).select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
    chosen = stored(anchors.where(known).groupBy("vec_id").agg(
        F.min(F.struct(F.col("label").cast("bigint").alias("label"), "embedding")).alias("row"))
        .select("vec_id", "row.*"), "anchors")
    groups = max(1, -(-chosen.count() // ANCHORS))
    parts = [_negatives_of(rows, chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group),
                           positives, negatives, band, scale) for group in range(groups)]
    return reduce(DataFrame.union, parts)


def _negatives_of(rows: DataFrame, group: DataFrame, positives: int, negatives: int, band: tuple[int, int],
                  scale: int) -> DataFrame:
    table = group.toArrow()
    usable, matrix = integer_matrix(table.column("embedding").combine_chunks(), scale)
    ids, labels = (table.column(c).to_numpy()[usable] for c in ("vec_id", "label"))
    if not matrix.size:
        return rows.sparkSession.createDataFrame([], _RESULT)
    anywhere = np.full((len(ids), 1), LOWEST)
    best = _search(rows, Anchors(ids, labels, matrix, anywhere, -anywhere), positives, scale, True)
    best = stored(best.select("anchor_id", "rank", F.col("vec_id").alias("positive_id"),
                              F.col("score").alias("positive_score")), "positives")

    low, high = np.full((len(ids), positives), HIGHEST), np.full((len(ids), positives), LOWEST)
    place = {i: k for k, i in enumerate(ids.tolist())}
    for anchor, rank, score in best.select("anchor_id", "rank", "positive_score").toArrow().to_pandas().itertuples(index=False):
        low[place[anchor], rank - 1] = -(-band[0] * int(score) // 100)
        high[place[anchor], rank - 1] = band[1] * int(score) // 100
    found = _search(rows, Anchors(ids, labels, matrix, low, high), negatives, scale, False)
    return (found.join(best.withColumn("band", F.col("rank") - 1).drop("rank"), ["anchor_id", "band"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


_RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
           "negative_score bigint")
