"""Whitening of embeddings: principal components of equal variance.

The integer scatter matrix of all distinct vectors is summed up exactly in
Spark; its largest eigenvalues and their vectors come from ``exact_eigen``.
Only sums over dimensions reach the driver, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from centerline.llm.exact_eigen import largest_eigenpairs
from centerline.llm.vectors import integer_matrix, widened
from centerline.operators.ordering import stored

#: Rows whose products are summed in 64 bits before they are added to exact totals.
ROWS = 1024


class Whitening(NamedTuple):
    """What whitens a vector x: (x - sums / n) @ components.T / sqrt(values)."""

    n: int
    sums: np.ndarray  # object array of integers
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.components.T / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """The sum of (n * x - sums) ** 2 of each row, masked where it is beyond 64 bits."""
        if self.n * max(1, int(np.abs(x).max(initial=0))) >= 2 ** 61:
            return np.ma.masked_all(len(x), np.int64)
        apart = self.n * x - self.sums.astype(np.int64)
        beyond = (apart.astype(float) ** 2).sum(axis=1) > 2.0 ** 63 * (1 - 1e-12)
        return np.ma.array((apart * apart).sum(axis=1), mask=beyond)


def _packed(x: np.ndarray) -> list[bytes]:
    """Each row in its own shortest form (two or eight bytes a component, no zeros at the end): equal rows, equal bytes."""
    small = (np.abs(x) < 2 ** 15).all(axis=1)
    last = np.where(x != 0, np.arange(1, x.shape[1] + 1), 0).max(axis=1, initial=0)
    return [(b"2" + row[:end].astype("<i2").tobytes()) if fits else (b"8" + row[:end].tobytes())
            for row, end, fits in zip(x, last.tolist(), small.tolist())]


def _unpacked(rows: list[bytes], width: int = 0) -> np.ndarray:
    parts = [np.frombuffer(row, "<i2" if row[:1] == b"2" else "<i8", offset=1) for row in rows]
    out = np.zeros((len(rows), max([width, *map(len, parts)])), np.int64)
    for k, part in enumerate(parts):
        out[k, :len(part)] = part
    return out


def distinct_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(x): the integer form of each distinct usable vector, packed."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(_packed(integer_matrix(batch.column("embedding"), scale)[1]), pa.binary())], ["x"])

    return stored(vectors.select("embedding").mapInArrow(pack, "x binary").distinct(), "vectors")


def _moments(fit: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(number of rows, sums, sums of products) of the packed vectors, exact."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                x = _unpacked(batch.column("x").slice(start, ROWS).to_pylist())
                x = np.column_stack([np.ones(len(x), np.int64), x])
                more = max(0, x.shape[1] - len(total))
                total = np.pad(total, ((0, more), (0, more)))
                total[:x.shape[1], :x.shape[1]] += (x.T @ x).astype(object)
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(t) for t in total[i, j]])], ["i", "j", "total"])

    sums = (fit.mapInArrow(add, "i int, j int, total string")
            .groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    size = max((row.j for row in sums), default=0) + 1
    total = np.zeros((size, size), object)
    for row in sums:
        total[row.i, row.j] = total[row.j, row.i] = int(row.total)
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def fit_whitening(fit: DataFrame, count: int) -> Whitening:
    """The first ``count`` components of packed distinct vectors; fewer if fewer have any variance."""
    n, sums, products = _moments(fit)
    scatter = n * products - np.outer(sums, sums)  # n * n times the covariance
    values, components = largest_eigenpairs(scatter, count)
    return Whitening(n, sums, values / max(1, n) ** 2, components, values / float(max(1, np.trace(scatter))))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """The largest entry of the covariance of the whitened vectors less the identity, measured on all of them."""
    size = len(model.values)
    if not size:
        return 0.0
    shared = fit.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            white = shared.value.apply(_unpacked(batch.column("x").to_pylist(), len(shared.value.sums)))
            white = np.column_stack([np.ones(len(white)), white])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    total = np.zeros((size + 1) ** 2)
    for row in fit.mapInArrow(add, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
        total[row.at] = row.total
    total = total.reshape(size + 1, size + 1) / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size)).max())


def whiten(vectors: DataFrame, count: int = 4, scale: int = 256) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each usable row and component.

    Components of a vector count as floor(``scale`` * x); the fit uses each
    distinct vector once, so copies don't weigh more. Rows with a null vector or
    a null or non-finite component are left out; shorter vectors are filled up
    with zeros; repeated rows and null ids stay. Components without variance
    can't be whitened, so vectors that are all equal give no rows. ``deviation``
    is null where it needs more than 64 bits. Other columns are not read.
    """
    fit = distinct_vectors(vectors, scale)
    model = fit_whitening(fit, count)
    error = identity_error(fit, model)
    size = len(model.values)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            usable, x = integer_matrix(batch.column("embedding"), scale)
            x = widened(x, len(model.sums))[:, :len(model.sums)]  # beyond that, all vectors are zero
            apart = model.deviations(x)
            apart = pa.array(np.ma.getdata(apart), mask=np.ma.getmaskarray(apart))
            at = np.repeat(np.arange(len(x)), size)
            ids = batch.column("vec_id").filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(at)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(at), model.n)), apart.take(pa.array(at)), pa.array(model.apply(x).ravel()),
                 pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(at), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "embedding").mapInArrow(
        run, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
