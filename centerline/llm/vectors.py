"""Embeddings as matrices of integers, inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Scaled components count as at most this much either way, so that inner products always fit 64 bits.
LIMIT = 2 ** 26


def integer_matrix(column: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(which rows are usable, a matrix with floor(scale * component) of these rows).

    Null vectors and those with a null or non-finite component aren't usable.
    Shorter vectors are filled up with zeros.
    """
    known = ~np.asarray(column.is_null())
    sizes = np.zeros(len(column), np.int64)
    sizes[known] = np.asarray(column.drop_null().value_lengths())
    dense = np.zeros((len(column), int(sizes.max(initial=0))))
    dense[np.arange(dense.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    usable = known & np.isfinite(dense).all(axis=1)
    return usable, np.clip(np.floor(dense[usable] * scale), -LIMIT, LIMIT).astype(np.int64)


def widened(matrix: np.ndarray, width: int) -> np.ndarray:
    """The matrix with columns of zeros up to ``width``."""
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of integer matrices, exact; as floating numbers where these hold it."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return a.astype(float) @ b.astype(float) if most < 2 ** 53 else a @ b
