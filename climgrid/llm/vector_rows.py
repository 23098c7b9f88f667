"""Vectors as exact whole numbers, many to a row, for tasks that compare blocks of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole components lie below this, so that sums of products of vectors with up to 2,048 components fit into 64 bits.
LIMIT = 1 << 26


def is_finite_vector(vector: str) -> Column:
    """Whether an array column has components, none of them null, NaN or infinite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def whole_vectors(column: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component x, one row per vector; all have the same length."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(flat) and np.abs(flat).max() >= LIMIT:
        raise ValueError(f"a vector has a component of {np.abs(flat).max() / scale:g}, too large for exact sums")
    return flat.astype(np.int64).reshape(len(column), -1)


def by_length(batch: pa.RecordBatch, vector: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, those with vectors of one length at a time."""
    lengths = batch.column(vector).value_lengths().to_numpy()
    for n in np.unique(lengths):
        yield batch.filter(pa.array(lengths == n)) if (lengths != n).any() else batch


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of each row of ``a`` with each of ``b``.

    Doubles hold whole numbers up to 2**53 exactly, and are multiplied much faster.
    """
    if len(a) and len(b) and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 2.0**53:
        return a @ b.T
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
