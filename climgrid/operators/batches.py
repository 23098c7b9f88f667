"""Vectorized processing of many small groups per Arrow batch.

``groupBy().applyInPandas`` pays a fixed cost per group, which dominates
when groups are tiny (a hole patch is often one cell).  Here the rows are
hash-partitioned by the group key and sorted within each partition, so each
partition holds whole groups in order.  ``mapInArrow`` then hands the
function runs of complete groups: a group cut by a batch boundary is
carried over to the next batch, so at most one group is held back at a time.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import ship_package


def _quick(column: pa.ChunkedArray) -> bool:
    """Whether Arrow should compare the values, as NumPy would make a Python object of each text."""
    return pa.types.is_string(column.type) and not column.null_count


def _last_group_start(table: pa.Table, keys) -> int:
    n = table.num_rows
    same = np.ones(n, dtype=bool)
    for k in keys:
        col = table.column(k)
        if _quick(col):
            same &= pc.equal(col, col[-1]).to_numpy()
        else:
            col = col.to_numpy(zero_copy_only=False)
            same &= col == col[-1]
    return int(np.argmax(same))


def group_starts(table: pa.Table, keys) -> np.ndarray:
    """Row offsets where a new group begins in a key-sorted table (plus the end)."""
    n = table.num_rows
    change = np.zeros(n, dtype=bool)
    if n:
        change[0] = True
    for k in keys:
        col = table.column(k)
        if n > 1 and _quick(col):
            change[1:] |= pc.not_equal(col.slice(1), col.slice(0, n - 1)).to_numpy()
        else:
            col = col.to_numpy(zero_copy_only=False)
            change[1:] |= col[1:] != col[:-1]
    return np.append(np.flatnonzero(change), n)


def map_sorted_groups(df: DataFrame, keys, fn: Callable[[pa.Table], pa.Table],
                      schema: T.StructType, order=()) -> DataFrame:
    """Apply ``fn`` to runs of whole groups of ``keys``.

    ``fn`` receives a table sorted by ``keys`` (then ``order``) holding one
    or more complete groups and returns a table with ``schema``'s columns.
    """
    keys = list(keys)
    names = schema.fieldNames()
    ship_package(df.sparkSession)

    def apply(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        out = fn(pa.concat_tables(parts))
        if out.num_rows:
            yield from out.select(names).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = []  # the parts of one group that may go on; only new rows are looked at
        for rb in batches:
            if rb.num_rows == 0:
                continue
            t = pa.Table.from_batches([rb])
            start = _last_group_start(t, keys)
            if start > 0:
                yield from apply([*carried, t.slice(0, start)])
                carried = []
            elif carried and any(carried[-1].column(k)[-1].as_py() != t.column(k)[0].as_py() for k in keys):
                yield from apply(carried)
                carried = []
            carried.append(t.slice(start))
        if carried:
            yield from apply(carried)

    return (df.repartition(*keys).sortWithinPartitions(*keys, *order)
              .mapInArrow(run, schema))
