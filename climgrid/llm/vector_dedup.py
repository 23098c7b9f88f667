"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected onto many random lines and sorted on each. A pair
collides on a line if one lies in a window around the other. Near vectors
collide on nearly all lines; the count that a pair needs follows from the recall wanted,
and pairs that reach it are compared exactly.

This is done within cells of vectors that lie on the same side of several planes. As
planes may part near vectors, there are several tables of cells; their number
follows from the recall wanted, too, and the work grows little faster than the vectors do.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stage
from ..sources.tables import table_path
from .textbytes import prepare_workers

LINES = 32
#: Half a window, in standard deviations of the distance that a pair at the threshold has on a line.
WINDOW = 2.0
RECALL = 0.9999
#: Vectors that one comparing task holds of each of its two blocks; cells are cut for a quarter of them.
BLOCK_ROWS = 4096


def least_collisions(recall: float = RECALL) -> int:
    """The highest count that a pair at the threshold reaches with a probability of ``recall``."""
    p = math.erf(WINDOW / math.sqrt(2))
    chance, count = 0.0, LINES + 1
    while chance < recall:
        count -= 1
        chance += math.comb(LINES, count) * p**count * (1 - p) ** (LINES - count)
    return count


def planes_and_tables(n: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """How many planes cut ``n`` vectors into cells, and how many such tables a pair at the threshold needs to share a cell."""
    planes = max(0, math.ceil(math.log2(4 * n / BLOCK_ROWS))) if n else 0
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


@lru_cache(maxsize=4)
def _lines(dimension: int, count: int = LINES) -> np.ndarray:
    return np.random.default_rng(11 + count).normal(size=(dimension, count))


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.column("vector"):
            vector = np.array(row.as_py() if row.is_valid else [], float)  # a null component becomes NaN
            norm = np.sqrt(vector @ vector) if len(vector) else 0.0
            if not np.isfinite(norm) or norm == 0:
                rows.append((None, None, None))
            else:
                rows.append((hashlib.blake2b(vector.tobytes(), digest_size=16).digest(), len(vector), vector.tobytes()))
        columns = zip(*rows, strict=True) if rows else ((),) * 3
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(
            columns, (pa.binary(), pa.int32(), pa.binary()), strict=True))], ["id", "print", "size", "data"])


def _cells(planes: int, tables: int):
    """Add ``cells``: for each table, a number that tells on which side of its planes a vector lies."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, tables), np.int64)
            for k, data in enumerate(batch.column("data") if planes else ()):
                vector = np.frombuffer(data.as_py())
                sides = (vector @ _lines(len(vector), planes * tables) > 0).reshape(tables, planes)
                found[k] = sides @ (1 << np.arange(planes, dtype=np.int64))
            column = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), tables).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "cells"])
    return cells


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that links a[k]-b[k] connect; a group's label is its smallest member."""
    while (labels[a] != labels[b]).any():
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _compare(cosine: float):
    width = WINDOW * math.sqrt(2 - 2 * cosine)
    enough = least_collisions()

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, side = (table.column(c).to_numpy() for c in ("id", "copies", "side"))
        vectors = np.frombuffer(b"".join(table.column("data").to_pylist())).reshape(len(ids), -1)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        places = vectors / norms[:, None] @ _lines(vectors.shape[1])
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)  # 2: both sides
        order = np.argsort(places[right], axis=0)
        number = np.uint16 if len(right) < 1 << 16 else np.uint32  # vectors of one direction may fill a block beyond its size
        rank = np.empty(order.shape, number)
        np.put_along_axis(rank, order, np.arange(len(right), dtype=number)[:, None], 0)
        rank = np.ascontiguousarray(rank.T)
        window = [[np.searchsorted(places[right[order[:, k]], k], places[left, k] + d) for d in (-width, width)] for k in range(LINES)]
        window = np.array(window, number)
        # Cells of earlier tables: a pair that shares one of them is counted there.
        before = np.array(table.column("before").to_pylist(), np.int64).reshape(len(ids), -1)
        labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for at in range(0, len(left), 32):
            some = left[at:at + 32]
            count = np.zeros((len(some), len(right)), np.uint8)
            for k in range(LINES):
                low, high = window[k, :, at:at + 32, None]
                count += (rank[k] - low) < (high - low)  # below the window, the difference wraps around
            a, b = np.nonzero(count >= enough)
            a, b = some[a], right[b]
            a, b = (a[a < b], b[a < b]) if side[0] == 2 else (a, b)
            near = np.concatenate([np.einsum("ij,ij->i", vectors[a[k:k + 20000]], vectors[b[k:k + 20000]]) for k in range(0, len(a), 20000)] or [[]])
            close = near / (norms[a] * norms[b]) >= cosine
            a, b = a[close], b[close]
            new = ~(before[a] == before[b]).any(axis=1)
            a, b = a[new], b[new]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
            labels = join_labels(labels, a, b)
        return pa.table({"id": ids, "other": ids[labels], "n_links": links})
    return compare


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``cosine`` or more.

    Returns one row per row of ``vectors``: ``id``, ``n_links`` (rows linked with it directly),
    ``component`` (the smallest id reachable by links) and ``kept`` (whether it is that id). A vector that is null, zero or holds a null or non-finite
    component links with nothing, and vectors of different lengths don't link. Rows without an id are left out of links, too.
    Other columns are not read.

    Equal vectors are compared once. The rest is cut into cells, several times over, and each
    cell is compared in one task, or each pair of blocks of a cell with very many vectors. Tasks
    return counts and a spanning forest instead of pairs.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = stage(rows.mapInArrow(_prepare, "id long, print binary, size int, data binary"), "vectors")
    first = rows.where("id is not null and print is not null").groupBy("print").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("size", "data")))
    first = stage(first, "distinct-vectors")
    planes, tables = planes_and_tables(first.count(), cosine)
    placed = first.drop("print").mapInArrow(_cells(planes, tables), "id long, copies long, size int, data binary, cells array<long>")
    placed = stage(placed, "vector-cells")
    cell = ["size", "table", "cell"]
    large = (placed.select("size", F.posexplode("cells").alias("table", "cell")).groupBy(*cell).count().where(F.col("count") > BLOCK_ROWS)
             .select(*cell, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    placed = (placed.select("*", F.posexplode("cells").alias("table", "cell")).join(large, cell, "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    pairs = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "copies", "data", *cell, F.slice("cells", F.lit(1), F.col("table")).alias("before"),
        F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"),
        F.when(F.col("block") == F.col("with"), 2).when(F.col("block") < F.col("with"), 0).otherwise(1).alias("side"))
    found = stage(pairs.groupBy(*cell, "one", "two").applyInArrow(_compare(cosine), "id long, other long, n_links long"), "vector-links")
    near = connected_components(found, "id", "other")
    classes = first.select("print", F.col("id").alias("node"), "copies").join(near, "node", "left").join(
        found.groupBy(F.col("id").alias("node")).agg(F.sum("n_links").alias("n_links")), "node", "left")
    linked = rows.select("id", F.when(F.col("id").isNotNull(), F.col("print")).alias("print")).join(classes, "print", "left")
    return linked.select("id", F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component", "node", "id").alias("component")).withColumn(
        "kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicates among all rows of ``embeddings``."""
    found = link_vectors(spark.read.parquet(table_path(tables, "embeddings")))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
