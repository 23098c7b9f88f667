"""K-means on whole numbers, sparing distances by a table of pivots (LAESA).

Each vector's distances to a few fixed pivots are computed once and kept beside
it. By the triangle inequality, the difference between a vector's and a centroid's distance
to a pivot is a lower bound of the distance between the two. In each round, the
centroid with the smallest bound is measured first, and then only those whose
bound isn't above the best distance so far. Distances that decide are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage, unstage
from ..sources.tables import table_path
from .textbytes import prepare_workers
from .vector_rows import is_finite_vector, whole_vectors

#: Far more than the rounding error of a bound.
SLACK = 1e-3
RESULT = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to its counterpart, or to a single other vector."""
    apart = vectors - others
    return np.einsum("ij,ij->i", apart, apart)


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid, the smaller one at a tie, its squared distance, and how many distances it took."""
    between = np.sqrt(squared_distances(np.repeat(centroids, len(pivots), axis=0), np.tile(pivots, (len(centroids), 1))))
    between = between.reshape(len(centroids), len(pivots))
    bound = np.stack([np.abs(to_pivots - c).max(axis=1) for c in between], axis=1) - SLACK
    cluster = bound.argmin(axis=1)
    distance = squared_distances(vectors, centroids[cluster])
    first, measured = cluster.copy(), len(vectors)
    for k, centroid in enumerate(centroids):
        some = np.flatnonzero((bound[:, k] <= np.sqrt(distance)) & (first != k))
        found = squared_distances(vectors[some], centroid)
        better = (found < distance[some]) | ((found == distance[some]) & (k < cluster[some]))
        cluster[some[better]], distance[some[better]] = k, found[better]
        measured += len(some)
    return cluster, distance, measured


def _table(scale: int, pivots: np.ndarray):
    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_vectors(batch.column("vector"), scale)
            apart = np.stack([np.sqrt(squared_distances(vectors, p)) for p in pivots], axis=1) if len(vectors) else np.empty((0, len(pivots)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([v.tobytes() for v in vectors.astype(np.int32)], pa.binary()),
                 pa.array([v.tobytes() for v in apart], pa.binary())], ["id", "vector", "to_pivots"])
    return table


def _assign(pivots: np.ndarray, centroids: np.ndarray, sums: bool):
    """The nearest centroid of each vector or, with ``sums``, the vectors' componentwise sums per centroid."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
            to_pivots = np.frombuffer(b"".join(batch.column("to_pivots").to_pylist())).reshape(-1, len(pivots))
            cluster, distance, _ = nearest_centroids(vectors, to_pivots, pivots, centroids)
            if sums:
                np.add.at(total, cluster, vectors)
                count += np.bincount(cluster, minlength=len(count))
            else:
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])
        if sums:
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(count[some]), pa.array(list(total[some]), pa.list_(pa.int64()))],
                                             ["cluster", "count", "sums"])
    return assign


def _moved(table: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; those without vectors stay."""
    parts = table.select("id", "vector", "to_pivots").mapInArrow(_assign(pivots, centroids, True), "cluster int, count long, sums array<long>")
    sums = parts.select("cluster", "count", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col"), F.sum("count"))
    moved = centroids.copy()
    for cluster, component, total, count in sums.collect():  # one row for each component of each centroid
        moved[cluster, component] = total // count
    return moved


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 16, rounds: int = 3,
                    dimension: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of moving these to their vectors' means.

    Each component x counts as ``floor(scale * x)``. The first centroids are the vectors with the smallest SHA-256
    (in hexadecimal) of "seed:id", in that order, and serve as pivots as well; fewer vectors give fewer centroids.
    At a tie, a vector goes to the centroid with the smaller number. Means are rounded down, and a centroid without vectors stays.

    Returns one row per vector: ``id``, ``cluster``, the squared ``distance``, ``cluster_inertia`` and ``inertia``
    (distances summed over its cluster and over all) and ``centroid_sha256`` of the final centroid's components as
    decimal numbers joined by commas. Vectors that are null, have another number of
    components or hold a null or non-finite one are left out, as are rows without an id. Repeated rows count
    each for itself; other columns are not read, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & is_finite_vector("vector") & (F.size("vector") == dimension))
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "id", "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    pivots = centroids = whole_vectors(pa.array([r.vector for r in first], pa.list_(pa.float64())), scale)
    table = stage(rows.mapInArrow(_table(scale, pivots), "id long, vector binary, to_pivots binary"), "pivot-table")
    for _ in range(rounds):
        centroids = _moved(table, pivots, centroids)
    assigned = stage(table.mapInArrow(_assign(pivots, centroids, False), "id long, cluster int, distance long"), "clusters")
    unstage(table)
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = spark.createDataFrame([(k, v, sum(inertia.values()), hashes[k]) for k, v in inertia.items()],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """All ``embeddings`` of 64 components in 16 clusters."""
    return cluster_vectors(spark.read.parquet(table_path(tables, "embeddings"))).withColumnRenamed("id", "vec_id")
