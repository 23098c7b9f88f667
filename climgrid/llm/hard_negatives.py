"""Hard negatives for contrastive training: rows of another label that an anchor is nearly as close to as to a positive.

Anchors are compared with all rows, block by block. Two rounds of that keep
the shuffle small without losing a row: the first finds each anchor's positives, the second
keeps from each block only what can be among the first negatives of a positive.

Their scores are packed into keys of anchor, descending score and id, and one shuffle
brings each anchor's rows together in that order (a secondary sort). A positive comes before
the negatives that it may have, so a task reads on, opens a window at each positive, and
hands out negatives as they pass. It never holds an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .textbytes import prepare_workers
from .vector_rows import LIMIT, by_length, inner_products, is_finite_vector, whole_vectors

#: Rows and anchors in a block; what a task holds follows from these, not from the table.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024
#: Blocks of rows that meet a block of anchors in one task.
BLOCKS_PER_TASK = 64
_BLOCK = "size int, ids binary, labels binary, vectors binary, scores binary"
_PAIR = "anchor_id long, score long, id long"


def _pack(scale: int, most: int):
    """Put up to ``most`` vectors of equal length into one row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for some in by_length(batch, "vector"):
                vectors = whole_vectors(some.column("vector"), scale)
                columns = [some.column(c).to_numpy() for c in ("id", "label")] + [vectors]
                columns.append(some.column("scores").flatten().to_numpy().reshape(len(vectors), -1))
                for k in range(0, len(vectors), most):
                    parts = waiting.setdefault(vectors.shape[1], [])
                    parts.append([c[k:k + most] for c in columns])
                    if sum(len(p[0]) for p in parts) >= most:
                        yield _block(waiting.pop(vectors.shape[1]))
        for parts in waiting.values():
            yield _block(parts)
    return pack


def _block(parts: list) -> pa.RecordBatch:
    ids, labels, vectors, scores = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.argsort(ids, kind="stable")
    data = [x[order].tobytes() for x in (ids, labels, vectors.astype(np.int32), scores)]
    return pa.RecordBatch.from_arrays([pa.array([vectors.shape[1]], pa.int32()), *(pa.array([x], pa.binary()) for x in data)],
                                      ["size", "ids", "labels", "vectors", "scores"])


def _read(row: dict, prefix: str) -> tuple[np.ndarray, ...]:
    ids, labels = (np.frombuffer(row[prefix + c], np.int64) for c in ("ids", "labels"))
    vectors = np.frombuffer(row[prefix + "vectors"], np.int32).reshape(len(ids), -1)
    return ids, labels, vectors, np.frombuffer(row[prefix + "scores"], np.int64).reshape(len(ids), -1)


def _compare(positives: int, negatives: int, low: int, high: int):
    """From each pair of blocks, the rows that may be among an anchor's first positives or, where their scores are known, first negatives."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, vectors, _ = _read(row, "")
                anchors, own, anchor_vectors, best = _read(row, "anchor_")
                places = np.arange(len(ids))
                found = []
                for k in range(0, len(anchors), 64):
                    scores = inner_products(anchor_vectors[k:k + 64], vectors)
                    for a, score in enumerate(scores, k):
                        same = labels == own[a]
                        if not best.shape[1]:
                            some = places[same & (ids != anchors[a])]
                            some = some[np.argsort(-score[some], kind="stable")[:positives]]  # ties stay in the order of ids
                        else:
                            limits = np.unique(best[a][best[a] >= 0])
                            floors, ceilings = -(-low * limits // 100), high * limits // 100
                            some = places[~same & (score >= floors.min(initial=LIMIT**2)) & (score <= ceilings.max(initial=-1))]
                            some = some[np.argsort(-score[some], kind="stable")]
                            falling = -score[some]
                            first = np.searchsorted(falling, -ceilings)
                            last = np.minimum(np.searchsorted(falling, -floors, side="right"), first + negatives)
                            change = np.zeros(len(some) + 1, np.int64)
                            np.add.at(change, first, 1)
                            np.add.at(change, last, -1)
                            some = some[np.cumsum(change)[:-1] > 0]
                        found.append((np.full(len(some), anchors[a]), score[some], ids[some]))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "score", "id"])
    return compare


def _against_all(rows: DataFrame, anchors: DataFrame, n_anchors: int, scale: int, function) -> DataFrame:
    """Apply ``function`` to each block of ``rows`` with each block of ``anchors``."""
    blocks = -(-n_anchors // BLOCK_ANCHORS)
    tasks = -(-rows.count() // BLOCKS_PER_TASK)
    prefixed = [F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors", "scores")]
    packed = stage(anchors.repartition(blocks).mapInArrow(_pack(scale, 2 * BLOCK_ANCHORS), _BLOCK)
                   .select("size", *prefixed, F.spark_partition_id().alias("block")), "anchor-blocks")
    packed = packed.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    rows = rows.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return rows.join(packed, ["size", "block", "task"]).mapInArrow(function, _PAIR)


def _hand_out(negatives: int, low: int, high: int):
    """Read each anchor's rows by descending score; ``positive`` rows open a window, others go to the windows they fall in."""
    def hand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for a, score, after, i in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "after", "id")), strict=True):
                if a != anchor:
                    anchor, windows = a, []
                if not after:
                    windows.append([i, score, 0])
                    continue
                for window in windows:
                    positive, best, rank = window
                    if rank < negatives and low * best <= 100 * score <= high * best:
                        window[2] += 1
                        out.append((a, positive, rank + 1, i, best, score))
            columns = zip(*out, strict=True) if out else ((),) * 6
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64())
                                              for n, c in zip(names, columns, strict=True)], names)
    return hand_out


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label within a range of the positive's score.

    Each component x counts as ``floor(scale * x)``, and a row's score is its inner product with the anchor.
    An anchor's positives are the first ``positives`` other rows of its label; a
    positive's negatives are the first ``negatives`` rows of other labels with a
    score of ``low`` to ``high`` per cent of its own. Higher scores come first, then smaller ids.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a condition on the columns of ``vectors``. Rows without an id, a label or a whole finite
    vector take no part, and vectors of different lengths aren't compared. Of rows that repeat an id, the one with the smallest label and
    vector counts. Other columns are not read. Without anchors or rows, the result is empty.
    """
    prepare_workers(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite_vector("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = stage(rows.withColumn("scores", F.array().cast("array<long>")), "vectors")
    anchors = rows.where("anchor")
    n_anchors = anchors.count()
    if not n_anchors:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score long, negative_score long")
    blocks = stage(rows.mapInArrow(_pack(scale, BLOCK_ROWS), _BLOCK), "vector-blocks")
    compare = _compare(positives, negatives, low, high)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = stage(_against_all(blocks, anchors, n_anchors, scale, compare)
                  .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), "positives")
    scores = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("scores")).select(
        "id", F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.coalesce(F.get("scores", k), F.lit(-1))).alias("scores"))
    near = _against_all(blocks, anchors.drop("scores").join(scores, "id"), n_anchors, scale, compare)
    keys = found.withColumn("after", F.lit(False)).unionByName(near.withColumn("after", F.lit(True)))
    keys = keys.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "after", "id")
    return keys.mapInArrow(_hand_out(negatives, low, high),
                           "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
