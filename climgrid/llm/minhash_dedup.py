"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two small collections of band
hashes, A and B, are computed from MinHash values; the key of table (i, j) is
the pair (A_i, B_j). ``bands`` hashes in each collection thus give bands**2
tables for the hashing cost of 2 * bands. Documents that share a key fall into
one candidate group, and links inside a group are confirmed on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stage
from ..sources.tables import table_path
from .textbytes import SPACED_WORDS, SpanHasher, mix, prepare_workers, run_hashes, text_blocks, word_spans

#: With 14 bands of 3 values, a pair with a similarity of 0.8 shares a table key with a probability of 0.9999.
BANDS = 14
ROWS = 3
#: Shingles that one comparing task holds of each of its two blocks.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for block in text_blocks(texts):
        starts, ends, first = word_spans(block, SPACED_WORDS)
        hashes, begin = run_hashes(SpanHasher(block.data, lower=True)(starts, ends), first, words)
        for k in range(len(block)):
            yield np.unique(hashes[begin[k]:begin[k + 1]])


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 2 * BANDS * ROWS MinHash values for every (non-empty) set."""
    factors = np.random.default_rng(7).integers(0, 2**63, 2 * BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(sets), len(factors)), np.uint64)
    begin = np.concatenate(([0], np.cumsum([len(s) for s in sets])))[:-1]
    joined = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    for k, factor in enumerate(factors):
        if len(joined):
            out[:, k] = np.minimum.reduceat(joined * factor, begin)
    return out


def band_hashes(values: np.ndarray) -> np.ndarray:
    """The 2 * BANDS band hashes, each over ROWS MinHash values."""
    total = np.zeros((len(values), 2 * BANDS), np.uint64)
    for k in range(ROWS):
        total = mix(total + values[:, k::ROWS])
    return mix(total + np.arange(2 * BANDS, dtype=np.uint64))


def _sketch(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            full = [k for k, s in enumerate(sets) if len(s)]
            bands = [None] * len(sets)
            for at in range(0, len(full), 256):
                some = full[at:at + 256]
                for k, row in zip(some, band_hashes(min_hashes([sets[k] for k in some])), strict=True):
                    bands[k] = row.view(np.int64)
            prints = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "print", "bands"])
    return sketch


def _candidate_groups(reps: DataFrame) -> DataFrame:
    """``node`` and ``component`` of documents that are joined by shared table keys.

    Band hashes that only one document has are dropped first: no table key that
    contains one can be shared. Keys are then formed from what is left.
    """
    halves = reps.select("id", F.posexplode("bands").alias("band", "hash"))
    shared = halves.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    left = (halves.join(shared.select("hash"), "hash").groupBy("id")
            .agg(F.collect_list(F.when(F.col("band") < BANDS, F.col("hash"))).alias("a"),
                 F.collect_list(F.when(F.col("band") >= BANDS, F.col("hash"))).alias("b")))
    pairs = left.select("id", F.explode("a").alias("a"), "b").select("id", "a", F.explode("b").alias("b"))
    keys = stage(pairs.select("id", F.xxhash64("a", "b").alias("key")), "table-keys")
    smallest = keys.groupBy("key").agg(F.min("id").alias("other"))
    return connected_components(keys.join(smallest, "key").select("id", "other").distinct(), "id", "other")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (small + large - both)


class Prefixes:
    """The rarest elements of each set, by which sets of a similarity of ``percent`` / 100 must meet.

    Such sets share at least that part of either one, so that one of the others can't be their first shared element.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        element = element[np.lexsort((element, count[element], owner))]
        place = np.arange(len(owner)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        length = self.sizes + percent * -self.sizes // 100 + 1
        kept = place < length[owner]
        element, owner, place = element[kept], owner[kept], place[kept]
        self.begin = np.searchsorted(owner, np.arange(len(sets) + 1))
        order = np.argsort(element, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.low, self.high = (np.searchsorted(element[order], element, side=side) for side in ("left", "right"))

    def candidates(self, k: int) -> np.ndarray:
        """Sets, ``k`` included, that have enough elements left from the first one on that they share with ``k``."""
        own = slice(self.begin[k], self.begin[k + 1])
        n = self.high[own] - self.low[own]
        at = np.repeat(self.low[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        others, first = np.unique(self.owner[at], return_index=True)
        left = np.minimum(self.sizes[k] - np.repeat(np.arange(len(n)), n)[first], self.sizes[others] - self.place[at[first]])
        return others[(100 + self.percent) * left >= self.percent * (self.sizes[k] + self.sizes[others])]


def link_sets(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """Labels that join all sets connected by links between candidates.

    ``sides`` is 0 or 1 for the two blocks of a large group (pairs inside one
    side are another task's work) and 2 for a group in one piece. The set whose
    MinHash values are the most common is compared with all others first. As
    only connections matter, a set is then compared with the candidates that it
    isn't yet connected with, likeliest first, as far as their rarest elements allow a link.
    """
    values = min_hashes(sets)
    bands = band_hashes(values)
    common = np.zeros(len(sets), np.int64)
    for column in values.T:
        _, which, counts = np.unique(column, return_inverse=True, return_counts=True)
        common += counts[which]
    hub = int(np.argmax(common))
    labels = np.arange(len(sets))
    for k in range(len(sets)):
        if k != hub and _similar(sets[k], sets[hub], percent):
            labels[k] = labels[hub]
    unsettled = np.flatnonzero(labels != labels[hub])
    prefixes = Prefixes(sets, percent) if len(unsettled) else None
    for k in unsettled:
        others = prefixes.candidates(k)
        others = others[(labels[others] != labels[k]) & ((sides[others] != sides[k]) | (sides[others] == 2))]
        same = bands[others] == bands[k]
        others = others[same[:, :BANDS].any(1) & same[:, BANDS:].any(1)]
        for other in others[np.argsort(-(values[others] == values[k]).sum(1), kind="stable")]:
            if labels[other] != labels[k] and _similar(sets[k], sets[other], percent):
                labels[labels == labels[k]] = labels[other]
    return labels


def _compare(words: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        labels = link_sets(list(shingle_sets(table.column("text"), words)), table.column("side").to_numpy(), percent)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, labels, ids)
        return pa.table({"id": ids, "other": smallest[labels]})
    return compare


def minhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    A-Z are lower-cased; words are separated by white space. A text with fewer
    than ``words`` words is one shingle; a null text, or one without words, has
    none and is linked with nothing. Returns one row per row of ``docs``:
    ``id``, ``n_shingles``, ``component`` (the smallest id reachable by links)
    and ``kept`` (whether it is that id). Rows that repeat an id are one
    document; rows without an id are linked with nothing and kept. Other columns of ``docs`` are not read.

    Equal sets are joined by their fingerprint, and one of each goes on.
    Candidate groups with more than BLOCK_SHINGLES shingles are cut into
    blocks, each pair of blocks being compared in a task of its own.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stage(docs.mapInArrow(_sketch(words), "id long, n_shingles long, print binary, bands array<long>"), "sketches")
    equal = sketches.where("print is not null and id is not null").groupBy("print").agg(
        F.min_by(F.struct("id", "n_shingles", "bands"), "id").alias("first")).select("print", "first.*")
    equal = stage(equal, "distinct-sets")
    groups = _candidate_groups(equal).join(equal.select(F.col("id").alias("node"), "n_shingles"), "node")
    sizes = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").select(
        F.col("node").alias("id"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    texts = docs.join(members, "id").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    texts = texts.select("id", "text", "component", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"),
                         F.when(F.col("block") == F.col("with"), 2).when(F.col("block") < F.col("with"), 0).otherwise(1).alias("side"))
    links = texts.groupBy("component", "first", "second").applyInArrow(_compare(words, percent), "id long, other long")
    near = connected_components(links, "id", "other")
    classes = equal.select("print", F.col("id").alias("node")).join(near, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component"))
    found = sketches.join(classes, "print", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
    return found.withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, on shingles of four words."""
    found = minhash_components(spark.read.parquet(table_path(tables, "documents")), words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
