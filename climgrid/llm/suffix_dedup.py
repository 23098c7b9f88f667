"""Passages that stand anywhere else in the corpus, found by sorting suffixes.

A suffix is compared by its leading tokens, which are hashes of fixed-length
pieces of text. Any order of tokens brings equal beginnings side by side, and
the order of hashes also spreads them evenly. Both tokens have 64 bits: texts that
share the first are told apart by the second alone. Suffixes are range-partitioned by
splitters that Spark samples, each partition is sorted by multikey quicksort
(one token after the other, among ties only), and neighbours are compared,
those at the edges of partitions across the boundary.

Sorting every suffix would cost many times the input, so two sorts share the
work. Each window of ``length`` bytes names the smallest hash of the shorter
grams inside it; windows that name the same gram form a run, and equal windows
always name equal grams. The first sort has one suffix for each run. A run whose
whole text stands elsewhere is settled by it, and so is one whose gram stands
nowhere else. Only the rest, mostly the ends of shared passages, goes into the
second sort with a suffix for every byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import stage, unstage
from ..sources.tables import table_path
from .textbytes import SpanHasher, prepare_workers, text_blocks

#: Columns that describe what was cut from a text, and what is left.
CUT = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "kept_text": pa.string()}
SUFFIX = "id long, start int, count int, token1 long, token2 long"
#: Suffixes that one task sorts; a larger table gets more tasks.
SORT_ROWS = 2_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    padded = np.concatenate([values, np.full(-len(values) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])


def _suffixes(ids: pa.Array, rows: np.ndarray, starts, counts, token1, token2) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(rows)), pa.array(starts, pa.int32()), pa.array(counts, pa.int32()),
         pa.array(token1.view(np.int64)), pa.array(token2.view(np.int64))],
        ["id", "start", "count", "token1", "token2"])


def _runs(length: int):
    gram = length // 2

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                if len(block.data) < length:
                    continue
                hashes = SpanHasher(block.data)
                at = np.arange(len(block.data) - gram + 1)
                grams = hashes(at, at + gram)
                named = sliding_minimum(grams, length - gram + 1)
                doc = np.repeat(np.arange(len(block)), np.diff(block.offsets))[:len(named)]
                starts = np.flatnonzero(np.arange(len(named)) + length <= block.offsets[doc + 1])
                if not len(starts):
                    continue
                named, doc = named[starts], doc[starts]
                # A run ends where the gram changes or, if the same gram comes again, where its first place is left.
                new = np.ones(len(starts), bool)
                new[1:] = (named[1:] != named[:-1]) | (grams[starts[:-1]] == named[:-1]) | (doc[1:] != doc[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(starts)) - 1
                yield _suffixes(batch.column("id"), block.first_row + doc[first], starts[first] - block.offsets[doc[first]],
                                last - first + 1, named[first], hashes(starts[first], starts[last] + length))
    return runs


def _bytewise(length: int):
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("ranges")
            for block in text_blocks(batch.column("text")):
                hashes = SpanHasher(block.data)
                own = ranges.slice(block.first_row, len(block))
                rows = np.repeat(np.arange(len(block)), own.value_lengths().to_numpy())
                flat = own.flatten()
                begin, count = (flat.field(k).to_numpy() for k in (0, 1))
                rows = np.repeat(rows, count)
                starts = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
                fits = starts + length <= np.diff(block.offsets)[rows]
                rows, starts = rows[fits], starts[fits]
                at = starts + block.offsets[rows]
                half = at + length // 2
                yield _suffixes(batch.column("id"), block.first_row + rows, starts, np.ones(len(starts), np.int32),
                                hashes(at, half), hashes(half, at + length))
    return suffixes


def multikey_order(*tokens: np.ndarray) -> np.ndarray:
    """Sort by the first token, then only the ties by the next, and so on."""
    order = np.argsort(tokens[0], kind="stable")
    same = np.zeros(max(len(order) - 1, 0), bool)
    for k, token in enumerate(tokens[1:], 1):
        before = tokens[k - 1][order]
        same = (before[1:] == before[:-1]) & (same if k > 1 else True)
        tied = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
        group = np.cumsum(~np.insert(same, 0, False))[tied]
        order[tied] = order[tied][np.lexsort((token[order[tied]], group))]
    return order


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one partition and compare neighbours; edge rows always go out, for the comparison across boundaries."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    one, two = (table.column(c).to_numpy() for c in ("token1", "token2"))
    order = multikey_order(one, two)
    one, two = one[order], two[order]
    same_one = one[1:] == one[:-1]
    same = same_one & (two[1:] == two[:-1])
    repeated = np.append(same, False) | np.insert(same, 0, False)
    # Of every text that shares its first token with a different text, one copy stays open.
    group = np.cumsum(~np.insert(same_one, 0, False)) - 1
    lead = ~np.insert(same, 0, False)
    open_ = lead & (np.bincount(group, lead) > 1)[group]
    edge = np.zeros(len(order), bool)
    edge[[0, -1]] = True
    out = repeated | open_ | edge
    found = table.select(["id", "start", "count"]).take(pa.array(order[out]))
    inner = ~edge[out]
    for name, token in (("token1", one), ("token2", two)):  # only edges are compared again
        found = found.append_column(name, pa.array(token[out], mask=inner))
    for name, flags in (("repeated", repeated), ("open", open_), ("edge", edge)):
        found = found.append_column(name, pa.array(flags[out]))
    yield from found.to_batches(max_chunksize=50_000)


def compare_suffixes(suffixes: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """``suffixes`` (about ``rows`` of them) that share tokens with others, and the staged table behind the result.

    Each is marked ``repeated`` (both tokens) or ``open`` (only the first).
    """
    tasks = rows // SORT_ROWS
    enough = tasks < int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stage(suffixes.repartitionByRange(*([] if enough else [tasks]), "token1", "token2", "id", "start")
                  .mapInArrow(_neighbours, SUFFIX + ", repeated boolean, open boolean, edge boolean"), "suffixes")
    first, both = Window.partitionBy("token1"), Window.partitionBy("token1", "token2")
    edges = found.where("edge").withColumns({
        "repeated": F.col("repeated") | (F.count("*").over(both) > 1),
        "open": F.col("open") | (F.min("token2").over(first) != F.max("token2").over(first))})
    columns = ["id", "start", "count", "repeated", "open"]
    return found.where("not edge").select(columns).union(edges.select(columns)).where("repeated or open"), found


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """``id`` and ``ranges``: where windows of ``length`` bytes start that also start anywhere else."""
    suffixes = stage(docs.where("id is not null").mapInArrow(_runs(length), SUFFIX), "runs")
    runs, compared = compare_suffixes(suffixes, suffixes.count())
    unstage(suffixes)
    gather = F.collect_list(F.struct("start", "count")).alias("ranges")
    unsettled = docs.join(runs.where("open").groupBy("id").agg(gather), "id")
    rows = runs.where("open").agg(F.sum("count")).first()[0] or 0
    single, bytewise = compare_suffixes(unsettled.mapInArrow(_bytewise(length), SUFFIX), rows)
    ranges = stage(runs.union(single).where("repeated").groupBy("id").agg(gather), "ranges")
    unstage(compared, bytewise)
    return ranges


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
                data = (text.as_py() or "").encode()
                kept, removed, spans, end = [], 0, 0, 0
                if ranges.is_valid:
                    flat = ranges.values
                    begin = flat.field(0).to_numpy()
                    stop = np.minimum(begin + flat.field(1).to_numpy() + length - 1, len(data))
                    order = np.argsort(begin, kind="stable")
                    begin, stop = begin[order], np.maximum.accumulate(stop[order])
                    first = np.flatnonzero(np.insert(begin[1:] > stop[:-1], 0, True))
                    for a, b in zip(begin[first], stop[np.append(first[1:], len(begin)) - 1], strict=True):
                        kept.append(data[end:a])
                        removed, spans, end = removed + int(b - a), spans + 1, b
                kept = b"".join([*kept, data[end:]])
                rows.append((len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            columns = zip(*rows, strict=True) if rows else ((),) * len(CUT)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, CUT.values(), strict=True)), batch.column("row")],
                ["id", *CUT, "row"])
    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Texts are taken as UTF-8 bytes, a null text as an empty one; matches stay
    inside a document, may overlap and may lie in the same document. All copies
    go, and strings are judged on the input, not on what is left. Returns one
    row per row of ``docs``: ``id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` of the remaining bytes,
    ``kept_text`` (the same without characters that were cut in two) and
    ``row``, the other columns of ``docs`` as they were. Rows without an id are
    compared with nothing and stay whole; ids are expected to be unique, and
    rows that repeat one are taken for copies.
    """
    prepare_workers(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*others).alias("row"))
    marked = docs.join(repeated_ranges(docs.select("id", "text"), length), "id", "left")
    schema = StructType([StructField("id", LongType()), *(StructField(c, LongType() if t == pa.int64() else StringType())
                                                          for c, t in CUT.items()), docs.schema["row"]])
    return marked.mapInArrow(_cut(length), schema)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every text of ``documents`` without strings of 400 bytes that stand elsewhere too."""
    found = remove_repeated_passages(spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256", F.col("kept_text").alias("text"))
