"""Packing of tokenized documents into training sequences of a fixed length.

Documents become runs of token ids; only those longer than a sequence are cut.
What matters for packing is how many pieces there are of each length, so that
histogram alone goes to Spark's driver, where :mod:`packing_plan` decides which lengths
share a sequence. The plan says where the first, second, ... piece of each
length goes. Sorting pieces by length numbers them, also where very many have the
same one: no length is gathered in one task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage, unstage
from ..sources.tables import table_path
from .packing_plan import plan_packing
from .textbytes import prepare_workers

PIECE = "id long, piece int, start long, length long, ids_crc32 long"
#: Words whose ids a worker keeps, and the longest of them.
KNOWN_WORDS, LONGEST_WORD = 1_000_000, 40
_BATCH_WORDS = 100


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins characters across white space.

    Each word between ASCII spaces is encoded once and kept, as most words come again.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[bytes, bytes] = {}

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode new words as one text, as a call takes longer than a word; a token belongs to the word in which it begins."""
        for k in range(0, len(words), _BATCH_WORDS):
            some = [w.decode() for w in words[k:k + _BATCH_WORDS]]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0, *(len(w) + 1 for w in some)])
            cuts = 4 * np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), begins)
            ids = np.array(found.ids, "<u4").tobytes()
            yield from (ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as unsigned little-endian numbers of 32 bits."""
        texts = [t.encode().split() for t in texts]
        new = list(set().union(*texts) - self.known.keys())
        self.known.update(zip(new, self._encode(new), strict=True))
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_WORD:
                del self.known[word]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _cut(definition: str, room: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(definition)
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, ids in enumerate(encode([t or "" for t in batch.column("text").to_pylist()])):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[at:at + 4 * room]
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))], ["id", "piece", "start", "length", "ids_crc32"])
    return cut


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within a partition that is sorted by length."""
    last, seen = -1, 0
    for batch in batches:
        length = batch.column("length").to_numpy()
        if not len(length):
            continue
        new = np.flatnonzero(np.diff(length, prepend=length[0] - 1))
        begin = np.repeat(new, np.diff(np.append(new, len(length))))
        place = np.arange(len(length)) - begin
        if length[0] == last:
            place[begin == 0] += seen
        last, seen = length[-1], int(place[-1]) + 1
        yield batch.append_column("place", pa.array(place))


def _assign(slots: np.ndarray, before: dict[tuple[int, int], int]):
    # A piece's slot is the last one of its length that begins at or before its number.
    length, first, sequence, offset = slots
    parts = np.array(sorted(before), np.int64).reshape(-1, 2)
    keys, earlier = parts[:, 0] << 16 | parts[:, 1], np.array([before[a, b] for a, b in parts.tolist()], np.int64)
    begins = np.searchsorted(length, np.arange(int(length.max(initial=0)) + 2))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, part = batch.column("length").to_numpy(), batch.column("part").to_numpy().astype(np.int64)
            number = batch.column("place").to_numpy() + earlier[np.searchsorted(keys, part << 16 | n)]
            slot = np.empty(len(n), np.int64)
            for k in np.unique(n):
                some = n == k
                slot[some] = begins[k] - 1 + np.searchsorted(first[begins[k]:begins[k + 1]], number[some], side="right")
            out = batch.select(["id", "piece", "start", "length", "ids_crc32"])
            out = out.append_column("sequence_id", pa.array(sequence[slot] + number - first[slot]))
            yield out.append_column("offset", pa.array(offset[slot]))
    return assign


def pack_documents(docs: DataFrame, tokenizer_file: str, room: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of all texts, each ended by ``end_id``, into few sequences of at most ``room`` tokens.

    Returns one row per piece: ``id``, ``piece`` (from 0), ``start`` (ids of its text before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (ids before it in the sequence). A null or empty text
    is a piece with ``end_id`` alone. Repeated rows are packed each for itself, also those without an id; other columns are not read, and
    an empty table gives an empty result. Which of several pieces of one length goes where depends on their
    ids. ``tokenizer_file`` is a definition of the tokenizers library that splits at white space; ``room`` is less than 65,536.
    """
    if not 0 < room < 1 << 16:
        raise ValueError(f"room must be from 1 to 65535, not {room}")
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = stage(docs.mapInArrow(_cut(Path(tokenizer_file).read_text(), room, end_id), PIECE), "pieces")
    order = ["length", "id", "piece", "ids_crc32"]
    numbered = stage(pieces.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_number, PIECE + ", place long")
                     .withColumn("part", F.spark_partition_id()), "numbered-pieces")
    unstage(pieces)
    # A partition holds a range of lengths, so this has at most one row for each length and each partition.
    counts, before = np.zeros(room + 1, np.int64), {}
    for part, n, count in sorted(map(tuple, numbered.groupBy("part", "length").count().collect())):
        before[part, n] = int(counts[n])
        counts[n] += count
    slots = plan_packing(counts).arrays()
    return numbered.mapInArrow(_assign(slots, before), PIECE + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """All ``documents`` in sequences of 4096 tokens.

    ``tokenizer_file`` defaults to the lower-case word tokenizer in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(table_path(tables, "documents")), tokenizer_file)
    return packed.withColumnRenamed("id", "doc_id")
