"""SentencePiece encoding and decoding, by unigram Viterbi over a double-array trie.

Text is cut into the pieces whose log scores have the largest sum. A space is
part of the piece that follows it, and every text starts with one that decoding
takes away. A character without a piece is written as its UTF-8 bytes, so
decoding gives back every text exactly.

No piece of the usual vocabularies goes on past the start of a new word.
Each distinct word of a block of texts is therefore cut once, all of them together
in NumPy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .textbytes import SpanHasher, prepare_workers, text_blocks

MARKER = "▁"
SPACE = 0x20
#: Text whose equal words are cut once, and bytes of distinct words cut at a time.
BLOCK_BYTES, CUT_BYTES = 1 << 20, 1 << 17


@dataclass
class DoubleArrayTrie:
    """Node s has a child for byte c at base[s] + c if check there is s; ``piece`` is its number or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, pieces: dict[bytes, int]) -> DoubleArrayTrie:
        children, ends = [{}], [-1]
        for text, number in pieces.items():
            node = 0
            for c in text:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][c]
            ends[node] = number
        size = 2 * len(children) + 1024
        taken = bytearray(size)
        base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken[0] = 1
        slots = {0: 0}
        for node, kids in enumerate(children):  # parents come before their children
            slot = slots.pop(node)
            piece[slot] = ends[node]
            if not kids:
                continue
            codes = sorted(kids)
            free = taken.find(0, codes[0] + 1)
            while any(taken[free - codes[0] + c] for c in codes):
                free = taken.find(0, free + 1)
            base[slot] = free - codes[0]
            for c in codes:
                at = free - codes[0] + c
                taken[at], check[at], slots[kids[c]] = 1, slot, at
        return cls(base, check, piece)


def _gather(flat: np.ndarray, first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``flat[first[k]:first[k+1]]`` for every k in ``which``, joined, and their lengths."""
    n = first[which + 1] - first[which]
    return flat[np.arange(n.sum()) + np.repeat(first[which] - (np.cumsum(n) - n), n)], n


class PieceCodec:
    """``pieces`` in the order of their ids, with log ``scores``; ``byte_ids`` are those that stand for single bytes."""

    def __init__(self, pieces: list[bytes | None], scores: np.ndarray, byte_ids: np.ndarray):
        own = {p: k for k, p in enumerate(pieces) if p and k not in set(byte_ids.tolist())}
        if any(b" " in p.lstrip(b" ") for p in own):
            raise ValueError("a piece goes on past the start of a word")
        self.trie = DoubleArrayTrie.build(own)
        self.scores, self.byte_ids = scores, byte_ids
        self.missing = scores[list(own.values())].min() - 10
        texts = [p or b"" for p in pieces]
        for value, k in enumerate(byte_ids):
            texts[k] = bytes([value])
        self.first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def _edges(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece found in ``data``; id -1 for characters without one."""
        at = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        width = np.select([data[at] < 0x80, data[at] < 0xE0, data[at] < 0xF0], [1, 2, 3], 4).astype(np.int32)
        alone = np.zeros(len(data), np.int32)
        alone[at] = np.minimum(at + width, stop[at])
        slot, depth, found = np.zeros(len(at), np.int32), np.int32(0), []
        while len(at):
            going = at + depth < stop[at]
            at, slot = at[going], slot[going]
            child = self.trie.base[slot] + data[at + depth]
            there = self.trie.check[child] == slot
            at, slot, depth = at[there], child[there], depth + np.int32(1)
            piece = self.trie.piece[slot]
            ends = np.flatnonzero(piece >= 0)
            found.append((at[ends], at[ends] + depth, piece[ends]))
            alone[at[ends][at[ends] + depth == alone[at[ends]]]] = 0
        lost = np.flatnonzero(alone).astype(np.int32)
        found.append((lost, alone[lost], np.full(len(lost), -1, np.int32)))
        return tuple(np.concatenate(x) for x in zip(*reversed(found), strict=True))

    def cut(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over all words ``data[first[k]:first[k+1]]`` (none empty) at once: ids, and where each word's begin."""
        lengths = np.diff(first)
        words = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        start, end, piece = self._edges(data, np.repeat(first[1:], lengths).astype(np.int32))
        longest = int(lengths.max(initial=0))
        reach = (end - first[words[start]]).astype(np.uint16 if longest < 1 << 16 else np.int64)  # NumPy sorts 16 bits fastest
        order = np.argsort(reach, kind="stable")
        cuts = np.concatenate(([0], np.cumsum(np.bincount(reach, minlength=longest + 1))))
        start, end, piece = start[order], end[order], piece[order]
        gain = np.where(piece >= 0, self.scores[piece], self.missing)
        # best[p + word] is the best sum up to byte p of the word: each word has a place for its end, too.
        best = np.full(len(data) + len(lengths), -np.inf)
        best[first[:-1] + np.arange(len(lengths))] = 0
        taken = np.full(len(best), -1)
        word = words[start]
        source, target = start + word, end + word
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b:
                sums = best[source[a:b]] + gain[a:b]
                np.maximum.at(best, target[a:b], sums)
                most = np.flatnonzero(sums == best[target[a:b]])[::-1]
                taken[target[a:b][most]] = a + most  # of equal sums the longest piece, which comes first
        at, owner = first[1:] + np.arange(len(lengths)), np.arange(len(lengths))
        path = []
        while len(at):
            edge = taken[at]
            path.append((owner, edge))
            at = source[edge]
            going = at > first[owner] + owner
            at, owner = at[going], owner[going]
        if not path:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        owner, edge = (np.concatenate(x) for x in zip(*path, strict=True))
        order = np.lexsort((start[edge], owner))
        owner, edge = owner[order], edge[order]
        lost = piece[edge] < 0
        n = np.where(lost, end[edge] - start[edge], 1)
        ids = np.repeat(piece[edge], n)
        raw = np.repeat(start[edge], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        ids = np.where(ids < 0, self.byte_ids[data[raw]] if len(self.byte_ids) else 0, ids)
        return ids, np.concatenate(([0], np.cumsum(np.bincount(owner, n, len(lengths)).astype(np.int64))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[offsets[k]:offsets[k+1]]``, and where each text's begin."""
        some = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[some], SPACE)
        heads = offsets[some] + np.arange(len(some))
        first = data == SPACE
        first[1:] &= data[:-1] != SPACE
        first[heads] = True
        first = np.flatnonzero(first)
        ends = np.append(first[1:], len(data))
        _, sample, which = np.unique(SpanHasher(data)(first, ends), return_index=True, return_inverse=True)
        words, n = _gather(data, np.append(first, len(data)), sample)
        places = np.concatenate(([0], np.cumsum(n)))
        ends = np.unique(np.append(np.searchsorted(places, np.arange(CUT_BYTES, len(words), CUT_BYTES)), len(n)))
        parts = [self.cut(words[places[a]:places[b]], places[a:b + 1] - places[a]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        ids = np.concatenate([x for x, _ in parts])
        begin = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(x) for _, x in parts]))))
        ids, n = _gather(ids, begin, which)
        total = np.zeros(len(offsets) - 1, np.int64)
        total[some] = np.add.reduceat(n, np.searchsorted(first, heads)) if len(some) else 0
        return ids, np.concatenate(([0], np.cumsum(total)))

    def decode(self, ids: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of each list ``ids[begin[k]:begin[k+1]]``, and where they begin."""
        data, n = _gather(self.bytes, self.first, ids)
        offsets = np.concatenate(([0], np.cumsum(n)))[begin]
        some = np.flatnonzero(np.diff(offsets))
        space = offsets[some][data[offsets[some]] == SPACE]
        taken = np.zeros(len(offsets), np.int64)
        taken[1:][some] = data[offsets[some]] == SPACE
        return np.delete(data, space), offsets - np.cumsum(taken)


@lru_cache(maxsize=2)
def load_codec(path: str) -> PieceCodec:
    """Read the pieces of a SentencePiece model file.

    Merge-based (BPE) models store ranks as scores, 0, -1, -2 and so on. They are turned
    into log probabilities by Zipf's law: the piece of rank r has one in proportion to 1 / (r + 1).
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = range(model.get_piece_size())
    scores = np.array([model.get_score(k) for k in n])
    pieces = [None if model.is_control(k) or model.is_unknown(k) or model.is_unused(k) else
              model.id_to_piece(k).replace(MARKER, " ").encode() for k in n]
    byte_ids = np.array([k for k in n if model.is_byte(k)])
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no pieces for single bytes")
    if (scores == np.round(scores)).all():
        scores = -np.log1p(-scores) - np.log(np.log(len(scores)))
    return PieceCodec(pieces, scores, byte_ids)


def _encode(codec: PieceCodec):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids, begin = codec.encode(block.data, block.offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first_row, len(block)), pa.ListArray.from_arrays(
                        pa.array(begin, pa.int32()), pa.array(ids, pa.int32()))], ["id", "pieces"])
    return encode


def _decode(codec: PieceCodec):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("pieces").value_lengths().fill_null(0).to_numpy()
            part = np.cumsum(lengths, dtype=np.int64) // CUT_BYTES  # so many pieces, or one longer text, at a time
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], len(part)], strict=True):
                some = batch.slice(a, b - a)
                begin = np.concatenate(([0], np.cumsum(lengths[a:b])))
                data, offsets = codec.decode(some.column("pieces").flatten().to_numpy(), begin)
                texts = pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
                yield some.append_column("text", texts.cast(pa.string()))
    return decode


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``pieces``, the piece ids of the whole text; none for a null or empty text. Other columns are not read."""
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_encode(load_codec(model_file)), "id long, pieces array<int>")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text`` to rows of ``id`` and ``pieces``; null pieces give an empty text."""
    prepare_workers(encoded.sparkSession)
    return encoded.select("id", "pieces").mapInArrow(_decode(load_codec(model_file)), "id long, pieces array<int>, text string")


def encoded_documents(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, with the length and hash of the text that decoding gives back.

    ``model_file`` defaults to the byte-fallback model in the folder that TOKENIZER_DIR names.
    """
    return encode_and_decode(spark.read.parquet(table_path(tables, "documents")), model_file)


def encode_and_decode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``pieces``, and ``n_bytes`` and ``decoded_sha256`` of the decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_texts(encode_texts(docs, model_file), model_file).select(
        F.col("id").alias("doc_id"), F.size("pieces").alias("n_pieces"), "pieces",
        F.octet_length("text").alias("n_bytes"), F.sha2("text", 256).alias("decoded_sha256"))
