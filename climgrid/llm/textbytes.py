"""Words, hashes and spans of many texts at once, over their UTF-8 bytes.

An Arrow string column already holds its texts back to back in one buffer.
These helpers work on that buffer with NumPy, so a task handles millions of
words without making a Python object for each. ``text_blocks`` bounds how
many bytes are worked on at a time; a text longer than the bound forms a
block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ..session import ship_package

#: Bytes that Spark hands to a Python worker at a time, unless the session sets a bound.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: The working arrays of an operator take up to a hundred times as much.
BLOCK_BYTES = 1 << 17
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers, and bound batches by bytes: ten thousand texts may take very much memory."""
    ship_package(spark)
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


@dataclass
class TextBlock:
    """Some neighbouring rows of a batch: ``data[offsets[k]:offsets[k+1]]`` is text k."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column (nulls count as empty texts) into blocks of whole texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, places, values = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield TextBlock(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def byte_class(keep) -> np.ndarray:
    """A table of 256 booleans from a rule on byte values."""
    return np.array([bool(keep(b)) for b in range(256)])


#: Words are runs of anything but space and the control characters tab to carriage return.
SPACED_WORDS = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM_WORDS = byte_class(lambda b: b >= 0x80 or chr(b).isalnum())
#: Words are runs of ASCII letters and non-ASCII characters.
LETTER_WORDS = byte_class(lambda b: b >= 0x80 or chr(b).isalpha())
#: A-Z to a-z, every other byte to itself.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


#: First and last code points of scripts that put no spaces between words: Thai to Myanmar, Khmer, kana, Han.
UNSPACED = np.array([(0x0E00, 0x0EFF), (0x0F00, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF),
                     (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)])
#: The same for ideographic and full-width punctuation.
WIDE_MARKS = np.array([(0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20),
                       (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)])


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each character of UNSPACED or WIDE_MARKS, and whether it is of the latter."""
    starts = np.flatnonzero(data >= 0xE0)
    size = np.where(data[starts] >= 0xF0, 4, 3)
    tail = [data[starts + k].astype(np.int64) & 63 for k in (1, 2)]
    last = data[np.minimum(starts + 3, len(data) - 1)].astype(np.int64) & 63
    head = data[starts].astype(np.int64)
    code = np.where(size == 3, (head & 15) << 12 | tail[0] << 6 | tail[1], (head & 7) << 18 | tail[0] << 12 | tail[1] << 6 | last)
    within = lambda ranges: np.any([(code >= a) & (code <= b) for a, b in ranges], axis=0)
    mark = within(WIDE_MARKS)
    wide = mark | within(UNSPACED)
    return starts[wide], (starts + size)[wide], mark[wide]


def word_spans(block: TextBlock, word_bytes: np.ndarray, characters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and ``first``: text k has words first[k]:first[k+1].

    With ``characters``, each character of a script without spaces is a word, and full-width punctuation ends words.
    """
    inside = np.zeros(len(block.data) + 1, bool)
    inside[:-1] = word_bytes[block.data]
    begin, end, mark = _wide_characters(block.data) if characters else (np.empty(0, int),) * 3
    if len(begin):
        for k in range(3):
            inside[begin[mark] + k] = False
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    cuts = block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))]
    cuts = np.concatenate([cuts, begin, end])
    starts = inside & ~before
    starts[cuts] = inside[cuts]
    ends = before & ~inside
    ends[cuts] = before[cuts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, block.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U64(33))
    x = x * _U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U64(33))
    x = x * _U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U64(33))


@lru_cache(maxsize=4)
def byte_codes(seed: int, lower: bool) -> np.ndarray:
    """A random 64-bit code for each byte value."""
    codes = np.random.default_rng(seed).integers(1, 2**64, 256, dtype=np.uint64)
    return codes[LOWER] if lower else codes


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class SpanHasher:
    """64-bit hashes of any byte spans of a block, each from two running sums."""

    def __init__(self, data: np.ndarray, seed: int = 1, lower: bool = False):
        powers, self.inverse = _base_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_codes(seed, lower)[data] * powers[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def hash_word(word: str | bytes, seed: int = 1) -> int:
    """The hash that ``SpanHasher(lower=True)`` gives this word wherever it stands."""
    data = np.frombuffer(word.encode() if isinstance(word, str) else word, np.uint8)
    return int(SpanHasher(data, seed, lower=True)(np.array([0]), np.array([len(data)]))[0])


def run_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n consecutive words inside each text, and where each text's runs begin.

    A text of 1 to n-1 words has one run, the whole of it; a text without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    stop = np.repeat(first[1:], runs)
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        here = at + k
        there = here < stop
        word = np.where(there, words[np.minimum(here, max(len(words) - 1, 0))] if len(words) else 0, _U64(k + 1))
        total = mix(total * _U64(0x9E3779B97F4A7C15) + word.astype(np.uint64))
    return total, begin
