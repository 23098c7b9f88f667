"""Training documents that hold items of a benchmark.

Benchmark items form a BM25 inverted index, whose impacts are divided by the
score of the item's own text: an exact copy scores 1. Every passage of every
training document is a query. Block-max WAND leaves out blocks of items whose
upper bounds show that the threshold can't be reached, so its results are those
of scoring everything. Retrieved pairs are
confirmed by the overlap of the question and of the answer, those of short items
by exact runs of all their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .textbytes import ALNUM_WORDS, SpanHasher, prepare_workers, run_hashes, text_blocks, word_spans

K1, B = 1.2, 0.75
#: Items that share one upper bound for each term.
BLOCK = 8
#: Bytes of benchmark text in one index; a larger benchmark is searched index by index.
INDEX_BYTES = 4 << 20
SHINGLE = 5


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block: its first row, the word hashes, and where each text's words begin."""
    for block in text_blocks(texts):
        starts, ends, first = word_spans(block, ALNUM_WORDS, characters=True)
        yield block.first_row, SpanHasher(block.data, lower=True)(starts, ends), first


def _word_lists(texts: list[str]) -> list[np.ndarray]:
    return [w[a:b] for _, w, first in hashed_words(pa.array(texts, pa.string())) for a, b in zip(first[:-1], first[1:], strict=True)]


def shingles(words: np.ndarray) -> np.ndarray:
    return np.unique(run_hashes(words, np.array([0, len(words)]), SHINGLE)[0])


class Lists:
    """For each term a list of (number, value) entries, stored one after the other."""

    def __init__(self, terms: np.ndarray, numbers: np.ndarray, values: np.ndarray, n_terms: int):
        order = np.lexsort((numbers, terms))
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.numbers, self.values = numbers[order], values[order]

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All entries of ``terms``: which of the terms each belongs to, its number and its value."""
        n = self.first[terms + 1] - self.first[terms]
        at = np.arange(n.sum()) + np.repeat(self.first[terms] - (np.cumsum(n) - n), n)
        return np.repeat(np.arange(len(terms)), n), self.numbers[at], self.values[at]


class BenchmarkIndex:
    """Inverted index over (item id, question, answer) rows; those of fewer than ``min_words`` words are marked ``short``."""

    def __init__(self, rows: list[tuple[int, str | None, str | None]], min_words: int):
        questions = _word_lists([q or "" for _, q, _ in rows])
        answers = _word_lists([a or "" for _, _, a in rows])
        words = [np.concatenate(x) for x in zip(questions, answers, strict=True)]
        own = [k for k in range(len(rows)) if len(words[k])]
        spread = Counter(t for k in own for t in np.unique(words[k]).tolist())
        # Items with the same commonest words, so mostly of one language, share blocks: that keeps upper bounds low.
        own.sort(key=lambda k: sorted(((-spread[t], t) for t in set(words[k].tolist())))[:3])
        self.ids = [rows[k][0] for k in own]
        self.questions = [shingles(questions[k]) for k in own]
        self.answers = [np.unique(answers[k]) for k in own]
        self.short = {item: (questions[k], answers[k]) for item, k in enumerate(own) if len(words[k]) < min_words}
        self.longest = max((len(words[k]) + SHINGLE * (item in self.short) for item, k in enumerate(own)), default=0)
        self.terms = np.array(sorted(spread), np.uint64)
        self.n_blocks = -(-len(own) // BLOCK)
        mean = self.longest and np.mean([len(words[k]) for k in own])
        found = []
        for item, k in enumerate(own):
            terms, n = np.unique(words[k], return_counts=True)
            documents = np.array([spread[t] for t in terms.tolist()])
            scores = np.log(1 + (len(own) - documents + 0.5) / (documents + 0.5)) * n * (K1 + 1) / (
                n + K1 * (1 - B + B * len(words[k]) / mean))
            found.append((self.lookup(terms), np.full(len(terms), item), scores / scores.sum()))
        terms, items, impacts = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, int),) * 3
        self.postings = Lists(terms, items, impacts, len(self.terms))
        keys, which = np.unique(terms * max(self.n_blocks, 1) + items // BLOCK, return_inverse=True)
        most = np.zeros(len(keys))
        np.maximum.at(most, which, impacts)
        self.blocks = Lists(keys // max(self.n_blocks, 1), keys % max(self.n_blocks, 1), most, len(self.terms))

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """The number of each word's term; words that no item has get the number after the last."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, len(self.terms))

    def search(self, passages: np.ndarray, terms: np.ndarray, n: int, threshold: float) -> Iterator[tuple[int, int, float]]:
        """All (passage, item, score) with a score of ``threshold`` or more, by block-max WAND.

        Passage ``passages[k]`` (of 0 to n-1) has ``terms[k]``, each term once.
        The largest impacts that its terms have in a block are summed, and only
        blocks where the sum reaches the threshold are scored.
        """
        entry, block, most = self.blocks.of(terms)
        bounds = np.bincount(passages[entry] * self.n_blocks + block, most, n * self.n_blocks)
        reached = bounds >= threshold - 1e-9
        some = reached.reshape(n, -1).any(1)[passages]
        passages, terms = passages[some], terms[some]
        entry, item, impact = self.postings.of(terms)
        scored = reached[passages[entry] * self.n_blocks + item // BLOCK]
        scores = np.bincount(passages[entry[scored]] * len(self.ids) + item[scored], impact[scored], n * len(self.ids))
        for at in np.flatnonzero(scores >= threshold):
            yield int(at) // len(self.ids), int(at) % len(self.ids), float(scores[at])


def _share(part: np.ndarray, whole: np.ndarray) -> float:
    return float(np.isin(part, whole).mean()) if len(part) else 1.0


def _runs(text: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Where ``run`` begins in ``text``."""
    n = max(len(text) - len(run) + 1, 0)
    return np.flatnonzero(np.all([text[k:k + n] == word for k, word in enumerate(run)], axis=0)) if n else np.empty(0, int)


def holds_in_order(text: np.ndarray, question: np.ndarray, answer: np.ndarray) -> bool:
    """Whether all words of the question stand in a row, and those of the answer at most SHINGLE words after them."""
    if not len(question) or not len(answer):
        return len(_runs(text, np.concatenate([question, answer]))) > 0
    ends, begins = _runs(text, question) + len(question), _runs(text, answer)
    following = np.append(begins, len(text) + SHINGLE + 1)[np.searchsorted(begins, ends)]
    return bool(np.any(following - ends <= SHINGLE))


def _scan(index: BenchmarkIndex, threshold: float, overlap: float):
    step = index.longest
    together = max(1, 2_000_000 // len(index.ids))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for row, words, first in hashed_words(batch.column("text")):
                terms = index.lookup(words)
                counts = np.diff(first)
                n = np.where(counts == 0, 0, np.maximum(-(-counts // step) - 1, 1))
                doc = np.repeat(np.arange(len(counts)), n)
                start = first[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * step
                end = np.minimum(start + 2 * step, first[doc + 1])
                for at in range(0, len(doc), together):
                    a, b = start[at:at + together], end[at:at + together]
                    passage = np.repeat(np.arange(len(a)), b - a)
                    own = terms[np.arange(len(passage)) + np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a)]
                    known = own < len(index.terms)
                    pairs = np.sort(passage[known] * len(index.terms) + own[known])
                    pairs = pairs[np.append(pairs[1:] != pairs[:-1], True)[:len(pairs)]]
                    for k, item, score in index.search(pairs // len(index.terms), pairs % len(index.terms), len(a), threshold):
                        text = words[a[k]:b[k]]
                        if item in index.short:
                            question = answer = float(holds_in_order(text, *index.short[item]))
                        else:
                            question, answer = _share(index.questions[item], shingles(text)), _share(index.answers[item], text)
                        if min(question, answer) >= overlap:
                            key = (row + int(doc[at + k]), item)
                            best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (min(score, 1.0), question, answer))
            rows = pa.array([k for k, _ in best], pa.int64())
            values = np.array(list(best.values())).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), pa.array([index.ids[i] for _, i in best], pa.int64()), *map(pa.array, values.T)],
                ["id", "item_id", "score", "question_overlap", "answer_overlap"])
    return scan


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = 0.6, overlap: float = 0.8, min_words: int = 8) -> DataFrame:
    """Pairs of a document and a benchmark item that stands in it.

    ``items`` has ``item_id``, ``question`` and ``answer``. Passages are twice
    as long as the longest item and overlap by half, so every item lies whole
    in one. A pair is returned if a passage reaches ``threshold`` of the item's own BM25 score
    and holds at least ``overlap`` of the question's shingles of five words and
    of the answer's distinct words. Case and punctuation don't count, and in
    scripts without spaces each character is a word. Of items of fewer than
    ``min_words`` words, all words must stand there in order, with at most five
    others between question and answer. Items without an id or a word are left
    out; an empty answer counts as found. Columns:
    ``id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.
    Texts that are null or empty match nothing; repeated rows give repeated pairs.

    The benchmark is cut into indexes of about INDEX_BYTES, the size sent to the
    tasks, and the documents are read once for each.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.where("item_id is not null").select("item_id", "question", "answer")
    size = items.agg(F.sum(F.coalesce(F.octet_length("question"), F.lit(0)) + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()[0]
    parts = (size or 0) // INDEX_BYTES + 1
    schema = "id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        index = BenchmarkIndex([tuple(r) for r in rows], min_words)
        if index.ids:
            found = found.union(docs.mapInArrow(_scan(index, threshold, overlap), schema))
    return found


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Take the last sentence of each item's text as its answer and what stands before it as the question."""
    before, last = (F.regexp_extract("text", r"(?s)^(.*[.!?])\s+(\S.*)$", k) for k in (1, 2))
    return benchmark.select("item_id", F.when(before == "", F.col("text")).otherwise(before).alias("question"), last.alias("answer"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with the item."""
    items = question_and_answer(spark.read.parquet(table_path(tables, "benchmark")))
    return contaminated_documents(spark.read.parquet(table_path(tables, "documents")), items).withColumnRenamed("id", "doc_id")
