"""Language of every word, and so of every text, by a linear-chain conditional random field.

Words are scored for each language by learned weights of the word itself
(lexicon), of its first and last bytes (affixes) and of the 3-grams inside.
Learned transition weights tie neighbours together, and forward-backward gives
each word's probability for each language. That also holds inside
code-switched text, where the language changes midway.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .textbytes import LETTER_WORDS, SpanHasher, TextBlock, mix, prepare_workers, text_blocks, word_spans

UNKNOWN = "und"
#: Words of one chain. Longer texts are labelled chain by chain, to the last word.
CHAIN = 64
WEIGHTS = 1 << 16
#: Labelled documents and chains that the weights are learned from, at most.
SAMPLE_DOCS = 2000
SAMPLE_CHAINS = 8000


def word_features(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Five weight numbers for each word; then, for each 3-gram inside one, its word and its weight number."""
    hashes = SpanHasher(block.data, lower=True)
    own = [hashes(starts, ends)] + [hashes(starts, np.minimum(starts + n, ends)) for n in (2, 3)] + [
        hashes(np.maximum(ends - n, starts), ends) for n in (2, 3)]
    own = np.stack([mix(h + np.uint64(k)) for k, h in enumerate(own)], 1) % np.uint64(WEIGHTS)
    n = np.maximum(ends - starts - 2, 0)
    word = np.repeat(np.arange(len(starts)), n)
    at = np.arange(len(word)) + np.repeat(starts - (np.cumsum(n) - n), n)
    return own.astype(np.int64), word, (hashes(at, at + 3) % np.uint64(WEIGHTS)).astype(np.int64)


@dataclass
class WordCrf:
    """Weights for each feature and label, and for each step from label to label."""

    labels: list[str]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, own: np.ndarray, word: np.ndarray, gram: np.ndarray) -> np.ndarray:
        total = self.weights[own[:, 0]].copy()
        for k in range(1, own.shape[1]):
            total += self.weights[own[:, k]]
        for label in range(len(self.labels)):
            total[:, label] += np.bincount(word, self.weights[gram, label], len(own))
        return total

    def marginals(self, scores: np.ndarray, real: np.ndarray, count_steps: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
        """Forward-backward over chains (chain, word, label); words where ``real`` is false are padding at the end.

        Returns each word's label probabilities and, with ``count_steps``, the expected number of each step.
        """
        local = np.exp(scores - scores.max(2, keepdims=True))
        local[~real] = 1
        step = np.exp(self.steps - self.steps.max())
        ahead, back = np.ones_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for k in range(1, local.shape[1]):
            x = ahead[:, k - 1] @ step * local[:, k]
            ahead[:, k] = x / x.sum(1, keepdims=True)
        for k in range(local.shape[1] - 2, -1, -1):
            x = (local[:, k + 1] * back[:, k + 1]) @ step.T
            back[:, k] = np.where(real[:, k + 1, None], x / x.sum(1, keepdims=True), 1)
        likely = ahead * back
        likely /= likely.sum(2, keepdims=True)
        if not count_steps:
            return likely, None
        taken = np.einsum("ckl,lm,ckm->cklm", ahead[:, :-1], step, local[:, 1:] * back[:, 1:])
        taken /= taken.sum((2, 3), keepdims=True)
        return likely, taken[real[:, 1:]].sum(0)


def train_word_crf(texts: list[str], langs: list[str], rounds: int = 3, seed: int = 0) -> WordCrf:
    """Learn weights from texts in one language each.

    Every chain is made of four pieces from texts drawn at random, so the steps
    between languages are learned as well. A text shorter than a piece is taken whole.
    """
    rng = np.random.default_rng(seed)
    labels = sorted(set(langs))
    model = WordCrf(labels, np.zeros((WEIGHTS, len(labels)), np.float32), np.zeros((len(labels), len(labels))))
    [block] = text_blocks(pa.array(texts, pa.string()), 1 << 40)
    starts, ends, first = word_spans(block, LETTER_WORDS, characters=True)
    truth = np.repeat([labels.index(x) for x in langs], np.diff(first))
    piece = CHAIN // 4
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(starts))
    begins = np.flatnonzero((left >= piece) | np.isin(np.arange(len(starts)), first[:-1]))
    if not len(begins) or len(labels) < 2:
        return model
    # Every language, and in it every text, is drawn equally often.
    text = np.searchsorted(first, begins, side="right") - 1
    chance = 1 / np.bincount(text)[text]
    chance /= np.bincount(truth[begins], chance)[truth[begins]]
    drawn = rng.choice(begins, (SAMPLE_CHAINS, 4), p=chance / chance.sum())
    places = (drawn[:, :, None] + np.arange(piece)).reshape(SAMPLE_CHAINS, CHAIN)
    real = (np.arange(piece) < left[drawn][:, :, None]).reshape(SAMPLE_CHAINS, CHAIN)
    # Padding goes to the end of the chain.
    order = np.argsort(~real, axis=1, kind="stable")
    places, real = (np.take_along_axis(x, order, 1) for x in (places, real))
    places[~real] = 0
    speed = np.full(model.weights.shape, 1e-2, np.float32), np.full(model.steps.shape, 1e-2)
    for _ in range(rounds):
        for some in np.array_split(rng.permutation(SAMPLE_CHAINS), SAMPLE_CHAINS // 100):
            at = places[some].ravel()
            own, word, gram = word_features(block, starts[at], ends[at])
            shape = (len(some), CHAIN, len(labels))
            likely, taken = model.marginals(model.scores(own, word, gram).reshape(shape), real[some])
            right = np.eye(len(labels))[truth[at]] * real[some].reshape(-1, 1)
            miss = right - likely.reshape(right.shape) * real[some].reshape(-1, 1)
            change = np.zeros_like(model.weights)
            for label in range(len(labels)):
                change[:, label] = np.bincount(own.ravel(), np.repeat(miss[:, label], own.shape[1]), WEIGHTS) + np.bincount(
                    gram, miss[word, label], WEIGHTS)
            seen = right.reshape(shape)
            steps = np.einsum("ckl,ckm->lm", seen[:, :-1], seen[:, 1:]) - taken
            for weights, grad, squares in ((model.weights, change, speed[0]), (model.steps, steps, speed[1])):
                squares += grad * grad
                weights += 0.2 * grad / np.sqrt(squares)
    return model


def _label(model: WordCrf):
    langs = np.array([*model.labels, UNKNOWN], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for block in text_blocks(texts):
                starts, ends, first = word_spans(block, LETTER_WORDS, characters=True)
                counts = np.diff(first)
                chains = -(-counts // CHAIN)
                head = np.repeat(first[:-1], chains) + (np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)) * CHAIN
                at = head[:, None] + np.arange(CHAIN)
                real = at < np.repeat(first[1:], chains)[:, None]
                at[~real] = 0
                certain = np.zeros(len(block))
                sums, words = np.zeros((len(block), len(model.labels))), np.zeros((len(block), len(model.labels)), int)
                if len(starts):
                    likely, _ = model.marginals(model.scores(*word_features(block, starts, ends))[at], real, count_steps=False)
                    doc = np.repeat(np.arange(len(block)), counts)
                    certain = np.bincount(doc, likely.max(2)[real], len(block)) / np.maximum(counts, 1)
                    for k in range(len(model.labels)):
                        sums[:, k] = np.bincount(doc, likely[:, :, k][real], len(block))
                        words[:, k] = np.bincount(doc, (likely.argmax(2) == k)[real], len(block))
                best = sums.argmax(1)
                score = sums[np.arange(len(block)), best] / np.maximum(counts, 1)
                own = texts.slice(block.first_row, len(block))
                ascii_letters = np.maximum.reduceat(np.append(LETTER_WORDS[block.data] & (block.data < 128), False), block.offsets[:-1])
                for k in np.flatnonzero(~ascii_letters | (counts == 0)):
                    if not counts[k] or not any(map(str.isalpha, own[k].as_py())):
                        best[k], score[k], words[k], certain[k] = -1, 0, 0, 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first_row, len(block)), pa.array(langs[best], pa.string()),
                     pa.array(np.clip(score, 0, 1)),
                     pa.array([[(model.labels[k], int(n)) for k, n in enumerate(row) if n] for row in words],
                              pa.map_(pa.string(), pa.int64())), pa.array(np.clip(certain, 0, 1))],
                    ["id", "lang_pred", "score", "words", "certainty"])
    return label


def learn_languages(docs: DataFrame, text_col: str, lang_col: str, id_col: str) -> WordCrf | None:
    """Learn from at most SAMPLE_DOCS rows, chosen by a hash of their id; None without labelled rows."""
    docs = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    rank = F.xxhash64(id_col)
    cut = docs.select(rank.alias("rank")).orderBy("rank").limit(SAMPLE_DOCS).agg(F.max("rank")).first()[0]
    if cut is None:
        return None
    rows = docs.where(rank <= cut).select(id_col, text_col, lang_col).limit(SAMPLE_DOCS).collect()
    rows.sort(key=tuple)
    return train_word_crf([r[1] for r in rows], [r[2] for r in rows])


def label_languages(docs: DataFrame, model: WordCrf | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The main language of every whole text.

    Returns one row per row of ``docs``: ``id``, ``lang_pred`` (the language with the
    highest mean probability over all words), ``score`` (that mean) and
    ``words`` (how many words each language has). A null text, one without a
    letter, and every text if there is no model is ``und`` with a score of 0.
    Other columns of ``docs`` are not read.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return docs.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.create_map().cast("map<string,long>").alias("words"))
    return docs.mapInArrow(_label(model), "id long, lang_pred string, score double, words map<string,long>, certainty double").drop("certainty")


def keep_languages(docs: DataFrame, model: WordCrf | None, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has letters and words of recognizable languages, of one or of several.

    The mean over all words of each word's highest language probability must be ``min_score`` or more.
    Rows are dropped where they are read: nothing is shuffled or joined. Without a model, all rows stay.
    """
    if model is None:
        return docs
    prepare_workers(docs.sparkSession)
    label = _label(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.nulls(len(batch), pa.int64()), batch.column(text_col)], ["id", "text"])
            good = [(lang != UNKNOWN and certainty >= min_score) for found in label([texts])
                    for lang, certainty in zip(found.column("lang_pred").to_pylist(), found.column("certainty").to_pylist(), strict=True)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document; a quarter of the labels is held out, to measure accuracy on."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out("doc_id")), "text", "lang", "doc_id")
    return label_languages(docs, model).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score", "words")
