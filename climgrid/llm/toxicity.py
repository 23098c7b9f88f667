"""Toxicity of texts, by a weighted finite-state grammar over clauses.

Small transducers rewrite the words of a clause. One marks insults and
threats that follow somebody they are aimed at, one those that are denied, and one
those that are only reported. They are composed into a single weighted machine,
which scores every clause with an insult or a threat. Insults that the built-in
lists lack, as words or as word beginnings, and how much the scores tell about
a text are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import table_path
from .logistic import SAMPLE_ROWS, learn, probability
from .textbytes import LETTER_WORDS, SpanHasher, TextBlock, byte_class, hash_word, mix, prepare_workers, text_blocks, word_spans

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words of each class, in lower case.
LEXICON = {
    INSULT: """arsehole asshole bastard bitch clown coward cretin creep degenerate dimwit disgusting dumb dumbass fool freak
        garbage idiot idiotic idiots imbecile jerk loser losers lunatic maggot moron moronic morons parasite pathetic pig pigs rat
        scum scumbag stupid trash twit ugly useless vermin worthless wretch
        abschaum arschloch blödmann dummkopf idioten trottel versager wertlos
        abruti connard crétin débile ordure salaud imbécile
        basura cabrón estúpida estúpido gilipollas idiota imbécil inútil""",
    THREAT: "beat burn crush destroy hang hurt kill murder punch shoot stab strangle töten umbringen tuer matar",
    TARGET: "you your yourself yours ya u he she him her they them these those du dich dein ihr euch tu toi vous ton tú te usted ustedes",
    NEGATION: "not never no neither nor isn't aren't without nicht kein keine nie ne pas jamais nunca",
    REPORT: "said says say wrote writes quoted quote called reported claimed according sagte schrieb dit écrit dijo escribió",
}
KINDS = ("insult", "insult aimed", "insult denied", "insult reported", "threat", "threat aimed", "threat denied", "threat reported")
#: Bytes of a word's beginning that is learned as a whole, for inflected and compound insults.
STEM = 5
#: An insult is learned from so many toxic texts, which hold it so many times as often as others do.
LEAST_TEXTS, LEAST_ODDS = 4, 40
ENDS_CLAUSE = byte_class(lambda b: chr(b) in ".,;:!?\n\r|()")

#: A transducer maps (state, symbol) to (next state, symbol to pass on, weight); what isn't listed passes unchanged.
Transducer = dict[tuple[int, object], tuple[int, object, float]]


def _marking(trigger: int, mark: str, weight: float, reach: int) -> Transducer:
    """Mark insults and threats that come at most ``reach`` words after ``trigger``."""
    table: Transducer = {}
    for state in range(reach + 1):
        later = max(state - 1, 0)
        for symbol in (OTHER, TARGET, NEGATION, REPORT):
            table[state, symbol] = (later, symbol, 0.0)
        table[state, trigger] = (reach, trigger, 0.0)
        for word in ("insult", "threat"):
            for before in ("", " aimed", " denied", " reported"):
                said = f"{word}{before}"
                table[state, said] = (later, f"{word}{mark}", weight) if state else (later, said, 0.0)
    return table


def compose(first: Transducer, second: Transducer, symbols: list) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``; its states are numbered anew."""
    states, found, queue = {(0, 0): 0}, {}, [(0, 0)]
    for a, b in queue:
        for symbol in symbols:
            next_a, middle, w1 = first.get((a, symbol), (a, symbol, 0.0))
            next_b, out, w2 = second.get((b, middle), (b, middle, 0.0))
            if (next_a, next_b) not in states:
                states[next_a, next_b] = len(states)
                queue.append((next_a, next_b))
            found[states[a, b], symbol] = (states[next_a, next_b], out, w1 + w2)
    return found


def grammar() -> Transducer:
    """Weights: an insult or threat as such, then more if it is aimed at somebody, less if it is denied or reported."""
    words: Transducer = {(0, INSULT): (0, "insult", 1.0), (0, THREAT): (0, "threat", 0.5)}
    symbols = [OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT]
    machine = words
    for part in (_marking(TARGET, " aimed", 1.0, 8), _marking(NEGATION, " denied", -0.6, 3), _marking(REPORT, " reported", -0.4, 12)):
        machine = compose(machine, part, symbols)
    return machine


def score_clause(machine: Transducer, symbols: list[int]) -> tuple[float, list[str]]:
    """The sum of weights, and what kinds of insults and threats the clause has."""
    state, total, kinds = 0, 0.0, []
    for symbol in symbols:
        state, out, weight = machine[state, symbol]
        total += weight
        if isinstance(out, str):
            kinds.append(out)
    return total, kinds


def word_and_stem(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two hashes of each word: one of the whole, one of its first STEM bytes."""
    hashes = SpanHasher(block.data, lower=True)
    return np.stack([hashes(starts, ends), mix(hashes(starts, np.minimum(starts + STEM, ends)) + np.uint64(1))], 1)


def learn_insults(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Hashes of words and stems that mark toxic texts, from at most SAMPLE_ROWS labelled texts.

    The sampled ids go to the tasks, which count texts for each hash where they read them.
    """
    rows = labels.where("id is not null and label is not null").orderBy(F.xxhash64("id"), "label").limit(SAMPLE_ROWS).collect()
    rows.sort()
    ids, toxic = np.array([r.id for r in rows], np.int64), np.array([r.label for r in rows], bool)
    if not toxic.any():
        return np.empty(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("id").fill_null(-1).to_numpy()
            at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            sampled = ids[at] == own
            marks = toxic[at][sampled]
            for block in text_blocks(batch.column("text").filter(pa.array(sampled))):
                starts, ends, first = word_spans(block, LETTER_WORDS)
                doc = np.repeat(np.arange(len(block)), np.diff(first))
                hashes = word_and_stem(block, starts, ends)
                pairs = np.unique(np.stack([hashes.ravel(), np.repeat(doc, 2).astype(np.uint64)], 1), axis=0)
                found, which = np.unique(pairs[:, 0], return_inverse=True)
                hits = np.bincount(which, marks[block.first_row + pairs[:, 1].astype(int)], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(hits), pa.array(np.bincount(which, minlength=len(found)))],
                                                 ["hash", "toxic", "n"])

    sums = docs.mapInArrow(count, "hash long, toxic long, n long").groupBy("hash").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    usual = float((~toxic).sum() + 0.5) / float(toxic.sum() + 0.5)
    found = sums.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * usual >= LEAST_ODDS * (F.col("n") - F.col("toxic") + 0.5)))
    return np.array(sorted(r.hash for r in found.select("hash").collect()), np.int64).view(np.uint64)


def _clause_features(learned: np.ndarray):
    machine = grammar()
    classes = dict.fromkeys(learned.tolist(), INSULT) | {hash_word(w): k for k, words in LEXICON.items() for w in words.split()}
    known = np.array(sorted(classes), np.uint64)
    of_known = np.array([classes[int(h)] for h in known])

    def classify(hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, of_known[at], OTHER)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_clauses(batch, machine, classify)
    return features


def _score_clauses(batch: pa.RecordBatch, machine: Transducer, classify: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batch.column("text")):
        starts, ends, first = word_spans(block, LETTER_WORDS)
        word, stem = word_and_stem(block, starts, ends).T
        symbols = classify(word)
        symbols = np.where(symbols == OTHER, classify(stem), symbols)
        # A clause ends at punctuation and at the end of its text.
        breaks = np.cumsum(ENDS_CLAUSE[block.data])[starts] if len(starts) else np.empty(0, int)
        new = np.ones(len(starts), bool)
        new[1:] = breaks[1:] != breaks[:-1]
        new[first[first < len(starts)]] = True
        begin = np.append(np.flatnonzero(new), len(starts))
        clause = np.cumsum(new) - 1
        found = np.zeros((len(block), len(KINDS) + 3))
        for k in np.unique(clause[(symbols == INSULT) | (symbols == THREAT)]):
            a, b = begin[k], begin[k + 1]
            doc = np.searchsorted(first, a, side="right") - 1
            weight, kinds = score_clause(machine, symbols[a:b].tolist())
            for kind in kinds:
                found[doc, KINDS.index(kind)] += 1
            found[doc, -3:] += (weight, 1, 0)
            found[doc, -1] = max(found[doc, -1], weight)
        share = found[:, -3] / np.maximum(np.diff(first), 1)
        features = np.column_stack([np.log1p(np.maximum(found, 0)), np.minimum(share, 1) * 10, found[:, -1] > 0])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").slice(block.first_row, len(block)), pa.array(list(features))], ["id", "features"])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` (the probability that a text is toxic) and ``predicted`` for each row of ``docs``.

    ``labels`` has ``id`` and ``label`` (0 or 1) of the texts to learn from, of which
    at most SAMPLE_ROWS are used; without any, every score is a
    half. Null and empty texts have no clauses and get the score of such texts.
    Other columns of ``docs`` are not read.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    features = stage(docs.mapInArrow(_clause_features(learn_insults(docs, labels)), "id long, features array<double>"), "clauses")
    model = learn(features, labels)
    return features.select("id", probability(model.log_odds(F.col("features"))).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out, to measure accuracy on."""
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(table_path(tables, "labels")).where(~held_out("doc_id"))
    found = score_toxicity(spark.read.parquet(table_path(tables, "documents")), labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", "predicted")
