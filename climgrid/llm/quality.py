"""Text quality, by a document classifier and what is known about its site.

A classifier on the form of a text gives each document log-odds of being good.
Hosts, and paths on them, add evidence of their own by hierarchical empirical
Bayes: the share of good documents on a host is shrunk toward the
global share, that of a path toward its host's. How far depends on how much
hosts (or paths) really differ, so a site with few documents says little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import table_path
from .logistic import learn, probability
from .textbytes import SPACED_WORDS, SpanHasher, byte_class, prepare_workers, text_blocks, word_spans

#: Kinds of bytes whose share of a text is a feature.
KINDS = [byte_class(lambda b: chr(b).isdigit() and b < 128), byte_class(lambda b: 65 <= b <= 90),
         byte_class(lambda b: b < 128 and not chr(b).isalnum() and chr(b) not in " .,\n"), byte_class(lambda b: chr(b) in ".,"),
         byte_class(lambda b: b == 10), byte_class(lambda b: b == ord("|"))]


def _form_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            size = np.maximum(np.diff(block.offsets), 1)
            shares = []
            for kind in KINDS:
                sums = np.concatenate(([0], np.cumsum(kind[block.data])))
                shares.append(np.diff(sums[block.offsets]) / size)
            starts, ends, first = word_spans(block, SPACED_WORDS)
            n = np.diff(first)
            doc = np.repeat(np.arange(len(block)), n)
            words = SpanHasher(block.data, lower=True)(starts, ends)
            order = np.lexsort((words, doc))
            new = np.ones(len(words), bool)
            new[1:] = (words[order][1:] != words[order][:-1]) | (doc[1:] != doc[:-1])
            distinct = np.bincount(doc[new], minlength=len(block))
            twice = np.bincount(doc[1:][(words[1:] == words[:-1]) & (doc[1:] == doc[:-1])], minlength=len(block))
            some = np.maximum(n, 1)
            features = np.column_stack([np.sqrt(shares).T, np.log1p(n), np.log(np.maximum(distinct, 1)) / np.log(some + 1), np.sqrt(twice / some),
                                        np.bincount(doc, ends - starts, len(block)) / some, n == 0])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(block.first_row, len(block)) for c in ("id", "host", "path")), pa.array(list(features))],
                ["id", "host", "path", "features"])


def _strength(good: Column, n: Column, prior: Column) -> Column:
    """How many documents the prior counts for: from the spread of shares beyond that of chance, by moments.

    Rows are groups with ``good`` of ``n``; each is expected to have the share ``prior``.
    """
    chance = F.sum(prior * (1 - prior) * n)
    squares = F.sum((good - n * prior) ** 2)
    pairs = F.sum(prior * (1 - prior) * n * (n - 1))
    alike = F.coalesce(F.try_divide(squares - chance, pairs), F.lit(0.0))
    return F.least(F.greatest(1 / F.greatest(alike, F.lit(1e-6)) - 1, F.lit(1.0)), F.lit(1e6))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text is good.

    ``docs`` has ``id``, ``text``, ``host`` and ``path``; ``labels`` has ``id`` and ``label`` (1: good). A labelled document
    counts on its site as labelled, others with the classifier's probability, and no
    document counts as evidence on itself. Returns ``id``, ``host``, ``path``, ``document_score``
    (the classifier's), ``site_score`` (the shrunken share of the path) and
    ``score``, one row per row of ``docs``. Null hosts and paths are sites of their own; null and
    empty texts are scored by their form like others. Labels are expected once per id; of
    several, the smallest counts. Groups are summed before they are shuffled, so a site may have any share of the rows.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("id").cast("long"), "text", F.coalesce(F.col("host").cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col("path").cast("string"), F.lit("")).alias("path"))
    features = stage(docs.mapInArrow(_form_features, "id long, host string, path string, features array<double>"), "form")
    labels = labels.where("id is not null and label is not null").groupBy("id").agg(F.min("label").alias("label"))
    model = learn(features, labels)
    own = features.select("id", "host", "path", model.log_odds(F.col("features")).alias("evidence")).join(labels, "id", "left")
    own = stage(own.withColumn("good", F.coalesce(F.col("label").cast("double"), probability(F.col("evidence")))), "evidence")
    paths = stage(own.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count("*").alias("n")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    whole = hosts.agg(F.sum("host_good").alias("all_good"), F.sum("host_n").alias("all_n")).first()
    share = F.lit(float((whole.all_good or 0.0) + 1) / ((whole.all_n or 0) + 2))
    between_hosts = F.lit(hosts.agg(_strength(F.col("host_good"), F.col("host_n"), share)).first()[0] or 1.0)
    sites = paths.join(hosts, "host")
    host_share = (F.col("host_good") + between_hosts * share) / (F.col("host_n") + between_hosts)
    between_paths = F.lit(sites.agg(_strength(F.col("good"), F.col("n"), host_share)).first()[0] or 1.0)
    others = own.withColumnRenamed("good", "self").join(sites, ["host", "path"])
    host_share = (F.col("host_good") - F.col("self") + between_hosts * share) / (F.col("host_n") - 1 + between_hosts)
    site = (F.col("good") - F.col("self") + between_paths * host_share) / (F.col("n") - 1 + between_paths)
    return others.select("id", "host", "path", probability(F.col("evidence")).alias("document_score"), site.alias("site_score"),
                         probability(F.col("evidence") + _logit(site) - _logit(share)).alias("score"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, with its source as the host and the language as the path on it."""
    docs = spark.read.parquet(table_path(tables, "documents")).select(
        F.col("doc_id").alias("id"), "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    labels = spark.read.parquet(table_path(tables, "labels")).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return score_quality(docs, labels).withColumnRenamed("id", "doc_id").withColumn("good", F.col("score") >= 0.5)
