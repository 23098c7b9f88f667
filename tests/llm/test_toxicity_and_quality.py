import numpy as np
from pyspark.sql import functions as F

from climgrid.llm import quality, toxicity
from climgrid.llm.toxicity import INSULT, NEGATION, OTHER, REPORT, TARGET, THREAT, grammar, score_clause


def test_grammar_weighs_insults_by_their_clause():
    machine = grammar()
    score = lambda *symbols: score_clause(machine, list(symbols))
    assert score(OTHER, INSULT) == (1.0, ["insult"])
    assert score(TARGET, OTHER, OTHER, INSULT) == (2.0, ["insult aimed"])  # you are an idiot
    assert score(TARGET, OTHER, NEGATION, OTHER, INSULT)[1] == ["insult denied"]  # you are not an idiot
    assert score(TARGET, REPORT, TARGET, OTHER, INSULT)[1] == ["insult reported"]  # he said you are an idiot
    assert score(*[TARGET] + [OTHER] * 9 + [INSULT]) == (1.0, ["insult"])
    assert score(TARGET, THREAT)[0] > score(THREAT)[0] > score(TARGET, REPORT, THREAT)[0] - 1.0
    assert score(OTHER, TARGET, NEGATION) == (0.0, [])


def auc(scores, truth):
    good, bad = [s for s, t in zip(scores, truth, strict=True) if t], [s for s, t in zip(scores, truth, strict=True) if not t]
    return np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])


def test_toxicity_of_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, tables).collect() if r.held_out and truth.get(r.doc_id) is not None]
    right = [r.predicted == truth[r.doc_id] for r in rows]
    print("toxicity", np.mean(right), auc([r.score for r in rows], [truth[r.doc_id] for r in rows]))
    assert np.mean(right) > 0.93 and auc([r.score for r in rows], [truth[r.doc_id] for r in rows]) > 0.8


def test_odd_texts_have_toxicity_scores(spark):
    # The insults are made up for the test.
    texts = [None, "", "...", "you are an idiot", "what a lovely day", "You, IDIOT! " * 5000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "you idiot")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, 1), (2, None), (None, 1)], "id long, label int")
    got = {r.id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == 7 and got[3].predicted == 1 == got[None].predicted and got[4].predicted == 0 == got[1].predicted
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_of_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        F.col("doc_id").alias("id"), "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    truth = {r.id: r.label for r in labels.where("id % 5 = 0").collect()}
    rows = [r for r in quality.score_quality(docs, labels.where("id % 5 != 0")).collect() if truth.get(r.id) is not None]
    right = np.mean([(r.score >= 0.5) == truth[r.id] for r in rows])
    print("quality", right, auc([r.score for r in rows], [truth[r.id] for r in rows]))
    assert right > 0.9


def test_sparse_sites_are_shrunk(spark):
    # Texts are alike, so only labels tell sites apart.
    rows = [(k, "some plain text", "bad" if k % 2 else "good", "p") for k in range(400)] + [(900, "some plain text", "new", None), (901, None, None, None)]
    labels = [(k, int(k % 2 == 0)) for k in range(390)] + [(950, 1), (None, 0)]
    got = {r.id: r for r in quality.score_quality(spark.createDataFrame(rows, "id long, text string, host string, path string"),
                                                 spark.createDataFrame(labels, "id long, label int")).collect()}
    assert len(got) == 402 and got[398].score > 0.9 and got[399].score < 0.1 and 0.35 < got[900].site_score < 0.65
    empty = spark.createDataFrame([], "id long, text string, host string, path string")
    assert quality.score_quality(empty, spark.createDataFrame([], "id long, label int")).count() == 0
