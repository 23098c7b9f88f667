import itertools

import numpy as np

from climgrid.llm.language_id import UNKNOWN, WordCrf, document_languages, keep_languages, label_languages, train_word_crf

ENGLISH = "the cat and the dog were in the house with all of their friends that morning " * 4
SPANISH = "el gato y la perra estaban en la casa con todos los amigos que tienen aquella tarde " * 4


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(0)
    model = WordCrf(["a", "b", "c"], np.zeros((1, 3)), rng.normal(size=(3, 3)))
    scores = rng.normal(size=(2, 5, 3))
    real = np.array([[True] * 5, [True] * 3 + [False] * 2])
    likely, taken = model.marginals(scores, real)
    expected, steps = np.zeros((2, 5, 3)), np.zeros((3, 3))
    for chain, n in ((0, 5), (1, 3)):
        paths = list(itertools.product(range(3), repeat=n))
        weight = np.array([np.exp(sum(scores[chain, k, x] for k, x in enumerate(p)) + sum(
            model.steps[a, b] for a, b in itertools.pairwise(p))) for p in paths])
        for p, w in zip(paths, weight / weight.sum(), strict=True):
            for k, x in enumerate(p):
                expected[chain, k, x] += w
            for a, b in itertools.pairwise(p):
                steps[a, b] += w
    assert np.allclose(likely[real], expected[real]) and np.allclose(taken, steps)


def test_code_switched_text_and_odd_texts(spark):
    model = train_word_crf([ENGLISH, SPANISH], ["en", "es"])
    docs = [(1, ENGLISH), (2, SPANISH), (3, " ".join(ENGLISH.split()[:40] + SPANISH.split()[:20])), (4, None), (5, ""),
            (6, "12 — 7 €"), (None, "the house"), (8, "the " * 20000)]
    got = {r.id: r for r in label_languages(spark.createDataFrame(docs, "doc_id long, text string"), model).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4, 5, 6, None, 8)] == ["en", "es", "en", UNKNOWN, UNKNOWN, UNKNOWN, "en", "en"]
    assert abs(got[3].words["es"] - 20) <= 3 and sum(got[3].words.values()) == 60
    assert got[8].words == {"en": 20000} and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in label_languages(spark.createDataFrame(docs, "doc_id long, text string"), None).collect()} == {UNKNOWN}


def test_evenly_mixed_texts_are_kept(spark):
    french = "le chat et la souris sont dans une maison avec tous leurs amis depuis ce matin " * 4
    model = train_word_crf([ENGLISH, SPANISH, french], ["en", "es", "fr"])
    mixed = " ".join(" ".join(x.split()[:30]) for x in (ENGLISH, SPANISH, french))
    docs = spark.createDataFrame([(1, mixed), (2, ENGLISH), (3, "12 — 7"), (4, None)], "doc_id long, text string")
    assert {r.doc_id for r in keep_languages(docs, model).collect()} == {1, 2}


def test_short_texts_and_scripts_without_spaces_are_learned(spark):
    # Made-up sentences.
    chinese = ["今天天气很好，我们去公园。", "他在家里看书。", "我们的朋友今天很好。"]
    french = ["le chat est dans la maison", "nous sommes avec les amis", "il fait beau ce matin"]
    model = train_word_crf([ENGLISH, SPANISH, *chinese, *french], ["en", "es", *["zh"] * 3, *["fr"] * 3])
    docs = spark.createDataFrame([(1, "我们今天在家里。"), (2, "nous sommes dans la maison ce matin"), (3, ENGLISH)], "doc_id long, text string")
    got = {r.id: r for r in label_languages(docs, model).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3)] == ["zh", "fr", "en"] and got[1].words == {"zh": 7}
    assert {r.doc_id for r in keep_languages(docs, model).collect()} == {1, 2, 3}


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    got = [r for r in document_languages(spark, tables).collect() if r.held_out]
    assert len(got) > 150 and np.mean([r.lang_pred == truth[r.doc_id] for r in got]) > 0.95
