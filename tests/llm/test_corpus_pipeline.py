import random

import corpus_pipeline


def test_each_stage_does_its_part(spark, folder):
    rng = random.Random(8)
    common = {"en": "the of and to in is that it was for with as".split(), "es": "el la de que y en los del se las por un".split()}
    text = lambda lang, n: " ".join(rng.choice(common[lang]) if rng.random() < 0.5 else "".join(
        rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9))) for _ in range(n))
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    rows = [(k, text(lang, 120), lang, "src", 0) for k, lang in enumerate(["en", "es"] * 40)]
    shared, short = text("en", 90), text("en", 52)
    rows += [(100, rows[0][1], "en", "src", 0), (101, rows[2][1] + " end", None, "src", 0),  # copies
             (102, "123 456 --", "en", "src", 0), (103, None, None, None, None),  # no language
             (104, f"{text('en', 60)} {item}", "en", "src", 0),  # holds a benchmark item
             (105, text("en", 50) + shared, "en", "src", 0), (106, text("en", 50) + shared, "en", "src", 0),
             (107, text("en", 70) + short, "en", "src", 0), (108, short + text("en", 70), "en", "src", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    whole = {r[0] for r in rows}
    assert [set(k) for k in kept] == [whole - {102, 103}, whole - {100, 101, 102, 103}, whole - {100, 101, 102, 103},
                                      whole - {100, 101, 102, 103, 104}]
    assert short[20:] in kept[1][107] and short[20:-20] not in kept[2][107] and short[20:-20] not in kept[2][108]
    assert shared[20:] in kept[1][105] and shared[20:] not in kept[2][105] and kept[2][1] == rows[1][1]
    got = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in got} == set(kept[-1]) and all(r.n_pieces == len(r.pieces) > 0 for r in got)


def test_run_keeps_most_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.6 * docs < corpus_pipeline.run(spark, folder).count() < docs
