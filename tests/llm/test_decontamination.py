import random

import numpy as np

from climgrid.llm.decontamination import BenchmarkIndex, benchmark_leaks, contaminated_documents


def test_search_finds_what_full_scoring_finds():
    rng = random.Random(2)
    words = [f"t{k}" for k in range(60)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(8, 30))), "") for k in range(200)]
    index = BenchmarkIndex(items, min_words=1)
    for threshold in (0.2, 0.4, 0.7):
        queries = [np.array(sorted(rng.sample(range(len(index.terms)), rng.randint(0, 40))), int) for _ in range(60)]
        expected = {}
        for q, terms in enumerate(queries):
            _, items_, impacts = index.postings.of(terms)
            scores = np.bincount(items_, impacts, len(items))
            expected |= {(q, int(k)): scores[k] for k in np.flatnonzero(scores >= threshold)}
        passages = np.repeat(np.arange(60), [len(q) for q in queries])
        got = {(q, k): s for q, k, s in index.search(passages, np.concatenate(queries), 60, threshold)}
        assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_planted_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(k, text(rng.randint(8, 50)), text(rng.randint(1, 4))) for k in range(40)]
    docs = [(k, text(rng.choice([3, 100, 3000]))) for k in range(100)]
    docs += [(1000 + k, f"{text(rng.randint(0, 400))}, {q.upper()}; {a}! {text(rng.randint(0, 400))}") for k, q, a in items]
    docs += [(2000 + k, f"{text(50)} {q}") for k, q, _ in items]  # without the answer
    docs += [(3000, None), (3001, "")]
    rows = [*items, (None, text(20), "x"), (90, None, None), (91, "too short", None)]
    got = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(rows, "item_id long, question string, answer string"))
    assert {(r.id, r.item_id) for r in got.collect()} == {(1000 + k, k) for k, _, _ in items}
    none = spark.createDataFrame([], "item_id long, question string, answer string")
    assert contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), none).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up questions and texts.
    items = [(1, "Capital of Peru?", "Lima"), (2, "中国的首都是哪个城市？", "北京"), (3, "水是什么？", None), (4, "?", "")]
    docs = [(1, "He asked: capital of Peru? Answer: Lima. " + "and so on " * 40), (2, "Lima is the capital, of Peru they said"),
            (3, "今天天气很好。中国的首都是哪个城市？北京。我们去公园。"), (4, "我问水是什么？他笑了。"), (5, "什么是水？他笑了。"), (6, "?")]
    got = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert sorted((r.id, r.item_id) for r in got.collect()) == [(1, 1), (3, 2), (4, 3)]


def test_every_verbatim_item_of_the_tables_is_found(spark, folder):
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    verbatim = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text}
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, folder).collect()}
    assert verbatim and verbatim <= got
    assert len(got) <= 2 * len(verbatim)
