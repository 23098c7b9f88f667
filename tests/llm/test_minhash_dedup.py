import random

import numpy as np

from climgrid.llm import minhash_dedup
from climgrid.llm.minhash_dedup import minhash_components, near_duplicate_documents

SPACES = " \t\n\r\x0b\x0c"


def shingles(text, n):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in SPACES:
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def brute_force(docs, n, percent=80):
    """Components by comparing every pair of shingle sets."""
    sets = {i: shingles(t, n) for i, t in docs}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    docs = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(30, 200))]
        for _ in range(rng.randint(1, 12)):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            docs.append((len(docs) + 5, rng.choice(SPACES).join(copy)))
    docs += [(1, None), (2, ""), (3, " \n"), (900, "Two words"), (901, "two\tWORDS"), (902, "é É"), (903, "É é"),
             (904, "x " * 30000), (905, "x x x x x")]
    got = minhash_components(spark.createDataFrame(docs, "doc_id long, text string"), words=5)
    assert {tuple(r) for r in got.collect()} == brute_force(docs, 5)


def test_empty_table_null_ids_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert minhash_components(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f", 1), (4, "a b c d e f", 2), (4, "a b c d e f", 3)],
                                 "doc_id long, text string, component long")
    got = sorted((tuple(r) for r in minhash_components(docs).collect()), key=str)
    assert got == [(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, True)]


def test_whole_table_equals_brute_force(spark, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {tuple(r) for r in near_duplicate_documents(spark, folder).collect()} == brute_force(docs, 4)


def test_only_likely_pairs_are_compared(monkeypatch):
    """Sets that share 60% of their elements are all candidates of each other, but none is compared in full."""
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**63, 30, dtype=np.uint64)
    sets = [np.unique(np.concatenate((common, rng.integers(0, 2**63, 10, dtype=np.uint64)))) for _ in range(2000)]
    sets[70] = np.unique(np.concatenate((sets[60][:-1], sets[50][-1:])))
    compared = []
    monkeypatch.setattr(minhash_dedup, "_similar", lambda a, b, percent, real=minhash_dedup._similar: compared.append(1) or real(a, b, percent))
    labels = minhash_dedup.link_sets(sets, np.full(2000, 2), 80)
    assert labels[70] == labels[60] and len(set(labels)) == 1999
    assert len(compared) < 3 * len(sets)


def test_prefixes_miss_no_similar_set():
    rng = np.random.default_rng(2)
    for percent in (50, 80, 100):
        sets = [np.unique(rng.integers(0, 40, rng.integers(1, 60), dtype=np.uint64)) for _ in range(150)]
        prefixes = minhash_dedup.Prefixes(sets, percent)
        for k in range(len(sets)):
            found = set(prefixes.candidates(k).tolist())
            assert found >= {j for j in range(len(sets)) if minhash_dedup._similar(sets[k], sets[j], percent)}
