import hashlib
import random
from collections import Counter

import numpy as np

from climgrid.llm.suffix_dedup import multikey_order, remove_repeated_passages, repeated_passages
from climgrid.llm.textbytes import SpanHasher


def brute_force(docs, length):
    """Mark the bytes of every window that is counted more than once."""
    texts = {i: (t or "").encode() for i, t in docs}
    seen = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = set()
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(bool(x) and (k == 0 or not gone[k - 1]) for k, x in enumerate(gone))
        out.add((i, len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, x in zip(t, gone, strict=True) if not x)).hexdigest()))
    return out


def test_removal_equals_brute_force(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("ab cdé") for _ in range(n))
    shared = [text(n) for n in (35, 40, 41, 55, 80, 200)]
    docs = [(k, text(rng.randint(0, 90)) + rng.choice(shared)[rng.randint(0, 9):] + text(rng.randint(0, 60)) + rng.choice(shared))
            for k in range(150)]
    docs += [(200, None), (201, ""), (202, "a" * 39), (203, "z" * 500), (204, "xy" * 300), (205, "short"), (206, docs[0][1])]
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), length=40).drop("kept_text", "row")
    assert {tuple(r) for r in got.collect()} == brute_force(docs, 40)


def test_whole_table_equals_brute_force(spark, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = repeated_passages(spark, folder).collect()
    assert {tuple(r)[:-1] for r in got} == brute_force(docs, 400)
    assert all(hashlib.sha256(r["text"].encode()).hexdigest() == r["kept_sha256"] for r in got)


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "q" * 3 + "w" * 9, 0), (1, "q" * 3 + "w" * 9, 1), (None, "q" * 3 + "w" * 9, 2)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, start long"), length=12)
    assert sorted((r.id or 0, r.n_removed) for r in got.collect()) == [(0, 0), (1, 12), (1, 12)]


def test_different_texts_after_a_shared_passage_stay(spark):
    # Made-up letters: of many endings, take two whose hashes agree in the upper half, after a beginning
    # whose hash is so small that it names the whole text.
    data = np.random.default_rng(3).integers(97, 123, 300_000 * 20, dtype=np.uint8)
    at = np.arange(0, len(data), 20)
    hashes = SpanHasher(data)(at, at + 20)
    order = np.argsort(hashes)
    upper = hashes[order] >> np.uint64(32)
    near = int(np.flatnonzero(upper[1:] == upper[:-1])[0])
    begin, *ends = (data[at[k]:at[k] + 20].tobytes().decode() for k in (order[0], order[near], order[near + 1]))
    assert ends[0] != ends[1]
    docs = spark.createDataFrame([(k, begin + end) for k, end in enumerate(ends)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs, length=40).collect()] == [0, 0]


def test_multikey_order_sorts_like_tuples():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, 4, 300) for _ in range(3)]
    order = multikey_order(*keys)
    found = list(zip(*(k[order] for k in keys), strict=True))
    assert found == sorted(found)
