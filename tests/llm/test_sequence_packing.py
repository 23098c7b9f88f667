import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from climgrid.llm.packing_plan import best_configuration, plan_packing
from climgrid.llm.sequence_packing import pack_documents, packed_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, packed, room):
    """Every text's ids stand in its pieces, cut only where they must be, and sequences have neither gaps nor too many ids."""
    tokenizer = Tokenizer.from_file(FILE)
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc_id, k, at, len(ids[at:at + room]), zlib.crc32(np.array(ids[at:at + room], "<u4").tobytes()))
                     for k, at in enumerate(range(0, len(ids), room))]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r)[:5] for r in packed), key=key) == sorted(expected, key=key)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= room
    return len(sequences), -(-sum(r.length for r in packed) // room)


def test_odd_texts_keep_their_ids(spark):
    rng = random.Random(1)
    words = ["It's", "naïve", "ΣΑΣ", "don't", "été", "12,5", "漢字かな", "a b", "x\x1cy", "<|endoftext|>", "🙂🙂", "A B", "q" * 90]
    texts = [None, "", " \t\n", *words, "word " * 500, "x" * 3000]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 40))) + rng.choice(["", "\r\n", "\x0b "]) for _ in range(150)]
    docs = [*enumerate(texts), (3, texts[3]), (3, texts[3]), (None, "no id")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, length int, id string")
    used, least = check(docs, pack_documents(table, FILE, room=64).collect(), 64)
    assert used <= 1.05 * least + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_one_length_for_all(spark):
    packed = pack_documents(spark.range(1000).selectExpr("id doc_id", "'one two three' text"), FILE, room=10).collect()
    assert len({r.sequence_id for r in packed}) == 500 and {r.offset for r in packed} == {0, 4}


def test_whole_table(spark, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    used, least = check(docs, [r for r in packed_documents(spark, folder).withColumnRenamed("doc_id", "id").collect()], 4096)
    assert used <= 1.01 * least + 1


def best_fit_decreasing(lengths, room):
    rest = []
    for n in sorted(lengths, reverse=True):
        k = min((k for k, r in enumerate(rest) if r >= n), key=rest.__getitem__, default=None)
        if k is None:
            rest.append(room - n)
        else:
            rest[k] -= n
    return len(rest)


@pytest.mark.parametrize("low, high, gain", [(1200, 1500, 0.93), (600, 900, 0.97), (1, 60, 1), (4096, 4096, 1), (20, 4000, 1.01)])
def test_plan_is_no_worse_than_best_fit(low, high, gain):
    lengths = np.random.default_rng(5).integers(low, high + 1, 1500)
    plan = plan_packing(np.bincount(lengths, minlength=4097))
    assert len(lengths) and plan.sequences <= gain * best_fit_decreasing(lengths.tolist(), 4096) + 1


def test_knapsack_equals_all_combinations():
    rng = np.random.default_rng(2)
    for _ in range(20):
        price = np.where(rng.random(25) < 0.4, rng.random(25), 0)
        price[0] = 0
        best = np.zeros(25)
        for room in range(1, 25):
            best[room] = max([best[room - 1], *(price[s] + best[room - s] for s in range(1, room + 1))])
        take = best_configuration(price)
        assert take @ np.arange(25) <= 24 and take @ price == pytest.approx(best[24])
