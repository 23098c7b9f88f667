import hashlib
import math
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from climgrid.llm.piece_codec import PieceCodec, decode_texts, encode_texts, encoded_documents, load_codec

WORDS = ["a", "b", "ab", "ba", "aba", " ", "  ", " a", " ab", " é", "é", "bab", "日本"]
PIECES = [None, *([None] * 256), *[w.encode() for w in WORDS]]
SCORES = np.array([0.0] * 257 + [-1.5, -2, -2.25, -2.5, -3, -2, -3, -2, -3.5, -4, -3, -3.75, -5])
SMALL = PieceCodec(PIECES, SCORES, np.arange(1, 257))


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def roundtrip(codec, texts):
    data = [t.encode() for t in texts]
    offsets = np.concatenate(([0], np.cumsum([len(d) for d in data]))).astype(int)
    ids, begin = codec.encode(np.frombuffer(b"".join(data), np.uint8), offsets)
    back, places = codec.decode(ids, begin)
    return [ids[a:b] for a, b in zip(begin[:-1], begin[1:], strict=True)], [
        bytes(back[a:b]).decode() for a, b in zip(places[:-1], places[1:], strict=True)]


def best_sum(text):
    """The best sum of scores over all ways to cut ``text``, character by character."""
    text = " " + text
    best = [0.0] + [-math.inf] * len(text)
    table = dict(zip(WORDS, SCORES[257:], strict=True))
    for end in range(1, len(text) + 1):
        for start in range(end):
            score = table.get(text[start:end], -math.inf)
            if end == start + 1:
                score = max(score, SMALL.missing)
            best[end] = max(best[end], best[start] + score)
    return best[-1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab é日本x\n▁", max_size=14), max_size=6))
def test_encoding_is_optimal_and_decoding_exact(texts):
    ids, back = roundtrip(SMALL, texts)
    assert back == texts
    for text, own in zip(texts, ids, strict=True):
        if text:
            score, k = 0.0, 0
            while k < len(own):
                if own[k] > 256:
                    score, k = score + SCORES[own[k]], k + 1
                else:  # all bytes of one character
                    first = own[k] - 1
                    score, k = score + SMALL.missing, k + (1 if first < 128 else 2 if first < 224 else 3 if first < 240 else 4)
            assert math.isclose(score, best_sum(text))


def test_real_vocabulary_gives_back_every_text(spark, model_file, folder):
    docs = [(1, None), (2, ""), (3, " "), (4, "  two  spaces "), (5, "emoji 🙂 and ▁ and \x00 and \n\n"), (6, "x" * 3000), (7, "a b " * 20000)]
    got = decode_texts(encode_texts(spark.createDataFrame(docs, "doc_id long, text string"), model_file), model_file)
    assert {r.id: r.text for r in got.collect()} == {k: t or "" for k, t in docs}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = encoded_documents(spark, folder, model_file).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()}
    assert sum(r.n_pieces for r in rows) < sum(len(t) for t in texts.values()) / 2


def test_common_words_are_one_piece(model_file):
    codec = load_codec(model_file)
    ids, _ = roundtrip(codec, ["the house is in the city"])
    assert len(ids[0]) == 6
