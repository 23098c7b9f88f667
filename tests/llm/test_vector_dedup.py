import numpy as np
import pyarrow as pa

from climgrid.llm import vector_dedup
from climgrid.llm.vector_dedup import link_vectors, near_duplicate_vectors


def brute_force(rows, cosine=0.95):
    """Compare every vector with every other."""
    good = {}
    for i, v in rows:
        v = np.array([] if v is None else v, float)
        if len(v) and np.isfinite(v).all() and v.any():
            good[i] = v / np.sqrt(v @ v)
    ids = sorted(good)
    near = {a: {b for b in ids if b != a and len(good[a]) == len(good[b]) and good[a] @ good[b] >= cosine} for a in ids}
    root = {}
    for i in sorted(i for i, _ in rows):
        stack = [] if i in root else [i]
        while stack:
            k = stack.pop()
            if k not in root:
                root[k] = i
                stack += near.get(k, ())
    return {(i, len(near.get(i, ())), root[i], root[i] == i) for i, _ in rows}


def test_links_equal_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    rows = [(k + 3, (centres[rng.integers(40)] + rng.normal(size=24) * rng.choice([0, 0.1, 0.3])).tolist()) for k in range(600)]
    rows += [(700, None), (701, [0.0] * 24), (702, [float("nan")] + [1.0] * 23), (703, [None] + [1.0] * 23), (704, [1.0, 2.0]),
             (705, [2.0, 4.0]), (706, []), (707, [float("inf")] * 24)]
    got = {tuple(r) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == brute_force(rows)


def test_whole_table_equals_brute_force(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in near_duplicate_vectors(spark, f"{data_dir}/sf0.1").collect()} == brute_force(rows)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_more_vectors_of_one_direction_than_16_bits_count():
    n = 70_000
    sizes = np.linspace(1, 2, n)[:, None] * np.array([[0.6, 0.8]])
    table = pa.table({"id": np.arange(n), "copies": np.ones(n, np.int64), "side": np.where(np.arange(n) < 5, 0, 1), "before": [[]] * n,
                      "data": [v.tobytes() for v in sizes]})
    found = vector_dedup._compare(0.95)(table)
    assert found["n_links"].to_pylist() == [n - 5] * 5 + [5] * (n - 5) and set(found["other"].to_pylist()) == {0}


def test_near_vectors_share_a_cell_and_others_rarely_do():
    rng = np.random.default_rng(8)
    planes, tables = vector_dedup.planes_and_tables(100_000, 0.95)
    a, other, noise = (rng.normal(size=(3000, 64)) for _ in range(3))
    a, noise = a / np.linalg.norm(a, axis=1, keepdims=True), noise - (noise * a).sum(1, keepdims=True) / (a * a).sum(1, keepdims=True) * a
    near = 0.95 * a + np.sqrt(1 - 0.95**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    cells = [np.array(next(vector_dedup._cells(planes, tables)(iter([pa.record_batch({"data": [v.tobytes() for v in x]})])))["cells"].to_pylist())
             for x in (a, near, other)]
    assert (cells[0] == cells[1]).any(axis=1).mean() > 0.998
    assert (cells[0] == cells[2]).mean() < 4 / 2**planes
