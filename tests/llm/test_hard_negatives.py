import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from climgrid.llm import hard_negatives
from climgrid.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, anchor_id int"


def brute_force(rows, step):
    good = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in good if i % step == 0):
        label, vector = good[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in good.items() if len(v) == len(vector))
        for best, positive, _ in [s for s in scores if s[2] == label and s[1] != a][:5]:
            near = [s for s in scores if s[2] != label and 30 * -best <= -100 * s[0] <= 90 * -best][:10]
            out |= {(a, positive, k, i, -best, -score) for k, (score, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block", [40, 5000])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block // 5)
    monkeypatch.setattr(hard_negatives, "BLOCKS_PER_TASK", 3)
    rng = np.random.default_rng(4)
    # Few different values, so that many scores tie; some vectors are opposite or zero.
    rows = [(k, int(rng.integers(4)), (rng.integers(-1, 3, 6) / 4).tolist()) for k in range(500)]
    rows += [(k, 1, [0.5] * 6) for k in range(500, 600)]
    rows += [(600, None, [1.0] * 6), (603, 1, None), (606, 1, []), (609, 1, [math.nan] * 6), (612, 2, [math.inf] * 6), (615, 2, [None] * 6),
             (618, 1, [1.0, 2.0]), (619, 1, [1.0, 2.5]), (620, 2, [1.0, 0.5]), (None, 1, [1.0] * 6), (621, 9, [1.0] * 6), (624, 3, [0.0] * 6)]
    table = spark.createDataFrame([(*r, "x", 0) for r in [*rows, rows[0], rows[1]]], SCHEMA)
    got = mine_hard_negatives(table, F.col("vec_id") % 3 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(rows, 3)


def test_no_anchors_or_no_rows(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "", 0)], SCHEMA)
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_components_too_large_for_exact_scores_raise(spark):
    with pytest.raises(Exception, match="too large for exact sums"):
        mine_hard_negatives(spark.createDataFrame([(1, 1, [1e30], "", 0)], SCHEMA), F.lit(True)).collect()
