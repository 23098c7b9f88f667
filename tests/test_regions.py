import pytest

from climgrid.operators import regions as R

VALUES = "lat double, lon double, k string, value double"
WEIGHTS = "lat double, lon double, hierid string, ISO string, areawt double, popwt double"


def regional(spark, values, weights, weight="areawt", renormalize=False):
    v = spark.createDataFrame(values, VALUES)
    w = spark.createDataFrame(weights, WEIGHTS)
    wl = R.level_weights(w, [("hierid", weight)])
    out = R.weighted_region_mean(v, wl, ["k"], renormalize=renormalize)
    return {r["region"]: r["value"] for r in out.collect()}


def test_weighted_mean_basic(spark):
    out = regional(spark, [(1.0, 1.0, "a", 10.0), (1.0, 2.0, "a", 20.0)],
                   [(1.0, 1.0, "R", "C", 1.0, None), (1.0, 2.0, "R", "C", 3.0, None)])
    assert out["R"] == pytest.approx(17.5)


def test_missing_value_keeps_weight(spark):
    vals = [(1.0, 1.0, "a", 10.0), (1.0, 2.0, "a", None)]
    ws = [(1.0, 1.0, "R", "C", 1.0, None), (1.0, 2.0, "R", "C", 3.0, None)]
    assert regional(spark, vals, ws)["R"] == pytest.approx(2.5)
    assert regional(spark, vals, ws, renormalize=True)["R"] == pytest.approx(10.0)


def test_all_missing_gives_zero_or_null(spark):
    vals = [(1.0, 1.0, "a", None)]
    ws = [(1.0, 1.0, "R", "C", 1.0, None)]
    assert regional(spark, vals, ws)["R"] == 0.0
    assert regional(spark, vals, ws, renormalize=True)["R"] is None


def test_repeated_segments_count_twice(spark):
    vals = [(1.0, 1.0, "a", 10.0), (1.0, 2.0, "a", 20.0)]
    ws = [(1.0, 1.0, "R", "C", 1.0, None), (1.0, 1.0, "R", "C", 1.0, None),
          (1.0, 2.0, "R", "C", 3.0, None)]
    assert regional(spark, vals, ws)["R"] == pytest.approx(16.0)
    dedup = [tuple(r) for r in R.distinct_weights(spark.createDataFrame(ws, WEIGHTS)).collect()]
    assert regional(spark, vals, dedup)["R"] == pytest.approx(17.5)


def test_zero_weight_sum_is_null(spark):
    vals = [(1.0, 1.0, "a", 10.0), (1.0, 2.0, "a", 20.0)]
    ws = [(1.0, 1.0, "R", "C", 1.0, 0.0), (1.0, 2.0, "R", "C", 3.0, 0.0)]
    assert regional(spark, vals, ws, weight="popwt")["R"] is None


def test_scaling_weights_changes_nothing(spark):
    vals = [(1.0, 1.0, "a", 10.0), (1.0, 2.0, "a", 20.0), (1.0, 3.0, "a", None)]
    ws = [(1.0, 1.0, "R", "C", 1.0, None), (1.0, 2.0, "R", "C", 3.0, None),
          (1.0, 3.0, "R", "C", 2.0, None)]
    scaled = [(a, b, c, d, e * 7.0, f) for a, b, c, d, e, f in ws]
    assert regional(spark, vals, ws)["R"] == pytest.approx(regional(spark, vals, scaled)["R"])


def test_backup_weight_scopes(spark):
    w = spark.createDataFrame([(1.0, 1.0, "A", "C", 1.0, 0.0), (1.0, 2.0, "A", "C", 3.0, 0.0),
                               (2.0, 1.0, "B", "C", 1.0, 0.0), (2.0, 2.0, "B", "C", 3.0, 1.0),
                               (3.0, 1.0, "B", "C", 5.0, None)], WEIGHTS)
    out = {(r["lat"], r["lon"]): (r["w_segment"], r["w_region"])
           for r in R.backup_weight(w).collect()}
    assert out[(1.0, 1.0)] == (1.0, 1.0) and out[(1.0, 2.0)] == (3.0, 3.0)
    assert out[(2.0, 1.0)] == (1.0, 0.0) and out[(2.0, 2.0)] == (1.0, 1.0)
    assert out[(3.0, 1.0)] == (5.0, None)


def test_clip_and_unmatched(spark):
    cells = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (2.0, 1.0)], "lat double, lon double")
    w = spark.createDataFrame([(1.0, 1.0, "A", "C", 1.0, None), (2.0, 2.0, "A", "C", 1.0, None),
                               (9.0, 1.0, "A", "C", 1.0, None)], WEIGHTS)
    clipped = sorted((r["lat"], r["lon"]) for r in R.clip_weights(w, cells).collect())
    assert clipped == [(1.0, 1.0), (2.0, 2.0)]
    unmatched = sorted((r["lat"], r["lon"]) for r in R.unmatched_segments(w, cells).collect())
    assert unmatched == [(2.0, 2.0), (9.0, 1.0)]
    with pytest.raises(ValueError):
        R.require_matched(w, cells)


def test_all_rows_off_the_grid_are_named(spark):
    w = spark.createDataFrame([(float(k), 0.5, f"R{k}") for k in range(15)], "lat double, lon double, hierid string")
    with pytest.raises(ValueError, match="^12 weights rows .*'R3'") as error:
        R.require_matched(w, w.where("lat < 3"))
    folder = str(error.value).split(" listed in ")[1].split(": [")[0]
    assert {r["hierid"] for r in spark.read.parquet(folder).collect()} == {f"R{k}" for k in range(3, 15)}
    R.require_matched(w, w)
