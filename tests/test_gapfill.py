import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climgrid import session
from climgrid.operators import gapfill as G
from climgrid.operators.batches import group_starts, map_sorted_groups
from climgrid.operators.triangulation import delaunay_interpolate, edge_components

SCHEMA = ("rcp string, model string, member string, year int, day int, i int, j int, "
          "lat double, lon double, tas double, tasmin double, tasmax double")

PLANE_HOLES = [(2, 3), (1, 8), (2, 8), (2, 9), (1, 14), (2, 15), (1, 20), (1, 21), (2, 20),
               (2, 21), (2, 29), (0, 0)]


def plane(i, j, day):
    return 270 + 0.5 * i + 0.25 * j + day


def build(spark, holes, value=plane, days=(1, 2), hole_values=(None, float("nan"), 1e30)):
    rows = []
    for day in days:
        for i in range(5):
            for j in range(30):
                v = value(i, j, day)
                if (i, j) in holes:
                    v = hole_values[(i + j + day) % len(hole_values)]
                rows.append(("historical", "m", "r1", 1996, day, i, j, 80.125 + 0.25 * i,
                             100.125 + 0.25 * j, v, 260.0, 300.0))
    return spark.createDataFrame(rows, SCHEMA)


def test_plane_is_restored_and_corner_stays_empty(spark):
    df = build(spark, PLANE_HOLES)
    fills = G.fill_holes(df, variables=["tas"]).collect()
    assert len(fills) == 2 * len(PLANE_HOLES)
    for r in fills:
        if (r["i"], r["j"]) == (0, 0):
            assert r["value"] is None and not r["filled"]
        else:
            assert r["filled"]
            assert r["value"] == pytest.approx(plane(r["i"], r["j"], r["day"]), abs=1e-9)


def test_patches_follow_edges_only(spark):
    holes = G.find_holes(build(spark, PLANE_HOLES, days=(1,)), variables=["tas"])
    labels = {(r["i"], r["j"]): (r["patch_id"], r["n_holes"])
              for r in G.label_patches(holes).collect()}
    assert labels[(1, 8)] == labels[(2, 8)] == labels[(2, 9)] == (100008, 3)
    assert labels[(1, 14)] != labels[(2, 15)]
    assert labels[(2, 21)] == (100020, 4)
    assert len({p for p, _ in labels.values()}) == 7


def test_lone_hole_takes_west_east_mean(spark):
    def curved(i, j, day):
        return 250.0 + 3.0 * i * i + 0.5 * j ** 3

    df = build(spark, [(2, 3)], value=curved, days=(1,))
    r = G.fill_holes(df, variables=["tas"]).first()
    assert r["value"] == pytest.approx((curved(2, 2, 1) + curved(2, 4, 1)) / 2)


def test_polar_cells_are_not_holes(spark):
    rows = [("historical", "m", "r1", 1996, 1, i, j, 84.625 + 0.25 * i, 10.125 + 0.25 * j,
             None if (i, j) == (2, 1) else 1.0, 1.0, 1.0) for i in range(4) for j in range(3)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert G.find_holes(df, variables=["tas"]).count() == 0


def test_each_mask_is_triangulated_once(spark):
    holes = [(2, 3), (2, 13), (1, 20), (2, 20)]  # two lone holes and a pair, on each of 40 days
    df = build(spark, holes, days=range(1, 41))
    patches = G.label_patches(G.find_holes(df, variables=["tas"]))
    packed = G.pack_patches(patches, G.patch_donors(G.patch_bounds(patches), df, variables=["tas"]))
    weights = G.mask_weights(packed)
    assert packed.count() == 120 and weights.count() == 2
    assert {r["mask"] for r in packed.collect()} == {r["mask"] for r in weights.collect()}
    filled = G.fill_patches(packed, weights).collect()
    assert len(filled) == 160 and all(r["value"] == pytest.approx(plane(r["i"], r["j"], r["day"]), abs=1e-9) for r in filled)


def test_filling_keeps_valid_cells_and_stays_in_range(spark):
    rng = np.random.default_rng(3)
    field = rng.uniform(250, 300, size=(5, 30))
    holes = [(2, 3), (1, 8), (2, 8), (3, 17)]
    df = build(spark, holes, value=lambda i, j, d: float(field[i, j]), days=(1,))
    masked = G.long_values(df, variables=["tas"])
    filled = G.apply_fills(df, G.fill_holes(df, variables=["tas"]), variables=["tas"])
    before = {(r["i"], r["j"]): r["value"] for r in masked.collect()}
    after = {(r["i"], r["j"]): r["tas"] for r in filled.collect()}
    for cell, v in before.items():
        if v is not None:
            assert after[cell] == v
        else:
            assert field.min() <= after[cell] <= field.max()


def test_holes_of_a_large_table_are_filled_by_more_tasks(spark, monkeypatch):
    df = session.stage(build(spark, [(2, 3), (1, 8), (2, 8)], days=range(1, 41)))
    fills = G.fill_holes(df, variables=["tas"]).localCheckpoint()
    few = G.apply_fills(df, fills, variables=["tas"])
    monkeypatch.setattr(session, "SORTED_ROWS", 100)  # 6000 rows: 60 tasks
    many = G.apply_fills(df, fills, variables=["tas"])
    assert sorted(many.collect()) == sorted(few.collect())
    holes = (F.col("i") == 2) & (F.col("j") == 3) | (F.col("j") == 8) & F.col("i").isin(1, 2)
    assert many.where(holes).select(F.spark_partition_id()).distinct().count() > 8


def test_holes_are_filled_a_few_patches_at_a_time(spark):
    df = build(spark, [(2, 3), (2, 13), (2, 14), (1, 20)], days=range(1, 101))
    patches = G.label_patches(G.find_holes(df, variables=["tas"]))
    packed = G.pack_patches(patches, G.patch_donors(G.patch_bounds(patches), df, variables=["tas"]))
    [batch] = packed.join(G.mask_weights(packed), "mask").toArrow().combine_chunks().to_batches()
    parts = [part.num_rows for part in G.filled_holes(iter([batch]), ["day", "variable"])]
    assert batch.num_rows == 300 and sum(parts) == 400 and max(parts) <= 2 * G.FILLED_PATCHES


def bfs_components(cells):
    cells = set(cells)
    label, k = {}, 0
    for c in sorted(cells):
        if c in label:
            continue
        stack = [c]
        label[c] = k
        while stack:
            i, j = stack.pop()
            for n in ((i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)):
                if n in cells and n not in label:
                    label[n] = k
                    stack.append(n)
        k += 1
    return label


@settings(max_examples=60, deadline=None)
@given(st.sets(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=60))
def test_edge_components_match_search(cells):
    cells = sorted(cells)
    i = np.array([c[0] for c in cells])
    j = np.array([c[1] for c in cells])
    comp = edge_components(i, j)
    ref = bfs_components(cells)
    pairs = {}
    for c, k in zip(cells, comp):
        pairs.setdefault(ref[c], set()).add(int(k))
    assert all(len(v) == 1 for v in pairs.values())
    assert len({next(iter(v)) for v in pairs.values()}) == len(pairs)


def test_interpolation_outside_hull_is_nan():
    dx = np.array([0, 2, 0]) * 2 + 1
    dy = np.array([0, 0, 2]) * 2 + 1
    out = delaunay_interpolate(np.array([9, 3]), np.array([9, 3]), dx, dy,
                               np.array([0, 0, 2]), np.array([0, 2, 0]), np.array([1.0, 2.0, 3.0]))
    assert np.isnan(out[0]) and not np.isnan(out[1])


BOUNDS = ("rcp string, model string, member string, year int, day int, variable string, "
          "patch_id bigint, lat_min double, lat_max double, lon_min double, lon_max double")


def test_donors_of_an_ordinary_box_include_its_bounds(spark):
    bounds = spark.createDataFrame(
        [("historical", "m", "r1", 1996, 1, "tas", 3, 80.125, 80.625, 101.875, 102.375)], BOUNDS)
    pts = sorted((r["lat"], r["lon"]) for r in G.patch_donors(bounds, build(spark, []), variables=["tas"]).collect())
    assert pts == sorted((80.125 + 0.25 * a, 101.875 + 0.25 * b)
                         for a in range(3) for b in range(3))


def test_box_across_the_stored_seam_takes_the_file_longitudes(spark):
    # A file stored west to east across 180: lon 179.625, 179.875, -179.875, -179.625.
    lons = [179.625, 179.875, -179.875, -179.625]
    rows = [("historical", "m", "r1", 1996, 1, i, j, 59.875 + 0.25 * i, lon, 270.0, 260.0, 280.0)
            for i in range(3) for j, lon in enumerate(lons)]
    grid = spark.createDataFrame(rows, SCHEMA)
    # Holes at j = 1 and 2 give a box from -180.125 to 180.125.
    bounds = spark.createDataFrame(
        [("historical", "m", "r1", 1996, 1, "tas", 1, 59.875, 60.375, -180.125, 180.125)],
        BOUNDS)
    pts = sorted((r["lat"], r["lon"]) for r in G.patch_donors(bounds, grid, variables=["tas"]).collect())
    assert pts == sorted((lat, lon) for lat in (59.875, 60.125, 60.375) for lon in lons)


def test_donors_of_boxes_of_all_widths_equal_a_search(spark):
    rng = np.random.default_rng(8)
    cells = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 400).round(3), rng.uniform(-180, 360, 400).round(3))]
    grid = spark.createDataFrame([("historical", "m", "r1", 1996, 1, k, k, *c, None if k % 9 == 0 else 1.0, 1.0, 1.0)
                                  for k, c in enumerate(cells)], SCHEMA)
    boxes = []
    for k, width in enumerate([0.5, 3.0, 40.0, 179.5, 180.5, 361.0]):
        lat, lon = float(rng.uniform(-90, 0)), float(rng.uniform(-180, -1))
        boxes.append(("historical", "m", "r1", 1996, 1, "tas", k, lat, lat + width / 2, lon, lon + width))
    got = {(r["patch_id"], r["i"]) for r in G.patch_donors(spark.createDataFrame(boxes, BOUNDS), grid, variables=["tas"]).collect()}
    assert got == {(b[6], k) for b in boxes for k, (lat, lon) in enumerate(cells)
                   if k % 9 and b[7] <= lat <= b[8] and b[9] <= lon <= b[10]} and len(got) > 300


def test_donors_exclude_holes_and_other_variables(spark):
    df = build(spark, [(2, 3)], days=(1,), hole_values=(None,))
    holes = G.find_holes(df, variables=["tas"])
    bounds = G.patch_bounds(G.label_patches(holes))
    donors = G.patch_donors(bounds, df, variables=["tas"]).collect()
    cells = sorted((r["i"], r["j"]) for r in donors)
    assert cells == sorted((i, j) for i in (1, 2, 3) for j in (2, 3, 4) if (i, j) != (2, 3))
    assert all(r["variable"] == "tas" and r["value"] == plane(r["i"], r["j"], 1) for r in donors)


def inside_circle(p, q, r, s, height):
    """Sign of the lifted orientation of four points, by plain integers."""
    rows = [(a[0] - s[0], a[1] - s[1], height(a) - height(s)) for a in (p, q, r)]
    (a, b, c), (d, e, f), (g, h, i) = rows
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def full_enumeration(holes, donors, values):
    """Test every triple of donors against every donor; points are (x, y, i, j)."""
    heights = (lambda p: p[0] ** 2 + p[1] ** 2, lambda p: p[2] ** 2 + p[3] ** 2, lambda p: p[2] ** 2, lambda p: p[2] * p[3])
    turn = lambda p, q, r: (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    out = [np.nan] * len(holes)
    for t in combinations(range(len(donors)), 3):
        p, q, r = (donors[k] for k in t)
        area = turn(p, q, r)
        if area < 0:
            t, (q, r), area = (t[0], t[2], t[1]), (r, q), -area
        if area == 0:
            continue
        inside = [k for k, h in enumerate(holes) if min(turn(h, q, r), turn(p, h, r), turn(p, q, h)) >= 0]
        if not inside or any(next((v for h in heights if (v := inside_circle(p, q, r, s, h))), 0) > 0 for s in donors):
            continue
        for k in inside:
            h = holes[k]
            out[k] = (turn(h, q, r) * values[t[0]] + turn(p, h, r) * values[t[1]] + turn(p, q, h) * values[t[2]]) / area
    return out


def test_interpolation_equals_full_enumeration():
    rng = np.random.default_rng(7)
    for _ in range(25):
        h, w = rng.integers(3, 7), rng.integers(3, 7)
        ii, jj = (a.ravel() for a in np.meshgrid(np.arange(h), np.arange(w), indexing="ij"))
        hole = rng.random(len(ii)) < rng.uniform(0.2, 0.7)
        if not hole.any() or (~hole).sum() < 3:
            continue
        x, y, v, d = 2 * jj + 801, 2 * ii + 481, rng.normal(size=len(ii)), ~hole
        got = delaunay_interpolate(x[hole], y[hole], x[d], y[d], ii[d], jj[d], v[d])
        points = list(zip(x.tolist(), y.tolist(), ii.tolist(), jj.tolist()))
        expected = full_enumeration([p for p, m in zip(points, hole) if m], [p for p, m in zip(points, hole) if not m], v[d])
        np.testing.assert_allclose(got, expected, rtol=0, atol=1e-9)


@pytest.mark.parametrize("side, seconds", [(40, 0.5), (300, 30)])
def test_solid_holes_of_any_size_are_filled(side, seconds):
    i, j = (a.ravel() for a in np.mgrid[0:side + 2, 0:side + 2])
    ring = (i % (side + 1) == 0) | (j % (side + 1) == 0)
    began = time.process_time()
    got = delaunay_interpolate(2 * j[~ring] + 1, 2 * i[~ring] + 1, 2 * j[ring] + 1, 2 * i[ring] + 1, i[ring], j[ring], 3.0 * i[ring] + j[ring])
    assert time.process_time() - began < seconds
    np.testing.assert_allclose(got, 3.0 * i[~ring] + j[~ring])


def shore(mask):
    """Fill ``mask`` (True: hole) from a plane; returns the greatest error and the seconds taken."""
    i, j = (a.ravel() for a in np.mgrid[0:mask.shape[0], 0:mask.shape[1]])
    hole = mask.ravel()
    began = time.process_time()
    got = delaunay_interpolate(2 * j[hole] + 1, 2 * i[hole] + 1, 2 * j[~hole] + 1, 2 * i[~hole] + 1, i[~hole], j[~hole],
                               3.0 * i[~hole] + j[~hole])
    return np.nanmax(np.abs(got - 3.0 * i[hole] - j[hole])), np.isnan(got).sum(), time.process_time() - began


def test_a_ring_of_water_around_land_is_filled_fast():
    i, j = np.mgrid[-81:81, -81:81]
    error, empty, seconds = shore((np.hypot(i, j) < 78) & (np.hypot(i, j) > 55))
    assert error < 1e-9 and empty == 0 and seconds < 10


def test_an_ocean_with_coasts_and_islands_is_filled():
    rng = np.random.default_rng(2)
    i, j = np.mgrid[0:360, 0:720]
    height = sum(np.cos(i * a + p) * np.cos(j * b + q) for a, b, p, q in rng.uniform(0.01, 0.12, (12, 4)) * [1, 1, 60, 60])
    water = height > -0.8
    water[[0, -1]] = water[:, [0, -1]] = False
    error, empty, seconds = shore(water)
    assert error < 1e-9 and empty == 0 and seconds < 60


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_groups_stay_whole_over_batches_of_any_size(spark, size):
    rows = [(k, n) for k, count in enumerate([1, 7, 2, 2, 30, 1]) for n in range(count)]

    def sums(t):
        starts = group_starts(t, ["k"])
        return pa.table({"k": t.column("k").take(pa.array(starts[:-1])), "n": pa.array(np.add.reduceat(t.column("n").to_numpy(), starts[:-1]))})

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
        got = map_sorted_groups(spark.createDataFrame(rows, schema), ["k"], sums, schema).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, got)) == [(k, c * (c - 1) // 2) for k, c in enumerate([1, 7, 2, 2, 30, 1])]
