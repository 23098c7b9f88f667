"""Climate studies on small grids, against plain loops and values worked out by hand."""

import math
import random
from statistics import  stdev

import numpy as np
import pytest

from climgrid.operators import analogues as A
from climgrid.operators import events as E
from climgrid.operators import regrid as G
from climgrid.operators import warming as W
from climgrid.operators.components import connected_components
from pyspark.sql import functions as F

RUN = "rcp string, model string, member string, year int"


def test_warming_levels(spark):
    """A run that warms by 0.1 degrees a year is on average 1 degree warmer after half a year more than ten."""
    yearly = [("historical", "m", "r", y, 280.0) for y in range(1986, 2006)]
    yearly += [("rcp85", "m", "r", y, 280.0 + (y - 2020) / 10) for y in range(2020, 2060) if y != 2020]
    yearly += [("historical", "gap", "r", y, 280.0) for y in range(1986, 2005)] + [("rcp85", "gap", "r", y, 290.0) for y in range(2020, 2060)]
    got = W.warming_levels(spark.createDataFrame(yearly, RUN + ", temperature double"))
    found = {r.level: (r.model, r.first_year, round(r.warming, 9)) for r in got.collect()}
    # The mean of years y to y + 19 lies (y - 2020 + 9.5) / 10 above the past.
    assert found == {1.0: ("m", 2021, 1.05), 1.5: ("m", 2026, 1.55), 2.0: ("m", 2031, 2.05)}
    regional = spark.createDataFrame([("rcp85", "m", "r", y, "a", float(y)) for y in range(2020, 2060)], RUN + ", hierid string, hot double")
    assert {r.level: r.hot for r in W.regions_at_levels(got, regional, ["hot"]).collect()} == {1.0: 2030.5, 1.5: 2035.5, 2.0: 2040.5}
    cells = spark.createDataFrame([("a", "m", "r", 1, 0.0, 280.0), ("a", "m", "r", 1, 60.0, 283.0), ("a", "m", "r", 1, 80.0, None)],
                                  RUN + ", lat double, tas double")
    assert W.yearly_temperature(cells).first().temperature == pytest.approx(281)


def naive_events(spots):
    """Flood fill over (row, column, day) with 1440 columns round the globe."""
    left, out = dict(spots), []
    while left:
        todo, event = [next(iter(left))], {}
        while todo:
            r, c, d = spot = todo.pop()
            if spot in left:
                event[spot] = left.pop(spot)
                todo += [(r + 1, c, d), (r - 1, c, d), (r, (c + 1) % 1440, d), (r, (c - 1) % 1440, d), (r, c, d + 1), (r, c, d - 1)]
        first = min(d for _, _, d in event)
        place = min((r / 4 - 90 + 0.125, c / 4 - 180 + 0.125) for r, c, d in event if d == first)
        per_day = [d for _, _, d in event]
        out.append((first, *place, max(per_day), len(event), len({s[:2] for s in event}), max(map(per_day.count, per_day)), max(event.values())))
    return sorted(out)


def test_events_equal_a_flood_fill_across_tiles_and_the_meridian(spark):
    rng = random.Random(5)
    spots = {(r, c % 1440, d): 310 + rng.random() for r in range(28, 38) for c in range(-6, 7) for d in range(1, 7) if rng.random() < 0.33}
    spots |= {(r, c, 20): 309.0 for r in range(60, 70) for c in (29, 40)} | {(64, c, 20): 309.0 for c in range(29, 41)}
    rows = [("h", "m", "r", 1990, d, r / 4 - 90 + 0.125, c / 4 - 180 + 0.125, v) for (r, c, d), v in spots.items()]
    rows += [("h", "m", "r", 1991, 1, 1.125, 2.125, 320.0), ("h", "m", "r", 1991, 2, 1.125, 2.125, 300.0), ("h", "m", "r", 1991, 3, 1.125, 2.125, None)]
    days = spark.createDataFrame(rows, RUN + ", day int, lat double, lon double, tasmax double")
    got = E.heat_events(days, F.col("tasmax") > 305).collect()
    assert sorted(tuple(r)[4:] for r in got if r.year == 1990) == naive_events(spots)
    assert [tuple(r)[4:] for r in got if r.year == 1991] == [(1, 1.125, 2.125, 1, 1, 1, 1, 320.0)]
    assert E.heat_events(days, F.col("tasmax") > 400).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(50, 60)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys([*range(50, 60), 100], 50)}


def test_regridding_conserves_area_means(spark):
    lats, lons = [k / 4 + 0.125 for k in (-360, -359, 0, 1, 2, 3, 359)], [k / 4 + 0.125 for k in range(-720, 720)]
    rng = random.Random(3)
    cells = [(1, lat, lon, 280.0, None if rng.random() < 0.1 else rng.uniform(270, 300)) for lat in lats for lon in lons]
    got = G.regrid(spark.createDataFrame(cells, "day int, lat double, lon double, tas double, tasmax double"), ["tas", "tasmax"], ["day"]).collect()
    assert {r.lon for r in got} == {-180 + 0.625 * k for k in range(576)}
    assert {r.lat for r in got} == {-90.0, -89.5, 0.0, 0.5, 1.0, 90.0}
    assert all(r.tas == pytest.approx(280) for r in got)
    assert all(r.tas_share == pytest.approx(1) for r in got if r.lat in (-90.0, 0.5, 90.0))

    def area(lat, size):
        return math.sin(math.radians(min(lat + size / 2, 90))) - math.sin(math.radians(max(lat - size / 2, -90)))

    before = sum(v * area(lat, 0.25) * 0.25 for _, lat, _, _, v in cells if v is not None)
    after = sum(r.tasmax * r.tasmax_share * area(r.lat, 0.5) * 0.625 for r in got if r.tasmax is not None)
    assert after == pytest.approx(before)
    with pytest.raises(ValueError):
        G.Grid(lon=0.7)


def test_regridding_shuffles_each_cell_once(spark):
    cells = spark.createDataFrame([(1, 0.125, 0.125, 280.0)], "day int, lat double, lon double, tas double")
    plan = G.regrid(cells, ["tas"], ["day"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")  # the plan is printed from its last step


def test_analogues_equal_comparing_all_cells(spark, monkeypatch):
    monkeypatch.setattr(A, "LEAF_CELLS", 8)
    rng = np.random.default_rng(4)
    past, future = rng.normal(size=(300, 8)), rng.normal(size=(60, 8))
    past[200:] = past[:100]
    future[:5] = past[:5]
    spread = rng.uniform(0.1, 3, size=(60, 8))
    at, distance = A.nearest(past, future, spread)
    every = np.sqrt((((past[None] - future[:, None]) / spread[:, None]) ** 2).sum(axis=2))
    assert (at == every.argmin(axis=1)).all() and distance == pytest.approx(every.min(axis=1))
    rows = [("historical", "1986-2005", "m", "r", float(k), 0.5, past[k].tolist(), [0.0 if k == 7 else 1.0] * 8) for k in range(60)]
    rows += [("rcp85", "p", "m", "r", float(k), 0.5, future[k].tolist(), None) for k in range(60)]
    rows += [("rcp85", "p", "other", "r", 1.0, 0.5, future[0].tolist(), None)]
    known = spark.createDataFrame(rows, "rcp string, pername string, model string, member string, lat double, lon double, "
                                        "numbers array<double>, spread array<double>")
    monkeypatch.setattr(A, "TASK_CELLS", 25)
    got = {r.lat: (r.analogue_lat, r.distance) for r in A.climate_analogues(known).collect()}
    every = np.sqrt(((past[None, :60] - future[:, None]) ** 2).sum(axis=2))
    assert got == {float(k): (float(every[k].argmin()), pytest.approx(every[k].min())) for k in range(60) if k != 7}


def test_climates_need_whole_periods_and_all_numbers(spark):
    years = [("historical", "m", "r", y, 1.125, 2.125, *[float(y + k) for k in range(7)], 5.0) for y in (1990, 1991)]
    years += [("historical", "m", "r", 1990, 3.125, 2.125, *[1.0] * 7, None)]
    yearly = spark.createDataFrame(years, RUN + ", lat double, lon double, " + ", ".join(f"{n} double" for n in A.NUMBERS))
    periods = spark.createDataFrame([("a", "historical", [1990, 1991, 1991])], "pername string, rcp string, years array<int>")
    complete = spark.createDataFrame([("historical", "m", "r", "a")], "rcp string, model string, member string, pername string")
    row, = A.climates(yearly, periods, complete).collect()
    assert row.numbers == [1990.5 + k for k in range(7)] + [5.0]
    assert row.spread == pytest.approx([stdev([0, 1])] * 7 + [0.0])
