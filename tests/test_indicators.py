import pytest

from climgrid.operators import indicators as I
from climgrid.operators import periods as P

SCHEMA = ("rcp string, model string, member string, year int, lat double, lon double, "
          "month int, day int, tas double, tasmin double, tasmax double")


def grid(spark, rows):
    full = [("historical", "m", "r1", 1996, 80.125, 1.125, *r) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_frost_days_threshold(spark):
    g = grid(spark, [(1, d, 270.0, v, 280.0) for d, v in
                     enumerate([273.0, 273.15, 274.0, None], start=1)])
    assert I.frost_days(g).first()["frost_days"] == 1


def test_hot_days_threshold_and_all_null(spark):
    g = grid(spark, [(7, d, 300.0, 290.0, v) for d, v in enumerate([308.0, 308.15, 308.25], 1)])
    assert I.hot_days(g).first()["hot_days"] == 1
    g = grid(spark, [(7, 1, 300.0, 290.0, None), (7, 2, 300.0, 290.0, None)])
    assert I.hot_days(g).first()["hot_days"] == 0


def test_temperature_bands(spark):
    g = grid(spark, [(7, d, 300.0, 290.0, v) for d, v in
                     enumerate([273.15, 280.0, 300.15, 310.0, None], 1)])
    r = I.temperature_bands(g).first()
    assert (r["gte_27"], r["gt_0_lte_27"]) == (2, 1)


def test_djf_uses_same_year_december(spark):
    g = grid(spark, [(1, 1, 270.0, 260.0, 280.0), (12, 335, 280.0, 270.0, 290.0)])
    out = {r["season"]: r["tas_mean"] for r in I.seasonal_mean(g).collect()}
    assert out == {"DJF": 275.0}


def test_stack_years_matches_single_indicators(spark):
    g = grid(spark, [(m, d, 270.0 + d, 260.0 + d % 20, 300.0 + d % 15)
                     for d, m in [(1, 1), (40, 2), (70, 3), (100, 4), (200, 7), (300, 10),
                                  (340, 12)]])
    stacked = {(r["indicator"], r["season"]): r["value"] for r in I.stack_years(g).collect()}
    assert stacked[("frost_days", None)] == I.frost_days(g).first()["frost_days"]
    assert stacked[("hot_days", None)] == I.hot_days(g).first()["hot_days"]
    for r in I.seasonal_mean(g).collect():
        assert stacked[("seasonal_mean", r["season"])] == pytest.approx(r["tas_mean"])
    wide = I.annual_indicator_table(g).first()
    assert wide["frost_days"] == stacked[("frost_days", None)]


def test_period_mean_weighs_years_equally(spark):
    annual = spark.createDataFrame(
        [("historical", "m", "r1", 1990, 1.0, 1.0, "hot_days", "tasmax", None, 0.0),
         ("historical", "m", "r1", 1991, 1.0, 1.0, "hot_days", "tasmax", None, 4.0)],
        "rcp string, model string, member string, year int, lat double, lon double, "
        "indicator string, variable string, season string, value double")
    periods = spark.createDataFrame([("p", "historical", [1990, 1991, 1991])],
                                    "pername string, rcp string, years array<int>")
    complete = spark.createDataFrame([("tasmax", "historical", "m", "r1", "p")],
                                     "variable string, rcp string, model string, member string, "
                                     "pername string")
    out = P.period_mean(annual, periods, complete).first()
    assert out["value"] == 2.0


def test_incomplete_period_gives_no_rows(spark):
    grid_rows = spark.createDataFrame(
        [("historical", "m", "r1", 1990, 300.0), ("historical", "m", "r1", 1991, float("nan"))],
        "rcp string, model string, member string, year int, tasmax double")
    periods = spark.createDataFrame([("p", "historical", [1990, 1991]), ("q", "historical", [1990])],
                                    "pername string, rcp string, years array<int>")
    complete = P.complete_periods(P.present_years(grid_rows, ["tasmax"]), periods)
    assert [r["pername"] for r in complete.collect()] == ["q"]
