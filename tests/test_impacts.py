"""Impact measures on small grids with values worked out by hand."""

import math

import pytest

from climgrid.operators import ensemble as EN
from climgrid.operators import regions as R
from climgrid.schemas import  SEGMENT_WEIGHTS
from climgrid.sources import weights_csv

K = 273.15


def grid(spark, days, **fixed):
    """Cleaned rows of one cell from ``(day, tas, tasmin, tasmax, pr)`` in degrees Celsius."""
    row = {"rcp": "historical", "model": "m", "member": "r1", "year": 1990, "lat": 1.125, "lon": 2.125, "month": 1} | fixed
    data = [(*row.values(), d[0], *[None if v is None else v + K for v in d[1:4]], d[4]) for d in days]
    return spark.createDataFrame(data, "rcp string, model string, member string, year int, lat double, lon double, "
                                       "month int, day int, tas double, tasmin double, tasmax double, pr double")


def test_agreement_counts_each_model_once(spark):
    rows = [("a", 1.0), ("a", 3.0), ("b", -1.0), ("c", None), ("d", 4.0)]
    deltas = spark.createDataFrame([("hot_days", m, "2030", None, "R", d) for m, d in rows],
                                   "indicator string, model string, pername string, season string, region string, delta double")
    out = EN.change_agreement(deltas).first()
    assert (out["n_models"], out["n_members"]) == (3, 4)
    assert out["mean_change"] == pytest.approx(5 / 3) and out["agreement"] == pytest.approx(2 / 3)
    assert out["model_sd"] == pytest.approx(math.sqrt(((2 - 5 / 3) ** 2 + (8 / 3) ** 2 + (7 / 3) ** 2) / 2))
    assert out["member_sd"] == pytest.approx(math.sqrt(2))


def test_people_or_area(spark):
    nan = float("nan")
    w = spark.createDataFrame([(1.0, 1.0, "A", 2.0, 5.0), (1.0, 2.0, "A", 2.0, None), (1.0, 3.0, "B", 3.0, nan)],
                              "lat double, lon double, hierid string, areawt double, popwt double")
    out = {r["lon"]: (r["aggwt"], r["w"]) for r in R.people_or_area(w, ["hierid"]).collect()}
    assert out == {1.0: ("popwt", 5.0), 2.0: ("popwt", 0.0), 3.0: ("areawt", 3.0)}


def raw_rows(schema, years, day, arrived, tasmax=300.0):
    import datetime as dt
    row = {"rcp": "historical", "model": "m", "member": "r1", "month": 1, "day": day, "i": 0, "j": 0, "lat": 1.125,
           "lon": 2.125, "tas": 280.0, "tasmin": 270.0, "tasmax": tasmax, "pr": 0.0, "source_file": "f", "time": None,
           "ingested_at": dt.datetime(2026, 1, arrived, tzinfo=dt.timezone.utc)}
    return [tuple((row | {"year": y})[f.name] for f in schema) for y in years]


def segments(spark):
    return spark.createDataFrame([(2.125, 1.125, "R", "C", 1.0, 1.0, 1.0)], SEGMENT_WEIGHTS)


def test_weights_from_csv(spark, tmp_path):
    # Region names made up to be hard to write as CSV.
    names = [" a, b ", 'say "x"', "two\nlines", "cr\r\nlf", "", "Ünï", "NaN", "\\", "#x"]
    rows = [(180.125, float(k), n, n, [1.5, float("nan"), float("inf"), float("-inf")][k % 4], None, 0.1) for k, n in enumerate(names)]
    df = spark.createDataFrame(rows, SEGMENT_WEIGHTS)
    df.select(*reversed(df.columns)).write.options(**weights_csv.CSV_FORMAT).option("quoteAll", "true").csv(f"{tmp_path}/csv")
    back = weights_csv.read_weights_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/bad")
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    cells = spark.createDataFrame([(0.0, -179.875)], "lat double, lon double")
    assert {r["lat"] for r in weights_csv.check_on_grid(back, cells).filter("on_grid").collect()} == {0.0}
    with pytest.raises(ValueError):
        weights_csv.check_on_grid(back, cells, strict=True)
    (tmp_path / "odd.csv").write_text(",".join(df.columns) + "\n1,2,R,C,1,1,1\nno number,2,R,C,1,1,1\n")
    assert weights_csv.read_weights_csv(spark, f"{tmp_path}/odd.csv", f"{tmp_path}/bad2").count() == 1
    assert spark.read.parquet(f"{tmp_path}/bad2").first()["line"].startswith("no number")
    (tmp_path / "short.csv").write_text("hierid\nR\n")
    with pytest.raises(ValueError, match="required"):
        weights_csv.read_weights_csv(spark, f"{tmp_path}/short.csv", f"{tmp_path}/bad3")
