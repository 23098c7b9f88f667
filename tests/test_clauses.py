"""Small built tables for rules that the delivered tables never exercise."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError

from climgrid.operators.periods import add_baseline
from climgrid.plans.clean import ingest_daily_grid
from climgrid.schemas import DAILY_GRID
from climgrid.sources.tables import read_if_written


def test_baseline_sum_is_null_only_for_null_and_nan(spark):
    nan = float("nan")
    cells = [(1.0, 2.0), (1.0, None), (1.0, nan), (1.0, 1e31), (1.0, float("inf")), (None, 2.0), (nan, 2.0)]
    pattern = spark.createDataFrame([("p", "DJF", 60.125, 0.125 + k, a) for k, (a, _) in enumerate(cells)],
                                    "model string, season string, lat double, lon double, value double")
    base = spark.createDataFrame([("b", "DJF", 60.125, 0.125 + k, b) for k, (_, b) in enumerate(cells)],
                                 "baseline_model string, season string, lat double, lon double, tas double")
    pairs = spark.createDataFrame([("p", "b")], "model string, baseline_model string")
    got = [r.value for r in add_baseline(pattern, base, pairs).orderBy("lon").collect()]
    assert got == [3.0, None, None, 1e31, float("inf"), None, None]


def test_ingest_lands_rows_off_the_lattice_and_keeps_bad_keys_out(spark):
    row = {"rcp": "historical", "model": "m", "member": "r1", "year": 1996, "month": 1, "day": 1, "time": dt.date(1996, 1, 1), "i": 0,
           "j": 0, "lat": 60.125, "lon": 10.125, "tas": 270.0, "tasmin": 260.0, "tasmax": 280.0, "source_file": "f",
           "ingested_at": dt.datetime(2020, 1, 1)}
    rows = [row, row | {"lat": 60.2}, row | {"day": 367}, row | {"month": 0, "day": 2}, row | {"lon": None}]
    landed, bad = ingest_daily_grid(spark.createDataFrame([tuple(r[f] for f in DAILY_GRID.fieldNames()) for r in rows], DAILY_GRID))
    assert sorted(r.lat for r in landed.collect()) == [60.125, 60.2]
    assert sorted(r.reason for r in bad.collect()) == ["bad_day", "bad_month", "null_key"]


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none"), DAILY_GRID).count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Py4JJavaError):
        read_if_written(spark, str(tmp_path / "broken"), DAILY_GRID).count()
