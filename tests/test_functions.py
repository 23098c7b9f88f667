from pyspark.sql import functions as F

from climgrid.functions import columns as C


def test_mask_invalid_values(spark):
    df = spark.createDataFrame([(9e29,), (1e30,), (float("nan"),), (float("inf"),),
                                (float("-inf"),), (None,)], "v double")
    out = [r[0] for r in df.select(C.mask_invalid("v")).collect()]
    assert out == [9e29, None, None, None, None, None]


def test_mask_is_idempotent(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (2e30,)], "v double")
    once = df.select(C.mask_invalid("v").alias("v"))
    twice = once.select(C.mask_invalid("v").alias("v"))
    assert once.collect() == twice.collect()


def test_standardize_longitude(spark):
    df = spark.createDataFrame([(0.0,), (180.0,), (180.125,), (359.875,), (-10.0,)], "lon double")
    out = [r[0] for r in df.select(C.standardize_longitude("lon")).collect()]
    assert out == [0.0, 180.0, -179.875, -0.125, -10.0]
    again = df.select(C.standardize_longitude(C.standardize_longitude("lon"))).collect()
    assert [r[0] for r in again] == out


def test_weight_longitude_label(spark):
    df = spark.createDataFrame([(180.125,), (180.375,), (-179.875,)], "x double")
    assert [r[0] for r in df.select(C.prepare_weight_longitude("x")).collect()] == \
        [-179.875, 180.375, -179.875]


def test_season_of(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)] + [(13,), (None,)], "month int")
    out = [r[0] for r in df.select(C.season_of("month")).collect()]
    assert out == ["DJF", "DJF", "MAM", "MAM", "MAM", "JJA", "JJA", "JJA", "SON", "SON", "SON",
                   "DJF", None, None]


def test_time_horizon_and_year_text(spark):
    df = spark.createDataFrame([([1996],), ([1986, 1987, 2005],), ([],), (None,)], "years array<int>")
    out = df.select(C.time_horizon("years"), C.years_text("years")).collect()
    assert out[0][0] == "1996-1996" and out[0][1] == "[1996]"
    assert out[1][0] == "1986-2005" and out[1][1] == "[1986, 1987, 2005]"
    assert out[2][0] is None and out[3][0] is None


def test_kelvin_constant_in_column_precision(spark):
    df = spark.createDataFrame([(273.15, 300.0), (None, None)], "f float, d double")
    out = df.select(C.kelvin_to_celsius("f", "float").alias("f"), C.kelvin_to_celsius("d").alias("d"))
    assert out.dtypes == [("f", "float"), ("d", "double")]
    first, second = out.collect()
    assert first.f == 0.0 and abs(first.d - 26.85) < 1e-9 and second.f is None and second.d is None
