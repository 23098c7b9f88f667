import datetime as dt

from climgrid.operators.current import current_rows

SCHEMA = "k int, v double, source_file string, ingested_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def test_latest_arrival_wins_then_greatest_file(spark):
    df = spark.createDataFrame([
        (1, 1.0, "a", T0), (1, 2.0, "a_rev2", T0 + dt.timedelta(days=3)),
        (2, 5.0, "a", T0), (2, 6.0, "b", T0),
        (3, 7.0, "a", T0), (3, 7.0, "a", T0),
    ], SCHEMA)
    out = {r["k"]: r["v"] for r in current_rows(df, ["k"]).collect()}
    assert out == {1: 2.0, 2: 6.0, 3: 7.0}
    assert current_rows(df, ["k"]).count() == 3


def test_result_independent_of_row_order(spark):
    data = [(k % 5, float(k), f"f{k % 3}", T0 + dt.timedelta(hours=k % 4)) for k in range(40)]
    a = current_rows(spark.createDataFrame(data, SCHEMA), ["k"]).collect()
    b = current_rows(spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(7), ["k"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
