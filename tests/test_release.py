import pytest

from climgrid.plans.release import COLUMNS, publish_release, read_release
from climgrid.schemas import PERIOD_DEFS, PERIOD_GRID, SEGMENT_WEIGHTS

NAN = float("nan")


def grid(spark, hot, years=(1990, 1991), model="m"):
    """One day a year on two cells; ``hot`` says on how many of them it is hot."""
    rows = []
    for year in years:
        for j in range(2):
            row = {"rcp": "historical", "model": model, "member": "r1", "year": year, "month": 1, "day": 1, "i": 0, "j": j, "lat": 1.125,
                   "lon": 2.125 + 0.25 * j, "tas": 280.0, "tasmin": 270.0, "tasmax": 320.0 if j < hot else 300.0, "source_file": "f"}
            rows.append(tuple(row.get(f.name) for f in PERIOD_GRID))
    return rows


@pytest.fixture(scope="module")
def periods(spark):
    return spark.createDataFrame([("both", "historical", [1990, 1991]), ("later", "historical", [1991, 1992])], PERIOD_DEFS)


@pytest.fixture(scope="module")
def weights(spark):
    # Region R has people on one cell and unusable crop weights; the last row lies off the grid.
    rows = [(2.125, 1.125, "R", "C", 1.0, 5.0, NAN), (2.375, 1.125, "R", "C", 3.0, None, -1.0), (9.125, 1.125, "S", "C", 1.0, 1.0, 1.0)]
    return spark.createDataFrame(rows, SEGMENT_WEIGHTS)


def test_backup_weights_and_complete_periods(spark, periods, weights, tmp_path):
    root = f"{tmp_path}/out"
    raw = spark.createDataFrame(grid(spark, hot=1), PERIOD_GRID)
    publish_release(raw, periods, weights, root, report=f"{tmp_path}/gaps")
    rows = read_release(spark, root).collect()
    assert {r["pername"] for r in rows} == {"both"} and {r["region"] for r in rows} == {"R", "C"}
    hot = {(r["agglev"], r["aggwt"]): (r["weight_used"], r["value"]) for r in rows if r["indicator"] == "hot_days"}
    assert hot == {(lev, w): x for lev in ("hierid", "ISO") for w, x in
                   {"areawt": ("areawt", 0.25), "popwt": ("popwt", 1.0), "cropwt": ("areawt", 0.25)}.items()}
    one = next(r for r in rows if r["indicator"] == "hot_days" and r["aggwt"] == "popwt" and r["agglev"] == "ISO")
    assert one["path"] == "hot_days/historical/ISO/popwt/both/m/r1" and one["attributes"]["time_horizon"] == "1990-1991"
    assert (tmp_path / "out/folder_1=hot_days/folder_2=historical/folder_3=ISO/folder_4=popwt").is_dir()
    assert {(r["pername"], tuple(r["missing_years"])) for r in spark.read.parquet(f"{tmp_path}/gaps").collect()} == {("later", (1992,))}


def test_a_rerun_replaces_only_its_own_jobs(spark, periods, weights, tmp_path):
    template = "{model}-{rcp}/{pername}/{indicator}_{agglev}_{aggwt}"
    publish = lambda *parts: publish_release(spark.createDataFrame(sum(parts, []), PERIOD_GRID), periods, weights, str(tmp_path), template)
    publish(grid(spark, 0, model="a"), grid(spark, 0, model="b"))
    kept = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("folder_1=a-historical/**/*.parquet")}
    publish(grid(spark, 2, model="b"))
    hot = {(r["model"], r["value"]) for r in read_release(spark, str(tmp_path), template).collect() if r["indicator"] == "hot_days"}
    assert hot == {("a", 0.0), ("b", 1.0)}
    assert kept and kept == {p: p.stat().st_mtime_ns for p in tmp_path.rglob("folder_1=a-historical/**/*.parquet")}


def test_jobs_that_share_a_path_are_refused_before_writing(spark, periods, weights, tmp_path):
    raw = spark.createDataFrame(grid(spark, 1), PERIOD_GRID)
    with pytest.raises(ValueError, match="share the path 'frost_days/m'"):
        publish_release(raw, periods, weights, f"{tmp_path}/out", "{indicator}/{model}")
    assert not (tmp_path / "out").exists()
    assert read_release(spark, f"{tmp_path}/out").columns == [*COLUMNS, "attributes"]
