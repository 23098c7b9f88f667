import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("daily_grid", "file_catalog", "pattern_grid", "baseline_grid", "segment_weights",
          "period_defs", "pattern_pairs")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from climgrid.session import build_session
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", app="climgrid-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{work}/checkpoints",
        "spark.sql.warehouse.dir": f"{work}/warehouse",
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def rows(df, cols=None):
    """Sorted plain tuples of a DataFrame, for order-free comparison."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))
