"""Declared schemas of the input tables and result shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DAILY_GRID = _struct(
    ("rcp", S), ("model", S), ("member", S), ("year", I), ("month", I),
    ("day", I), ("time", T.DateType()), ("i", I), ("j", I), ("lat", D),
    ("lon", D), ("tas", D), ("tasmin", D), ("tasmax", D),
    ("source_file", S), ("ingested_at", T.TimestampType()))

# Whole multi-year periods over few cells, with daily precipitation after the temperatures.
PERIOD_GRID = T.StructType([*DAILY_GRID[:-2], T.StructField("pr", D), *DAILY_GRID[-2:]])

FILE_CATALOG = _struct(
    ("file_id", L), ("path", S), ("rcp", S), ("model", S), ("member", S),
    ("year", I), ("calendar", S), ("variables", T.ArrayType(S)),
    ("n_steps", I), ("status", S), ("revision", I), ("size_bytes", L),
    ("delivered_at", T.TimestampType()))

PATTERN_GRID = _struct(
    ("rcp", S), ("model", S), ("season", S), ("year", I), ("day", I),
    ("i", I), ("j", I), ("lat", D), ("lon", D), ("tas", D),
    ("source_file", S), ("ingested_at", T.TimestampType()))

BASELINE_GRID = _struct(
    ("baseline_model", S), ("season", S), ("lat", D), ("lon", D), ("tas", D))

SEGMENT_WEIGHTS = _struct(
    ("pix_cent_x", D), ("pix_cent_y", D), ("hierid", S), ("ISO", S),
    ("areawt", D), ("popwt", D), ("cropwt", D))

PERIOD_DEFS = _struct(("pername", S), ("rcp", S), ("years", T.ArrayType(I)))

PATTERN_PAIRS = _struct(("model", S), ("baseline_model", S))

TABLES = {
    "daily_grid": DAILY_GRID,
    "period_grid": PERIOD_GRID,
    "file_catalog": FILE_CATALOG,
    "pattern_grid": PATTERN_GRID,
    "baseline_grid": BASELINE_GRID,
    "segment_weights": SEGMENT_WEIGHTS,
    "period_defs": PERIOD_DEFS,
    "pattern_pairs": PATTERN_PAIRS,
}

# Measure columns of the daily grid, with the indicator each one feeds.
VARIABLES = ("tas", "tasmin", "tasmax")
# All measures that cleaning fills and masks; the daily grid has no precipitation, period grids do.
MEASURES = (*VARIABLES, "pr")


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail when the plan is built if a required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")
    return df
