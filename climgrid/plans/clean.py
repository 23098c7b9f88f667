"""Cleaning plans: from delivered rows to analysis-ready grids.

``clean_grid`` applies, in order: current-row resolution, masking, hole
filling on the stored coordinates, then the -180..180 longitude convention
and a new ascending ``j`` per file.  Indicator jobs use ``reorder=False``:
they never read ``j``, so the axis renumbering join is left out of their
plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import gapfill, grid
from ..operators.current import current_grid, current_pattern
from ..schemas import MEASURES, VARIABLES
from ..session import stage_sorted

CLEAN_COLUMNS = ("rcp", "model", "member", "year", "month", "day", "time", "i", "j",
                 "lat", "lon", "tas", "tasmin", "tasmax")


def clean_grid(raw: DataFrame, variables=VARIABLES, reorder: bool = True,
               gridsize: float = 0.25, minlat: float = -85.0,
               maxlat: float = 85.0) -> DataFrame:
    """The analysis-ready daily grid, one row per current row."""
    return clean_current(stage_current(raw, variables), reorder, gridsize, minlat, maxlat)


def stage_current(raw: DataFrame, variables=VARIABLES) -> DataFrame:
    """Current rows with invalid values masked, written once in the shared folder.

    They feed the hole search, the donor search and the output, and whatever
    else a job asks of the grid: the delivered rows are read and shuffled only once.
    """
    present = [v for v in variables if v in raw.columns]
    cols = [c for c in CLEAN_COLUMNS if c in raw.columns and c not in VARIABLES] + present
    return stage_sorted(grid.mask_invalid(current_grid(raw), present).select(*cols), "current_grid", raw)


def clean_current(cur: DataFrame, reorder: bool = True, gridsize: float = 0.25, minlat: float = -85.0,
                  maxlat: float = 85.0) -> DataFrame:
    """Fill the holes of staged current rows and put their longitudes in order; see :func:`clean_grid`."""
    present = [v for v in MEASURES if v in cur.columns]
    fills = gapfill.fill_holes(cur, gapfill.GRID_SLICE, present, gridsize, minlat, maxlat)
    filled = gapfill.apply_fills(cur, fills, gapfill.GRID_SLICE, present)
    if reorder:
        out = grid.reorder_longitude(filled)
    else:
        out = grid.standardize_longitude(filled, "lon")
    return out.select(*cur.columns)


def clean_pattern(raw: DataFrame, gridsize: float = 0.25, minlat: float = -85.0,
                  maxlat: float = 85.0) -> DataFrame:
    """Pattern grid cleaned like the daily grid, slices keyed by season and day."""
    cur = stage_sorted(grid.mask_invalid(current_pattern(raw), ["tas"]), "current_pattern", raw)
    fills = gapfill.fill_holes(cur, gapfill.PATTERN_SLICE, ["tas"], gridsize, minlat, maxlat)
    filled = gapfill.apply_fills(cur, fills, gapfill.PATTERN_SLICE, ["tas"])
    return grid.standardize_longitude(filled, "lon")


def validation_reason(df: DataFrame, coordinates: bool = True) -> DataFrame:
    """Add ``reason``: the first failed validation rule of each row, or NULL.

    Rules in order: a NULL key column, a day outside 1..366, a month outside
    1..12, a coordinate that is not an odd multiple of 1/8 degree, and a
    latitude beyond the poles; the last two only with ``coordinates``.  Missing
    measures are not failures.
    """
    keys = ["rcp", "model", "member", "year", "month", "day", "lat", "lon"]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()

    def off_lattice(c):
        eighths = F.col(c) * 8
        return (eighths != F.floor(eighths)) | (F.pmod(eighths, F.lit(2.0)) != 1)

    reason = (F.when(null_key, "null_key")
               .when((F.col("day") < 1) | (F.col("day") > 366), "bad_day")
               .when((F.col("month") < 1) | (F.col("month") > 12), "bad_month"))
    if coordinates:
        reason = (reason.when(off_lattice("lat") | off_lattice("lon"), "off_grid")
                        .when(F.abs(F.col("lat")) > 90, "bad_lat"))
    return df.withColumn("reason", reason)


def ingest_daily_grid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into (landed, quarantined).

    Landed rows are the current rows with whole keys and possible days and
    months, wherever their cells lie, with invalid measures masked and longitudes standardized; quarantined rows are every
    failing input row with its reason.
    """
    quarantine = validation_reason(raw, coordinates=False).filter(F.col("reason").isNotNull())
    cur = validation_reason(current_grid(raw), coordinates=False)
    landed = grid.mask_invalid(cur.filter(F.col("reason").isNull()).drop("reason"))
    landed = landed.withColumn("lon", C.standardize_longitude("lon"))
    return landed, quarantine
