"""Climatology plans: annual indicators, period means and regional means.

The plan order follows the data reduction: time is reduced per cell and
file-year first (map-side partial aggregation collapses a year to one row
per cell before any shuffle), then years per period, and only then are the
small period grids joined to the weights.  Threshold counts are not linear,
so this order is also what makes the answer right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import indicators as I
from ..operators import periods as P
from ..operators import regions as R
from ..operators.dims import broadcast_if_small
from ..session import stage_sorted
from .clean import clean_current, clean_grid, clean_pattern, stage_current

SCENARIO = ("rcp", "model", "member")


def period_year_filter(grid: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep only grid rows of years some period lists.

    The year list comes from the small period table, so the predicate is a
    literal ``IN`` list that reaches the Parquet scan (and prunes partitions
    of a table partitioned by year).
    """
    years = sorted({y for r in periods.select(F.explode("years").alias("y"))
                    .distinct().collect() for y in [r["y"]] if y is not None})
    return grid.filter(F.col("year").isin(years))


def annual_long(cleaned: DataFrame, indicators=I.PRODUCT_INDICATORS) -> DataFrame:
    """Annual values of each indicator, stacked (see ``stack_years``)."""
    return I.stack_years(cleaned, indicators)


def period_rows(raw: DataFrame, periods: DataFrame, indicators=I.PRODUCT_INDICATORS) -> DataFrame:
    """Staged current rows of the years that some period lists, with the variables that ``indicators`` need.

    The one read of the delivered grid in a climatology job: period means, the
    audit of years and the grid's cells all come from these rows.
    """
    return stage_current(period_year_filter(raw, periods), indicator_variables(indicators))


def indicator_variables(indicators) -> list[str]:
    """The variables that ``indicators`` are computed from."""
    return sorted({ind.variable for ind in indicators})


def period_grid(raw: DataFrame, periods: DataFrame,
                indicators=I.PRODUCT_INDICATORS) -> DataFrame:
    """Period-mean grids of every indicator and complete scenario-period."""
    return period_grid_of(period_rows(raw, periods, indicators), periods, indicators)


def period_grid_of(rows: DataFrame, periods: DataFrame, indicators=I.PRODUCT_INDICATORS) -> DataFrame:
    """:func:`period_grid` of rows that :func:`period_rows` staged."""
    complete = P.complete_periods(P.present_years(rows, indicator_variables(indicators)), periods)
    annual = stage_sorted(annual_long(clean_current(rows, reorder=False), indicators), "annual_values", rows)
    return P.period_mean(annual, periods, complete)


def clipped_weights(weights: DataFrame, cells: DataFrame) -> DataFrame:
    """Prepared weights clipped to the axes of the grid's cells."""
    return R.clip_weights(R.prepare_weights(weights), cells)


def grid_cells(raw: DataFrame) -> DataFrame:
    """Distinct standardized (lat, lon) of a delivered grid."""
    return (raw.select("lat", C.standardize_longitude("lon").alias("lon")).distinct())


def regional(values: DataFrame, weights_long: DataFrame, keys) -> DataFrame:
    """Weighted regional means of a period grid for every level in ``weights_long``."""
    return R.weighted_region_mean(values, weights_long, keys)


def annual_region_series(raw: DataFrame, weights: DataFrame) -> DataFrame:
    """Yearly regional means of each indicator; ``weights`` are clipped to the grid already."""
    annual = I.stack_years(clean_grid(raw, reorder=False))
    out = R.weighted_region_mean(annual, R.level_weights(weights, [("hierid", "areawt")]),
                                 ["indicator", *SCENARIO, "year", "season"])
    return out.select("indicator", *SCENARIO, "year", "season",
                      F.col("region").alias("hierid"), "value")


def pattern_period_grid(pattern: DataFrame, periods: DataFrame) -> DataFrame:
    """Cleaned pattern day means averaged over each complete period's years."""
    cleaned = clean_pattern(pattern)
    day_mean = (cleaned.groupBy("rcp", "model", "season", "year", "lat", "lon")
                       .agg(F.avg("tas").alias("tas_mean")))
    py = broadcast_if_small(P.period_years(periods))
    expected = py.groupBy("rcp", "pername").agg(F.count("*").alias("n_expected"))
    present = pattern.select("rcp", "model", "season", "year").distinct()
    have = (present.join(py, ["rcp", "year"])
                   .groupBy("rcp", "model", "season", "pername")
                   .agg(F.countDistinct("year").alias("n_present")))
    complete = (have.join(expected, ["rcp", "pername"])
                    .filter(F.col("n_present") == F.col("n_expected"))
                    .select("rcp", "model", "season", "pername"))
    return (day_mean.join(py, ["rcp", "year"])
                    .join(complete, ["rcp", "model", "season", "pername"], "left_semi")
                    .groupBy("rcp", "model", "pername", "season", "lat", "lon")
                    .agg(F.avg("tas_mean").alias("value")))
