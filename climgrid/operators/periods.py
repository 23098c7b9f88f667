"""Named periods: year assignment, completeness and period means.

A period is a list of years within one scenario (``rcp``).  Lists may
overlap, have gaps or repeat a year; a repeated year counts once.  A
scenario-period is complete for a variable only when every listed year has
data for it, mirroring a job that fails as soon as one yearly input is
missing.  Period means weigh every year equally, whatever its number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..schemas import VARIABLES
from .dims import broadcast_if_small

SCENARIO = ("rcp", "model", "member")


def period_years(periods: DataFrame) -> DataFrame:
    """(rcp, pername, year) for each distinct listed year of each period."""
    return (periods.select("rcp", "pername", F.explode("years").alias("year"))
                   .filter(F.col("year").isNotNull()).distinct())


def assign_periods(annual: DataFrame, periods: DataFrame) -> DataFrame:
    """Attach each annual row to every period of its rcp that lists its year."""
    py = broadcast_if_small(period_years(periods))
    return annual.join(py, ["rcp", "year"])


def present_years(grid: DataFrame, variables=VARIABLES, scenario=SCENARIO) -> DataFrame:
    """(variable, scenario, year) where some row holds a usable value of the variable.

    Collapses each file-year map-side, so only a handful of rows per file
    reach the shuffle.
    """
    present = [v for v in variables if v in grid.columns]
    agg = grid.groupBy(*scenario, "year").agg(
        *[F.max(C.is_valid(v).cast("int")).alias(v) for v in present])
    stacked = agg.select(*scenario, "year", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("ok")) for v in present])))
    return stacked.filter(F.col("ok") == 1).drop("ok")


def complete_periods(present: DataFrame, periods: DataFrame,
                     scenario=SCENARIO) -> DataFrame:
    """(variable, scenario, pername) whose every listed year is present."""
    py = broadcast_if_small(period_years(periods))
    expected = py.groupBy("rcp", "pername").agg(F.count("*").alias("n_expected"))
    have = (present.join(py, ["rcp", "year"])
                   .groupBy("variable", *scenario, "pername")
                   .agg(F.countDistinct("year").alias("n_present")))
    return (have.join(expected, ["rcp", "pername"])
                .filter(F.col("n_present") == F.col("n_expected"))
                .select("variable", *scenario, "pername"))


def complete_for_all(complete: DataFrame, variables, scenario=SCENARIO) -> DataFrame:
    """(scenario, pername) complete for every one of ``variables``."""
    return (complete.filter(F.col("variable").isin(list(variables)))
                    .groupBy(*scenario, "pername").agg(F.count_distinct("variable").alias("_n"))
                    .filter(F.col("_n") == len(set(variables))).drop("_n"))


def in_complete_periods(annual_long: DataFrame, periods: DataFrame, complete: DataFrame,
                        scenario=SCENARIO) -> DataFrame:
    """Annual rows attached to each complete period of their variable that lists their year."""
    return (assign_periods(annual_long, periods)
            .join(complete, ["variable", *scenario, "pername"], "left_semi"))


def period_mean(annual_long: DataFrame, periods: DataFrame, complete: DataFrame,
                scenario=SCENARIO, cell=("lat", "lon"), dims=("season",)) -> DataFrame:
    """Mean of each cell's annual values over each complete period.

    ``annual_long`` has columns scenario, ``year``, cell, ``indicator``,
    ``variable``, ``dims`` and ``value``.  NULL annual values are skipped;
    a cell whose values are all NULL gets NULL.
    """
    kept = in_complete_periods(annual_long, periods, complete, scenario)
    return (kept.groupBy("indicator", "variable", *scenario, "pername", *cell, *dims)
                .agg(F.avg("value").alias("value")))


def add_baseline(pattern_mean: DataFrame, baseline: DataFrame, pairs: DataFrame,
                 value: str = "value") -> DataFrame:
    """Add each pattern model's paired baseline field, cell by cell, per season.

    Baseline longitudes above 180 are moved to the -180..180 convention
    first, so a 0..360 baseline still meets its pattern.  Cells without a
    baseline, and baselines without a pattern, drop out.  The sum is NULL if
    either value is NULL or NaN.
    """
    base = (baseline.withColumn("lon", C.standardize_longitude("lon"))
                    .select("baseline_model", "season", "lat", "lon",
                            F.col("tas").alias("_base")))
    paired = pattern_mean.join(broadcast_if_small(pairs), ["model"])
    return (paired.join(base, ["baseline_model", "season", "lat", "lon"])
                  .withColumn(value, F.nullif(F.col(value) + F.col("_base"), F.lit(float("nan"))))
                  .drop("_base"))
