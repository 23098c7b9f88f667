"""Jobs on what a changing climate does: energy demand, crops, drought, heat and people.

Each takes a session and the folder of tables. Daily rows are cleaned and
reduced to annual values per cell first; only those meet periods and weights.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ensemble as EN
from ..operators import impacts as IM
from ..operators import indicators as I
from ..operators import neighbours as N
from ..operators import periods as P
from ..operators import regions as R
from ..session import new_work_path, stage, stage_sorted
from ..sources import tables as T
from . import climatology as CM
from . import scenarios as SC
from .clean import clean_grid

SCENARIO = ("rcp", "model", "member")
YEAR = (*SCENARIO, "year")
PERIOD_KEY = (*SCENARIO, "pername")
#: Periods whose change from the historical one is reported.
CHANGE_PERIODS = ("1986-2005", "2020-2039", "2040-2059", "2080-2099")


def regional_means(annual: DataFrame, measures, weights: DataFrame, weight: str) -> DataFrame:
    """Means of several annual measures per impact region, in one join with the weights.

    ``weights`` are segment weights as delivered; those off the grid of ``annual`` are dropped.
    """
    stacked = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
    long = annual.select(*YEAR, "lat", "lon", F.inline(stacked))
    on_grid = CM.clipped_weights(weights, annual.select("lat", "lon").distinct())
    means = R.weighted_region_mean(long, R.level_weights(on_grid, [("hierid", weight)]), [*YEAR, "measure"])
    return means.groupBy(*YEAR, F.col("region").alias("hierid")).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in measures])


def degree_days(spark: SparkSession, root: str) -> DataFrame:
    """Heating and cooling degree days per cell and per impact region."""
    cleaned = clean_grid(T.daily_grid(spark, root), ["tas"], reorder=False)
    cells = stage_sorted(IM.degree_days(cleaned), "degree_days", cleaned)
    regions = regional_means(cells, ["heating", "cooling"], T.segment_weights(spark, root), "areawt")
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    return cells.select(*YEAR, F.lit("grid025").alias("agglev"), text.alias("region"), "lat", "lon", "heating",
                        "cooling").unionByName(
        regions.select(*YEAR, F.lit("hierid").alias("agglev"), F.col("hierid").alias("region"), number.alias("lat"),
                       number.alias("lon"), "heating", "cooling"))


def crop_degree_days(spark: SparkSession, root: str) -> DataFrame:
    """Useful and harmful heat for crops per impact region, weighted by cropland."""
    cleaned = clean_grid(T.daily_grid(spark, root), ["tasmin", "tasmax"], reorder=False)
    cells = stage_sorted(IM.crop_degree_days(cleaned), "crop_degree_days", cleaned)
    return regional_means(cells, ["growing", "killing"], T.segment_weights(spark, root), "cropwt")


def temperature_bin_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Days a year in each bin of 5 degrees per impact region, weighted by area."""
    raw = T.daily_grid(spark, root)
    bins = IM.temperature_bins(clean_grid(raw, ["tas"], reorder=False))
    weights = CM.clipped_weights(T.segment_weights(spark, root), CM.grid_cells(raw))
    out = R.weighted_region_mean(bins, R.level_weights(weights, [("hierid", "areawt")]), [*YEAR, "bin_from"])
    return out.select(*YEAR, F.col("region").alias("hierid"), "bin_from", F.col("value").alias("days"))


def population_weighted_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Hot days that people live through, per region and country; by area where nobody is counted."""
    raw = T.period_grid(spark, root)
    weights = CM.clipped_weights(T.segment_weights(spark, root), CM.grid_cells(raw))
    values = CM.period_grid(raw, T.period_defs(spark, root), [I.HOT_DAYS])
    out = R.weighted_region_mean(values, R.people_or_area(weights, ["hierid", "ISO"]), PERIOD_KEY)
    return out.select("rcp", "pername", "model", "member", "agglev", "region", F.col("aggwt").alias("weight_used"),
                      F.col("value").alias("hot_days"))


def drought_spell_length(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of dry, hot days per cell and file-year."""
    return IM.drought_spells(clean_grid(T.period_grid(spark, root), ["tasmax", "pr"], reorder=False))


def warm_spell_days(spark: SparkSession, root: str) -> DataFrame:
    """Days in long warm spells, against each cell's own past for the time of year."""
    cleaned = stage(clean_grid(T.period_grid(spark, root), ["tasmax"], reorder=False), "cleaned_grid")
    thresholds = stage_sorted(IM.warm_thresholds(cleaned), "warm_thresholds", cleaned)
    return stage_sorted(IM.warm_spells(cleaned, thresholds), "warm_spells", cleaned)


def heat_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """Daily maximum temperature reached once in 20 years, per cell and complete period."""
    periods = T.period_defs(spark, root)
    raw = CM.period_year_filter(T.period_grid(spark, root), periods)
    complete = P.complete_periods(P.present_years(raw, ["tasmax"]), periods)
    maxima = (clean_grid(raw, ["tasmax"], reorder=False).groupBy(*I.ANNUAL_KEY)
              .agg(F.max("tasmax").alias("value")).withColumn("variable", F.lit("tasmax")))
    return IM.return_level(P.in_complete_periods(maxima, periods, complete),
                           ["rcp", "pername", "model", "member", "lat", "lon"])


def ensemble_change_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Regional change per period, its spread between models and members, and the models' agreement."""
    raw = T.period_grid(spark, root)
    periods = T.period_defs(spark, root).filter(F.col("pername").isin(list(CHANGE_PERIODS)))
    weights = CM.clipped_weights(T.segment_weights(spark, root), CM.grid_cells(raw))
    values = R.weighted_region_mean(
        CM.period_grid(raw, periods), R.level_weights(weights, [("hierid", "areawt")]),
        ["indicator", *PERIOD_KEY, "season"])
    # Both sides of the change read the regional means: written once.
    return EN.change_agreement(EN.change_from_historical(stage(values, "regional_means")))


def user_climatology(raw: DataFrame, periods: DataFrame, weights: DataFrame, indicators, report: str) -> DataFrame:
    """Regional period means of any :class:`~climgrid.operators.impacts.UserIndicator`.

    Scenario-periods that lack a year of some variable give no rows; they are
    written to ``report`` with their missing years.
    """
    variables = sorted({v for ind in indicators for v in ind.variables})
    raw = CM.period_year_filter(raw, periods)
    present = stage(P.present_years(raw, variables), "present_years")
    audit = SC.input_audit(SC.scenarios_of(raw), periods, present, variables)
    audit.filter(~F.col("complete")).write.parquet(report)
    complete = P.complete_periods(present, periods)
    cleaned = stage_sorted(clean_grid(raw, variables, reorder=False), "cleaned_grid", raw)
    parts, whole = [], []
    for ind in indicators:
        annual = stage_sorted(ind.annual(cleaned), "annual_values", cleaned)
        month = F.col("month") if "month" in annual.columns else F.lit(None)
        parts.append(annual.select(*I.ANNUAL_KEY, F.lit(ind.name).alias("indicator"), F.lit(ind.name).alias("variable"),
                                   month.cast("int").alias("month"), F.col("value").cast("double").alias("value")))
        whole.append(P.complete_for_all(complete, ind.variables).withColumn("variable", F.lit(ind.name)))
    annual, complete = parts[0], whole[0]
    for more, also in zip(parts[1:], whole[1:]):
        annual, complete = annual.unionByName(more), complete.unionByName(also)
    means = P.period_mean(annual, periods, complete, dims=("month",))
    on_grid = CM.clipped_weights(weights, cleaned.select("lat", "lon").distinct())
    out = R.weighted_region_mean(means, R.level_weights(on_grid, [("hierid", "areawt")]),
                                 ["indicator", *PERIOD_KEY, "month"])
    return out.select("indicator", "rcp", "pername", "model", "member", "month", F.col("region").alias("hierid"), "value")


def custom_indicator_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Longest frost spell and monthly diurnal range, carried through periods and regions."""
    return user_climatology(T.period_grid(spark, root), T.period_defs(spark, root), T.segment_weights(spark, root),
                            [IM.FROST_SPELL, IM.DIURNAL_RANGE], new_work_path(spark, "incomplete_periods"))


def grid_wide_indicators(cleaned: DataFrame, cells=(), days=()) -> DataFrame:
    """Every indicator that looks across cells, per file-year; ``lat`` and ``lon`` are NULL for those of the whole map."""
    place = {c: F.lit(None).cast("double").alias(c) for c in ("lat", "lon")}
    parts = [(f, N.cell_indicator(cleaned, f), {}) for f in cells] + [(f, N.day_indicator(cleaned, f), place) for f in days]
    out = [found.select(F.lit(f.name).alias("indicator"), *YEAR, *[no.get(c, F.col(c)) for c in ("lat", "lon")], "value")
           for f, found, no in parts]
    return reduce(DataFrame.unionByName, out)


def grid_wide_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's contrast with its neighbours, and the greatest share of the map that is hot on one day."""
    cleaned = stage(clean_grid(T.daily_grid(spark, root), ["tas", "tasmax"], reorder=False), "cleaned_grid")
    return grid_wide_indicators(cleaned, [N.LOCAL_CONTRAST], [N.HOT_EXTENT])
