"""Annual indicators: reductions of each cell's file-year over time.

An :class:`Indicator` is a named aggregate expression over one variable,
with optional extra grouping keys (a seasonal mean adds ``season``).  All
built-in indicators are JVM aggregates, so Spark combines each cell's days
map-side before the shuffle; thresholds sit inside ``count_if`` so a cell
with no qualifying day still gets a 0 count.

The Kelvin constant is subtracted in the measure's own type before each
comparison (never moved across it), which matters for single-precision
inputs at exactly 273.15.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..session import ship_package

ANNUAL_KEY = ("rcp", "model", "member", "year", "lat", "lon")


@dataclass(frozen=True)
class Indicator:
    """A named annual reduction of ``variable``.

    ``value`` builds the aggregate column; ``keys`` builds extra grouping
    columns (name -> column factory), e.g. ``season`` for seasonal means.
    """
    name: str
    variable: str
    value: Callable[[], Column]
    keys: dict[str, Callable[[], Column]] = field(default_factory=dict)
    value_type: str = "double"


def _celsius(v: str) -> Column:
    return C.kelvin_to_celsius(v)


FROST_DAYS = Indicator("frost_days", "tasmin",
                       lambda: F.count_if(_celsius("tasmin") < 0), value_type="bigint")
HOT_DAYS = Indicator("hot_days", "tasmax",
                     lambda: F.count_if(_celsius("tasmax") > 35), value_type="bigint")
SEASONAL_MEAN = Indicator("seasonal_mean", "tas", lambda: F.avg("tas"),
                          keys={"season": lambda: C.season_of("month")})
ANNUAL_MEAN = Indicator("annual_mean", "tas", lambda: F.avg("tas"))

# The three indicators of the published products, with their input variable.
PRODUCT_INDICATORS = (HOT_DAYS, FROST_DAYS, SEASONAL_MEAN)

BY_NAME = {ind.name: ind for ind in (FROST_DAYS, HOT_DAYS, SEASONAL_MEAN, ANNUAL_MEAN)}


def annual(df: DataFrame, indicator: Indicator, keys=ANNUAL_KEY) -> DataFrame:
    """One row per ``keys`` (+ indicator keys) with the indicator as ``value``."""
    extra = {k: f() for k, f in indicator.keys.items()}
    base = df.withColumns(extra) if extra else df
    return (base.groupBy(*keys, *extra)
                .agg(indicator.value().cast(indicator.value_type).alias("value")))


def frost_days(df: DataFrame, keys=ANNUAL_KEY) -> DataFrame:
    """Days per cell and file-year with tasmin below 0 degrees Celsius."""
    return annual(df, FROST_DAYS, keys).withColumnRenamed("value", "frost_days")


def hot_days(df: DataFrame, keys=ANNUAL_KEY) -> DataFrame:
    """Days per cell and file-year with tasmax above 35 degrees Celsius (strict)."""
    return annual(df, HOT_DAYS, keys).withColumnRenamed("value", "hot_days")


def temperature_bands(df: DataFrame, keys=ANNUAL_KEY) -> DataFrame:
    """Warm days (tasmax at or above 27 C) and mild days (strictly between 0 and 27 C)."""
    c = _celsius("tasmax")
    return df.groupBy(*keys).agg(
        F.count_if(c >= 27).alias("gte_27"),
        F.count_if((c > 0) & (c < 27)).alias("gt_0_lte_27"))


def seasonal_mean(df: DataFrame, keys=ANNUAL_KEY) -> DataFrame:
    """Mean tas per cell, file-year and season (DJF uses the same file-year's December)."""
    return annual(df, SEASONAL_MEAN, keys).withColumnRenamed("value", "tas_mean")


def annual_indicator_table(df: DataFrame, keys=ANNUAL_KEY) -> DataFrame:
    """Every annual indicator of a cell and file-year in one aggregation pass."""
    cmin, cmax = _celsius("tasmin"), _celsius("tasmax")
    season = C.season_of("month")
    seasonal = [F.avg(F.when(season == s, F.col("tas"))).alias(f"tas_{s.lower()}")
                for s in C.SEASONS]
    return df.groupBy(*keys).agg(
        F.count_if(cmin < 0).alias("frost_days"),
        F.count_if(cmax > 35).alias("hot_days"),
        F.count_if(cmax >= 27).alias("gte_27"),
        F.count_if((cmax > 0) & (cmax < 27)).alias("gt_0_lte_27"),
        *seasonal,
        F.avg("tas").alias("tas_year"))


def stack_years(df: DataFrame, indicators=PRODUCT_INDICATORS,
                keys=ANNUAL_KEY) -> DataFrame:
    """All annual results in one long table labelled by indicator and variable.

    Counts become doubles; ``season`` is NULL for indicators without one.
    The product indicators are computed in a single aggregation pass over
    the grid (per-season partial results are taken as conditional
    aggregates of one group per cell and file-year), then unpivoted; other
    indicators are aggregated separately and united.
    """
    known = [ind for ind in indicators if ind.name in _WIDE]
    other = [ind for ind in indicators if ind.name not in _WIDE]
    parts = []
    if known:
        parts.append(_stack_wide(df, known, keys))
    for ind in other:
        a = annual(df, ind, keys)
        season = F.col("season") if "season" in ind.keys else F.lit(None).cast("string")
        parts.append(a.select(*keys, F.lit(ind.name).alias("indicator"),
                              F.lit(ind.variable).alias("variable"),
                              season.alias("season"),
                              F.col("value").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack_wide(df: DataFrame, indicators, keys) -> DataFrame:
    season = C.season_of("month")
    aggs, entries = [], []
    for ind in indicators:
        if ind.name == "seasonal_mean":
            for s in C.SEASONS:
                tag = s.lower()
                aggs.append(F.avg(F.when(season == s, F.col("tas"))).alias(f"_m_{tag}"))
                aggs.append(F.count_if(season == s).alias(f"_n_{tag}"))
                entries.append((F.col(f"_n_{tag}") > 0, ind, F.lit(s), F.col(f"_m_{tag}")))
        else:
            aggs.append(ind.value().alias(f"_v_{ind.name}"))
            entries.append((F.lit(True), ind, F.lit(None).cast("string"),
                            F.col(f"_v_{ind.name}").cast("double")))
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(keep.alias("keep"), F.lit(ind.name).alias("indicator"),
                              F.lit(ind.variable).alias("variable"),
                              s.alias("season"), v.alias("value"))
                     for keep, ind, s, v in entries])
    return (wide.select(*keys, F.inline(rows)).filter(F.col("keep")).drop("keep"))


_WIDE = {"frost_days", "hot_days", "seasonal_mean"}


def custom_indicator(df: DataFrame, name: str, variable: str,
                     value: Column | None = None,
                     fn: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                     schema: T.StructType | str | None = None,
                     keys=ANNUAL_KEY, extra_keys: dict[str, Column] | None = None,
                     ) -> DataFrame:
    """Apply a user-supplied indicator to each cleaned file-year.

    Either give ``value``, an aggregate column (like a UDAF; it may collapse
    time and ``extra_keys`` may add dimensions such as month), or give ``fn``,
    a pandas function called once per cell and file-year with that cell's
    days in day order, returning rows of ``schema`` (like a UDTF).  The
    grouped form sees at most one cell's year (366 rows) per call.
    """
    if (value is None) == (fn is None):
        raise ValueError("give exactly one of value or fn")
    if value is not None:
        extra = extra_keys or {}
        base = df.withColumns(extra) if extra else df
        return (base.groupBy(*keys, *extra).agg(value.alias("value"))
                    .withColumn("indicator", F.lit(name))
                    .withColumn("variable", F.lit(variable)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values("day", kind="stable").reset_index(drop=True))

    ship_package(df.sparkSession)
    cols = list(dict.fromkeys([*keys, "day", "month", variable]))
    return df.select(*cols).groupBy(*keys).applyInPandas(run, schema)
