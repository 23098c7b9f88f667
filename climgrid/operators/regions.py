"""Segment weights and grid-to-region aggregation.

A weights row (a *segment*) ties one grid cell to a region (``hierid``, and
its country ``ISO``) with area, population and crop weights.  Cells may
belong to several regions, so the cell-to-region relation is many-to-many
and repeated rows count twice unless removed explicitly.

A regional mean is ``sum(v * w) / sum(w)`` where the numerator skips
segments whose value is NULL and the denominator sums every segment's
weight: missing cells pull the mean toward 0, as in a masked-array
reduction over a dense grid.  The numerator is a join plus partial
aggregation; the denominator depends on the weights only and is computed
once per region.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..session import stage, unstage
from .dims import broadcast_if_small

WEIGHT_COLUMNS = ("areawt", "popwt", "cropwt")


def prepare_weights(weights: DataFrame) -> DataFrame:
    """Rename ``pix_cent_x/y`` to ``lon/lat``; the 180.125 label becomes -179.875."""
    rest = [c for c in weights.columns if c not in ("pix_cent_x", "pix_cent_y")]
    return weights.select(F.col("pix_cent_y").alias("lat"),
                          C.prepare_weight_longitude("pix_cent_x").alias("lon"),
                          *rest)


def distinct_weights(weights: DataFrame) -> DataFrame:
    """Drop rows that repeat another row in every column (NULLs equal)."""
    return weights.dropDuplicates()


def grid_axes(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct latitudes and longitudes of a grid (``lat``/``lon`` columns)."""
    return (cells.select("lat").distinct(), cells.select("lon").distinct())


def clip_weights(weights: DataFrame, cells: DataFrame) -> DataFrame:
    """Keep weights rows whose lat is on the grid's lat axis and lon on its lon axis."""
    lat_axis, lon_axis = grid_axes(cells)
    return (weights.join(lat_axis, ["lat"], "left_semi")
                   .join(lon_axis, ["lon"], "left_semi"))


def unmatched_segments(weights: DataFrame, cells: DataFrame) -> DataFrame:
    """Weights rows whose (lat, lon) is not a grid cell."""
    return weights.join(cells.select("lat", "lon").distinct(), ["lat", "lon"], "left_anti")


def require_matched(weights: DataFrame, cells: DataFrame) -> None:
    """Raise when some weights rows have no grid cell (clip first to proceed).

    All of them are written to a table that the error names, as there may be many; it shows the first ten.
    """
    bad = stage(unmatched_segments(weights, cells), "weights_off_grid")
    n = bad.count()
    if n:
        some = [r.asDict() for r in bad.orderBy("lat", "lon").limit(10).collect()]
        raise ValueError(f"{n} weights rows without a grid cell, all listed in {bad.inputFiles()[0].rpartition('/')[0]}: {some}")
    unstage(bad)


def backup_weight(weights: DataFrame, weight: str = "popwt", backup: str = "areawt",
                  region: str = "hierid") -> DataFrame:
    """Usable weights per segment and per region.

    ``w_segment``: the weight where positive, else the backup.
    ``w_region``: the weight if the region has any positive weight (a NULL
    weight then stays NULL), else the backup.
    """
    w = F.col(weight)
    # One flag per region, aggregated map-side and joined back, so a region
    # holding a large share of the rows never lands whole in one task.
    flags = (weights.groupBy(region)
                    .agg(F.coalesce(F.max((w > 0).cast("int")), F.lit(0)).alias("_pos")))
    return (weights.join(broadcast_if_small(flags), [region], "left")
            .withColumn("w_segment", F.when(w > 0, w).otherwise(F.col(backup)))
            .withColumn("w_region", F.when(F.col("_pos") == 1, w).otherwise(F.col(backup)))
            .drop("_pos"))


def level_weights(weights: DataFrame, levels) -> DataFrame:
    """Stack weights for several (agglev, aggwt) pairs into one long table.

    ``levels`` is a list of ``(agglev, aggwt)``; the output has ``lat``,
    ``lon``, ``agglev``, ``aggwt``, ``region`` and ``w``, so every level is
    served by a single join with the grid.
    """
    parts = F.array(*[F.struct(F.lit(lev).alias("agglev"), F.lit(wt).alias("aggwt"),
                               F.col(lev).cast("string").alias("region"),
                               F.col(wt).cast("double").alias("w"))
                      for lev, wt in levels])
    return weights.select("lat", "lon", F.inline(parts))


def people_or_area(weights: DataFrame, levels) -> DataFrame:
    """Long weights like :func:`level_weights`: population where a region has any, else area.

    Missing and negative population counts as 0; ``aggwt`` names the weight used.
    """
    pop = F.when(F.isnan("popwt") | (F.col("popwt") < 0), 0.0).otherwise(F.coalesce("popwt", F.lit(0.0)))
    stacked = F.array(*[F.struct(F.lit(lev).alias("agglev"), F.col(lev).alias("region")) for lev in levels])
    long = weights.select("lat", "lon", F.col("areawt").alias("_area"), pop.alias("_pop"), F.inline(stacked))
    counted = long.groupBy("agglev", "region").agg((F.max("_pop") > 0).alias("_counted"))
    return (long.join(broadcast_if_small(counted), ["agglev", "region"])
            .select("lat", "lon", "agglev", "region",
                    F.when(F.col("_counted"), "popwt").otherwise("areawt").alias("aggwt"),
                    F.when(F.col("_counted"), F.col("_pop")).otherwise(F.col("_area")).alias("w")))


def weights_with_backup(weights: DataFrame, levels, columns=WEIGHT_COLUMNS, backup: str = "areawt") -> DataFrame:
    """Long weights like :func:`level_weights`, each column for each of ``levels``, with ``weight_used``.

    A missing, infinite or negative weight counts as 0. A region whose weights in a column are all
    0 takes those of ``backup``, and ``weight_used`` says so.
    """
    usable = {c: F.when(F.col(c).between(0, sys.float_info.max), F.col(c)).otherwise(0.0) for c in {*columns, backup}}
    stacked = F.array(*[F.struct(F.lit(lev).alias("agglev"), F.col(lev).alias("region"), F.lit(c).alias("aggwt"), usable[c].alias("_own"))
                        for lev in levels for c in columns])
    long = weights.select("lat", "lon", usable[backup].alias("_backup"), F.inline(stacked))
    counted = long.groupBy("agglev", "region", "aggwt").agg((F.max("_own") > 0).alias("_counted"))
    return (long.join(broadcast_if_small(counted), ["agglev", "region", "aggwt"])
            .select("lat", "lon", "agglev", "region", "aggwt",
                    F.when(F.col("_counted"), F.col("aggwt")).otherwise(F.lit(backup)).alias("weight_used"),
                    F.when(F.col("_counted"), F.col("_own")).otherwise(F.col("_backup")).alias("w")))


def weighted_region_mean(values: DataFrame, weights_long: DataFrame, keys,
                         value: str = "value", renormalize: bool = False) -> DataFrame:
    """Weighted mean of ``value`` per ``keys`` and region.

    ``weights_long`` is the output of :func:`level_weights` (already clipped
    to the grid).  Only regions with at least one segment on a grid row of
    the group appear.  With ``renormalize`` the denominator sums only the
    weights of segments with a value.
    """
    v, w = F.col(value), F.col("w")
    joined = values.join(weights_long, ["lat", "lon"])
    if renormalize:
        return (joined.groupBy(*keys, "agglev", "aggwt", "region")
                      .agg(F.try_divide(F.coalesce(F.sum(v * w), F.lit(0.0)),
                                        F.sum(F.when(v.isNotNull(), w))).alias(value)))
    num = (joined.groupBy(*keys, "agglev", "aggwt", "region")
                 .agg(F.coalesce(F.sum(v * w), F.lit(0.0)).alias("_num")))
    den = (weights_long.groupBy("agglev", "aggwt", "region")
                       .agg(F.sum("w").alias("_den")))
    return (num.join(den, ["agglev", "aggwt", "region"])
               .withColumn(value, F.try_divide(F.col("_num"), F.col("_den")))
               .drop("_num", "_den"))


def region_weight_summary(weights: DataFrame) -> DataFrame:
    """Per region: country, segments, distinct cells, total weights, backup need."""
    return weights.groupBy("hierid").agg(
        F.min("ISO").alias("ISO"),
        F.count("*").alias("n_segments"),
        F.count_distinct("pix_cent_x", "pix_cent_y").alias("n_cells"),
        F.sum("areawt").alias("area_total"),
        F.sum("popwt").alias("pop_total"),
        (F.coalesce(F.max((F.col("popwt") > 0).cast("int")), F.lit(0)) == 0)
        .alias("needs_backup"))


def weights_problems(weights: DataFrame) -> DataFrame:
    """Each weights row with its first problem, or NULL when usable."""
    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    area = F.col("areawt")
    return weights.withColumn(
        "problem",
        F.when(F.col("pix_cent_x").isNull() | F.col("pix_cent_y").isNull(), "no_cell")
         .when(blank("hierid") | blank("ISO"), "no_region")
         .when(area.isNull() | F.isnan(area) | (area < 0), "bad_area"))
