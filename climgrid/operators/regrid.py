"""Area-conserving change of grid.

A cell and the boxes of the target grid that it touches follow from its coordinates, so
nothing is joined. The cells of a map are brought together first, once each; only then does
each row give its values to one or a few boxes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shuffle_tasks


@dataclass(frozen=True)
class Grid:
    """Boxes of ``lat`` by ``lon`` degrees, centred at multiples of ``lat`` and at -180 + k * ``lon``; cut at the poles."""

    lat: float = 0.5
    lon: float = 0.625

    def __post_init__(self) -> None:
        if abs(360 / self.lon - round(360 / self.lon)) > 1e-9:
            raise ValueError(f"boxes of {self.lon} degrees don't go round the globe a whole number of times")


def _sines(south: Column, north: Column) -> Column:
    """Area between two latitudes, per radian of longitude; the poles cut it."""
    south, north = F.greatest(south, F.lit(-90.0)), F.least(north, F.lit(90.0))
    return F.sin(F.radians(north)) - F.sin(F.radians(south))


def _touched(low: Column, high: Column, size: float) -> Column:
    """Numbers k of the intervals of ``size`` around k * size that share more than an edge with low..high."""
    return F.sequence(F.floor(low / size + 0.5 + 1e-9), F.ceil(high / size + 0.5 - 1e-9) - 1)


def overlaps(grid: Grid, cell: float) -> Column:
    """Structs of ``lat``, ``lon`` and shared area ``w`` for each box that the row's cell touches."""
    south, north = F.col("lat") - cell / 2, F.col("lat") + cell / 2
    west, east = F.col("lon") + 180 - cell / 2, F.col("lon") + 180 + cell / 2
    around = round(360 / grid.lon)

    def box(row: Column, column: Column) -> Column:
        height = _sines(F.greatest(south, (row - 0.5) * grid.lat), F.least(north, (row + 0.5) * grid.lat))
        width = F.least(east, (column + 0.5) * grid.lon) - F.greatest(west, (column - 0.5) * grid.lon)
        return F.struct((row * grid.lat).alias("lat"), (F.pmod(column, F.lit(around)) * grid.lon - 180).alias("lon"),
                        (F.radians(width) * height).alias("w"))

    boxes = F.transform(_touched(south, north, grid.lat), lambda r: F.transform(_touched(west, east, grid.lon), lambda c: box(r, c)))
    return F.filter(F.flatten(boxes), lambda b: b["w"] > 0)


def regrid(cleaned: DataFrame, variables, keys, grid: Grid = Grid(), cell: float = 0.25) -> DataFrame:
    """Means of ``variables`` over the boxes of ``grid``, weighted by the area shared with each cell.

    ``keys`` name one map, such as a scenario's day. One row per ``keys`` and box that a cell touches. ``<variable>_share`` is the part of the box's area that
    cells with a value cover. Cells are squares of ``cell`` degrees.
    """
    cells = cleaned.select(*keys, "lat", "lon", *variables).repartition(shuffle_tasks(cleaned), *keys)
    parts = cells.select(*keys, *variables, F.inline(overlaps(grid, cell)))
    covered = {v: F.coalesce(F.sum(F.when(F.col(v).isNotNull(), F.col("w"))), F.lit(0.0)) for v in variables}
    sums = parts.groupBy(*keys, "lat", "lon").agg(*[F.sum(F.col(v) * F.col("w")).alias(v) for v in variables],
                                                  *[covered[v].alias(f"{v}_share") for v in variables])
    area = F.radians(F.lit(grid.lon)) * _sines(F.col("lat") - grid.lat / 2, F.col("lat") + grid.lat / 2)
    return sums.select(*keys, "lat", "lon", *[F.try_divide(v, f"{v}_share").alias(v) for v in variables],
                       *[(F.col(f"{v}_share") / area).alias(f"{v}_share") for v in variables])
