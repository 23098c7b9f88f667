"""Events that spread over the map and last for days, such as heat waves.

An event may cover a continent, so no task ever holds one whole. Spots (a cell
on a day) are joined inside square tiles of the map first; only spots on the edges of
tiles are then matched with the next tile, and the small table of links that this
gives decides which parts are one event.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stage
from .batches import group_starts, map_sorted_groups
from .components import connected_components
from .grid import FILE_KEY
from .triangulation import pair_components

#: Side of a tile in cells.
TILE_CELLS = 32
#: More than any day of a file-year.
DAYS = 512


def touching_spots(group: np.ndarray, row: np.ndarray, column: np.ndarray, day: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of spots of one group that share an edge on one day or are one cell on days in a row."""
    tall, wide = TILE_CELLS + 1, TILE_CELLS + 1
    code = ((group * tall + row) * wide + column) * DAYS + day
    order = np.argsort(code, kind="stable")
    ordered = code[order]
    pairs = []
    for step in (1, DAYS, wide * DAYS):
        at = np.minimum(np.searchsorted(ordered, code + step), len(code) - 1)
        hit = np.flatnonzero(ordered[at] == code + step)
        pairs.append((hit, order[at[hit]]))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _parts_in_tiles(spots: DataFrame) -> DataFrame:
    """Add ``part``: which spots of a tile touch, named by the place and day of one of them."""
    key = [*FILE_KEY, "tile_row", "tile_column"]
    schema = T.StructType([*spots.schema, T.StructField("part", T.LongType())])

    def label(table: pa.Table) -> pa.Table:
        starts = group_starts(table, key)
        group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        row, column, day = (table.column(c).to_numpy().astype(np.int64) for c in ("row", "column", "day"))
        found = pair_components(len(day), *touching_spots(group, row % TILE_CELLS, column % TILE_CELLS, day))
        name = (row * (1 << 24) + column) * DAYS + day
        return table.append_column("part", pa.array(name[found]))

    return map_sorted_groups(spots, key, label, schema)


def heat_events(cleaned: DataFrame, hot: Column, value: str = "tasmax", gridsize: float = 0.25) -> DataFrame:
    """One row per event: spots where ``hot`` holds that touch, directly or through others.

    Spots of one file-year touch if they are one cell on days in a row, or on one day two cells that
    share an edge, also across the 180th meridian. ``start_lat`` and ``start_lon`` are the first day's cell with the
    smallest latitude, then longitude; ``widest`` is the most cells on one day.
    """
    around = round(360 / gridsize)
    row, column = F.floor((F.col("lat") + 90) / gridsize), F.pmod(F.floor((F.col("lon") + 180) / gridsize), F.lit(around))
    spots = cleaned.filter(hot).select(*FILE_KEY, "lat", "lon", "day", F.col(value).cast("double").alias("value"),
                                       row.cast("long").alias("row"), column.cast("long").alias("column"))
    tiles = {"tile_row": F.floor(F.col("row") / TILE_CELLS), "tile_column": F.floor(F.col("column") / TILE_CELLS)}
    spots = stage(_parts_in_tiles(spots.withColumns(tiles)), "spots_in_tiles")
    name = F.struct(*FILE_KEY, "part")

    # A spot on the first row or column of a tile meets the one before it in the next tile.
    place = [*FILE_KEY, "day", "row", "column"]
    edges = spots.select(*place, name.alias("a"))
    before = [edges.filter(F.col("column") % TILE_CELLS == 0).withColumn("column", F.pmod(F.col("column") - 1, F.lit(around))),
              edges.filter(F.col("row") % TILE_CELLS == 0).withColumn("row", F.col("row") - 1)]
    last = (F.col("column") == around - 1) | ((F.col("column") + 1) % TILE_CELLS == 0) | ((F.col("row") + 1) % TILE_CELLS == 0)
    links = before[0].unionByName(before[1]).join(edges.filter(last).withColumnRenamed("a", "b"), place).select("a", "b")
    joined = connected_components(links, "a", "b").select("node.*", F.col("component").alias("event"))
    spots = spots.join(joined, [*FILE_KEY, "part"], "left").withColumn("event", F.coalesce("event.part", "part"))
    spots = stage(spots.select(*FILE_KEY, "event", "lat", "lon", "day", "value"), "spots_of_events")

    event = [*FILE_KEY, "event"]
    cells = spots.groupBy(*event, "lat", "lon").agg(F.min("day").alias("first"), F.max("day").alias("last"), F.count("*").alias("days"),
                                                    F.max("value").alias("peak"))
    days = spots.groupBy(*event, "day").agg(F.count("*").alias("cells")).groupBy(*event).agg(F.max("cells").alias("widest"))
    start = F.min(F.struct("first", "lat", "lon"))
    return (cells.groupBy(*event).agg(start.alias("start"), F.max("last").alias("last_day"), F.sum("days").alias("cell_days"),
                                      F.count("*").alias("n_cells"), F.max("peak").alias("peak"))
            .join(days, event)
            .select(*FILE_KEY, F.col("start.first").alias("first_day"), F.col("start.lat").alias("start_lat"),
                    F.col("start.lon").alias("start_lon"), "last_day", "cell_days", "n_cells", "widest", "peak"))
