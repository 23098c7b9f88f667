"""Spatial gap filling over every slice of a grid at once.

A *slice* is one 2-D field: the slice keys (scenario, year and time step)
plus one variable.  The filler works on holes only:

1. :func:`find_holes` - missing values strictly between ``minlat`` and
   ``maxlat``.  Slices without holes produce nothing, so clean slices never
   leave the JVM.
2. :func:`label_patches` - edge-connected patches of holes, labelled per
   slice in a grouped Arrow task (a group holds one slice's holes).
3. :func:`patch_bounds` - each patch's lat/lon box, widened by one grid step.
4. :func:`patch_donors` - valid cells inside each box: boxes meet the grid in a
   join on tiles of the map.
5. :func:`mask_weights` - each hole's weights in the Delaunay interpolant of
   its donors, computed once per distinct mask (a model's land mask is the same
   every day) and joined to all patches that have it by :func:`fill_patches`.

Coordinates are used as stored (before any longitude change), so a seam in
the file's own longitude axis stays a seam.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..schemas import VARIABLES
from ..session import SHUFFLE_TASKS, shuffle_tasks, stage, stage_sorted, unstage
from .batches import group_starts, map_sorted_groups
from .triangulation import edge_components, hole_weights, needed_donors, weighted_values

GRID_SLICE = ("rcp", "model", "member", "year", "day")
PATTERN_SLICE = ("rcp", "model", "season", "year", "day")

# patch_id = PATCH_ROW * i + j of the patch's first hole (smallest i, then j).
PATCH_ROW = 100000

# Side of the tiles on which boxes meet the grid.
TILE_CELLS = 8

# Patches whose holes are filled at a time: they grow to a row for each hole.
FILLED_PATCHES = 100


def _key_fields(df: DataFrame, keys) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def long_values(df: DataFrame, slice_keys=GRID_SLICE, variables=VARIABLES) -> DataFrame:
    """One row per slice, cell and variable with the (masked) value."""
    present = [v for v in variables if v in df.columns]
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"),
                               C.mask_invalid(v).cast("double").alias("value"))
                      for v in present])
    return (df.select(*slice_keys, "i", "j", "lat", "lon", F.inline(pairs)))


def find_holes(df: DataFrame, slice_keys=GRID_SLICE, variables=VARIABLES,
               minlat: float = -85.0, maxlat: float = 85.0) -> DataFrame:
    """Missing values with ``minlat < lat < maxlat``: one row per slice, variable and cell."""
    return (long_values(df, slice_keys, variables)
            .filter(F.col("value").isNull()
                    & (F.col("lat") > minlat) & (F.col("lat") < maxlat))
            .select(*slice_keys, "variable", "i", "j", "lat", "lon"))


def label_patches(holes: DataFrame, slice_keys=GRID_SLICE) -> DataFrame:
    """Label each hole with its edge-connected patch.

    ``patch_id`` is ``100000 * i + j`` of the patch's hole with the smallest
    ``i``, then ``j``; ``n_holes`` is the patch size.  Diagonal neighbours are
    separate patches and the grid does not wrap.  Holes are partitioned by
    slice, and each Arrow batch labels all of its slices in one vectorized
    pass; a slice is never split.
    """
    group = [*slice_keys, "variable"]
    out_schema = T.StructType(
        _key_fields(holes, group)
        + [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
           T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
           T.StructField("patch_id", T.LongType()), T.StructField("n_holes", T.IntegerType())])

    def label(t: pa.Table) -> pa.Table:
        starts = group_starts(t, group)
        gid = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        i = t.column("i").to_numpy().astype(np.int64)
        j = t.column("j").to_numpy().astype(np.int64)
        comp = edge_components(i, j, gid)
        first = np.full(len(i), np.iinfo(np.int64).max, dtype=np.int64)
        np.minimum.at(first, comp, i * PATCH_ROW + j)
        size = np.bincount(comp, minlength=len(i))
        cols = {c: t.column(c) for c in [*group, "i", "j", "lat", "lon"]}
        cols["patch_id"] = pa.array(first[comp], pa.int64())
        cols["n_holes"] = pa.array(size[comp].astype(np.int32), pa.int32())
        return pa.table(cols)

    return map_sorted_groups(holes.select(*group, "i", "j", "lat", "lon"), group,
                             label, out_schema)


def patch_bounds(patches: DataFrame, slice_keys=GRID_SLICE,
                 gridsize: float = 0.25) -> DataFrame:
    """Each patch's box from its holes' stored lat/lon, widened by ``gridsize``."""
    return (patches.groupBy(*slice_keys, "variable", "patch_id")
            .agg((F.min("lat") - gridsize).alias("lat_min"),
                 (F.max("lat") + gridsize).alias("lat_max"),
                 (F.min("lon") - gridsize).alias("lon_min"),
                 (F.max("lon") + gridsize).alias("lon_max")))


def variable_value(variables) -> Column:
    """The masked value of the measure named by the ``variable`` column."""
    value = F.lit(None).cast("double")
    for v in variables:
        value = F.when(F.col("variable") == v, C.mask_invalid(v).cast("double")).otherwise(value)
    return value


def patch_donors(bounds: DataFrame, df: DataFrame, slice_keys=GRID_SLICE,
                 variables=VARIABLES, gridsize: float = 0.25) -> DataFrame:
    """Valid cells of the same slice and variable inside each patch's box, bounds included.

    Boxes meet the grid on square tiles of ``TILE_CELLS`` cells a side and are then compared
    by their bounds.  A box of any width is spread over the tasks that hold
    its tiles, and cells may lie anywhere, also off a regular lattice.  The planner broadcasts
    the boxes at run time when their measured size is small.
    One row per patch and donor.
    """
    present = [v for v in variables if v in df.columns]

    def tile(c: Column) -> Column:
        return F.floor(c / (TILE_CELLS * gridsize)).cast("int")

    boxes = bounds.withColumn("_row", F.explode(F.sequence(tile(F.col("lat_min")), tile(F.col("lat_max")))))
    boxes = boxes.withColumn("_column", F.explode(F.sequence(tile(F.col("lon_min")), tile(F.col("lon_max")))))
    cells = df.select(*slice_keys, "lat", "lon", "i", "j", *present,
                      tile(F.col("lat")).alias("_row"), tile(F.col("lon")).alias("_column"))
    return (boxes.join(cells, [*slice_keys, "_row", "_column"])
                 .filter(F.col("lat").between(F.col("lat_min"), F.col("lat_max"))
                         & F.col("lon").between(F.col("lon_min"), F.col("lon_max")))
                 .select(*slice_keys, "variable", "patch_id", "i", "j", "lat", "lon",
                         variable_value(present).alias("value"))
                 .filter(F.col("value").isNotNull()))


def pack_patches(patches: DataFrame, donors: DataFrame, slice_keys=GRID_SLICE) -> DataFrame:
    """One row per patch: its holes, the values of the donors that can matter, and its mask.

    ``shape`` holds the coordinates of holes and donors relative to the patch,
    and ``mask`` is its hash: the same land mask comes back on every day, in
    other variables and, on a regular part of the grid, at other places.
    """
    key = [*slice_keys, "variable", "patch_id"]
    rows = (patches.select(*key, F.lit(0).alias("kind"), "i", "j", "lat", "lon",
                           F.lit(None).cast("double").alias("value"))
            .unionByName(donors.select(*key, F.lit(1).alias("kind"), "i", "j",
                                       "lat", "lon", "value")))
    binary = ("mask", "shape", "values", "cells", "places")
    out_schema = T.StructType(_key_fields(patches, key) + [T.StructField(c, T.BinaryType()) for c in binary])

    def pack(t: pa.Table) -> pa.Table:
        starts = group_starts(t, key)
        kind, i, j, lat, lon = (t.column(c).to_numpy() for c in ("kind", "i", "j", "lat", "lon"))
        x, y = (np.rint(c * 8).astype(np.int64) for c in (lon, lat))
        v = t.column("value").to_numpy(zero_copy_only=False).astype(np.float64)
        kept, packed = [], []
        for s, e in zip(starts[:-1], starts[1:]):
            own = np.arange(s, e)
            h, d = own[kind[s:e] == 0], own[kind[s:e] == 1]
            if not len(h):
                continue
            h = h[np.lexsort((x[h], y[h]))]
            _, first = np.unique(np.stack([y[d], x[d]], axis=1), axis=0, return_index=True)
            d = d[first]
            d = d[needed_donors(x[d], y[d])]
            kept.append(s)
            shape = _relative_shape(x, y, i, j, h, d)
            packed.append((hashlib.blake2b(shape, digest_size=16).digest(), shape, v[d].tobytes(),
                           np.stack([i[h], j[h]]).astype(np.int32).tobytes(), np.stack([lat[h], lon[h]]).tobytes()))
        cols = {c: t.column(c).take(pa.array(kept, pa.int64())) for c in key}
        columns = zip(*packed) if packed else ((),) * len(binary)
        return pa.table(cols | {c: pa.array(x, pa.binary()) for c, x in zip(binary, columns)})

    return map_sorted_groups(rows, key, pack, out_schema)


def _relative_shape(x, y, i, j, holes, donors) -> bytes:
    """Counts of holes and donors, then their coordinates from the patch's corner, and the donors' grid positions."""
    every = np.concatenate([holes, donors])
    x0, y0 = x[every].min(), y[every].min()
    di, dj = i[donors].astype(np.int64), j[donors].astype(np.int64)
    if len(donors) and np.ptp(x[donors] - 2 * dj) == 0 and np.ptp(y[donors] - 2 * di) == 0:
        # Moving a regular patch changes the perturbation by a linear term only, which no circle test sees.
        di, dj = di - di.min(), dj - dj.min()
    parts = ([len(holes), len(donors)], x[every] - x0, y[every] - y0, di, dj)
    return np.concatenate(parts).astype(np.int32).tobytes()


def mask_weights(packed: DataFrame) -> DataFrame:
    """One row per distinct mask of ``packed`` patches: the ``corners`` and ``weights`` of each hole.

    The only place where anything is triangulated, once for each mask of the whole job.
    """
    tasks = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def triangulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            corners, weights = [], []
            for shape in batch.column("shape"):
                numbers = np.frombuffer(shape.as_py(), np.int32).astype(np.int64)
                n, m = numbers[:2]
                x, y, i, j = np.split(numbers[2:], np.cumsum([n + m, n + m, m]))
                found = hole_weights(x[n:], y[n:], i, j, x[:n], y[:n])
                corners.append(found[0].astype(np.int32).tobytes())
                weights.append(found[1].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("mask"), pa.array(corners, pa.binary()), pa.array(weights, pa.binary())],
                                             ["mask", "corners", "weights"])

    return (packed.groupBy("mask").agg(F.min("shape").alias("shape")).repartition(tasks, "mask")
            .mapInArrow(triangulate, "mask binary, corners binary, weights binary"))


def filled_holes(batches: Iterator[pa.RecordBatch], group_cols: list[str]) -> Iterator[pa.RecordBatch]:
    """A row for each hole of packed patches and their weights, from ``FILLED_PATCHES`` patches at a time."""
    for batch in (b.slice(k, FILLED_PATCHES) for b in batches for k in range(0, b.num_rows, FILLED_PATCHES)):
        cells, places, values = [], [], []
        for cell, place, own, corners, weights in zip(*(batch.column(c).to_pylist() for c in (
                "cells", "places", "values", "corners", "weights"))):
            cells.append(np.frombuffer(cell, np.int32).reshape(2, -1))
            places.append(np.frombuffer(place).reshape(2, -1))
            values.append(weighted_values(np.frombuffer(corners, np.int32).reshape(-1, 3),
                                          np.frombuffer(weights, np.int64).reshape(-1, 3), np.frombuffer(own)))
        patch = pa.array(np.repeat(np.arange(len(values)), [len(v) for v in values]))
        (i, j), (lat, lon), value = (np.concatenate(c, axis=-1) for c in (cells, places, values))
        filled = ~np.isnan(value)
        columns = [*(batch.column(c).take(patch) for c in group_cols), pa.array(i), pa.array(j), pa.array(lat), pa.array(lon),
                   pa.array(value, mask=~filled), pa.array(filled)]
        yield pa.RecordBatch.from_arrays(columns, [*group_cols, "i", "j", "lat", "lon", "value", "filled"])


def fill_patches(packed: DataFrame, weights: DataFrame, slice_keys=GRID_SLICE) -> DataFrame:
    """Apply each mask's weights to every patch that has it.

    Returns one row per hole with ``value`` (NULL outside the donors' hull or with
    fewer than three non-collinear donors) and ``filled``.
    """
    group_cols = [*slice_keys, "variable"]
    out_schema = T.StructType(
        _key_fields(packed, group_cols)
        + [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
           T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
           T.StructField("value", T.DoubleType()), T.StructField("filled", T.BooleanType())])

    return (packed.join(weights, "mask").select(*group_cols, "cells", "places", "values", "corners", "weights")
            .mapInArrow(partial(filled_holes, group_cols=group_cols), out_schema))


def fill_holes(df: DataFrame, slice_keys=GRID_SLICE, variables=VARIABLES,
               gridsize: float = 0.25, minlat: float = -85.0,
               maxlat: float = 85.0) -> DataFrame:
    """Fill every hole of ``df`` (current, masked rows) by linear interpolation.

    One row per hole: slice keys, ``variable``, ``i``, ``j``, stored
    ``lat``/``lon``, ``value`` and ``filled``.
    """
    patches = stage_sorted(label_patches(find_holes(df, slice_keys, variables, minlat, maxlat), slice_keys), "patches", df)
    fills = fill_labelled(patches, df, slice_keys, variables, gridsize)
    unstage(patches)
    return fills


def fill_labelled(patches: DataFrame, df: DataFrame, slice_keys=GRID_SLICE, variables=VARIABLES,
                  gridsize: float = 0.25) -> DataFrame:
    """Fill the labelled holes ``patches`` from the grid ``df``; see :func:`fill_holes`.

    Packed patches (holes and shores only, a small share of the grid) feed both the masks and
    the filling, so they are staged; the result doesn't read ``patches`` or ``df`` again.
    """
    donors = patch_donors(patch_bounds(patches, slice_keys, gridsize), df, slice_keys, variables, gridsize)
    packed = stage_sorted(pack_patches(patches, donors, slice_keys), "packed_patches", df)
    return fill_patches(packed, stage(mask_weights(packed), "mask_weights"), slice_keys)


def apply_fills(df: DataFrame, fills: DataFrame, slice_keys=GRID_SLICE,
                variables=VARIABLES) -> DataFrame:
    """Write filled values back into the wide grid; other cells are untouched.

    Only rows holding a hole are joined, on the full cell-day key by which
    the grid is already partitioned, so only the fills are shuffled; the rest
    of the grid passes through untouched and the two parts are united.
    """
    present = [v for v in variables if v in df.columns]
    key = [*slice_keys, "lat", "lon"]
    tasks = shuffle_tasks(df)
    large = tasks > int(df.sparkSession.conf.get(SHUFFLE_TASKS))  # then the session's number would make large tasks
    wide = ((fills.repartition(tasks, *key) if large else fills).groupBy(*key)
                 .agg(*[F.max(F.when(F.col("variable") == v, F.col("value"))).alias(f"_fill_{v}")
                        for v in present],
                      F.lit(True).alias("_has_hole")))
    # A row holds a hole when some measure is missing inside the latitude band;
    # the same test as find_holes, so every hole row finds its fill row.
    grid = df.withColumns({v: C.mask_invalid(v) for v in present})
    has_null = F.lit(False)
    for v in present:
        has_null = has_null | F.col(v).isNull()
    clean = grid.filter(~has_null)
    dirty = grid.filter(has_null)
    fixed = ((dirty.repartition(tasks, *key) if large else dirty).join(wide, key, "left")
                  .withColumns({v: F.coalesce(F.col(v), F.col(f"_fill_{v}")) for v in present})
                  .drop(*[f"_fill_{v}" for v in present], "_has_hole"))
    return clean.unionByName(fixed)
