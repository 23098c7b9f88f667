"""Per-row grid operators: masking, longitude convention and axis order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..schemas import VARIABLES

FILE_KEY = ("rcp", "model", "member", "year")


def mask_invalid(df: DataFrame, variables=VARIABLES) -> DataFrame:
    """Replace NaN, infinite and fill values of each measure by NULL; rows stay."""
    present = [v for v in variables if v in df.columns]
    return df.withColumns({v: C.mask_invalid(v) for v in present})


def standardize_longitude(df: DataFrame, lon: str | None = None) -> DataFrame:
    """Move longitudes above 180 to the -180..180 convention (180 stays).

    Accepts a column named ``lon`` or ``longitude``.
    """
    if lon is None:
        found = [c for c in ("lon", "longitude") if c in df.columns]
        if len(found) != 1:
            raise ValueError(f"expected exactly one longitude column, found {found}")
        lon = found[0]
    return df.withColumn(lon, C.standardize_longitude(lon))


def longitude_order(df: DataFrame, file_key=FILE_KEY) -> DataFrame:
    """New 0-based lon positions per file, in ascending standardized longitude.

    Returns one row per file and distinct stored lon with ``lon_std`` and
    ``j_new``.  The distinct step collapses a file to its lon axis before the
    window, so only axis values are shuffled.
    """
    axis = (df.select(*file_key, "lon").distinct()
              .withColumn("lon_std", C.standardize_longitude("lon")))
    std_axis = axis.select(*file_key, "lon_std").distinct()
    w = Window.partitionBy(*file_key).orderBy("lon_std")
    ranks = std_axis.withColumn("j_new", (F.dense_rank().over(w) - 1).cast("int"))
    return axis.join(ranks, [*file_key, "lon_std"]).select(
        *file_key, "lon", "lon_std", "j_new")


def reorder_longitude(df: DataFrame, file_key=FILE_KEY) -> DataFrame:
    """Standardize ``lon`` and renumber ``j`` in ascending longitude per file."""
    order = longitude_order(df, file_key)
    return (df.join(order, [*file_key, "lon"], "left")
              .withColumn("lon", F.col("lon_std"))
              .withColumn("j", F.col("j_new"))
              .drop("lon_std", "j_new"))
