"""Resolving re-deliveries and repeated rows to one current row per key.

A grid key (scenario, year, day and cell) can arrive several times: as an
exact repeat, or re-delivered with corrected values in a later file.  The
current row is the one with the latest ``ingested_at``; between different
rows that tie on it, the greatest ``source_file`` wins.  Remaining ties
(same arrival and file, different values) are broken on the values so the
result never depends on row order.

The window is partitioned by the full cell-day key and filtered to its
first row, which Spark plans with a partial group limit before the shuffle:
each map task keeps one row per key, so a key repeated many times (copies
or re-deliveries) is collapsed map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRID_KEY = ("rcp", "model", "member", "year", "day", "lat", "lon")
PATTERN_KEY = ("rcp", "model", "season", "year", "day", "lat", "lon")


def current_rows(df: DataFrame, key=GRID_KEY,
                 order=("ingested_at", "source_file"),
                 tie_break=None) -> DataFrame:
    """Keep one row per ``key``: the latest by ``order``, ties broken on values.

    NULLs sort last and NaN first, as in a descending sort.
    """
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in key and c not in order]
    w = Window.partitionBy(*key).orderBy(
        *[F.col(c).desc_nulls_last() for c in (*order, *tie_break)])
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def current_grid(df: DataFrame) -> DataFrame:
    """Current rows of a daily grid."""
    return current_rows(df, GRID_KEY)


def current_pattern(df: DataFrame) -> DataFrame:
    """Current rows of a pattern grid."""
    return current_rows(df, PATTERN_KEY)
