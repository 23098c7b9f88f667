"""Size-checked broadcast of small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every task by explicit choice.  Larger
# tables are left to the planner (sort-merge, or adaptive broadcast when the
# runtime size turns out small).
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows of the table, so it stays
    cheap even when the table is unexpectedly large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
