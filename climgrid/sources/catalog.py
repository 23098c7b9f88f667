"""The file catalog: announcements of delivered files.

A path may be announced more than once (with different ids and times); a
file (scenario and year) may be re-delivered under a new path with a higher
revision.  These helpers resolve both, and turn period definitions into the
exact list of files a scenario-period must read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import periods as P

CATALOG_FIELDS = ("path", "file_id", "rcp", "model", "member", "year", "variables",
                  "status", "revision", "delivered_at")


def catalog_dedupe(catalog: DataFrame) -> DataFrame:
    """One row per exact path: its latest announcement (ties: greater file_id)."""
    w = Window.partitionBy("path").orderBy(F.col("delivered_at").desc_nulls_last(),
                                           F.col("file_id").desc_nulls_last())
    return (catalog.withColumn("_rn", F.row_number().over(w))
                   .filter(F.col("_rn") == 1)
                   .select(*CATALOG_FIELDS))


def latest_revision_paths(catalog: DataFrame) -> DataFrame:
    """Paths holding the greatest revision of each file (scenario and year)."""
    file_key = ["rcp", "model", "member", "year"]
    top = catalog.groupBy(*file_key).agg(F.max("revision").alias("revision"))
    return (catalog.join(top, [*file_key, "revision"], "left_semi")
                   .select(*file_key, "path").distinct())


def templated_scan(catalog: DataFrame, periods: DataFrame) -> DataFrame:
    """Files each scenario-period must read: one row per period year and file.

    A year with no delivered file gives one row with a NULL path.
    """
    scenarios = catalog.select("rcp", "model", "member").distinct()
    wanted = scenarios.join(P.period_years(periods), ["rcp"])
    files = latest_revision_paths(catalog)
    return (wanted.join(files, ["rcp", "model", "member", "year"], "left")
                  .select("rcp", "model", "member", "pername", "year", "path").distinct())
