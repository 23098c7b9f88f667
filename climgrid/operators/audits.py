"""Data-quality reports over delivered grids, the file catalog and holes.

Each report is a grouped aggregation that collapses rows map-side; only
per-file or per-key summaries cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..schemas import VARIABLES
from .current import current_grid
from .dims import broadcast_if_small

FILE = ("rcp", "model", "member", "year")


def calendar_audit(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per model and year: steps, steps without a real date, seen and declared calendar."""
    per_year = raw.groupBy("model", "year").agg(
        F.max("day").cast("int").alias("n_steps"),
        F.count_distinct(F.when(F.col("time").isNull(), F.col("day"))).cast("int")
         .alias("n_null_time"))
    seen = (F.when(F.col("n_steps") == 360, "360_day")
             .when(F.col("n_steps") == 366, "leap")
             .when(F.col("n_steps") == 365, "noleap_or_standard")
             .otherwise("other"))
    declared = (catalog.groupBy("model")
                       .agg(F.count_distinct("calendar").alias("_n"),
                            F.min("calendar").alias("_cal"))
                       .select("model", F.when(F.col("_n") == 1, F.col("_cal")).alias("declared")))
    return (per_year.withColumn("calendar_seen", seen)
                    .join(broadcast_if_small(declared), ["model"], "left")
                    .select("model", "year", "n_steps", "n_null_time", "calendar_seen",
                            "declared"))


def grid_completeness(raw: DataFrame, variables=VARIABLES) -> DataFrame:
    """Per file-year: days, cells, current rows, density and missing values."""
    cur = current_grid(raw)
    return cur.groupBy(*FILE).agg(
        F.count_distinct("day").cast("int").alias("n_days"),
        F.count_distinct("lat", "lon").cast("int").alias("n_cells"),
        F.count("*").alias("n_rows"),
        *[F.count_if(C.is_missing(v)).alias(f"missing_{v}") for v in variables]
    ).withColumn("dense", F.col("n_rows") == F.col("n_days").cast("long") * F.col("n_cells")
    ).select(*FILE, "n_days", "n_cells", "n_rows", "dense",
             *[f"missing_{v}" for v in variables])


def duplicate_rows_report(raw: DataFrame) -> DataFrame:
    """Per file-year: rows, exact repeats and keys carrying conflicting rows."""
    totals = raw.groupBy(*FILE).agg(F.count("*").alias("n_rows"))
    distinct_rows = raw.distinct()
    per_key = (distinct_rows.groupBy(*FILE, "day", "lat", "lon")
                            .agg(F.count("*").alias("_n")))
    per_file = per_key.groupBy(*FILE).agg(
        F.sum("_n").alias("_distinct"),
        F.count_if(F.col("_n") > 1).alias("n_conflicting_keys"))
    return (totals.join(per_file, list(FILE))
                  .select(*FILE, "n_rows",
                          (F.col("n_rows") - F.col("_distinct")).alias("n_exact_repeats"),
                          "n_conflicting_keys"))


def late_arrivals(raw: DataFrame, tolerance_hours: int = 24) -> DataFrame:
    """Rows that arrived more than ``tolerance_hours`` after their file's first row."""
    t0 = raw.groupBy("source_file").agg(F.min("ingested_at").alias("_t0"))
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("_t0")
    return (raw.join(broadcast_if_small(t0), ["source_file"])
               .filter(lag_us > F.lit(tolerance_hours * 3600 * 1_000_000))
               .select("source_file", "rcp", "model", "member", "year", "day", "lat",
                       "lon", "ingested_at",
                       F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds")))


def catalog_grid_reconcile(catalog: DataFrame, raw: DataFrame,
                           variables=VARIABLES) -> DataFrame:
    """Paths announced without rows, rows without an announced file, variable sets."""
    declared = (catalog.groupBy("path")
                       .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("variables"))))
                            .alias("variables_declared"))
                       .withColumn("in_catalog", F.lit(True)))
    seen = raw.groupBy(F.col("source_file").alias("path")).agg(
        *[F.max(F.col(v).isNotNull().cast("int")).alias(v) for v in variables])
    names = F.array_sort(F.filter(
        F.array(*[F.when(F.col(v) == 1, F.lit(v)) for v in variables]),
        lambda x: x.isNotNull()))
    seen = seen.select("path", names.alias("variables_seen"), F.lit(True).alias("in_grid"))
    return (declared.join(seen, ["path"], "full")
                    .select("path",
                            F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                            F.coalesce("in_grid", F.lit(False)).alias("in_grid"),
                            "variables_declared",
                            F.coalesce("variables_seen", F.array().cast("array<string>"))
                             .alias("variables_seen")))


def hole_statistics(cur_masked: DataFrame, patches: DataFrame, fills: DataFrame,
                    slice_keys=("rcp", "model", "member", "year", "day"),
                    variables=VARIABLES, minlat: float = -85.0,
                    maxlat: float = 85.0) -> DataFrame:
    """Per file-year and variable: missing values, holes, patches and unfilled holes."""
    from .gapfill import long_values
    file_keys = [k for k in slice_keys if k != "day"]
    missing = (long_values(cur_masked, slice_keys, variables)
               .filter(F.col("value").isNull())
               .groupBy(*file_keys, "variable")
               .agg(F.count("*").alias("n_missing"),
                    F.count_if((F.col("lat") > minlat) & (F.col("lat") < maxlat))
                     .alias("n_holes")))
    n_patches = (patches.select(*slice_keys, "variable", "patch_id").distinct()
                        .groupBy(*file_keys, "variable").agg(F.count("*").alias("n_patches")))
    unfilled = (fills.groupBy(*file_keys, "variable")
                     .agg(F.count_if(~F.col("filled")).alias("n_unfilled")))
    return (missing.join(n_patches, [*file_keys, "variable"], "left")
                   .join(unfilled, [*file_keys, "variable"], "left")
                   .select(*file_keys, "variable", "n_missing", "n_holes",
                           F.coalesce("n_patches", F.lit(0)).cast("long").alias("n_patches"),
                           F.coalesce("n_unfilled", F.lit(0)).cast("long").alias("n_unfilled")))
