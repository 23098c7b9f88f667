"""Publishing the standard indicators for regions at a place of the caller's choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..functions import provenance as PV
from ..operators import indicators as I
from ..operators import periods as P
from ..operators import regions as R
from ..session import new_work_path, stage
from ..sources import sinks as SK
from ..sources import tables as TB
from . import climatology as CM
from . import scenarios as SC

LEVELS = ("hierid", "ISO")
#: Where each job's output goes below the root.
PATH = "{indicator}/{rcp}/{agglev}/{aggwt}/{pername}/{model}/{member}"
COLUMNS = ("path", "indicator", "rcp", "pername", "model", "member", "agglev", "aggwt", "weight_used", "season", "region", "value")


def _folders(template: str) -> dict[str, str]:
    """A column for each folder of the template, outermost first."""
    return {f"folder_{k}": part for k, part in enumerate(template.strip("/").split("/"), 1)}


def _require_own_paths(jobs: DataFrame, template: str) -> None:
    """Raise if two of ``jobs`` would be written to the same place, or one to none."""
    shared = (jobs.withColumn("path", C.render_template(template)).groupBy("path")
              .agg(F.count("*").alias("n"), F.min(F.struct(*jobs.columns)).alias("one"), F.max(F.struct(*jobs.columns)).alias("other"))
              .where("n > 1 or path is null").orderBy("path").first())
    if shared is not None:
        raise ValueError(f"{shared['n']} jobs share the path {shared['path']!r}, such as {shared['one'].asDict()} and {shared['other'].asDict()}")


def publish_release(raw: DataFrame, periods: DataFrame, weights: DataFrame, root: str, template: str = PATH,
                    report: str | None = None, indicators=I.PRODUCT_INDICATORS, levels=LEVELS, weight_columns=R.WEIGHT_COLUMNS) -> None:
    """Write regional period means of every complete scenario-period under ``root``.

    A *job* is an indicator, scenario, period, level and weight. Each has a folder of its own, named by
    ``template`` from the job's fields (``folder_1=...`` and so on, one for each of the template's), with its
    provenance in ``attributes``. A rerun replaces only the folders of the jobs it covers. If two jobs
    share a path, a ValueError says so before anything is written. Incomplete scenario-periods are left out and
    written to ``report``, if given, with their missing years.

    Where all of a region's weights are missing or 0, its areas stand in, and ``weight_used`` tells.
    """
    rows = CM.period_rows(raw, periods, indicators)
    present = stage(P.present_years(rows, CM.indicator_variables(indicators)), "present_years")
    names = F.array(*[F.struct(F.lit(i.variable).alias("variable"), F.lit(i.name).alias("indicator")) for i in indicators])
    axes = F.array(*[F.struct(F.lit(lev).alias("agglev"), F.lit(w).alias("aggwt")) for lev in levels for w in weight_columns])
    complete = P.complete_periods(present, periods).withColumnRenamed("variable", "_variable")
    jobs = complete.select("*", F.inline(names)).where("variable = _variable").drop("_variable").select("*", F.inline(axes))
    _require_own_paths(jobs, template)
    if report is not None:
        audit = SC.input_audit(SC.scenarios_of(rows), periods, present, CM.indicator_variables(indicators))
        audit.where("not complete").write.mode("overwrite").parquet(report)
    on_grid = R.weights_with_backup(CM.clipped_weights(weights, CM.grid_cells(rows)), levels, weight_columns)
    used = on_grid.select("agglev", "aggwt", "region", "weight_used").distinct()
    means = R.weighted_region_mean(CM.period_grid_of(rows, periods, indicators), on_grid,
                                   ["indicator", "variable", *P.SCENARIO, "pername", "season"])
    out = (means.join(used, ["agglev", "aggwt", "region"]).join(periods.select("rcp", "pername", "years"), ["rcp", "pername"])
           .withColumns({"path": C.render_template(template), "attributes": PV.provenance_map()}))
    folders = _folders(template)
    out = out.select(*COLUMNS, "attributes", *[C.render_template(part).alias(name) for name, part in folders.items()])
    SK.write_partitioned(out, root, list(folders), many_small=True)


def read_release(spark: SparkSession, root: str, template: str = PATH) -> DataFrame:
    """Everything published under ``root``; without any release, an empty table."""
    text = [T.StructField(c, T.StringType()) for c in COLUMNS[:-1]]
    schema = T.StructType([*text, T.StructField("value", T.DoubleType()), T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
                           *(T.StructField(name, T.StringType()) for name in _folders(template))])
    return TB.read_if_written(spark, root, schema).select(*COLUMNS, "attributes")


def product_release(spark: SparkSession, tables: str, root: str | None = None, template: str = PATH) -> DataFrame:
    """Publish the three standard indicators of ``period_grid`` for regions and countries, by area, people and cropland.

    ``root`` defaults to a new folder in the shared work folder.
    """
    work = new_work_path(spark, "release")
    root = root or f"{work}/results"
    publish_release(TB.period_grid(spark, tables), TB.period_defs(spark, tables), TB.segment_weights(spark, tables), root, template,
                    f"{work}/incomplete_periods")
    return read_release(spark, root, template).select(*COLUMNS)
