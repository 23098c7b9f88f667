"""Runnable jobs: each takes a session and the folder holding the tables.

Every function reads the Parquet tables under ``root`` (see
``climgrid.sources.tables``) and returns a lazy DataFrame.  Nothing is
collected except small dimension tables (period definitions) used to build
pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import provenance as PV
from ..operators import audits as A
from ..operators import ensemble as EN
from ..operators import gapfill as G
from ..operators import grid as GR
from ..operators import indicators as I
from ..operators import periods as P
from ..operators import regions as R
from ..operators.current import current_grid
from ..sources import catalog as CAT
from ..session import new_work_path, stage, stage_sorted
from ..sources import sinks as SK
from ..sources import tables as T
from . import clean as CL
from . import climatology as CM
from . import scenarios as SC

ANNUAL = I.ANNUAL_KEY
SCENARIO = ("rcp", "model", "member")
# The named periods of the published regional and gridded products.
PRODUCT_PERIODS = ("1986-2005", "2020-2039", "2040-2059", "2080-2099")
REGION_LEVEL = [("hierid", "areawt")]
COUNTRY_LEVEL = [("ISO", "areawt")]


# ----------------------------------------------------------------- cleaning

def mask_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered row with NaN, infinite and fill values turned into NULL."""
    raw = T.daily_grid(spark, root)
    return GR.mask_invalid(raw).select(
        "rcp", "model", "member", "year", "day", "lat", "lon", "tas", "tasmin", "tasmax")


def standardize_longitude(spark: SparkSession, root: str) -> DataFrame:
    """Each model's stored longitudes with their -180..180 equivalent."""
    raw = T.daily_grid(spark, root)
    return (raw.select("model", "lon").distinct()
               .withColumn("lon_std", C.standardize_longitude("lon")))


def order_longitude(spark: SparkSession, root: str) -> DataFrame:
    """New ascending longitude positions per file."""
    return GR.longitude_order(T.daily_grid(spark, root))


def find_holes(spark: SparkSession, root: str) -> DataFrame:
    """Missing values inside the latitude band, one row per slice, variable and cell."""
    return G.find_holes(CL.stage_current(T.daily_grid(spark, root)))


def label_patches(spark: SparkSession, root: str) -> DataFrame:
    """Holes labelled with their edge-connected patch and its size."""
    holes = G.find_holes(current_grid(T.daily_grid(spark, root)))
    return G.label_patches(holes).drop("lat", "lon")


def patch_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each patch's latitude/longitude box widened by one grid step."""
    holes = G.find_holes(current_grid(T.daily_grid(spark, root)))
    return G.patch_bounds(G.label_patches(holes))


def patch_donors(spark: SparkSession, root: str) -> DataFrame:
    """Valid cells inside each patch's box, with their values."""
    cur = current_grid(T.daily_grid(spark, root))
    bounds = G.patch_bounds(G.label_patches(G.find_holes(cur)))
    return G.patch_donors(bounds, cur).drop("i", "j")


def fill_holes(spark: SparkSession, root: str) -> DataFrame:
    """Each hole with its interpolated value (NULL outside the donors' hull)."""
    cur = stage(GR.mask_invalid(current_grid(T.daily_grid(spark, root))), "current_grid")
    return G.fill_holes(cur).drop("i", "j")


def clean_grid(spark: SparkSession, root: str) -> DataFrame:
    """The analysis-ready daily grid, written partitioned by scenario and year."""
    cleaned = CL.clean_grid(T.daily_grid(spark, root))
    return SK.publish(spark, cleaned, new_work_path(spark, "clean_grid"),
                      ("rcp", "model", "member", "year"), sort_within=("day", "i", "j"))


def kelvin_to_celsius(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned daily temperatures in degrees Celsius."""
    g = CL.clean_grid(T.daily_grid(spark, root), reorder=False)
    return g.select("rcp", "model", "member", "year", "lat", "lon", "day",
                    C.kelvin_to_celsius("tas").alias("tas_c"),
                    C.kelvin_to_celsius("tasmin").alias("tasmin_c"),
                    C.kelvin_to_celsius("tasmax").alias("tasmax_c"))


def season_of(spark: SparkSession, root: str) -> DataFrame:
    """The meteorological season of each month of each model's file-years."""
    raw = T.daily_grid(spark, root)
    return (raw.select("model", "year", "month").filter(F.col("month").between(1, 12))
               .distinct().withColumn("season", C.season_of("month")))


# --------------------------------------------------------------- indicators

def _cleaned(spark: SparkSession, root: str, variables=("tas", "tasmin", "tasmax")):
    return CL.clean_grid(T.daily_grid(spark, root), variables=variables, reorder=False)


def frost_days(spark: SparkSession, root: str) -> DataFrame:
    """Frost days per cell and file-year."""
    return I.frost_days(_cleaned(spark, root, ["tasmin"]))


def hot_days(spark: SparkSession, root: str) -> DataFrame:
    """Hot days per cell and file-year."""
    return I.hot_days(_cleaned(spark, root, ["tasmax"]))


def temperature_bands(spark: SparkSession, root: str) -> DataFrame:
    """Warm and mild day counts per cell and file-year."""
    return I.temperature_bands(_cleaned(spark, root, ["tasmax"]))


def seasonal_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean tas per cell, file-year and season."""
    return I.seasonal_mean(_cleaned(spark, root, ["tas"]))


def annual_indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """All annual indicators per cell and file-year as one wide row."""
    return I.annual_indicator_table(_cleaned(spark, root))


def stack_years(spark: SparkSession, root: str) -> DataFrame:
    """All annual indicator results in one long table."""
    return I.stack_years(_cleaned(spark, root)).select(
        *ANNUAL, "indicator", "variable", "season", "value")


def longest_frost_spell(pdf):
    """Longest run of consecutive frost days of one cell's year (pandas helper)."""
    import pandas as pd
    frost = (pdf["tasmin"] - 273.15 < 0).fillna(False).to_numpy()
    best = run = 0
    for f in frost:
        run = run + 1 if f else 0
        best = max(best, run)
    row = pdf.iloc[:1][list(ANNUAL)].copy()
    row["indicator"] = "longest_frost_spell"
    row["variable"] = "tasmin"
    row["month"] = pd.Series([None], dtype="Int32").to_numpy()
    row["value"] = float(best)
    return row


def custom_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Two user indicators on the cleaned grid.

    A per-cell pandas function (the longest frost spell of each year, which
    needs the days in order) and an aggregate column that adds a dimension
    (monthly mean diurnal range). Both read the cleaned grid, which is written once.
    """
    cleaned = _cleaned(spark, root)
    g = stage_sorted(cleaned, "cleaned_grid", cleaned)
    schema = ("rcp string, model string, member string, year int, lat double, "
              "lon double, indicator string, variable string, month int, value double")
    spell = I.custom_indicator(g, "longest_frost_spell", "tasmin", fn=longest_frost_spell,
                               schema=schema)
    monthly = I.custom_indicator(g, "diurnal_range", "tasmax",
                                 value=F.avg(F.col("tasmax") - F.col("tasmin")),
                                 extra_keys={"month": F.col("month")})
    return stage_sorted(spell.unionByName(monthly.select(spell.columns)), "custom_indicators", g)


def pattern_day_mean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned pattern temperature averaged over the day axis."""
    cleaned = CL.clean_pattern(T.pattern_grid(spark, root))
    return (cleaned.groupBy("rcp", "model", "season", "year", "lat", "lon")
                   .agg(F.avg("tas").alias("tas_mean")))


# ------------------------------------------------------------------ periods

def assign_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each file-year attached to every period of its rcp listing its year."""
    files = T.daily_grid(spark, root).select(*SCENARIO, "year").distinct()
    return P.assign_periods(files, T.period_defs(spark, root)).select(
        *SCENARIO, "year", "pername")


def time_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Each period labelled 'first-last' by list position."""
    return T.period_defs(spark, root).select(
        "pername", "rcp", C.time_horizon("years").alias("time_horizon"))


def period_mean(spark: SparkSession, root: str) -> DataFrame:
    """Period means of every indicator per complete scenario-period and cell."""
    pg = CM.period_grid(T.daily_grid(spark, root), T.period_defs(spark, root))
    return pg.select("indicator", "variable", "rcp", "pername", "model", "member",
                     "lat", "lon", "season", "value")


def _weights_on_grid(spark, root, raw):
    return CM.clipped_weights(T.segment_weights(spark, root), CM.grid_cells(raw))


def grid_to_segments(spark: SparkSession, root: str) -> DataFrame:
    """Hot-day period means looked up for every weights row."""
    raw = T.daily_grid(spark, root)
    pg = CM.period_grid(raw, T.period_defs(spark, root), [I.HOT_DAYS])
    w = R.prepare_weights(T.segment_weights(spark, root))
    return pg.join(w, ["lat", "lon"]).select(
        "rcp", "pername", "model", "member", "lat", "lon", "hierid", "ISO",
        "areawt", "popwt", "value")


def _regional_period(spark, root, levels, indicators=I.PRODUCT_INDICATORS,
                     pernames=None):
    periods = T.period_defs(spark, root)
    if pernames is not None:
        periods = periods.filter(F.col("pername").isin(list(pernames)))
    rows = CM.period_rows(T.daily_grid(spark, root), periods, indicators)
    pg = CM.period_grid_of(rows, periods, indicators)
    wl = R.level_weights(_weights_on_grid(spark, root, rows), levels)
    keys = ["indicator", "variable", *SCENARIO, "pername", "season"]
    return R.weighted_region_mean(pg, wl, keys)


def weighted_region_mean(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted impact-region means of every period-mean indicator."""
    out = _regional_period(spark, root, REGION_LEVEL)
    return out.select("indicator", "rcp", "pername", "model", "member", "season",
                      F.col("region").alias("hierid"), "value")


def grid_to_regions(spark: SparkSession, root: str) -> DataFrame:
    """Period means aggregated to regions and countries by area and population."""
    levels = [("hierid", "areawt"), ("hierid", "popwt"), ("ISO", "areawt"), ("ISO", "popwt")]
    out = _regional_period(spark, root, levels)
    return out.select("indicator", "rcp", "pername", "model", "member", "season",
                      "agglev", "aggwt", "region", "value")


def hot_days_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Hot days a year per impact region, averaged over the product periods."""
    out = _regional_period(spark, root, REGION_LEVEL, [I.HOT_DAYS], PRODUCT_PERIODS)
    return out.select("rcp", "pername", "model", "member",
                      F.col("region").alias("hierid"), F.col("value").alias("hot_days"))


def _product(spark, root, levels, pernames, with_attributes=False):
    out = _regional_period(spark, root, levels, I.PRODUCT_INDICATORS, pernames)
    cols = ["variable", "indicator", "rcp", "pername", "model", "member", "agglev",
            "aggwt", "season", "region", "value"]
    if with_attributes:
        periods = T.period_defs(spark, root).select("rcp", "pername", "years")
        out = (out.join(F.broadcast(periods), ["rcp", "pername"])
                  .withColumn("attributes", PV.provenance_map()))
        cols.append("attributes")
    return out.select(*cols)


def product_region_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the regional product (not written), for jobs built on it."""
    return _product(spark, root, REGION_LEVEL, PRODUCT_PERIODS)


def _publish_product(spark, root, levels, pernames, name):
    rows = _product(spark, root, levels, pernames, with_attributes=True)
    cols = [c for c in rows.columns if c != "attributes"]
    return SK.publish(spark, rows, new_work_path(spark, name), SK.JOB_PARTITIONS, columns=cols, many_small=True)


def product_regions(spark: SparkSession, root: str) -> DataFrame:
    """Hot days, frost days and seasonal means per impact region, product periods.

    Written partitioned by job fields with each job's provenance map.
    """
    return _publish_product(spark, root, REGION_LEVEL, PRODUCT_PERIODS, "product_regions")


def product_countries(spark: SparkSession, root: str) -> DataFrame:
    """The three indicators per country for the product periods, written like regions."""
    return _publish_product(spark, root, COUNTRY_LEVEL, PRODUCT_PERIODS, "product_countries")


def product_regions_sample(spark: SparkSession, root: str) -> DataFrame:
    """The three indicators per impact region for the single year 1996."""
    return _product(spark, root, REGION_LEVEL, ("1996",))


def period_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Full climatology jobs for every complete scenario-period, with provenance."""
    out = _product(spark, root, REGION_LEVEL, None, with_attributes=True).select(
        "variable", "indicator", "rcp", "pername", "model", "member", "agglev", "aggwt",
        "season", "region", "value", "attributes")
    # One output per job: a partition per job's fields.
    return SK.publish(spark, out, new_work_path(spark, "period_climatology"),
                      SK.JOB_PARTITIONS, many_small=True)


def _gridded(spark, root, indicators, pernames):
    raw = T.daily_grid(spark, root)
    periods = T.period_defs(spark, root).filter(F.col("pername").isin(list(pernames)))
    pg = CM.period_grid(raw, periods, indicators)
    return pg.select("variable", "indicator", "rcp", "pername", "model", "member",
                     F.lit("grid025").alias("agglev"),
                     F.lit(None).cast("string").alias("aggwt"),
                     "season", "lat", "lon", "value")


def product_gridded_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal mean temperature per grid cell for the product periods."""
    return _gridded(spark, root, [I.SEASONAL_MEAN], PRODUCT_PERIODS)


def product_gridded_sample(spark: SparkSession, root: str) -> DataFrame:
    """The three indicators per grid cell for the single years 1996 and 2090."""
    return _gridded(spark, root, I.PRODUCT_INDICATORS, ("1996", "2090"))


def annual_region_series(spark: SparkSession, root: str) -> DataFrame:
    """Yearly area-weighted regional series of each indicator."""
    raw = T.daily_grid(spark, root)
    return CM.annual_region_series(raw, _weights_on_grid(spark, root, raw))


# -------------------------------------------------------------------- weights

def prepare_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights with lat/lon coordinates and the 180.125 label relabelled."""
    return R.prepare_weights(T.segment_weights(spark, root))


def backup_weight(spark: SparkSession, root: str) -> DataFrame:
    """Population weights with area-weight backups per segment and per region."""
    w = R.backup_weight(R.prepare_weights(T.segment_weights(spark, root)))
    return w.select("lat", "lon", "hierid", "ISO", "popwt", "areawt", "w_segment", "w_region")


def distinct_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights without exact repeated rows."""
    return R.distinct_weights(T.segment_weights(spark, root))


def clip_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights rows whose latitude and longitude are both on the grid's axes."""
    raw = T.daily_grid(spark, root)
    return _weights_on_grid(spark, root, raw).select(
        "lat", "lon", "hierid", "ISO", "areawt", "popwt", "cropwt")


def unmatched_segments(spark: SparkSession, root: str) -> DataFrame:
    """Weights rows whose cell is not on the grid."""
    raw = T.daily_grid(spark, root)
    w = R.prepare_weights(T.segment_weights(spark, root))
    return R.unmatched_segments(w, CM.grid_cells(raw)).select(
        "lat", "lon", "hierid", "ISO", "areawt")


def region_weight_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-region description of the weights."""
    return R.region_weight_summary(T.segment_weights(spark, root))


def weights_scan(spark: SparkSession, root: str) -> DataFrame:
    """The weights as stored, each row with its first problem."""
    return R.weights_problems(T.segment_weights(spark, root))


def baseline_scan(spark: SparkSession, root: str) -> DataFrame:
    """The baseline fields exactly as stored."""
    return T.baseline_grid(spark, root)


# ------------------------------------------------------------ catalog, audits

def catalog_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One current catalog entry per delivered path."""
    return CAT.catalog_dedupe(T.file_catalog(spark, root))


def templated_scan(spark: SparkSession, root: str) -> DataFrame:
    """The files each scenario-period must read, per period year."""
    return CAT.templated_scan(T.file_catalog(spark, root), T.period_defs(spark, root))


def catalog_grid_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Catalog paths against grid source files, with declared and seen variables."""
    return A.catalog_grid_reconcile(T.file_catalog(spark, root), T.daily_grid(spark, root))


def calendar_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each model's calendar as seen in the grid and as declared in the catalog."""
    return A.calendar_audit(T.daily_grid(spark, root), T.file_catalog(spark, root))


def grid_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Density and missing values of every file-year."""
    return A.grid_completeness(T.daily_grid(spark, root))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and conflicting keys per file-year."""
    return A.duplicate_rows_report(T.daily_grid(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrived more than a day after their file's first row."""
    return A.late_arrivals(T.daily_grid(spark, root))


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows failing validation, with the first failed rule."""
    checked = CL.validation_reason(T.daily_grid(spark, root))
    return checked.filter(F.col("reason").isNotNull()).select(
        "rcp", "model", "member", "year", "day", "lat", "lon", "source_file", "ingested_at",
        "reason")


def hole_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Missing values, holes, patches and unfilled holes per file-year and variable."""
    cur = stage(GR.mask_invalid(current_grid(T.daily_grid(spark, root))), "current_grid")
    patches = stage(G.label_patches(G.find_holes(cur)), "patches")
    return A.hole_statistics(cur, patches, G.fill_labelled(patches, cur))


# ----------------------------------------------------------------- scenarios

def _jobs(spark, root):
    scen = T.daily_grid(spark, root).select("model", "member").distinct()
    return SC.scenario_product(scen, T.period_defs(spark, root))


def scenario_product(spark: SparkSession, root: str) -> DataFrame:
    """Every job of the product axes."""
    return _jobs(spark, root)


def render_path(spark: SparkSession, root: str) -> DataFrame:
    """Each job's output path and input template."""
    return SC.render_paths(_jobs(spark, root))


def provenance(spark: SparkSession, root: str) -> DataFrame:
    """Each job's metadata map."""
    return SC.job_provenance(_jobs(spark, root))


def input_audit(spark: SparkSession, root: str) -> DataFrame:
    """Expected and present yearly inputs of every variable and scenario-period."""
    raw = T.daily_grid(spark, root)
    scen = SC.scenarios_of(raw, T.file_catalog(spark, root))
    return SC.input_audit(scen, T.period_defs(spark, root), P.present_years(raw)).select(
        "variable", "rcp", "pername", "model", "member", "n_expected", "n_present",
        "missing_years", "complete")


def scenario_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Every job of the product axes, regional and gridded, in one run."""
    return SC.scenario_sweep(T.daily_grid(spark, root), T.period_defs(spark, root),
                             T.segment_weights(spark, root),
                             report=new_work_path(spark, "incomplete_periods"),
                             scenarios=T.file_catalog(spark, root))


# ------------------------------------------------------------------ patterns

def pattern_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Current pattern rows, masked and on the -180..180 longitude convention."""
    from ..operators.current import current_pattern
    cur = GR.mask_invalid(current_pattern(T.pattern_grid(spark, root)), ["tas"])
    landed = cur.withColumn("lon", C.standardize_longitude("lon")).select(
        "rcp", "model", "season", "year", "day", "lat", "lon", "tas", "source_file")
    return SK.publish(spark, landed, new_work_path(spark, "pattern"),
                      ("rcp", "model", "season", "year"), sort_within=("day", "lat", "lon"))


def _pattern_plus_baseline(spark, root, periods=None):
    periods = T.period_defs(spark, root) if periods is None else periods
    pm = CM.pattern_period_grid(T.pattern_grid(spark, root), periods)
    return P.add_baseline(pm, T.baseline_grid(spark, root), T.pattern_pairs(spark, root))


def add_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Period-mean pattern plus its paired baseline, per cell and season."""
    return _pattern_plus_baseline(spark, root).select(
        "rcp", "model", "baseline_model", "pername", "season", "lat", "lon", "value")


def _pattern_regions(spark, root, levels, periods=None, seasons=None):
    pb = _pattern_plus_baseline(spark, root, periods)
    if seasons is not None:
        pb = pb.filter(F.col("season").isin(list(seasons)))
    cells = T.pattern_grid(spark, root).select(
        "lat", C.standardize_longitude("lon").alias("lon")).distinct()
    wl = R.level_weights(CM.clipped_weights(T.segment_weights(spark, root), cells), levels)
    return R.weighted_region_mean(pb, wl, ["rcp", "model", "baseline_model", "pername", "season"])


def pattern_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Pattern-plus-baseline temperature per impact region, area-weighted."""
    out = _pattern_regions(spark, root, REGION_LEVEL)
    return out.select("rcp", "model", "baseline_model", "pername", "season", "region", "value")


def product_pattern_regions(spark: SparkSession, root: str) -> DataFrame:
    """Winter 2030 pattern-plus-baseline temperature per impact region."""
    periods = T.period_defs(spark, root).filter(F.col("pername") == "2030")
    out = _pattern_regions(spark, root, REGION_LEVEL, periods, ["DJF"])
    return out.select("rcp", "model", "baseline_model", "pername", "season", "region", "value")


def product_pattern_full(spark: SparkSession, root: str) -> DataFrame:
    """Pattern-plus-baseline for every pair, season and rcp85 period, both levels."""
    periods = T.period_defs(spark, root).filter(F.col("rcp") == "rcp85")
    out = _pattern_regions(spark, root, [("hierid", "areawt"), ("ISO", "areawt")], periods)
    return out.select("rcp", "model", "baseline_model", "pername", "season", "agglev",
                      "region", "value")


# ------------------------------------------------------------------ ensembles

def ensemble_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Spread across models and members of each regional period result."""
    return EN.ensemble_statistics(product_region_rows(spark, root))


def ensemble_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles across members."""
    return EN.ensemble_quantiles(product_region_rows(spark, root))


def regional_daily_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th percentile of daily tasmax per region and file-year."""
    raw = T.daily_grid(spark, root)
    cleaned = CL.clean_grid(raw, variables=["tasmax"], reorder=False)
    return EN.regional_daily_percentile(cleaned, _weights_on_grid(spark, root, raw)).select(
        "rcp", "model", "member", "year", "hierid", "n", "p95")


def climate_change_delta(spark: SparkSession, root: str) -> DataFrame:
    """Regional change of every indicator against the historical period."""
    return EN.change_from_historical(product_region_rows(spark, root))
