"""Summaries across models and members of regional results.

All are grouped aggregates with partial aggregation: quantiles use Spark's
mergeable quantile sketches (``percentile_approx``), so a large group is
summarized per partition and merged, never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENSEMBLE_GROUP = ("indicator", "rcp", "pername", "season", "region")
# Relative rank error of percentile_approx is 1 / QUANTILE_ACCURACY (0.1%, well
# inside the 1% the summaries promise, with a tenth of the sketch memory of 10,000).
QUANTILE_ACCURACY = 1_000


def ensemble_statistics(results: DataFrame, group=ENSEMBLE_GROUP) -> DataFrame:
    """Count, mean, min, max and sample standard deviation across (model, member)."""
    v = F.col("value")
    return (results.filter(v.isNotNull()).groupBy(*group)
            .agg(F.count("*").alias("n_members"),
                 F.avg(v).alias("mean_value"),
                 F.min(v).alias("min_value"),
                 F.max(v).alias("max_value"),
                 F.when(F.count("*") >= 2, F.stddev_samp(v)).alias("sd_value")))


def ensemble_quantiles(results: DataFrame, group=ENSEMBLE_GROUP,
                       probs=(0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate quantiles across members (each an input value of its group)."""
    v = F.col("value")
    q = F.percentile_approx(v, list(probs), QUANTILE_ACCURACY)
    names = [f"q{int(round(p * 100))}" for p in probs]
    out = (results.filter(v.isNotNull()).groupBy(*group)
           .agg(F.count("*").alias("n_members"), q.alias("_q")))
    return out.select(*group, "n_members",
                      *[F.col("_q")[k].alias(n) for k, n in enumerate(names)])


def regional_daily_percentile(cleaned: DataFrame, weights: DataFrame, p: float = 0.95,
                              value: str = "tasmax",
                              keys=("rcp", "model", "member", "year")) -> DataFrame:
    """Approximate ``p`` quantile of daily values over each region's cells and days.

    A cell counts once per region even when its weights row repeats.
    """
    cells = weights.select("lat", "lon", "hierid").distinct()
    v = F.col(value)
    return (cleaned.filter(v.isNotNull()).select(*keys, "lat", "lon", value)
            .join(cells, ["lat", "lon"])
            .groupBy(*keys, "hierid")
            .agg(F.count("*").alias("n"),
                 F.percentile_approx(v, p, QUANTILE_ACCURACY).alias(f"p{int(round(p * 100))}")))


def change_from_historical(results: DataFrame, historical: str = "1986-2005",
                           future_rcp: str = "rcp85", base_rcp: str = "historical") -> DataFrame:
    """Future period value minus the same model's historical value, per region."""
    key = ["indicator", "agglev", "model", "member", "region"]
    base = (results.filter((F.col("rcp") == base_rcp) & (F.col("pername") == historical))
            .select(*key, F.col("season").alias("_season"), F.col("value").alias("_base")))
    fut = results.filter(F.col("rcp") == future_rcp)
    cond = [fut[k] == base[k] for k in key] + [fut["season"].eqNullSafe(base["_season"])]
    return (fut.join(base, cond)
            .select(fut["indicator"], fut["model"], fut["member"], fut["pername"],
                    fut["season"], fut["region"],
                    (fut["value"] - base["_base"]).alias("delta")))


def change_agreement(deltas: DataFrame, zero: float = 1e-9) -> DataFrame:
    """Mean change over models, its spread between models and between members, and the models' agreement.

    Each model counts once, as the mean of its members. ``agreement`` is the share
    of models whose change has the sign of the mean; within ``zero`` of 0 there is no sign.
    """
    group = ("indicator", "pername", "season", "region")
    d, change, mean = F.col("delta"), F.col("change"), F.col("mean_change")
    models = (deltas.filter(d.isNotNull()).groupBy(*group, "model")
              .agg(F.count("*").alias("n"), F.avg(d).alias("change"),
                   F.when(F.count("*") >= 2, F.var_samp(d)).alias("variance")))
    out = models.groupBy(*group).agg(
        F.count("*").alias("n_models"), F.sum("n").alias("n_members"), F.avg(change).alias("mean_change"),
        F.when(F.count("*") >= 2, F.stddev_samp(change)).alias("model_sd"),
        F.sqrt(F.avg("variance")).alias("member_sd"),
        F.count_if(change > zero).alias("up"), F.count_if(change < -zero).alias("down"))
    same = (F.when(mean > zero, F.col("up")).when(mean < -zero, F.col("down"))
             .otherwise(F.col("n_models") - F.col("up") - F.col("down")))
    return out.withColumn("agreement", same / F.col("n_models")).drop("up", "down")
