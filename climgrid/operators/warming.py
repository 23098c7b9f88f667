"""When model runs reach levels of warming, and what a region's years are like then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN = ("model", "member")
LEVELS = (1.0, 1.5, 2.0, 3.0)
#: Levels count as reached within this much, as means are rounded.
TOLERANCE = 1e-9


def yearly_temperature(cells: DataFrame) -> DataFrame:
    """``temperature`` per file-year: the mean of its cells' ``tas``, weighted by their area."""
    area = F.when(F.col("tas").isNotNull(), F.cos(F.radians("lat")))
    return (cells.groupBy("rcp", *RUN, "year").agg((F.sum(F.col("tas") * area) / F.sum(area)).alias("temperature"))
            .filter(F.col("temperature").isNotNull()))


def warming_levels(yearly: DataFrame, levels=LEVELS, rcp: str = "historical", first: int = 1986, last: int = 2005,
                   years: int = 20) -> DataFrame:
    """The earliest ``years`` consecutive years of each run and future whose mean is a level above the past.

    ``yearly`` has one row per file-year. The past is the mean of the years ``first`` to ``last`` of ``rcp``; a
    run that lacks one of them, and a level never reached, give no row.
    """
    past = (yearly.filter((F.col("rcp") == rcp) & F.col("year").between(first, last)).groupBy(*RUN)
            .agg(F.avg("temperature").alias("base"), F.count("*").alias("_n")).filter(F.col("_n") == last - first + 1).drop("_n"))
    ahead = Window.partitionBy("rcp", *RUN).orderBy("year").rangeBetween(0, years - 1)
    runs = (yearly.filter(F.col("rcp") != rcp)
            .select("rcp", *RUN, "year", F.avg("temperature").over(ahead).alias("mean"), F.count("*").over(ahead).alias("_n"))
            .filter(F.col("_n") == years).join(past, list(RUN))
            .select("rcp", *RUN, "year", (F.col("mean") - F.col("base")).alias("warming"),
                    F.explode(F.array(*map(F.lit, levels))).alias("level")))
    return (runs.filter(F.col("warming") >= F.col("level") - TOLERANCE).groupBy("rcp", *RUN, "level")
            .agg(F.min("year").alias("first_year"), F.min_by("warming", "year").alias("warming")))


def regions_at_levels(reached: DataFrame, regional: DataFrame, measures, years: int = 20) -> DataFrame:
    """Means of the yearly regional ``measures`` over the years at each level of warming."""
    at = reached.withColumn("year", F.explode(F.sequence("first_year", F.col("first_year") + years - 1)))
    return (regional.join(at, ["rcp", *RUN, "year"]).groupBy("rcp", *RUN, "level", "hierid")
            .agg(F.first("first_year").alias("first_year"), F.first("warming").alias("warming"), *[F.avg(m).alias(m) for m in measures]))
