"""Import of segment weights delivered as CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import regions as R
from ..schemas import SEGMENT_WEIGHTS
from ..session import stage

#: Texts keep white space, quotes and line breaks; numbers keep NaN and infinities.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READ_ONLY = {"multiLine": "true", "positiveInf": "Infinity", "negativeInf": "-Infinity", "mode": "PERMISSIVE",
             "columnNameOfCorruptRecord": "_line"}


def read_weights_csv(spark: SparkSession, path: str, rejected: str) -> DataFrame:
    """Segment weights from the CSV files under ``path``, columns in any order.

    Fails if a declared column is absent. Lines that cannot be read go to
    ``rejected`` with their text. An empty text stays an empty text; an empty
    number is NULL.
    """
    header = spark.read.options(**CSV_FORMAT).option("multiLine", "true").csv(path).columns
    missing = [c for c in SEGMENT_WEIGHTS.fieldNames() if c not in header]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    known = {f.name: f.dataType for f in SEGMENT_WEIGHTS}
    schema = T.StructType([T.StructField(c, known.get(c, T.StringType())) for c in [*header, "_line"]])
    rows = stage(spark.read.options(**CSV_FORMAT, **READ_ONLY).schema(schema).csv(path), "weights_csv")
    rows.filter(F.col("_line").isNotNull()).select(F.col("_line").alias("line")).write.mode("append").parquet(rejected)
    texts = [f.name for f in SEGMENT_WEIGHTS if isinstance(f.dataType, T.StringType)]
    return (rows.filter(F.col("_line").isNull()).select(*SEGMENT_WEIGHTS.fieldNames())
            .withColumns({c: F.coalesce(c, F.lit("")) for c in texts}))


def check_on_grid(weights: DataFrame, cells: DataFrame, strict: bool = False) -> DataFrame:
    """Weights with lat/lon coordinates and ``on_grid``; with ``strict``, rows off the grid raise an error."""
    weights = R.prepare_weights(weights)
    if strict:
        R.require_matched(weights, cells)
    marked = cells.select("lat", "lon").distinct().withColumn("_found", F.lit(True))
    return (weights.join(marked, ["lat", "lon"], "left")
            .select("lat", "lon", "hierid", "ISO", "areawt", "popwt", "cropwt",
                    F.coalesce("_found", F.lit(False)).alias("on_grid")))
