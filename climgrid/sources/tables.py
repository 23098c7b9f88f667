"""Readers for the landed Parquet tables, with declared schemas.

Every reader names the table's schema explicitly so that types never depend
on inference, and checks that the stored file has every declared column
before the plan is built.  Column pruning and filter pushdown reach the
Parquet scan because the readers return plain ``spark.read`` DataFrames.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               check: bool = True) -> DataFrame:
    """Read table ``name`` stored under ``root`` with its declared schema."""
    schema = TABLES[name]
    path = table_path(root, name)
    if check:
        stored = set(spark.read.parquet(path).schema.fieldNames())
        missing = [f for f in schema.fieldNames() if f not in stored]
        if missing:
            raise ValueError(f"{path} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table that may not exist yet; a missing path gives an empty table, any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def daily_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_grid")


def period_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "period_grid")


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_catalog")


def pattern_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pattern_grid")


def baseline_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "baseline_grid")


def segment_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_weights")


def period_defs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "period_defs")


def pattern_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pattern_pairs")
