import os
import zipfile

from pyspark import SparkFiles
from pyspark.sql import functions as F

from climgrid import session
from climgrid.plans.clean import stage_current
from climgrid.schemas import DAILY_GRID
from climgrid.session import ship_package, stage, unstage


def test_package_is_shipped_to_python_workers_once(spark):
    ship_package(spark)
    ship_package(spark)
    assert spark.sparkContext._climgrid_shipped
    archive = SparkFiles.get("climgrid.zip")
    assert os.path.exists(archive)
    names = zipfile.ZipFile(archive).namelist()
    assert "climgrid/__init__.py" in names
    assert "climgrid/operators/gapfill.py" in names


def test_staged_table_keeps_rows_and_types(spark):
    df = spark.createDataFrame([(1, "a", 1.5), (2, None, None)], "k int, s string, v double")
    back = stage(df, "test_stage")
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_only_staged_tables_are_deleted(spark, tmp_path):
    staged = stage(spark.range(5).repartition(3, "id"), "test_unstage")
    folder = os.path.dirname(staged.inputFiles()[0].removeprefix("file:").replace("///", "/"))
    own = str(tmp_path / "own")
    spark.range(5).write.parquet(own)
    assert os.path.isdir(folder)
    unstage(staged, staged, spark.read.parquet(own))
    assert not os.path.exists(folder) and spark.read.parquet(own).count() == 5


def test_tasks_that_sort_get_small_shares_of_a_large_table(spark, tmp_path):
    days = spark.range(0, 12, 1, 12).select(*[(F.col("id") if f.name == "day" else F.lit(None)).cast(f.dataType).alias(f.name) for f in DAILY_GRID])
    days.write.parquet(f"{tmp_path}/grid")
    grid = spark.read.schema(DAILY_GRID).parquet(f"{tmp_path}/grid").withColumn("member", F.spark_partition_id().cast("string"))
    split, cost = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = spark.conf.get(split)
    spark.conf.set(cost, "64m")  # each file counts as a large one
    try:
        tasks = stage_current(grid).select("member").distinct().count()
    finally:
        spark.conf.unset(cost)
    assert tasks == 12 and spark.conf.get(split) == before


def test_a_larger_table_is_sorted_by_more_tasks_after_its_shuffle(spark, tmp_path, monkeypatch):
    days = spark.range(1000).select(*[(F.col("id") if f.name == "day" else F.lit(None)).cast(f.dataType).alias(f.name) for f in DAILY_GRID])
    days.write.parquet(f"{tmp_path}/grid")
    monkeypatch.setattr(session, "SORTED_ROWS", 20)
    merging, tasks = "spark.sql.adaptive.coalescePartitions.enabled", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(merging, "false")  # would merge the parts of so few rows
    try:
        current = stage_current(spark.read.schema(DAILY_GRID).parquet(f"{tmp_path}/grid"))
    finally:
        spark.conf.set(merging, "true")
    assert current.count() == 1000 and len(current.inputFiles()) == 50
    assert spark.conf.get("spark.sql.shuffle.partitions") == tasks


def test_a_task_reads_few_rows_however_small_they_are_stored(spark, tmp_path, monkeypatch):
    days = spark.range(0, 1200, 1, 12).select(*[(F.col("id") if f.name == "day" else F.lit(None)).cast(f.dataType).alias(f.name) for f in DAILY_GRID])
    days.write.parquet(f"{tmp_path}/grid")
    monkeypatch.setattr(session, "READ_ROWS", 100, raising=False)
    grid = spark.read.schema(DAILY_GRID).parquet(f"{tmp_path}/grid").withColumn("member", F.spark_partition_id().cast("string"))
    assert stage_current(grid).select("member").distinct().count() == 12
