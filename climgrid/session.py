"""Spark session defaults and the shared work folder.

Jobs that persist intermediate state (checkpoints, landed tables, streaming
state) place it under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared by all executors, so
the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid
import weakref
import zipfile
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Removes a query's shuffle files when it ends, not when the driver next collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: How many bytes of the files one task reads at most, and how many ``stage_sorted`` lets it read.
FILE_SPLIT, SORTED_SPLIT = "spark.sql.files.maxPartitionBytes", 16 << 20

#: The same for what one task reads of a shuffle, and the least number of its parts.
SHUFFLE_SPLIT, SHUFFLE_TASKS = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.shuffle.partitions"

#: About how many rows of a shuffle one task sorts, where ``shuffle_tasks`` gives their number.
SORTED_ROWS = 500_000

#: About how many rows of the files one task reads and sorts. Fewer would make very many small pieces of a shuffle.
READ_ROWS = 1_000_000

#: The folders that ``stage`` made in this process, by the DataFrame that reads them.
_staged: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(master: str | None = None, app: str = "climgrid",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared work folder.

    Uses ``spark.checkpoint.dir`` from the session (or the folder already
    registered with the SparkContext).  Where neither is set, falls back to a
    sub-folder of the session's table warehouse, which a cluster also keeps
    on shared storage; a machine-local temporary folder is never used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = warehouse.rstrip("/") + "/climgrid-work"
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where one intermediate result feeds several branches of a plan: it
    is computed once, later reads prune columns and push filters into the
    scan, and the lineage is cut, so a lost executor re-reads the table
    instead of recomputing the input.  The shuffle files behind the table go
    as soon as it is written; the table itself stays until ``unstage``.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _staged[table] = path
    return table


def _parquet_files(rows: DataFrame) -> list[str]:
    return [unquote(f) for f in rows.inputFiles() if f.endswith(".parquet")]


def stored_rows(rows: DataFrame) -> int:
    """The number of rows in the Parquet files behind ``rows``; reads only footers and computes nothing."""
    files = _parquet_files(rows)
    return rows.sparkSession.read.parquet(*files).count() if files else 0


def shuffle_tasks(rows: DataFrame) -> int:
    """How many tasks sort all of ``rows`` after a shuffle: as many as the session sets, and more for a large table."""
    return max(int(rows.sparkSession.conf.get(SHUFFLE_TASKS)), -(-stored_rows(rows) // SORTED_ROWS))


def read_share(rows: DataFrame) -> int:
    """How many bytes of the files behind ``rows`` hold about ``READ_ROWS`` rows, ``SORTED_SPLIT`` at most."""
    found = stored_rows(rows)
    if found <= READ_ROWS:
        return SORTED_SPLIT
    size = rows.sparkSession.read.format("binaryFile").load(_parquet_files(rows)).agg(F.sum("length")).first()[0]
    return max(1, min(SORTED_SPLIT, size * READ_ROWS // found))


def stage_sorted(df: DataFrame, name: str = "stage", rows: DataFrame | None = None) -> DataFrame:
    """:func:`stage` for a result whose tasks sort all rows that they read.

    Such a task's memory follows its share of the files. Spark gives each task more of a larger table, up to
    128 MB that may hold many millions of rows; here the share stays small, and a larger table has more tasks.
    Give the table that ``df`` shuffles as ``rows``: then the share is counted in rows, as few bytes may hold
    very many of them, and the tasks after the shuffle stay small too.
    """
    conf = df.sparkSession.conf
    limits = {FILE_SPLIT: str(SORTED_SPLIT)}
    if rows is not None:
        limits = {FILE_SPLIT: str(read_share(rows)), SHUFFLE_SPLIT: str(SORTED_SPLIT), SHUFFLE_TASKS: str(shuffle_tasks(rows))}
    before = {key: conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            conf.set(key, value)
        return stage(df, name)
    finally:
        for key, value in before.items():
            conf.set(key, value)


def unstage(*tables: DataFrame) -> None:
    """Delete tables that ``stage`` returned, once nothing will read them again.

    Other DataFrames, also those derived from a staged one, are left alone.
    """
    for table in tables:
        path = _staged.pop(table, None)
        if path:
            jvm, conf = table.sparkSession._jvm, table.sparkSession._jsc.hadoopConfiguration()
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs with pandas or Arrow functions send them to the workers by
    reference, so the workers must import ``climgrid``.  A cluster normally
    ships it with ``--py-files``; when the session was started without it,
    the package is zipped once per SparkContext into the shared work folder
    and added with ``addPyFile``.  A shared folder that is not a local path
    (``hdfs://`` and the like) cannot take the zip, so there the package
    must come with ``--py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_climgrid_shipped", False):
        return
    sc._climgrid_shipped = True
    if "climgrid" in (spark.conf.get("spark.submit.pyFiles", "") or ""):
        return
    folder = new_work_path(spark, "pyfiles")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    if "://" in folder:
        return
    package = Path(__file__).resolve().parent
    os.makedirs(folder)
    archive = f"{folder}/climgrid.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(package.rglob("*")):
            if f.suffix in (".py", ".sql"):
                zf.write(f, f"climgrid/{f.relative_to(package)}")
    sc.addPyFile(archive)
