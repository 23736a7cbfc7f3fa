"""Reading the named tables of a folder and writing job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayscope.schemas import SCORED_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``; columns are pruned by later selects."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_scored(spark: SparkSession, folder: str) -> DataFrame:
    """The stored scored-event table with its declared columns."""
    return read_table(spark, folder, "scored_events").select(*SCORED_COLUMNS)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a reader of what was written."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (truncate, then fill)."""
    return write_table(df, path, mode="overwrite")


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path``, keeping every earlier row."""
    return write_table(df, path, mode="append")


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The numbered versions stored under ``path``, and whether each is complete."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    folders = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("version=")]
    return {int(f.getName().split("=", 1)[1]): fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))
            for f in folders}


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the whole content of the table at ``path`` and return what was stored.

    Each replacement is a new version beside the earlier ones. Readers move on
    to it once it is complete, and those still at work on an earlier version
    keep their files.
    """
    number = max(_versions(df.sparkSession, path), default=0) + 1
    return write_table(df, f"{path}/version={number}")


def read_replaced(spark: SparkSession, path: str) -> DataFrame | None:
    """The content of a table that ``replace_table`` wrote, or None if there is none yet."""
    number = max((n for n, complete in _versions(spark, path).items() if complete), default=None)
    return None if number is None else spark.read.parquet(f"{path}/version={number}")
