"""Keyed JSON lookup files: one JSON object mapping keys to names or categories.

The weather lookup (hour key to category) and the event calendar (date to
name) can be kept as a single JSON object per file. Each file is read whole,
parsed as ``map<string,string>`` and exploded to (key, value) rows; a
missing folder gives an empty lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EMPTY = "key string, value string"


def read_json_lookup(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Rows of (key, value) from JSON-object files at ``path``; empty when nothing is there."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], _EMPTY).toDF(key, value)
    text = spark.read.option("wholetext", True).text(path)
    pairs = text.select(F.explode(F.from_json("value", "map<string,string>")).alias("k", "v"))
    return pairs.select(F.col("k").alias(key), F.col("v").alias(value))


def write_json_lookup(df: DataFrame, path: str, key: str, value: str) -> None:
    """Store (key, value) rows as one JSON object, replacing what was there.

    The object is built by one aggregate, so this is meant for lookup-sized
    tables (hours of a few years, calendar days).
    """
    obj = df.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value))))).alias("value"))
    obj.coalesce(1).write.mode("overwrite").text(path)
