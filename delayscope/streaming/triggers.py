"""How a streaming query is run: its shuffle partitions, its state store, and to the end of the input.

Each trigger pays for every shuffle partition: a task, and for stateful steps
a commit of that partition's state, even without rows. The partitions of a
session are meant for whole tables, so a stream gets its own number. It can't
change later, as the checkpoint keeps it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Shuffle partitions of streams with at most a few thousand rows a trigger.
SMALL_TRIGGER_PARTITIONS = 2

# Message ids stay in the state for good. RocksDB keeps them on disk, and a commit writes the changes only.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For checkpoints on a local or mounted disk. Every trigger renames some ten log and state files into place,
# and Spark's default starts a process for each, which takes longer than the work of a small trigger.
_LOCAL_CHECKPOINT = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    # Hadoop keeps a checksum beside every local file anyway, so Spark's second one would only cost more small files.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def _is_local(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def start_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str,
                    partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` over everything available, with one shuffle partition a core or as many as given.

    A query copies the session's settings when it starts, so they are put back at once.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism),
                **_STREAM_SETTINGS, **(_LOCAL_CHECKPOINT if _is_local(spark, checkpoint) else {})}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def raise_if_failed(*queries: StreamingQuery) -> None:
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")
