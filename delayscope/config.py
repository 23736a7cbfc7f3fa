"""Session defaults, shared working folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to every task.
# Dimensions here are stations, routes, calendar days and weather hours; a
# million short rows stays far below executor memory.
BROADCAST_ROW_LIMIT = 1_000_000


# Settings the jobs are written for on a large cluster. Adaptive execution
# re-plans joins from measured sizes, splits skewed join partitions and
# merges small shuffle partitions; partitions are sized so a task's share of
# a shuffle (about 256 MB) fits executor memory, and the initial shuffle
# partition count is high so the adaptive merge, not a guess, picks the
# final count. Arrow batches stay small so Python workers hold few rows.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_session(app: str = "delayscope", **extra: str) -> SparkSession:
    """A session with ``CLUSTER_SETTINGS``; the master and resources come from spark-submit.

    ``spark.checkpoint.dir`` must name a folder all executors share.
    """
    builder = SparkSession.builder.appName(app)
    for key, value in {**CLUSTER_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "delayscope",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs are written for.

    On a cluster, build the session the usual way and set
    ``spark.checkpoint.dir`` to a shared folder; the jobs read it from there.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder, which is then registered as
    the checkpoint directory so that ``DataFrame.checkpoint`` works too.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        _ensure_context_checkpoint_dir(spark, conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master or ""
    if current:
        base = current.rstrip("/")
        # getCheckpointDir returns <dir>/<uuid>; keep job folders beside it.
        return base.rsplit("/", 1)[0] if "/" in base else base
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="delayscope-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _ensure_context_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/jobs/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Use every core on inputs that arrive as fewer partitions than cores.

    A large table already has many file splits and is left as it is; a
    small one stored as a single row group would otherwise be parsed by one
    task. The round-robin repartition costs one shuffle of that small input.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Counting first is the size proof. The side is persisted before it is
    counted, so a derived table (an aggregate over the events) is computed
    once for the check and the join. A small side is read with at most a task
    per core: a stream collects it again in every trigger, and its shuffle may
    have left hundreds of almost empty partitions. A larger side is left to
    Spark's shuffle join, with adaptive skew handling, instead.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(kept.coalesce(df.sparkSession.sparkContext.defaultParallelism))
    return kept


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per context.

    Operators that run Python on executors (the rolling detector and the
    stateful streaming scorer) call this; on a cluster where the package is
    already installed it only adds a small zip to the job's files.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    ident = id(sc._jsc)
    if ident in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="delayscope-lib-")
    archive = os.path.join(folder, "delayscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.join("delayscope", os.path.relpath(path, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(ident)
