"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: ANSI-safe parsing uses try_* functions, so the
# things pinned here are the time zone (timestamps carry no zone), adaptive
# execution with skew-join splitting (which handles a hot customer key in the
# feature joins) and the streaming state store.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of post-shuffle partitions that adaptive execution coalesces to.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Streaming state (de-duplication keys, order ids) off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "vendalytics",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Stored bytes of an export that one task reads: a row takes many times its stored size in a hash table.
TASK_INPUT = {"spark.sql.files.maxPartitionBytes": "16m"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs and streams that start inside; the former ones hold again afterwards."""
    previous = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``. When the setting is absent
    and the session runs in local mode (one machine, where a local folder is
    shared by every task), a fresh folder is created for the session. On a
    cluster an absent setting is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="vendalytics-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for a job's intermediate table, inside the checkpoint folder.

    Its parent, made here, is removed when the session's JVM ends.
    """
    parent = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(parent)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return f"{parent}/table"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under the checkpoint folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes ``df`` once
    (an eager checkpoint runs one job to count and another to write) and
    stores it columnar, so later readers prune columns.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# A side of a join is broadcast only if it has been counted and has no more rows than this.
MOST_BROADCAST_ROWS = 100_000


def small_side(stored: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it is small; a larger one is joined by shuffling."""
    return F.broadcast(stored) if stored.count() <= MOST_BROADCAST_ROWS else stored
