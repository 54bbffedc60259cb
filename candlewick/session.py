"""Session settings the library relies on, and where it keeps its working files."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job of the library expects. Day and hour boundaries are UTC,
# a message whose JSON repeats a key keeps its last value, and Parquet
# timestamps are written as microseconds so that their min/max statistics work.
# Rows go to Python in batches of a few MB: by default 10,000 long texts are one batch,
# of which Spark and each Python worker hold several copies.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Turn adaptive execution on for the batch jobs of a block.

    Spark turns it off in a stream's session, as state must keep its partitions. Jobs that
    a micro-batch runs on tables it has already written have no state.
    """
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def build_session(
    app_name: str = "candlewick",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the required settings.

    On a cluster leave ``master`` unset and let ``spark-submit`` provide it. The
    shuffle partition count should be sized so that one partition holds a few
    hundred MB at the target scale; adaptive execution coalesces small ones and
    splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Streaming state (candles per open window, seen message keys) spills to
        # local RocksDB and is checkpointed, instead of living on the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Each micro-batch checkpoints only the state changes, not a full snapshot.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        **REQUIRED_CONF,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staging tables and lineage cuts live below it, so that
    they survive the loss of any executor. In local mode, where the machine's own
    disk is the shared disk, a fresh temporary folder is used when the session
    names none; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a shared folder for working files")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A unique path for a new folder under the shared working folder.

    The folder itself is made by whatever Spark job writes to it, on the file
    system that the path belongs to.
    """
    root = shared_dir(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"
