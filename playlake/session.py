"""Session settings and shared working folders.

Jobs that write intermediate or delivered files put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: UTC for any session-zone dependent
# expression, adaptive execution for runtime broadcast decisions, partition
# coalescing and splitting of skewed join partitions (one listener can hold a
# third of plays).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    # Streaming state (seen rows, open groups) lives in RocksDB on local disk
    # and is checkpointed incrementally, so large state does not fill the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Results kept for several steps are deleted once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "playlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a machine-local folder would lose
    state together with its executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (HDFS, object store or a network mount)")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/playlake-{name}-{uuid.uuid4().hex[:12]}"


def cluster_conf(input_bytes: int, cores: int, input_per_partition: int = 1 << 30,
                 split_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for a run reading ``input_bytes`` on ``cores``.

    The initial shuffle width gives about ``input_per_partition`` of input
    per reduce partition (filters and partial aggregation shrink what is
    actually shuffled), at least three waves of tasks and at most ten, since
    map tasks times reduce partitions is the number of shuffle blocks.
    Adaptive execution then coalesces small partitions and splits skewed
    ones, so the width only has to be roughly right.
    """
    width = min(max(3 * cores, -(-input_bytes // input_per_partition)), 10 * cores)
    return {
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(split_bytes),
    }


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the shared checkpoint folder and read
    from there, for results that several later steps need."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run with :func:`work_dir`."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it
    (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
