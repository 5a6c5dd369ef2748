"""Session settings and the shared folder for written intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_CONF = {
    # Keeps the state of streams on disk instead of in the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One limit for all stores of an executor, however many partitions it holds.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# A task sorts or hashes what it reads. These sizes follow neither the tables nor
# the number of cores, so that a task's memory does not either.
TASK_INPUT = "16m"
TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": TASK_INPUT,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_INPUT,
    # A join whose smaller side comes in such shares hashes it and leaves the larger side unsorted.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": TASK_INPUT,
}

# Settings every job relies on: adaptive execution (runtime broadcast of sides
# that prove small, skew-join splitting, partition coalescing) and UTC time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **STATE_CONF,
    **TASK_CONF,
}


def build_session(master: str = "local[*]", app_name: str = "cardwatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the SQL settings the jobs depend on for correct results, bounded state and bounded tasks."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    for key, value in {**STATE_CONF, **TASK_CONF}.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and written intermediates.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a single-machine ``local`` session without one
    gets a fresh temporary folder, since there every executor shares the
    local disk; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="cardwatch-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the checkpoint root for one written table."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cardwatch-tables/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage (a reliable checkpoint that survives executor loss) and
    lets later jobs reuse the table without recomputing it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def data_path(data_dir: str, table: str) -> str:
    """Location of one input table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
