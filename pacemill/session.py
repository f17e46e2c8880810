"""Spark session setup, checkpointing, scratch directories and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Spark sizes tasks by compressed bytes, but raw JSON expands about 25x when sorted.
TARGET_PARTITION_BYTES = 16 << 20
TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": TARGET_PARTITION_BYTES,
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TARGET_PARTITION_BYTES,
    # Tables have one directory per day, each too small to justify its own listing task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": 16,
}
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SESSION_CONFIG = {
    **{key: str(limit) for key, limit in TASK_SIZE_LIMITS.items()},
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Raw JSON compresses so well that file size is a poor estimate of memory use. Only allow
    # automatic broadcast joins based on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries that share most of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, which does not affect results."""
    builder = SparkSession.builder.appName("pacemill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_CONFIG, **(config or {})}).getOrCreate()


def tune_task_sizes(spark: SparkSession, stored_bytes: int) -> None:
    """Tune partitioning so that larger JSON tables use more tasks rather than larger ones.

    Settings that are already stricter are preserved. Changes last for the rest of the session,
    because Spark reads these settings only when a DataFrame is evaluated.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, limit in TASK_SIZE_LIMITS.items():
        if parse_bytes(spark.conf.get(key)) > limit:
            spark.conf.set(key, limit)
    # Shuffle data compresses about half as well as Parquet.
    num_partitions = 2 * stored_bytes // TARGET_PARTITION_BYTES
    current = spark.conf.get(_INITIAL_PARTITION_NUM_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if num_partitions > int(current):
        spark.conf.set(_INITIAL_PARTITION_NUM_KEY, num_partitions)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors share.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="pacemill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
