"""SparkSession setup and parallelism helpers."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Recommended, but not required: the jobs give the same results on any session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so stages above this limit run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_ACTIONS = 6

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def start_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `options`."""
    builder = SparkSession.builder.appName("zonewright").config(
        map=SESSION_DEFAULTS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_partition_count(df: DataFrame) -> int:
    """Return the partition count for a CPU-intensive stage, which Spark would otherwise coalesce by data size."""
    spark = df.sparkSession
    configured_counts = (
        int(spark.conf.get(setting, None) or 0) for setting in _PARTITION_SETTINGS
    )
    return max(spark.sparkContext.defaultParallelism, *configured_counts)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
