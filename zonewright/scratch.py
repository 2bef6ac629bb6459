"""Checkpoints and scratch tables on shared storage that survive executor loss, and the default output directory."""

import atexit
import gc
import logging
import shutil
import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.zonewright.output.dir"

log = logging.getLogger(__name__)
_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder below `spark.checkpoint.dir`.

    A cluster must name that folder. Only a local session falls back to a temporary one.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(
                CHECKPOINT_DIR_KEY, None
            ) or _create_local_temp_dir(spark)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path on shared storage for this application's temporary tables."""
    return f"{get_shared_dir(spark)}/tables-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique directory that persists after the application exits.

    The generated path is logged and is located under `spark.zonewright.output.dir`, which defaults to the warehouse
    directory on a cluster and the system temporary directory in local mode.
    """
    if output_dir:
        return output_dir
    fallback = (
        tempfile.gettempdir()
        if _is_local(spark)
        else spark.conf.get("spark.sql.warehouse.dir")
    )
    output_path = f"{spark.conf.get(OUTPUT_DIR_KEY, None) or fallback}/zonewright-output-{uuid.uuid4().hex}"
    log.info("Writing to %s", output_path)
    return output_path


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not _is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="zonewright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage and return the checkpointed copy."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver so Spark removes the shuffle files of unreferenced DataFrames.

    Spark only cleans them up after a driver GC, which may not happen for half an hour on a mostly idle driver.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def release_executor_memory(spark: SparkSession) -> None:
    """Release unused executor heap by running one small GC task per core.

    A JVM holds on to allocated heap until a full GC, which an executor may never run. Python workers run outside
    the heap, so their memory would otherwise add to the peak heap usage of earlier jobs.
    """
    release_unused(spark)
    num_cores = spark.sparkContext.defaultParallelism
    spark.range(num_cores, numPartitions=num_cores).selectExpr(
        "java_method('java.lang.System', 'gc')"
    ).collect()


def without_size_estimate(frame: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame without the optimizer's size estimate.

    A checkpoint keeps its plan's size estimate, and a join's estimate is the product of its inputs' estimates.
    Joining a table to its own aggregate therefore doubles the estimate's digits, and a few dozen such joins
    would stall query planning. Equivalent to `createDataFrame(frame.rdd)`, but keeps the rows in the JVM.
    """
    spark = frame.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(frame._jdf.rdd(), frame._jdf.schema()),
        spark,
    )


def measured_checkpoint(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute global SQL aggregates in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return checkpoint(observed), observation.get
