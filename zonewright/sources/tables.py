"""Read Parquet tables from a data directory and write job outputs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonewright.session import run_concurrently

SUCCESS_MARKER = "_SUCCESS"
# The marker distinguishes complete tables from partial writes, so enable it regardless of cluster defaults.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the file or directory `<name>.parquet`.

    With `spread`, a table with at most one partition per core is repartitioned across all cores,
    which helps when per-row processing is expensive. Larger tables are not shuffled.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if spread and df.rdd.getNumPartitions() <= num_cores
        else df
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back."""
    frame.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, Callable[[], DataFrame]],
    writer: Callable[[DataFrame, str], DataFrame] = write_table,
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to `<output_dir>/<name>`."""

    def build_and_write(name: str) -> DataFrame:
        return writer(tables[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(build_and_write, name) for name in tables)
            ),
        )
    )


def list_completed_tables(spark: SparkSession, parent_dir: str) -> dict[str, int]:
    """Return the completion time of each fully written table directly under `parent_dir`, keyed by table name."""
    sc = spark.sparkContext
    marker_glob = sc._jvm.org.apache.hadoop.fs.Path(f"{parent_dir}/*/{SUCCESS_MARKER}")
    statuses = (
        marker_glob.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(marker_glob)
        or []
    )
    return {
        status.getPath().getParent().getName(): status.getModificationTime()
        for status in statuses
    }
