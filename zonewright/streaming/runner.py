"""Helpers for reading a table as a stream and writing its micro-batches idempotently."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonewright.scratch import checkpoint
from zonewright.sources.tables import list_completed_tables, read_table, write_table
from zonewright.sources.versions import VersionedTable

# Approximate input size limit per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 << 30
# Tiered compaction: merge MERGED_BATCHES tables into one at each level, for up to MERGE_LEVELS levels.
MERGED_BATCHES = 32
MERGE_LEVELS = 4


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` as a stream."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # Use a glob pattern so the path can be a single file, which the file source otherwise rejects.
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def run_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> None:
    """Pass each micro-batch and its ID to `process_batch`, which must be idempotent, until the query terminates."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # Materialize each batch so streaming state is updated only once, even if `process_batch` runs multiple actions.
    writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(checkpoint(batch_df), batch_id)
    ).start().awaitTermination()


def upsert_streaming_aggregate(
    aggregated_df: DataFrame, path: str, key: Sequence[str], every: str | None
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a versioned table and return the table's contents."""
    spark = aggregated_df.sparkSession
    table = VersionedTable(spark, path, key)
    run_batches(
        aggregated_df,
        f"{path}_progress",
        lambda batch_df, _: table.upsert(batch_df),
        every,
        "update",
    )
    return (
        table.read()
        if table.exists()
        else spark.createDataFrame([], aggregated_df.schema)
    )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append the next micro-batch to a table. A replayed batch overwrites its previous output.

    The last batch in a merge group also compacts the group, so readers open few directories even for long-running
    streams. A compacted group's directories are never read again, and the storage owner can expire them.
    """
    for level in range(MERGE_LEVELS + 1):
        batches_per_table = MERGED_BATCHES**level
        group_path = _get_merge_group_path(path, batches_per_table, batch_id)
        write_table(df, f"{group_path}/from={batch_id + 1 - batches_per_table}")
        if (batch_id + 1) % (batches_per_table * MERGED_BATCHES):
            break
        df = df.sparkSession.read.schema(df.schema).parquet(
            *_list_completed_table_paths(df.sparkSession, group_path)
        )


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the columns in `schema` from all committed batches of a table."""
    table_paths, n_batches = [], 0
    for level in range(MERGE_LEVELS, -1, -1):
        level_paths = _list_completed_table_paths(
            spark, _get_merge_group_path(path, MERGED_BATCHES**level, n_batches)
        )
        table_paths = table_paths + level_paths
        n_batches = n_batches + len(level_paths) * MERGED_BATCHES**level
    return (
        spark.read.schema(schema).parquet(*table_paths)
        if table_paths
        else spark.createDataFrame([], schema)
    )


def _get_merge_group_path(path: str, batches_per_table: int, batch_id: int) -> str:
    """Return the directory of this batch's merge group at the compaction level given by `batches_per_table`."""
    return f"{path}/batches={batches_per_table}/group={batch_id // (batches_per_table * MERGED_BATCHES)}"


def _list_completed_table_paths(spark: SparkSession, group: str) -> list[str]:
    return [f"{group}/{name}" for name in list_completed_tables(spark, group)]
