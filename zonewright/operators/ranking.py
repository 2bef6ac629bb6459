"""Row indexing, top-N and latest-row selection for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from zonewright.functions.draws import random_bits
from zonewright.functions.expressions import with_sql_columns, quoted, summarize
from zonewright.operators.skew import Lookup, find_large_groups
from zonewright.scratch import checkpoint
from zonewright.session import get_partition_count

# Maximum group size to index with a window function, which processes each group in a single task.
MAX_WINDOW_ROWS = 50_000


def with_row_index(
    frame: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row index within each group, in the given order.

    Uses a window function if all groups are small. Otherwise the table is range-partitioned and sorted, and a
    row's index is its index within the partition plus the group's row count in preceding partitions.
    """
    if by and not find_large_groups(frame, by, MAX_WINDOW_ROWS).rows:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return frame.withColumn(name, row_number.cast("bigint") - 1)

    sorted_df = frame.repartitionByRange(
        get_partition_count(frame), *by, *order
    ).sortWithinPartitions(*by, *order)
    # Range boundaries are sampled, so checkpoint to fix the partitioning before counting rows.
    sorted_df = checkpoint(
        with_sql_columns(
            sorted_df,
            _part="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    partition_stats = summarize(
        sorted_df, [*by, "_part"], _rows="count(*)", _first="min(_serial)"
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*by).orderBy("_part")
    ) - col("_rows")
    offsets = Lookup(
        partition_stats.select(
            *by, "_part", (preceding_rows - col("_first")).alias("_shift")
        ),
        [*by, "_part"],
    )
    return offsets.join(sorted_df).selectExpr(
        *map(quoted, frame.columns), f"_serial + _shift AS {quoted(name)}"
    )


def shuffle_rows(
    frame: DataFrame,
    id_column: str,
    seed: int,
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add each row's index in a random permutation of its group, deterministic for the given seed and IDs."""
    return with_row_index(
        frame, [expr(shuffle_key_sql(id_column, seed, by)), id_column], by, name
    )


def shuffle_key_sql(id_column: str, seed: int, by: Sequence[str] = ()) -> str:
    """Return SQL for the random sort key used by `shuffle_rows`."""
    return random_bits(seed, "shuffle", *map(quoted, [*by, id_column]))


def first_rows(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str | None = None,
) -> DataFrame:
    """Return the first `n` rows of each group, with a one-based row number in column `name` if given.

    Spark also applies this limit before the shuffle, so a large group is never sent to one task in full.
    """
    rank_column = name or "_place"
    ranked_df = frame.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(f"{quoted(rank_column)} <= {n}").drop("_place")


def get_latest_rows(
    frame: DataFrame, by: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per group, keeping the row with the greatest `recency` values."""
    return first_rows(frame, by, [desc(name) for name in recency], 1)
