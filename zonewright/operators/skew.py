"""Joins and grouped operations that handle skewed keys."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql.functions import broadcast, col, desc, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from zonewright.functions.draws import uniform
from zonewright.functions.expressions import with_sql_columns, quoted, summarize
from zonewright.scratch import measured_checkpoint, without_size_estimate
from zonewright.session import get_partition_count

BROADCAST_BYTES = 64 << 20
# Target bytes per task when reading a checkpointed table, regardless of how many tasks wrote it.
TASK_BYTES = 16 << 20
# Target rows per sort or aggregation task, even if the session is configured with fewer partitions.
TASK_ROWS = 400_000
JOIN_SLICE_ROWS = 1_000_000
# Maximum number of keys to push down as an IN filter, which lets the scan skip files and row groups.
MAX_LISTED_KEYS = 1000
# Maximum number of keys to salt in a shuffle join. Any other key holds under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
# A key's size only determines its salt bucket count, so sampling this many rows per bucket is accurate enough.
COUNTED_PER_SLICE = 128
# Rows replicated to more salt buckets than this are exploded in two stages to spread the work across tasks.
COPIES_PER_TASK = 256
# Bloom filter sizing: keys per 64-bit word, and the maximum number of words.
KEYS_PER_WORD = 6
FILTER_WORDS = 1 << 21


class Lookup:
    """A lookup table with few rows per key, materialised once for joins to tables that may be skewed.

    Its size is measured during checkpointing. Tables up to `BROADCAST_BYTES` are broadcast; larger ones use
    a shuffle join with hot keys salted. A lookup without keys holds at most one row, whose values are
    added as literal columns.

    Attributes:
        rows: The row count.
        is_small: Whether the table is small enough to broadcast.
        figures: Metrics computed from the SQL aggregates passed as extra keyword arguments.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], **metrics: str) -> None:
        row_bytes_sql = " + ".join(
            _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
        )
        self.keys = list(keys)
        self._stored, self.figures = measured_checkpoint(
            df,
            n_rows="count(*)",
            n_bytes=f"coalesce(sum(16 + {row_bytes_sql}), 0)",
            **metrics,
        )
        self.rows: int = self.figures["n_rows"]
        self.is_small: bool = self.figures["n_bytes"] <= BROADCAST_BYTES

    @cached_property
    def table(self) -> DataFrame:
        """The checkpointed rows."""
        parallelism = self._stored.sparkSession.sparkContext.defaultParallelism
        return without_size_estimate(
            self._stored.coalesce(
                max(parallelism, math.ceil(self.figures["n_bytes"] / TASK_BYTES))
            )
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` (the left side) to this table. `how` is 'inner', 'left', 'semi' or 'anti'."""
        if how == "anti" and not self.rows:
            return df
        if not self.keys:
            return self._join_constants(df, how)
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)

    def join_few(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Run a selective 'inner' or 'semi' `join`, dropping most unmatched rows of `df` before any shuffle."""
        return self.join(df if self.is_small else self.sift(df), how)

    def sift(self, df: DataFrame) -> DataFrame:
        """Apply a Bloom filter of this table's keys to `df` without shuffling it. False positives may remain."""
        probed_df = self._with_filter_bits(df).join(broadcast(self._filter), "_word")
        return probed_df.filter("(_bits & _set) = _bits").select(
            *map(quoted, df.columns)
        )

    @cached_property
    def _filter(self) -> DataFrame:
        return checkpoint_for_joins(
            summarize(
                self._with_filter_bits(self.table), ["_word"], _set="bit_or(_bits)"
            )
        )

    def _with_filter_bits(self, df: DataFrame) -> DataFrame:
        cast_keys = (
            f"CAST({quoted(key)} AS {self._stored.schema[key].dataType.simpleString()})"
            for key in self.keys
        )
        return with_sql_columns(
            with_sql_columns(df, _bits=f"xxhash64({', '.join(cast_keys)})"),
            _word=f"shiftrightunsigned(_bits, 18) % {min(self.rows // KEYS_PER_WORD + 1, FILTER_WORDS)}",
            _bits=" | ".join(
                f"shiftleft(1L, int(shiftright(_bits, {shift}) & 63))"
                for shift in (0, 6, 12)
            ),
        )

    @cached_property
    def _constants(self) -> dict[str, Column]:
        if self.rows > 1:
            raise ValueError("a lookup without keys can hold only one row")
        row = self._stored.first() or [None] * len(self._stored.columns)
        return {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(self._stored.schema, row)
        }

    def _join_constants(self, df: DataFrame, how: str) -> DataFrame:
        if how == "anti" or (how != "left" and not self.rows):
            df = df.filter("false")
        return df if how in ("semi", "anti") else df.withColumns(self._constants)


def checkpoint_for_joins(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse across joins, coalescing partitions based on its measured size."""
    return Lookup(df, []).table


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join a large table to `keys_df`. If it is sorted by the first key, the scan can skip most data."""
    lookup = Lookup(keys_df.select(*keys).distinct(), keys)
    if lookup.rows <= MAX_LISTED_KEYS:
        df = df.filter(
            col(keys[0]).isin(list({row[0] for row in lookup.table.collect()}))
        )
    return lookup.join(df, "semi")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of `df` to spread them across tasks.

    `sizes` gives each key's `n_rows` in `df`. If omitted, the counts are estimated with an extra pass over `df`.
    """
    keys = list(keys)
    if sizes is None:
        bucket_counts = (
            _estimate_slice_counts(df, keys, "rand(0)", JOIN_SLICE_ROWS)
            .filter("_slices > 1")
            .drop("group_rows")
        )
    else:
        bucket_counts = sizes.selectExpr(
            *keys, f"ceil(n_rows / {JOIN_SLICE_ROWS}) AS _slices"
        ).filter("_slices > 1")
    hot_keys, metrics = measured_checkpoint(
        bucket_counts.orderBy(desc("_slices")).limit(MAX_HOT_KEYS), most="max(_slices)"
    )
    if metrics["most"] is None:
        return df.join(lookup_df, keys, how)
    hot_keys = broadcast(without_size_estimate(hot_keys))
    df, lookup_df = (side.join(hot_keys, keys, "left") for side in (df, lookup_df))
    # Salting by input partition also spreads out duplicate rows.
    df, lookup_df = _add_salt(
        df, lookup_df, keys, "spark_partition_id()", metrics["most"]
    )
    return df.join(lookup_df, [*keys, "_slice"], how).drop("_slice")


def find_large_groups(df: DataFrame, by: Sequence[str], limit: int) -> Lookup:
    """Return groups with over `limit` rows and their `group_rows`. The `all_rows` metric covers all groups."""
    return _filter_groups(
        summarize(df, by, group_rows="count(*)"), by, f"group_rows > {limit}"
    )


def _filter_groups(
    sizes: DataFrame, by: Sequence[str], condition: str, **metrics: str
) -> Lookup:
    observation = Observation()
    sizes = sizes.observe(observation, expr("coalesce(sum(group_rows), 0) AS all_rows"))
    matching_groups = Lookup(sizes.filter(condition), by, **metrics)
    matching_groups.figures |= observation.get
    return matching_groups


def salt_large_groups(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    rows_per_bucket: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split each key's rows into salt buckets of about `rows_per_bucket`, replicating its `lookup_df` rows to each.

    The `identity` columns uniquely identify a row within a key. Returns both sides and their new join keys.
    """
    return _salt_with_row_estimate(df, lookup_df, keys, identity, rows_per_bucket)[:3]


def sample_for_salting(
    df: DataFrame, identity: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Return the sample of `df` used to estimate salt bucket counts."""
    return _sample_rows(
        df, uniform(0, "sizes", *map(quoted, identity)), rows_per_bucket
    )[0]


def _salt_with_row_estimate(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    rows_per_bucket: int,
    counted: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str], int]:
    """Return the results of `salt_large_groups` plus the estimated row count of `df`."""
    salt_sql = ", ".join(map(quoted, identity))
    bucket_counts = _estimate_slice_counts(
        df if counted is None else counted,
        keys,
        uniform(0, "sizes", salt_sql),
        rows_per_bucket,
    )
    # Rename `_slices` to avoid a column collision, since joining these counts may itself require salting.
    large_groups = _filter_groups(
        bucket_counts.withColumnRenamed("_slices", "_needed"),
        keys,
        "_needed > 1",
        most="max(_needed)",
    )
    if not large_groups.rows:
        return df, lookup_df, list(keys), large_groups.figures["all_rows"]
    sides = (
        large_groups.join(side, "left").drop("group_rows") for side in (df, lookup_df)
    )
    df, lookup_df = (side.withColumnRenamed("_needed", "_slices") for side in sides)
    return (
        *_add_salt(df, lookup_df, keys, salt_sql, large_groups.figures["most"]),
        [*keys, "_slice"],
        large_groups.figures["all_rows"],
    )


def summarize_many_groups(
    df: DataFrame, by: Sequence[str], n_groups: int, /, **aggregates: str
) -> DataFrame:
    """Run `summarize` over up to about `n_groups` small groups, increasing the partition count if needed."""
    n_partitions = math.ceil(n_groups / TASK_ROWS)
    if n_partitions <= get_partition_count(df):
        return summarize(df, by, **aggregates)
    # Partition by the key hash: Spark normalises doubles before grouping, which would trigger a second shuffle.
    repartitioned_df = with_sql_columns(
        df, _group=f"xxhash64({', '.join(map(quoted, by))})"
    ).repartition(n_partitions, "_group")
    return summarize(repartitioned_df, ["_group", *by], **aggregates).drop("_group")


def repartition_and_group(
    df: DataFrame, keys: Sequence[str], n_rows: int = 0
) -> GroupedData:
    """Group by `keys`, repartitioning to use all cores even for small data, with more partitions for large `n_rows`."""
    return df.repartition(
        max(get_partition_count(df), math.ceil(n_rows / TASK_ROWS)), *keys
    ).groupBy(*keys)


def apply_to_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must bound the group size."""

    # Spark infers the calling convention from type hints, which partial functions lack.
    def apply_func(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(apply_func, schema)


def apply_to_blocks(
    queries: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    rows_per_bucket: int,
    n_block_rows: int = 0,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Cogroup each salt bucket of a key's queries with that key's block and apply `func`.

    The caller must bound the block size. The task count scales with the query count plus `n_block_rows`, the total
    rows in all blocks. To evaluate expensive queries only once, pass their `sample_for_salting` result as `counted`.
    """
    query_columns = queries.columns

    def apply_func(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        return func(query_batch.select(query_columns), block)

    queries, blocks, keys, n_queries = _salt_with_row_estimate(
        queries, blocks, keys, identity, rows_per_bucket, counted
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    queries, blocks = (
        repartition_and_group(side.toDF(*side.columns), keys, n_queries + n_block_rows)
        for side in (queries, blocks)
    )
    return queries.cogroup(blocks).applyInArrow(apply_func, schema)


def _estimate_slice_counts(
    df: DataFrame, keys: Sequence[str], uniform_sql: str, rows_per_bucket: int
) -> DataFrame:
    """Estimate each key's row count (`group_rows`) and salt bucket count (`_slices`) by sampling on `uniform_sql`."""
    sample_df, weight = _sample_rows(df, uniform_sql, rows_per_bucket)
    return summarize(
        sample_df,
        keys,
        group_rows=f"count(*) * {weight}",
        _slices=f"ceil(count(*) * {weight} / {rows_per_bucket})",
    )


def _sample_rows(
    df: DataFrame, uniform_sql: str, rows_per_bucket: int
) -> tuple[DataFrame, int]:
    """Return a sample of `df` and its weight, the number of input rows each sampled row represents."""
    weight = max(1, rows_per_bucket // COUNTED_PER_SLICE)
    return df.filter(f"{uniform_sql} * {weight} < 1"), weight


def _add_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_sql: str,
    max_buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each `df` row to one of its key's salt buckets (`_slice`) and replicate `lookup_df` rows to all of them."""
    n_buckets_sql = "coalesce(_slices, 1)"
    lookup_df = with_sql_columns(
        lookup_df,
        _slice=f"explode(sequence(0L, {n_buckets_sql} - 1, {COPIES_PER_TASK}L))",
    )
    if max_buckets > COPIES_PER_TASK:
        lookup_df = lookup_df.repartition(
            get_partition_count(lookup_df), *keys, "_slice"
        )
    lookup_df = with_sql_columns(
        lookup_df,
        _slice=f"explode(sequence(_slice, least(_slice + {COPIES_PER_TASK}, {n_buckets_sql}) - 1))",
    )
    return with_sql_columns(
        df, _slice=f"pmod(xxhash64({salt_sql}), {n_buckets_sql})"
    ).drop("_slices"), lookup_df.drop("_slices")


def _byte_size_sql(value: str, kind: DataType) -> str:
    """Return SQL that estimates a value's size in bytes within a broadcast row."""
    if isinstance(kind, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return "16L + " + " + ".join(
            _byte_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
            for field in kind
        )
    if isinstance(kind, MapType):
        key_bytes_sql = _byte_size_sql(f"map_keys({value})", ArrayType(kind.keyType))
        return f"{key_bytes_sql} + {_byte_size_sql(f'map_values({value})', ArrayType(kind.valueType))}"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"24L + 8L * coalesce(array_size({value}), 0)"
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 24L, (sum, item) -> sum + {_byte_size_sql('item', kind.elementType)}), 8)"
    return "8L"
