"""Partition points into compact blocks that each fit in one task.

A small dataset is a single block. A larger one is split recursively, based on a sample, until every part is small
enough. Sampling only affects the split boundaries: every point is assigned to exactly one block. The splits and
the parts' bounds are stored as tables, so queries are routed to blocks with joins.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from zonewright.functions.arrays import to_matrix
from zonewright.functions.draws import uniform
from zonewright.functions.expressions import with_sql_columns, summarize
from zonewright.operators.skew import (
    Lookup,
    apply_to_blocks,
    apply_to_groups,
    find_large_groups,
)
from zonewright.scratch import checkpoint

QUERY_SLICE_ROWS = 8192

MAX_SPLIT_DEPTH = 7
SAMPLE_ROWS = 128 << MAX_SPLIT_DEPTH
# Target a part size below the limit, so that sampling error rarely forces another level.
TARGET_FILL = 0.7

PART_COLUMNS = ("part", "part_weight", "nearest", "farthest")
_AXES = (0, 1)


@dataclass(frozen=True)
class PartitionLevel:
    """One level of the partition tree, keyed by parent block.

    Attributes:
        cuts: The `axes` and `limits` of each block's binary splits, in heap order.
        boxes: The `part_weight` and bounding box, `low_<axis>` to `high_<axis>`, of each `part` of a block.
        points: The points of the blocks that were split, each with its `part`.
    """

    cuts: Lookup
    boxes: Lookup
    points: DataFrame


class Blocks[Step](ABC):
    """Points with `id` and `vector`, partitioned into blocks of bounded size.

    Args:
        points: The input points. They are read several times, so they should be cheap to recompute.
        by: The grouping columns that identify a dataset.
        block_rows: The maximum number of rows per block.
        merge_duplicates: Reduces each group of identical vectors, which no split can separate, to a few rows.
            It receives the points of oversized blocks and the key columns to group by.

    Attributes:
        n_points: The number of input points.
        points: All points, each with its `block`.
        whole_points: The points of datasets that fit in a single block.
        split_points: The points of datasets that were split, or None if there are none.
    """

    def __init__(
        self,
        points: DataFrame,
        by: Sequence[str],
        block_rows: int,
        merge_duplicates: Callable[[DataFrame, list[str]], DataFrame],
    ) -> None:
        self.by = list(by)
        self.keys = [*by, "block"]
        self.levels: list[Step] = []
        self.block_rows = block_rows

        finished = []
        pending = self.at_root(points)
        oversized = find_large_groups(pending, self.keys, self.block_rows)
        self.n_points: int = oversized.figures["all_rows"]
        while oversized.rows:
            finished.append(oversized.join(pending, "anti"))
            pending = oversized.join(pending, "semi")
            # Most datasets need only one level, so deferring deduplication saves them this shuffle.
            if len(self.levels) == 1:
                pending = checkpoint(merge_duplicates(pending, [*self.keys, "vector"]))
            sample_filter = f"{uniform(len(self.levels), 'cuts', 'id')} * group_rows < {SAMPLE_ROWS}"
            sample = (
                oversized.join(pending)
                .filter(sample_filter)
                .select(*self.keys, "group_rows", "vector")
            )
            level, pending, max_part_rows = self._cut(pending, sample)
            self.levels.append(level)
            if max_part_rows <= self.block_rows:
                break
            oversized = find_large_groups(pending, self.keys, self.block_rows)
        self.points = reduce(DataFrame.unionByName, [*finished, pending])
        self.whole_points = [*finished, pending][0]
        self.split_points = (
            reduce(DataFrame.unionByName, [*finished[1:], pending])
            if finished
            else None
        )

    def at_root(self, df: DataFrame) -> DataFrame:
        """Assign rows to the root `block`, which covers their whole dataset."""
        # Spark constant-folds a literal, which would leave no join key when `by` is empty.
        return with_sql_columns(df, block="''" if self.by else "string(size(vector))")

    def visit(
        self,
        queries: DataFrame,
        identity: Sequence[str],
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        contents: DataFrame | None = None,
        slice_rows: int | None = None,
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each block's queries, in slices of bounded size, and its points (or `contents`, if given)."""
        contents = self.points if contents is None else contents
        slice_rows = slice_rows or QUERY_SLICE_ROWS
        return apply_to_blocks(
            queries,
            contents,
            self.keys,
            identity,
            func,
            schema,
            slice_rows,
            self.n_points,
            counted,
        )

    @abstractmethod
    def _cut(self, points: DataFrame, sample: DataFrame) -> tuple[Step, DataFrame, int]:
        """Split oversized blocks. Return the new level, the reassigned points, and the largest part's row count."""


class BoxBlocks(Blocks[PartitionLevel]):
    """2D points, each with a `weight`, partitioned into bounding boxes by median splits."""

    def __init__(self, points: DataFrame, by: Sequence[str], block_rows: int) -> None:
        super().__init__(
            points,
            by,
            block_rows,
            partial(summarize, id="min(id)", weight="sum(weight)"),
        )

    def with_parts(self, queries: DataFrame, level: PartitionLevel) -> DataFrame:
        """Join queries to each `part` of their block at this level, along with its `part_weight`.

        `nearest` and `farthest` bound the squared distances from the query to the part's points.
        """
        # Flat, non-nullable columns keep the generated code short enough for the JVM to compile it.
        joined = level.boxes.join(
            with_sql_columns(
                queries, **{f"at_{i}": f"coalesce(get(vector, {i}), 0D)" for i in _AXES}
            )
        )
        return with_sql_columns(
            joined,
            nearest=" + ".join(
                f"pow(greatest(low_{i} - at_{i}, at_{i} - high_{i}, 0D), 2)"
                for i in _AXES
            ),
            farthest=" + ".join(
                f"pow(greatest(at_{i} - low_{i}, high_{i} - at_{i}), 2)" for i in _AXES
            ),
        ).select(*queries.columns, *PART_COLUMNS)

    def _cut(
        self, points: DataFrame, sample: DataFrame
    ) -> tuple[PartitionLevel, DataFrame, int]:
        split_fields = [
            StructField("axes", ArrayType(IntegerType())),
            StructField("limits", ArrayType(DoubleType())),
        ]
        schema = StructType([*(sample.schema[key] for key in self.keys), *split_fields])
        compute_splits = partial(
            _compute_median_splits, self.keys, self.block_rows * TARGET_FILL
        )
        splits = Lookup(
            apply_to_groups(sample.groupBy(*self.keys), compute_splits, schema),
            self.keys,
        )
        assigned_points = checkpoint(_assign_part(points, splits))
        bound_exprs = {
            f"{bound}_{axis}": f"coalesce({agg_func}(vector[{axis}]), 0D)"
            for axis in _AXES
            for bound, agg_func in (("low", "min"), ("high", "max"))
        }
        boxes = summarize(
            assigned_points,
            [*self.keys, "part"],
            part_rows="count(*)",
            part_weight="sum(weight)",
            **bound_exprs,
        )
        boxes = Lookup(boxes, self.keys, largest="max(part_rows)")
        return (
            PartitionLevel(splits, boxes, assigned_points),
            descend_to_child_blocks(assigned_points),
            boxes.figures["largest"],
        )


def descend_to_child_blocks(df: DataFrame) -> DataFrame:
    """Reassign each row to the child block named by its `part`."""
    return with_sql_columns(df, block="part").drop(*PART_COLUMNS)


def _assign_part(df: DataFrame, splits: Lookup) -> DataFrame:
    """Add `part`, the child block that contains each vector. For an unsplit block, `part` equals `block`."""
    node_expr = f"""aggregate(sequence(1, {MAX_SPLIT_DEPTH}), 1, (node, _) ->
        IF(node < size(axes), 2 * node + int(vector[axes[node]] > limits[node]), node))"""
    part_expr = f"IF(axes IS NULL, block, concat(block, '.', {node_expr}))"
    return with_sql_columns(splits.join(df, "left"), part=part_expr).drop(
        "axes", "limits"
    )


def _compute_median_splits(
    keys: list[str], part_rows: float, sample: pa.Table
) -> pa.Table:
    """Split a block's sample recursively at the median of the axis with the largest spread."""
    depth = min(
        MAX_SPLIT_DEPTH,
        math.ceil(math.log2(sample["group_rows"][0].as_py() / part_rows)),
    )
    axes = np.zeros(1 << depth, np.int32)
    limits = np.full(1 << depth, np.inf)
    vectors_by_node = {1: to_matrix(sample["vector"])}
    for node in range(1, 1 << depth):
        vectors = vectors_by_node.pop(node)
        if len(vectors) > 1 and (is_varying := np.ptp(vectors, axis=0) > 0).any():
            # Unlike the variance, the mean absolute deviation is not dominated by a few outliers.
            spread = np.abs(vectors - vectors.mean(axis=0)).mean(axis=0)
            axes[node] = np.where(is_varying, spread, -1).argmax()
            values = np.sort(vectors[:, axes[node]])
            limits[node] = values[
                min(len(values) // 2, np.searchsorted(values, values[-1])) - 1
            ]
        is_above = vectors[:, axes[node]] > limits[node]
        vectors_by_node[2 * node], vectors_by_node[2 * node + 1] = (
            vectors[~is_above],
            vectors[is_above],
        )
    block_key = sample.select(keys).slice(0, 1)
    return block_key.append_column("axes", pa.array([axes])).append_column(
        "limits", pa.array([limits])
    )
