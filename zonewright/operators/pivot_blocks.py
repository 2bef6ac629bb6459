"""Partition points into Voronoi cells around k-means pivots for neighbour search.

Bounding boxes split on a few axes give very weak distance bounds in high dimensions. Voronoi cells adapt to the data's
clusters across all axes, and the triangle inequality lets a query prune cells before it is replicated to any of them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from zonewright.functions.arrays import to_list_array, to_matrix
from zonewright.functions.expressions import with_sql_columns, summarize
from zonewright.functions.pivots import Pivots, cells_within_bounds
from zonewright.functions.swaps import iter_feature_swaps
from zonewright.operators.blocks import Blocks
from zonewright.operators.skew import Lookup, apply_to_groups
from zonewright.scratch import checkpoint

MAX_PIVOTS = 128
# Cell sizes vary, so target a size well below the block limit.
TARGET_FILL_RATIO = 0.5
# Maximum number of replicated query rows a task holds at once during routing.
ROUTING_BATCH_ROWS = 8192

# Takes one block's rows and its child partitions, and yields the routed rows in one or more batches.
RoutingStep = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]


class PivotBlocks(Blocks[Lookup]):
    """A tree of blocks. Each level stores the `pivot` and `radius` of every child partition (`part`) it created."""

    def by_size(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Assign rows to the root block and split them into single-block and multi-block groups.

        The second result is None if there are no multi-block groups.
        """
        rows = self.at_root(rows)
        return (
            (self.levels[0].join(rows, "anti"), self.levels[0].join(rows, "semi"))
            if self.levels
            else (rows, None)
        )

    def descend(
        self, queries: DataFrame, identity: Sequence[str], home_only: bool
    ) -> DataFrame:
        """Route queries from the root to their nearest pivot's `block` if `home_only`, otherwise to every block in range."""
        return self._follow(
            queries,
            identity,
            self.levels,
            partial(_step_down, home_only),
            queries.schema,
        )

    def descend_swaps(self, pairs: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Route one copy of each `vector` and `partner` pair from the root to every block in range of any of its swaps.

        `bounds` holds each swap's search radius by axis. In each copy, it is negative for swaps out of range of the block.
        """
        return self._follow(
            pairs, identity, self.levels, _route_swaps_to_parts, pairs.schema
        )

    def _cut(
        self, points: DataFrame, sample: DataFrame
    ) -> tuple[Lookup, DataFrame, int]:
        schema = sample.selectExpr(
            *self.keys, "block AS part", "vector AS pivot"
        ).schema
        fit_pivots = partial(
            _learn_pivots, self.keys, self.block_rows * TARGET_FILL_RATIO
        )
        pivots = Lookup(
            apply_to_groups(sample.groupBy(*self.keys), fit_pivots, schema), self.keys
        )
        schema = StructType(
            [
                *points.schema,
                StructField("part", StringType()),
                StructField("radius", DoubleType()),
            ]
        )
        routed = checkpoint(
            self._follow(points, ["id"], [pivots], _assign_to_pivots, schema)
        )
        part_stats = summarize(
            routed, [*self.keys, "part"], part_rows="count(*)", radius="max(radius)"
        )
        level = Lookup(
            part_stats.join(pivots.table, [*self.keys, "part"]),
            self.keys,
            largest="max(part_rows)",
        )
        return (
            level,
            with_sql_columns(routed, block="part").drop("part", "radius"),
            level.figures["largest"],
        )

    def _follow(
        self,
        rows: DataFrame,
        identity: Sequence[str],
        levels: list[Lookup],
        step: RoutingStep,
        schema: StructType,
    ) -> DataFrame:
        """Traverse the levels, applying `step` to the rows of each block that has child partitions."""
        for is_small, level_group in groupby(levels, lambda level: level.is_small):
            if is_small:
                rows = self._route_in_place(rows, list(level_group), step, schema)
                continue
            for parts in level_group:
                routed = self.visit(
                    parts.join(rows, "semi"),
                    identity,
                    partial(_apply_step, step),
                    schema,
                    parts.table,
                )
                rows = checkpoint(
                    routed.unionByName(
                        parts.join(rows, "anti"), allowMissingColumns=True
                    )
                )
        return rows

    def _route_in_place(
        self,
        rows: DataFrame,
        levels: list[Lookup],
        step: RoutingStep,
        schema: StructType,
    ) -> DataFrame:
        """Broadcast small levels to route rows without a shuffle. They share one UDF, as each UDF needs a Python worker."""
        keys = self.keys
        broadcast_levels = rows.sparkSession.sparkContext.broadcast(
            [dict(_group_by_key(level.table.toArrow(), keys)) for level in levels]
        )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _route_rows(
                    pa.Table.from_batches([batch]), keys, broadcast_levels.value, step
                )

        return rows.sortWithinPartitions(*keys).mapInArrow(route_batches, schema)


def _apply_step(step: RoutingStep, rows: pa.Table, parts: pa.Table) -> pa.Table:
    return pa.concat_tables(step(rows, parts))


def _route_rows(
    rows: pa.Table,
    keys: list[str],
    levels: list[dict[tuple, pa.Table]],
    step: RoutingStep,
) -> Iterator[pa.RecordBatch]:
    if not levels:
        yield from rows.to_batches()
        return
    for key, group in _group_by_key(rows, keys):
        for batch in step(group, levels[0][key]) if key in levels[0] else [group]:
            yield from _route_rows(batch, keys, levels[1:], step)


def _group_by_key(rows: pa.Table, keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    indexed = rows.select(keys).append_column("_row", pa.array(np.arange(len(rows))))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    for key, row_indices in zip(groups.select(keys).to_pylist(), groups["_row_list"]):
        yield tuple(key.values()), rows.take(row_indices.values)


def _learn_pivots(keys: list[str], part_rows: float, sample: pa.Table) -> pa.Table:
    n_pivots = min(MAX_PIVOTS, math.ceil(sample["group_rows"][0].as_py() / part_rows))
    pivots = pa.array(
        [*Pivots.learn(to_matrix(sample["vector"]), n_pivots).vectors],
        sample["vector"].type,
    )
    part_ids = [f"{sample['block'][0]}.{i}" for i in range(len(pivots))]
    return pa.table(
        {key: pa.repeat(sample[key][0], len(part_ids)) for key in keys}
        | {"part": part_ids, "pivot": pivots}
    )


def _assign_to_pivots(points: pa.Table, parts: pa.Table) -> Iterator[pa.Table]:
    parts = parts.sort_by("part")
    part_idx = np.zeros(0, int)
    distances = np.zeros(0)
    if len(points):
        part_idx, distances = Pivots(to_matrix(parts["pivot"])).nearest(
            to_matrix(points["vector"])
        )
    yield points.append_column("part", parts["part"].take(part_idx)).append_column(
        "radius", pa.array(distances)
    )


def _step_down(
    home_only: bool, queries: pa.Table, parts: pa.Table
) -> Iterator[pa.Table]:
    if not len(queries):
        yield queries
        return
    parts = parts.sort_by("part")
    pivots = Pivots(to_matrix(parts["pivot"]))
    query_vectors = to_matrix(queries["vector"])
    if home_only:
        yield _replace_column(
            queries, "block", parts["part"].take(pivots.nearest(query_vectors)[0])
        )
        return
    min_distances = pivots.gaps(query_vectors, parts["radius"].to_numpy())
    bounds = queries["bound"].to_numpy()
    radius_factors = queries["reach_left"].to_numpy()
    for query_idx, part_idx in _iter_row_part_indices(
        cells_within_bounds(min_distances, bounds, radius_factors)
    ):
        # An approximate search reduces its radius factor at each cell boundary it crosses. An exact search does not.
        is_approximate = (bounds[query_idx] > 0) & (radius_factors[query_idx] < 1)
        consumed = np.divide(
            min_distances[query_idx, part_idx],
            bounds[query_idx],
            out=np.zeros(len(query_idx)),
            where=is_approximate,
        )
        remaining = np.sqrt(
            np.maximum(np.square(radius_factors[query_idx]) - np.square(consumed), 0)
        )
        yield _replace_column(
            _replace_column(
                queries.take(query_idx), "block", parts["part"].take(part_idx)
            ),
            "reach_left",
            pa.array(remaining),
        )


def _route_swaps_to_parts(pairs: pa.Table, parts: pa.Table) -> Iterator[pa.Table]:
    if not len(pairs):
        yield pairs
        return
    pivots = Pivots(to_matrix(parts["pivot"]))
    radii = parts["radius"].to_numpy()
    bounds = to_matrix(pairs["bounds"])
    in_range = np.zeros((bounds.shape[1], len(pairs), len(parts)), bool)
    for axis, row_idx, swapped in iter_feature_swaps(
        to_matrix(pairs["vector"]), to_matrix(pairs["partner"]), bounds >= 0
    ):
        in_range[axis, row_idx] = pivots.reached(
            swapped, radii, bounds[row_idx, axis], np.ones(len(row_idx))
        )
    for pair_idx, part_idx in _iter_row_part_indices(in_range.any(axis=0)):
        masked_bounds = np.where(
            in_range[:, pair_idx, part_idx].T, bounds[pair_idx], -1
        )
        masked_bounds = to_list_array(
            np.arange(masked_bounds.size) // bounds.shape[1],
            masked_bounds.ravel(),
            len(pair_idx),
        ).cast(pairs["bounds"].type)
        yield _replace_column(
            _replace_column(
                pairs.take(pair_idx), "block", parts["part"].take(part_idx)
            ),
            "bounds",
            masked_bounds,
        )


def _iter_row_part_indices(
    in_range: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and partition indices of the true entries, ordered by partition, in one or more bounded batches."""
    part_idx, row_idx = np.nonzero(in_range.T)
    for start in range(0, max(len(row_idx), 1), ROUTING_BATCH_ROWS):
        yield row_idx[start : start + ROUTING_BATCH_ROWS], part_idx[
            start : start + ROUTING_BATCH_ROWS
        ]


def _replace_column(
    table: pa.Table, name: str, values: pa.Array | pa.ChunkedArray
) -> pa.Table:
    return table.set_column(table.column_names.index(name), table.field(name), values)
