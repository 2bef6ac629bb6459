"""K-nearest-neighbour join using Euclidean distance.

Each query first searches its home block, which is sufficient when its group fits in one block. In larger
groups, the k-th distance in the home block is an upper bound used to prune the remaining blocks.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from zonewright.functions.draws import random_bits
from zonewright.functions.expressions import array_of, with_sql_columns, summarize
from zonewright.functions.nearest import search_block
from zonewright.functions.swaps import search_swaps
from zonewright.operators.pivot_blocks import PivotBlocks
from zonewright.operators.ranking import first_rows
from zonewright.operators.skew import sample_for_salting, filter_by_keys
from zonewright.scratch import checkpoint

# Pruning is less effective in higher dimensions, so use larger blocks there to reduce the blocks searched per query.
BLOCK_ROWS_PER_DIMENSION = 8192
MAX_BLOCK_ROWS = 49_152
# An approximate search scans few cells per block regardless of block size, while query replication grows with the
# block count. Its blocks may therefore hold this fraction of the points, capped at a multiple of the usual size.
APPROXIMATE_BLOCK_SHARE = 1 / 32
APPROXIMATE_BLOCK_GROWTH = 8
CALIBRATION_QUERIES = 1000
CALIBRATION_RADIUS_FACTORS = (
    0.1,
    0.2,
    0.3,
    0.35,
    0.4,
    0.45,
    0.5,
    0.55,
    0.6,
    0.7,
    0.8,
    1.0,
)

log = logging.getLogger(__name__)


class NeighbourIndex:
    """A block-partitioned index for k-nearest-neighbour search.

    Args:
        points: Rows with `by`, an `id` that is unique within its group, and a `vector` of finite doubles.
            Any other columns, such as `label`, are included in the search results.
        k: The number of neighbours per query.
        dimensions: The length of every vector.
        by: The grouping columns. A query only matches points in its own group.
        sparse: Optimise for searches that touch few blocks by listing those blocks first and reading only them.
        approximate: Optimise for approximate searches by scaling the block size with the number of points.
    """

    def __init__(
        self,
        points: DataFrame,
        k: int,
        dimensions: int,
        by: Sequence[str] = (),
        sparse: bool = False,
        approximate: bool = False,
    ) -> None:
        self.k = k
        self._sparse = sparse
        # Only the k smallest ids among duplicate vectors can be returned. Keep one more for queries that exclude themselves.
        limit_duplicates = partial(first_rows, order=["id"], n=k + 1)
        block_rows = max(
            min(BLOCK_ROWS_PER_DIMENSION * dimensions, MAX_BLOCK_ROWS), 2 * (k + 1)
        )
        if approximate:
            target_rows = int(points.count() * APPROXIMATE_BLOCK_SHARE)
            block_rows = min(
                max(block_rows, target_rows), block_rows * APPROXIMATE_BLOCK_GROWTH
            )
        self.blocks = PivotBlocks(points, by, block_rows, limit_duplicates)
        payload_columns = [
            "id",
            *(name for name in points.columns if name not in (*by, "id", "vector")),
        ]
        fields = [
            StructField(name, points.schema[name].dataType) for name in payload_columns
        ]
        self._found = ArrayType(
            StructType([StructField("distance", DoubleType()), *fields])
        )

    def search(
        self,
        queries: DataFrame,
        others_only: bool = False,
        within: float | str = math.inf,
        reach: float | str = 1,
    ) -> DataFrame:
        """Replace each query's `vector` with its `neighbours`.

        `neighbours` is an array of up to `k` structs holding `distance`, `id` and the point's other columns,
        sorted by ascending distance and then id.

        Args:
            queries: Rows with `by`, `vector`, and columns that together uniquely identify each query.
            others_only: Exclude the point with the same `id` as the query.
            within: The maximum distance, or the name of a column that holds it.
            reach: The search radius factor from 0 to 1, or the name of a column that holds it. 1 gives exact
                results. Lower values search only the blocks and cells within that fraction of the query's
                distance bound, which is faster but can miss neighbours.
        """
        identity = [name for name in queries.columns if name != "vector"]
        single_block, multi_block = self.blocks.by_size(
            queries.withColumns(
                {
                    "bound": _to_limit_column(within),
                    "reach_left": _to_limit_column(reach),
                }
            )
        )
        single_block_results = self._search_blocks(
            single_block, identity, identity, others_only
        )
        if multi_block is None:
            return single_block_results

        def route_to_other_blocks(df: DataFrame) -> DataFrame:
            return (
                self.blocks.descend(df, identity, home_only=False)
                .where("block != home")
                .drop("home")
            )

        route_to_home_block = partial(
            self.blocks.descend, identity=identity, home_only=True
        )
        home_results = checkpoint(
            self._search_blocks(
                multi_block,
                identity,
                multi_block.columns,
                others_only,
                route_to_home_block,
            )
        )
        bounded_queries = with_sql_columns(
            home_results,
            home="block",
            bound=f"least(bound, get(neighbours, {self.k - 1}).distance)",
        )
        bounded_queries = self.blocks.at_root(bounded_queries.drop("neighbours"))
        other_results = self._search_blocks(
            bounded_queries, identity, identity, others_only, route_to_other_blocks
        )
        candidates = home_results.select(*other_results.columns).unionByName(
            other_results.where("size(neighbours) > 0")
        )
        return single_block_results.unionByName(self._merged(candidates, identity))

    def search_swaps(self, pairs: DataFrame) -> DataFrame:
        """Find the exact `neighbours` of each `vector` after swapping in its `partner`'s value on one `axis`.

        Intended for groups that span several blocks. Axes where the two values are equal are skipped. Each swap
        gets its distance bound from its own home block, which may be far from that of its pair. A pair is sent
        to any other block only once, and its swaps are generated there.
        """
        blocks = self.blocks
        identity = pairs.drop("vector", "partner").columns
        swap_keys = [*identity, "axis"]
        swapped_vector = "concat(slice(vector, 1, axis), array(value), slice(vector, axis + 2, size(vector)))"
        swaps = pairs.selectExpr("*", "posexplode(partner) AS (axis, value)").where(
            "value != vector[axis]"
        )
        swaps = blocks.at_root(
            with_sql_columns(swaps, vector=swapped_vector, bound="double('inf')").drop(
                "partner", "value"
            )
        )
        route_to_home_block = partial(
            blocks.descend, identity=swap_keys, home_only=True
        )
        home_results = checkpoint(
            self._search_blocks(
                swaps, swap_keys, [*swap_keys, "block"], False, route_to_home_block
            )
        )

        routed = blocks.descend_swaps(
            blocks.at_root(self._with_swap_bounds(pairs, home_results, identity)),
            identity,
        )
        routed = with_sql_columns(
            routed,
            bounds="zip_with(bounds, homes, (bound, home) -> IF(home = block, -1D, bound))",
        )
        routed = routed.where("array_max(bounds) >= 0").drop("homes")
        home_results = home_results.drop("block")
        search_fn = partial(search_swaps, self.k, identity, to_arrow_type(self._found))
        return self._merged(
            home_results.union(
                blocks.visit(
                    routed,
                    identity,
                    search_fn,
                    home_results.schema,
                    blocks.split_points,
                )
            ),
            swap_keys,
        )

    def _with_swap_bounds(
        self, pairs: DataFrame, home_results: DataFrame, identity: list[str]
    ) -> DataFrame:
        """Add per-axis arrays of swap home blocks (`homes`) and distance `bounds`, negative for axes with no swap."""
        bound_sql = f"least(double('inf'), get(neighbours, {self.k - 1}).distance)"
        initial_bounds = with_sql_columns(
            home_results, start=f"struct(axis, block, {bound_sql} AS bound)"
        ).select(*identity, "start")
        aggregated = summarize(
            pairs.unionByName(initial_bounds, allowMissingColumns=True),
            identity,
            vector="first(vector, true)",
            partner="first(partner, true)",
            starts="collect_list(start)",
        )
        by_axis_sql = "transform(vector, (_, axis) -> get(filter(starts, start -> start.axis = axis), 0))"
        bounds_sql = "transform(starts, start -> coalesce(start.bound, -1D))"
        return checkpoint(
            with_sql_columns(
                with_sql_columns(aggregated, starts=by_axis_sql),
                homes="starts.block",
                bounds=bounds_sql,
            ).drop("starts")
        )

    def _merged(self, candidates: DataFrame, identity: list[str]) -> DataFrame:
        # The k nearest are in the k lists with the closest first entries. Keep one more in case the home block's list is empty.
        sort_keys = [expr(f"get(neighbours, 0).{name}") for name in ("distance", "id")]
        top_candidates = first_rows(candidates, identity, sort_keys, self.k + 1)
        top_k_sql = f"slice(sort_array(flatten(collect_list(neighbours))), 1, {self.k})"
        return summarize(top_candidates, identity, neighbours=top_k_sql)

    def approximate_search(
        self, queries: DataFrame, target_recall: float, others_only: bool = False
    ) -> DataFrame:
        """Run `search` with the smallest `reach` that achieves `target_recall` during calibration.

        Calibration compares each candidate `reach` with the exact search, on queries sampled randomly by `id`.
        """
        sample = checkpoint(
            queries.orderBy(expr(random_bits(0, "recall", "id"))).limit(
                CALIBRATION_QUERIES
            )
        )
        factors_sql = array_of(f"{factor}D" for factor in CALIBRATION_RADIUS_FACTORS)
        trials = self.search(
            with_sql_columns(sample, reach=f"explode({factors_sql})"),
            others_only,
            reach="reach",
        )
        query_window = Window.partitionBy(*queries.drop("vector").columns)
        exact_radius = F.max(
            expr("IF(reach = 1, array_max(neighbours.distance), NULL)")
        ).over(query_window)
        hits = "sum(size(filter(neighbours, found -> found.distance <= true_limit)))"
        hits = dict(
            summarize(
                trials.withColumn("true_limit", exact_radius), ["reach"], hits=hits
            ).collect()
        )
        radius_factor = min(
            (
                factor
                for factor, n_hits in hits.items()
                if n_hits >= target_recall * hits[1]
            ),
            default=1.0,
        )
        log.info(
            "A reach of %s found %d of the trial's %d true neighbours",
            radius_factor,
            hits.get(radius_factor, 0),
            hits.get(1, 0),
        )
        return self.search(queries, others_only, reach=radius_factor)

    def _search_blocks(
        self,
        queries: DataFrame,
        identity: list[str],
        keep: list[str],
        others_only: bool,
        route_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Search the blocks that `route_fn` assigns the queries to, or the single-block groups if it is None."""
        schema = StructType(
            [
                *(queries.schema[name] for name in keep),
                StructField("neighbours", self._found),
            ]
        )
        search_fn = partial(
            search_block, self.k, others_only, keep, to_arrow_type(self._found)
        )
        blocks = self.blocks
        points = blocks.whole_points
        slice_rows = None
        salting_sample = None
        if route_fn:
            # Each salted slice gets a copy of its block. Many blocks already provide parallelism, so slices can be larger.
            points = blocks.split_points
            slice_rows = blocks.block_rows // 2
            if all(level.is_small for level in blocks.levels):
                salting_sample = route_fn(
                    sample_for_salting(queries, identity, slice_rows)
                )
            queries = route_fn(queries)
        points = (
            filter_by_keys(points, queries, blocks.keys) if self._sparse else points
        )
        return blocks.visit(
            queries, identity, search_fn, schema, points, slice_rows, salting_sample
        )


def _to_limit_column(value: float | str) -> Column:
    return col(value) if isinstance(value, str) else lit(float(value))


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    dimensions: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each query with its exact `k` nearest points. See `NeighbourIndex` for the columns."""
    return NeighbourIndex(points, k, dimensions, by).search(queries)


def explode_neighbours(search_results: DataFrame, *keep: str) -> DataFrame:
    """Return one row per neighbour: the SQL expressions in `keep`, 1-based `neighbour_no`, `neighbour_id` and `distance`."""
    exploded = search_results.selectExpr(
        "*", "posexplode(neighbours) AS (place, neighbour)"
    )
    return exploded.selectExpr(
        *keep,
        "place + 1 AS neighbour_no",
        "neighbour.id AS neighbour_id",
        "neighbour.distance",
    )
