"""Connected components of graphs of any size."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonewright.functions.arrays import union_sets
from zonewright.functions.expressions import summarize
from zonewright.operators.ranking import with_row_index
from zonewright.operators.skew import (
    Lookup,
    apply_to_groups,
    find_large_groups,
    salted_join,
    checkpoint_for_joins,
)
from zonewright.scratch import checkpoint

# Maximum number of edges in a graph that is processed by a single task.
TASK_EDGES = 500_000
# Broadcasts go through the driver and each contraction step would need two, so only broadcast tiny tables.
STEP_BROADCAST_BYTES = 1 << 20


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label every `node` of the undirected edge list (`a`, `b`) with its `component`.

    A graph's components are numbered from 0 in the order of their smallest nodes. Use a self-loop to
    include an isolated node.
    """
    large_graphs = find_large_groups(edges, by, TASK_EDGES)
    schema = edges.selectExpr(*by, "a AS node", "0L AS component").schema
    small_graph_labels = apply_to_groups(
        large_graphs.join(edges, "anti").groupBy(*by),
        partial(_label_components, list(by)),
        schema,
    )
    if not large_graphs.rows:
        return small_graph_labels
    stars = checkpoint(contract_to_stars(large_graphs.join(edges, "semi"), by))
    component_ids = with_row_index(
        stars.filter("node = root").drop("node"), ["root"], by, "component"
    )
    return small_graph_labels.unionByName(
        Lookup(component_ids, [*by, "root"]).join(stars).drop("root")
    )


def _label_components(by: list[str], edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.r_[edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    keys = {name: pa.repeat(edges[name][0], len(nodes)) for name in by}
    return pa.table(
        {**keys, "node": nodes, "component": np.unique(roots, return_inverse=True)[1]}
    )


def contract_to_stars(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Map each `node` to its component's smallest node, `root` (large-star/small-star; Kiveris et al., SoCC 2014).

    Edges are oriented from the larger node `a` to the smaller node `b`. The number of iterations grows with the
    logarithm of a component's size, not with its diameter. Nodes may be of any orderable type,
    and all work stays in the JVM.
    """
    links = checkpoint_for_joins(
        edges.filter("a != b")
        .selectExpr(*by, "greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    while not _is_star_forest(links, by):
        large_star = links.selectExpr(*by, "b AS a", "a AS larger")
        large_star = _join_min_neighbour(large_star, links, by, "left")
        links = large_star.selectExpr(*by, "larger AS a", "coalesce(smallest, a) AS b")
        small_star = _join_min_neighbour(links, links, by, "inner")
        links = checkpoint_for_joins(
            small_star.selectExpr(
                *by, "IF(b = smallest, a, b) AS a", "smallest AS b"
            ).distinct()
        )
    nodes = edges.selectExpr(*by, "explode(array(a, b)) AS node").selectExpr(
        "*", "node AS b"
    )
    return summarize(
        nodes.unionByName(links.withColumnRenamed("a", "node")),
        [*by, "node"],
        root="min(b)",
    )


def _join_min_neighbour(
    df: DataFrame, links: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    join_keys = [*by, "a"]
    min_neighbours = Lookup(summarize(links, join_keys, smallest="min(b)"), join_keys)
    if min_neighbours.figures["n_bytes"] <= STEP_BROADCAST_BYTES:
        return min_neighbours.join(df, how)
    return salted_join(df, min_neighbours.table.hint("merge"), join_keys, how)


def _is_star_forest(links: DataFrame, by: Sequence[str]) -> bool:
    """Return whether every node that points to a smaller one has degree 1."""
    endpoints = links.selectExpr(
        *by, "stack(2, a, true, b, false) AS (node, points_down)"
    )
    return (
        summarize(endpoints, [*by, "node"], busy="any(points_down) AND count(*) > 1")
        .filter("busy")
        .isEmpty()
    )
