"""Connected components of similar short items, compared within buckets to avoid materialising candidate pairs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zonewright.functions.expressions import with_sql_columns, summarize
from zonewright.llm.linking import merge_components, verify_candidate_pairs
from zonewright.operators.skew import Lookup, checkpoint_for_joins
from zonewright.scratch import release_unused
from zonewright.session import get_partition_count

# One threshold per pass: a bucket gets a pivot if more than this many members are outside its main component.
PIVOT_ROWS = (8, 64)
# A bucket with more pairs than this is split across tasks.
CELL_PAIRS = 20_000

_OUTSIDE_MAIN_COMPONENT = "root IS DISTINCT FROM main"


def distinct_shared_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with `n_rows` > 1, deduplicating buckets that have identical members."""
    digest = "sum(CAST(xxhash64(node, traits) AS DECIMAL(20)))"
    shared_buckets = summarize(
        members, ["bucket"], n_rows="count(*)", digest=digest
    ).filter("n_rows > 1")
    distinct_buckets = summarize(
        shared_buckets, ["digest", "n_rows"], bucket="min(bucket)"
    ).drop("digest")
    return checkpoint_for_joins(Lookup(distinct_buckets, ["bucket"]).join_few(members))


def find_bucket_components(
    members: DataFrame,
    get_contents: Callable[[DataFrame], DataFrame],
    may_link: str,
    links: str,
    links_in_join: str | None = None,
) -> Lookup:
    """Map each linked `node` to its component `root`, equivalent to an all-pairs comparison within each bucket.

    Clusters of near-duplicates are first merged around pivots, with one comparison per member. Members still in
    different components are then compared pairwise. Pairs are evaluated as the join produces them, so storage scales
    with members rather than pairs. Runtime does scale with pairs when many members of a bucket narrowly fail to
    match. Runs entirely in the JVM.

    Args:
        members: Rows of `bucket`, its `n_rows`, `node` and a small `traits` struct. Each node is in few buckets.
        get_contents: Returns one row with the `content` for each `node` in a DataFrame.
        may_link: A cheap, symmetric SQL prefilter on the traits `x` and `y`.
        links: The exact, symmetric SQL match condition on the contents `x` and `y`.
        links_in_join: An equivalent of `links`, required if Spark does not accept `links` as a join condition.
    """
    components = Lookup(members.selectExpr("node", "node AS root").limit(0), ["node"])
    for threshold in PIVOT_ROWS:
        unmerged = with_sql_columns(
            members.filter(f"n_rows > {threshold}"), root="node", n_outside="n_rows"
        )
        if components.rows:
            unmerged = _multi_component_buckets(unmerged, components).filter(
                f"{_OUTSIDE_MAIN_COMPONENT} AND n_outside > {threshold}"
            )
        if unmerged.isEmpty():
            break
        pivot_pairs = checkpoint_for_joins(_pivot_candidate_pairs(unmerged, may_link))
        edges = verify_candidate_pairs(
            pivot_pairs,
            checkpoint_for_joins(
                get_contents(pivot_pairs.selectExpr("explode(array(a, b)) AS node"))
            ),
            links,
        )
        if not edges.rows:
            break
        components = Lookup(merge_components(edges.table, components), ["node"])
    candidates = _enrich_candidate_members(
        _multi_component_buckets(members, components), get_contents, may_link
    )
    release_unused(members.sparkSession)
    cross_edges = Lookup(
        _cross_component_edges(candidates, may_link, links, links_in_join or links),
        ["a", "b"],
    )
    return (
        Lookup(merge_components(cross_edges.table, components), ["node"])
        if cross_edges.rows
        else components
    )


def _pivot_candidate_pairs(unmerged: DataFrame, may_link: str) -> DataFrame:
    """Pair each node `a` with the pivot `b` that it co-occurs with most often.

    A bucket's pivot is the member with the most neighbours across all its buckets. In a cluster of near-duplicates,
    that is the least modified copy.
    """
    degrees = Lookup(summarize(unmerged, ["node"], company="sum(n_outside)"), ["node"])
    pivot_expr = "max(struct(company, node AS b, root AS other_root, traits AS y))"
    pivots = Lookup(
        summarize(degrees.join(unmerged), ["bucket"], pivot=pivot_expr).select(
            "bucket", "pivot.*"
        ),
        ["bucket"],
    )
    pairs = pivots.join(
        unmerged.selectExpr("bucket", "node AS a", "root", "traits AS x")
    )
    pairs = summarize(
        pairs.filter(f"root != other_root AND ({may_link})"),
        ["a", "b", "company"],
        n_met="count(*)",
    )
    return summarize(pairs, ["a"], b="max(struct(n_met, company, b)).b")


def _multi_component_buckets(members: DataFrame, components: Lookup) -> DataFrame:
    """Return the members of buckets that contain multiple components, each with its `root`.

    `main` is a bucket's largest component, or null if all are singletons. `n_outside` counts the remaining members,
    and `width` is the side length of the task grid that the bucket's pairs are split across.
    """
    labelled = with_sql_columns(
        components.join(members.select("bucket", "node", "traits"), "left"),
        root="coalesce(root, node)",
    )
    labelled = labelled if components.is_small else checkpoint_for_joins(labelled)
    sizes = summarize(labelled, ["bucket", "root"], n="count(*)")
    sizes = summarize(
        sizes,
        ["bucket"],
        main="IF(max(n) > 1, max_by(root, n), NULL)",
        most="max(n)",
        n_all="sum(n)",
    )
    sizes = with_sql_columns(
        sizes.filter("most < n_all"), n_outside="n_all - IF(most > 1, most, 0)"
    )
    max_width = math.ceil(
        math.sqrt(2 * members.sparkSession.sparkContext.defaultParallelism)
    )
    width_expr = f"int(least(ceil(sqrt(n_outside / {CELL_PAIRS} * n_all)), {max_width})) AS width"
    return Lookup(
        sizes.selectExpr("bucket", "main", "n_outside", width_expr), ["bucket"]
    ).join(labelled)


def _enrich_candidate_members(
    members: DataFrame, get_contents: Callable[[DataFrame], DataFrame], may_link: str
) -> DataFrame:
    """Return the members that may link to another component, each with its `content` and candidate `buckets`."""
    outside_main = members.filter(_OUTSIDE_MAIN_COMPONENT)
    candidates = _join_within_buckets(
        members, outside_main, f"root != other_root AND ({may_link})", "semi"
    ).withColumnRenamed("x", "traits")
    candidates = candidates.select(*members.columns).union(
        outside_main.filter("main IS NOT NULL")
    )
    candidates = checkpoint_for_joins(
        summarize(
            candidates,
            ["node", "traits", "root"],
            seats="collect_set(struct(bucket, main, width))",
        )
    )
    enriched = checkpoint_for_joins(candidates.join(get_contents(candidates), "node"))
    return enriched.selectExpr(
        "node", "traits", "root", "content", "seats.bucket AS buckets", "inline(seats)"
    )


def _cross_component_edges(
    candidates: DataFrame, may_link: str, links: str, links_in_join: str
) -> DataFrame:
    """Return the edges between components as pairs of roots `a` and `b`."""
    # Compare each pair only in its first shared bucket. The lambdas alias the contents and defer reading them.
    should_compare = (
        f"({may_link}) AND bucket = array_min(array_intersect(buckets, other_buckets))"
    )
    is_linked = f"IF({should_compare}, exists(array(content), x -> exists(array(other_content), y -> {links_in_join})), false)"
    # The semi join short-circuits at a member's first match in the main component.
    main_edges = _join_within_buckets(
        candidates.filter("root != main"),
        candidates.filter("root = main"),
        is_linked,
        "semi",
    )
    other_edges = _join_within_buckets(
        candidates.filter(_OUTSIDE_MAIN_COMPONENT),
        candidates.filter(_OUTSIDE_MAIN_COMPONENT),
        f"root < other_root AND {should_compare}",
        "inner",
    )
    other_edges = other_edges.selectExpr(
        "root", "other_root", "content AS x", "other_content AS y"
    ).filter(links)
    return (
        main_edges.selectExpr("root AS a", "main AS b")
        .union(other_edges.select("root", "other_root"))
        .distinct()
    )


def _join_within_buckets(
    left: DataFrame, right: DataFrame, condition: str, how: str
) -> DataFrame:
    """Join members on bucket and grid cell. Traits become `x` and `y`; other right columns get an `other_` prefix."""
    hashed_index = "int(pmod(xxhash64(node), width))"
    all_indices = "explode(sequence(0, width - 1))"
    left = with_sql_columns(
        with_sql_columns(left, grid_row=hashed_index), grid_column=all_indices
    ).withColumnRenamed("traits", "x")
    right = with_sql_columns(
        with_sql_columns(right, grid_column=hashed_index), grid_row=all_indices
    )
    join_keys = ("bucket", "grid_row", "grid_column")
    # Comparisons are CPU-heavy relative to data size, so spread the cells across all cores even when they are small.
    right = right.repartition(get_partition_count(right), *join_keys).toDF(
        *(f"other_{name}" for name in right.columns)
    )
    same_cell = " AND ".join(f"{name} = other_{name}" for name in join_keys)
    right = right.withColumnRenamed("other_traits", "y").hint("merge")
    return left.join(right, expr(f"{same_cell} AND {condition}"), how)
