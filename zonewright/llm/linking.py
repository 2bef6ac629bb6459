"""Connected components of similar items from candidate buckets, without all-pairs comparison within a bucket."""

from pyspark.sql import DataFrame

from zonewright.functions.expressions import with_sql_columns, summarize
from zonewright.operators.components import contract_to_stars
from zonewright.operators.skew import Lookup, salted_join, checkpoint_for_joins
from zonewright.session import get_partition_count


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep only the rows whose bucket has more than one member."""
    shared_buckets = (
        summarize(members, ["bucket"], n_rows="count(*)")
        .filter("n_rows > 1")
        .select("bucket")
    )
    return checkpoint_for_joins(
        Lookup(shared_buckets, ["bucket"]).join(members, "semi")
    )


def find_linked_components(
    members: DataFrame, contents: DataFrame, may_link: str, links: str
) -> DataFrame:
    """Return each linked `node` with its `root`, the smallest node in its component. Runs entirely in the JVM.

    Two nodes are linked if they satisfy `may_link` in a shared bucket and also satisfy `links`. The first pass
    compares every member with one pivot per bucket, which connects a near-duplicate cluster in linear time. The second
    compares the members outside a bucket's largest component with those of all its other components. Only pairs that
    are already connected are skipped, so the result is the same as with an all-pairs comparison.

    Args:
        members: Rows of `bucket`, `node` and a small `traits` struct. The member with the smallest traits is the pivot.
        contents: The `content` of each `node`.
        may_link: A cheap, symmetric SQL predicate on the traits `x` and `y`.
        links: The exact, symmetric SQL predicate on the contents `x` and `y`.
    """
    pivots = summarize(members, ["bucket"], pivot="min(struct(traits, node))")
    pivots = Lookup(
        pivots.selectExpr("bucket", "pivot.node AS b", "pivot.traits AS y"), ["bucket"]
    )
    non_pivots = pivots.join(members).filter("node != b")
    pivot_pairs = non_pivots.selectExpr("node AS a", "traits AS x", "b", "y").filter(
        may_link
    )
    components = Lookup(
        contract_to_stars(verify_candidate_pairs(pivot_pairs, contents, links).table),
        ["node"],
    )

    assigned = components.join(non_pivots.select(*members.columns), "left")
    assigned = checkpoint_for_joins(
        with_sql_columns(assigned, root="coalesce(root, node)")
    )
    component_sizes = summarize(assigned, ["bucket", "root"], n_rows="count(*)")
    split_buckets = summarize(
        component_sizes,
        ["bucket"],
        main="max(struct(n_rows, root)).root",
        n_groups="count(*)",
    )
    split_buckets = Lookup(
        split_buckets.filter("n_groups > 1").drop("n_groups"), ["bucket"]
    )
    if not split_buckets.rows:
        return components.table
    assigned = split_buckets.join(assigned)
    non_main = assigned.filter("root != main").selectExpr(
        "bucket", "node AS b", "traits AS y", "root AS other_root"
    )
    pairs = Lookup(non_main, ["bucket"]).join(
        assigned.withColumnsRenamed({"node": "a", "traits": "x"})
    )
    new_edges = verify_candidate_pairs(
        pairs.filter(f"(root = main OR root < other_root) AND ({may_link})"),
        contents,
        links,
    )
    if not new_edges.rows:
        return components.table
    return merge_components(new_edges.table, components)


def merge_components(edges: DataFrame, components: Lookup) -> DataFrame:
    """Merge the components connected by new `edges`, recomputing only over the affected roots."""
    for endpoint in ("a", "b"):
        edges = components.join(edges.withColumnRenamed(endpoint, "node"), "left")
        edges = with_sql_columns(edges, **{endpoint: "coalesce(root, node)"}).select(
            "a", "b"
        )
    root_map = Lookup(
        contract_to_stars(edges).selectExpr("node AS root", "root AS new_root"),
        ["root"],
    )
    remapped = root_map.join(components.table, "left").selectExpr(
        "node", "coalesce(new_root, root) AS root"
    )
    return remapped.unionByName(
        components.join(
            root_map.table.selectExpr("root AS node", "new_root AS root"), "anti"
        )
    )


def verify_candidate_pairs(
    candidates: DataFrame, contents: DataFrame, links: str
) -> Lookup:
    """Return the distinct (`a`, `b`) pairs whose contents satisfy `links`. The input may be heavily skewed on `b`."""
    candidates = Lookup(candidates.select("a", "b").distinct(), ["a", "b"])
    if not candidates.rows:
        return candidates
    candidate_nodes = Lookup(
        candidates.table.selectExpr("explode(array(a, b)) AS node").distinct(), ["node"]
    )
    contents = candidate_nodes.join(contents, "semi")
    pairs = salted_join(
        candidates.table, contents.selectExpr("node AS b", "content AS y"), ["b"]
    )
    # Comparison is expensive per byte, so repartition across all cores even when the data is small.
    pairs = pairs.repartition(get_partition_count(pairs), "a").join(
        contents.selectExpr("node AS a", "content AS x"), "a"
    )
    return Lookup(pairs.filter(links).select("a", "b"), ["a", "b"])
