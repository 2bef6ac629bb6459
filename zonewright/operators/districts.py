"""Detect districts with DBSCAN, then count the clusters, label them and assign new points to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, every

from zonewright.functions.expressions import literal, melt, quoted, summarize
from zonewright.operators.dbscan import dbscan
from zonewright.operators.neighbours import NeighbourIndex
from zonewright.operators.radius import explode_to_grid_cells
from zonewright.operators.scaling import to_scaled_points
from zonewright.operators.skew import Lookup
from zonewright.schema import COORDINATES, NOISE, UNCLASSIFIED
from zonewright.scratch import checkpoint
from zonewright.settings import DEFAULT_SETTINGS, ZoneSettings

IS_CLUSTERED = f"dbscan_cluster != {NOISE}"


def find_districts(
    df: DataFrame,
    id_column: str,
    by: Sequence[str] = (),
    settings: ZoneSettings = DEFAULT_SETTINGS,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Run DBSCAN on the z-scored coordinates of each group.

    Returns `by`, `id`, `passthrough_columns`, the scaled coordinates as `vector`, `dbscan_cluster` and `point_kind`.
    """
    points = checkpoint(
        to_scaled_points(df, id_column, COORDINATES, by, passthrough_columns)
    )
    return dbscan(points, settings.eps, settings.min_samples, by)


def filter_clustered(df: DataFrame) -> DataFrame:
    """Return the core and border points, excluding noise."""
    return df.filter(IS_CLUSTERED)


def count_clusters(clustered_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `n_areas`, `n_clusters`, `n_noise`, `n_clustered` and `noise_pct` for each group."""
    return summarize(
        clustered_df,
        by,
        n_areas="count(*)",
        n_clusters="coalesce(max(dbscan_cluster) + 1, 0)",
        n_noise=f"count_if(NOT {IS_CLUSTERED})",
        n_clustered=f"count_if({IS_CLUSTERED})",
        noise_pct=f"try_divide(100 * count_if(NOT {IS_CLUSTERED}), count(*))",
    )


def label_clusters_by_majority(
    clustered_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Label each cluster by majority vote, falling back to 'Zone_<number>' if it has no labelled rows.

    Ties go to the smallest label. Returns one row per cluster with `zone_dbscan`, `n_areas` (row count),
    `n_votes` (labelled row count) and `purity` (the majority label's share of the votes). Noise is labelled
    'Unclassified' and has no votes.
    """
    cluster_keys = [*by, "dbscan_cluster"]
    label_counts = summarize(clustered_df, [*cluster_keys, label], n="count(*)")
    vote_filter = f"FILTER (WHERE {quoted(label)} IS NOT NULL AND {IS_CLUSTERED})"
    fallback_label = (
        f"IF({IS_CLUSTERED}, concat('Zone_', dbscan_cluster), {literal(UNCLASSIFIED)})"
    )
    majority_label = (
        f"min_by({quoted(label)}, struct(-n, {quoted(label)})) {vote_filter}"
    )
    return summarize(
        label_counts,
        cluster_keys,
        zone_dbscan=f"coalesce({majority_label}, {fallback_label})",
        n_areas="sum(n)",
        n_votes=f"coalesce(sum(n) {vote_filter}, 0)",
        purity=f"max(n) {vote_filter} / sum(n) {vote_filter}",
    )


def label_clusters_by_nearest_centroid(
    clustered_df: DataFrame,
    reference_df: DataFrame,
    features: Sequence[str],
    label: str,
    zones: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Label each cluster with the zone in `reference_df` whose feature centroid is nearest to its own.

    Features are scaled by their standard deviation over all of `reference_df`. A feature is skipped if it is
    constant there, or has a null mean in the cluster or in any zone. Returns `n_areas`, `zone_name` and `distance`.
    """
    values = melt(reference_df, features, [label])
    scales = summarize(
        values,
        ["column_name"],
        scale="IF(min(value) < max(value), stddev_pop(value), NULL)",
    )
    centroids = summarize(
        values.filter(col(label).isin(*zones)),
        ["column_name", label],
        zone_mean="avg(value)",
    )
    is_complete = every(col("zone_mean").isNotNull()).over(
        Window.partitionBy("column_name")
    )
    centroids = (
        centroids.withColumn("complete", is_complete)
        .join(scales, "column_name")
        .filter("complete AND scale > 0")
    )

    cluster_keys = [*by, "dbscan_cluster"]
    cluster_means = melt(filter_clustered(clustered_df), features, cluster_keys)
    cluster_means = summarize(
        cluster_means,
        [*cluster_keys, "column_name"],
        n_areas="count(*)",
        mean="avg(value)",
    )
    joined = Lookup(centroids, ["column_name"]).join(cluster_means, "left")
    distances = summarize(
        joined,
        [*cluster_keys, "n_areas", label],
        gap="sqrt(sum(pow((mean - zone_mean) / scale, 2)))",
    )
    nearest_zone = f"min_by({quoted(label)}, struct(gap, {quoted(label)})) FILTER (WHERE gap IS NOT NULL)"
    return summarize(
        distances,
        [*cluster_keys, "n_areas"],
        zone_name=nearest_zone,
        distance="min(gap)",
    )


def assign_to_clusters(
    queries: DataFrame, clustered_df: DataFrame, eps: float, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each query's `vector` with the smallest `dbscan_cluster` that has a core point within `eps`, or -1."""
    query_keys = [name for name in queries.columns if name != "vector"]
    cluster_keys = [*by, "dbscan_cluster"]
    cell_keys = [*by, "square_x", "square_y"]
    core_points = checkpoint(
        clustered_df.filter("point_kind = 'core'").select(*cluster_keys, "id", "vector")
    )
    # A grid cell of width `eps` contains core points from at most four clusters.
    cell_clusters = Lookup(
        explode_to_grid_cells(core_points, eps)
        .select(*cell_keys, "dbscan_cluster")
        .distinct(),
        cell_keys,
    )
    candidates = (
        cell_clusters.join(explode_to_grid_cells(queries, eps, eps))
        .select(*queries.columns, "dbscan_cluster")
        .distinct()
    )
    search_results = NeighbourIndex(core_points, 1, 2, cluster_keys).search(
        checkpoint(candidates), within=eps
    )
    matches = search_results.filter("size(neighbours) > 0").drop("neighbours")
    all_queries = matches.unionByName(
        queries.select(*query_keys), allowMissingColumns=True
    )
    return summarize(
        all_queries,
        query_keys,
        dbscan_cluster=f"coalesce(min(dbscan_cluster), {NOISE})",
    )
