"""Classifiers: the weighted neighbour vote, and the nearest class mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonewright.functions.expressions import (
    melt_by_axis,
    with_sql_columns,
    quoted,
    summarize,
    array_sum,
)
from zonewright.functions.voting import vote_result, vote_weights, label_weight
from zonewright.operators.neighbours import NeighbourIndex
from zonewright.operators.scaling import Scaler
from zonewright.operators.skew import Lookup
from zonewright.scratch import checkpoint


def with_knn_prediction(found: DataFrame, k: int | str) -> DataFrame:
    """Replace `neighbours` by the outcome of the vote of the first `k`, a number or SQL for one.

    That is the `predicted` label and its fraction of all weight, `vote_share`. Both are null for a row
    with fewer than `k` neighbours.
    """
    return _add_vote_predictions(_collect_neighbour_votes(found, k))


def with_knn_predictions_per_k(found: DataFrame) -> DataFrame:
    """One row per query and `k` up to its number of `neighbours`, with the vote of that many."""
    ballots = _collect_neighbour_votes(
        found.filter("size(neighbours) > 0"), "size(neighbours)"
    )
    ballots = with_sql_columns(ballots, k="explode(sequence(1, size(_labels)))")
    return _add_vote_predictions(
        with_sql_columns(
            ballots, _labels="slice(_labels, 1, k)", _weights="slice(_weights, 1, k)"
        )
    )


def vote_tallies(found: DataFrame, k: int | str) -> DataFrame:
    """One row per query and `voted` label, with its `n_voters`, its `vote_share`, and whether it `is_winner`."""
    ballots = with_sql_columns(
        _collect_neighbour_votes(found, k),
        _winner=f"{vote_result('_labels', '_weights')}.predicted",
    )
    return with_sql_columns(
        with_sql_columns(ballots, voted="explode(array_distinct(_labels))"),
        n_voters="size(_labels) - size(array_remove(_labels, voted))",
        vote_share=f"try_divide({label_weight('voted', '_labels', '_weights')}, {array_sum('_weights')})",
        is_winner="voted = _winner",
    ).drop("_labels", "_weights", "_winner")


def _collect_neighbour_votes(found: DataFrame, k: int | str) -> DataFrame:
    voters = f"IF(size(neighbours) >= {k}, {k}, 0)"
    arrays = with_sql_columns(
        found,
        _labels=f"slice(neighbours.label, 1, {voters})",
        _distances=f"slice(neighbours.distance, 1, {voters})",
    )
    return with_sql_columns(arrays, _weights=vote_weights("_distances")).drop(
        "neighbours", "_distances"
    )


def _add_vote_predictions(ballots: DataFrame) -> DataFrame:
    # As a generator's output, the vote is not copied into later filters and counted again there.
    return ballots.selectExpr(
        "*", f"inline(array({vote_result('_labels', '_weights')}))"
    ).drop("_labels", "_weights")


def knn_classify(
    queries: DataFrame,
    training: DataFrame,
    k: int,
    dimensions: int,
    by: Sequence[str] = (),
    others_only: bool = False,
) -> DataFrame:
    """Replace each query's `vector` by `predicted` and `vote_share`, from its exact `k` nearest points.

    `training` has `by`, `id`, `vector` and `label`; rows without a label do not vote. With `others_only`,
    neither does the row that has the query's own `id`.
    """
    voters = training.filter("label IS NOT NULL").select(*by, "id", "vector", "label")
    return with_knn_prediction(
        NeighbourIndex(voters, k, dimensions, by).search(queries, others_only), k
    )


def cross_validate_class_means(
    frame: DataFrame,
    features: Sequence[str],
    label: str,
    n_folds: int,
    keep: Sequence[str],
) -> DataFrame:
    """Predict each row as the class whose mean, over all other folds, is nearest in z-scores.

    `frame` has an int `fold` from 0 to `n_folds` - 1. Scaling is fitted on the other folds too, and a gap
    counts as their mean. Returns `keep`, `fold`, the label and `predicted`, null if the others are empty.
    """
    training = _compute_out_of_fold_moments(
        frame.withColumnRenamed(label, "label"), features, n_folds
    )
    scaler = Scaler.from_axes(
        training.dropDuplicates(["fold", "axis"]), features, ["fold"]
    )
    # Gaps count as 0 in a class's mean z-score.
    score = "coalesce(sum(n * try_divide(own_mean - mean, std)) / sum(n_rows), 0D)"
    centres = summarize(training, ["fold", "label", "axis"], score=score)
    centres = summarize(
        centres,
        ["fold", "label"],
        centre="sort_array(collect_list(struct(axis, score))).score",
    )
    classes = Lookup(
        summarize(centres, ["fold"], classes="collect_list(struct(label, centre))"),
        ["fold"],
    )

    held_out = scaler.vectors(frame, *map(quoted, [*keep, "fold", label]), how="left")
    gap = array_sum("zip_with(vector, class.centre, (a, b) -> pow(a - b, 2))")
    nearest = f"array_min(transform(classes, class -> struct({gap} AS gap, class.label AS label))).label"
    return with_sql_columns(classes.join(held_out, "left"), predicted=nearest).select(
        *keep, "fold", label, "predicted"
    )


def _compute_out_of_fold_moments(
    frame: DataFrame, features: Sequence[str], n_folds: int
) -> DataFrame:
    """Per held-out `fold`, a row for each other fold, `label` and `axis`, with the pooled `mean` and `std`.

    One pass gives the moments of every fold and class, and the rest works on those few rows.
    """
    moments = summarize(
        melt_by_axis(frame, features, ["fold", "label"]),
        ["fold", "label", "axis"],
        n_rows="count(*)",
        n="count(value)",
        own_mean="avg(value)",
        variance="var_pop(value)",
        low="min(value)",
        high="max(value)",
    )
    others = with_sql_columns(
        moments, fold=f"explode(array_remove(sequence(0, {n_folds - 1}), fold))"
    )
    pooled = "OVER (PARTITION BY fold, axis)"
    others = with_sql_columns(
        others, mean=f"try_divide(sum(n * own_mean) {pooled}, sum(n) {pooled})"
    )
    std = f"sqrt(sum(n * (variance + pow(own_mean - mean, 2))) {pooled} / sum(n) {pooled})"
    return checkpoint(
        with_sql_columns(
            others, std=f"IF(min(low) {pooled} < max(high) {pooled}, {std}, NULL)"
        )
    )
