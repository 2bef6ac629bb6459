"""SQL expression builders for distance-weighted k-NN voting over arrays sorted by distance."""

from zonewright.functions.expressions import array_sum


def vote_weights(distances: str) -> str:
    """Weight each neighbour by 1/distance. If any are at distance 0, only those count, with equal weight."""
    return f"""IF(get({distances}, 0) = 0,
        transform({distances}, distance -> IF(distance = 0, 1D, 0D)),
        transform({distances}, distance -> 1 / distance))"""


def label_weight(label: str, labels: str, weights: str) -> str:
    """Sum the weights of the neighbours with the given label."""
    return array_sum(
        f"zip_with({labels}, {weights}, (held, weight) -> IF(held = {label}, weight, 0D))"
    )


def vote_result(labels: str, weights: str) -> str:
    """Build a struct of the `predicted` label and its `vote_share`.

    The label with the highest total weight wins, with ties broken by the smallest label.
    """
    sort_key = (
        f"struct(-{label_weight('choice', labels, weights)} AS lack, choice AS label)"
    )
    best = f"array_min(transform(array_distinct({labels}), choice -> {sort_key}))"
    vote_share = f"try_divide(-best.lack, {array_sum(weights)})"
    # Higher-order functions are interpreted (no codegen), so skip them for the common unanimous vote.
    return f"""IF(array_min({labels}) = array_max({labels}),
        struct({labels}[0] AS predicted, 1D AS vote_share),
        transform(array({best}), best -> struct(best.label AS predicted, {vote_share} AS vote_share))[0])"""
