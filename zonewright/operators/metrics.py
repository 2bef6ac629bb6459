"""Classification metrics.

Metrics are computed from `outcomes`, a DataFrame of `truth`, `predicted` and their count `n`. The classes
are the labels that appear in either column, and 0/0 is treated as 0.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from zonewright.functions.expressions import (
    array_of,
    with_sql_columns,
    literal,
    quoted,
    summarize,
)
from zonewright.operators.districts import IS_CLUSTERED
from zonewright.schema import LABEL, MAIN_ZONES, RESULT_COLUMNS, require_columns

MODELS = ("zone_dbscan", "zone_knn")
HEADLINE_METRICS = ("accuracy", "precision_macro", "recall_macro", "f1_macro")
_CLASS_METRICS = ("precision", "recall", "f1")


def count_outcomes(
    df: DataFrame, truth_column: str, prediction_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each pair of true and predicted labels, excluding rows where either is null."""
    pairs = df.selectExpr(
        *by,
        f"{quoted(truth_column)} AS truth",
        f"{quoted(prediction_column)} AS predicted",
    )
    return summarize(
        pairs.dropna(subset=["truth", "predicted"]),
        [*by, "truth", "predicted"],
        n="count(*)",
    )


def count_model_outcomes(
    classified_df: DataFrame,
    by: Sequence[str] = (),
    model_names: Sequence[str] = MODELS,
) -> DataFrame:
    """Count outcomes per `model`: DBSCAN alone on the clustered rows, and DBSCAN plus k-NN on all rows."""
    require_columns(classified_df, [LABEL, *RESULT_COLUMNS], "Evaluation")
    dbscan_name, knn_name = map(literal, model_names)
    stack_sql = f"stack(2, {dbscan_name}, IF({IS_CLUSTERED}, zone_dbscan, NULL), {knn_name}, zone_knn) AS (model, predicted)"
    return count_outcomes(
        classified_df.selectExpr(*by, LABEL, stack_sql),
        LABEL,
        "predicted",
        [*by, "model"],
    )


def compute_class_scores(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `class_precision`, `class_recall`, `class_f1`, `support` and `hits` (true positives) per `zone_label`."""
    stack_sql = (
        "stack(2, truth, n, 0L, IF(truth = predicted, n, 0L), predicted, 0L, n, 0L)"
    )
    return summarize(
        outcomes.selectExpr(
            *by, f"{stack_sql} AS (zone_label, n_true, n_predicted, n_hits)"
        ),
        [*by, "zone_label"],
        class_precision="coalesce(try_divide(sum(n_hits), sum(n_predicted)), 0D)",
        class_recall="coalesce(try_divide(sum(n_hits), sum(n_true)), 0D)",
        class_f1="2 * sum(n_hits) / (sum(n_true) + sum(n_predicted))",
        support="sum(n_true)",
        hits="sum(n_hits)",
    )


def compute_summary_scores(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `accuracy`, `n_samples`, and the macro and support-weighted averages of precision, recall and F1."""
    return summarize(
        compute_class_scores(outcomes, by),
        by,
        accuracy="sum(hits) / sum(support)",
        **{f"{metric}_macro": f"avg(class_{metric})" for metric in _CLASS_METRICS},
        **{
            f"{metric}_weighted": f"sum(class_{metric} * support) / sum(support)"
            for metric in _CLASS_METRICS
        },
        n_samples="sum(support)",
    )


def classification_report(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class rows (`row_kind` 'class'), then unlabelled 'accuracy', 'macro avg' and 'weighted avg' rows."""
    class_rows = with_sql_columns(
        compute_class_scores(outcomes, by), row_kind="'class'"
    ).drop("hits")
    summary_rows = compute_summary_scores(outcomes, by).selectExpr(
        *by,
        """stack(3,
            'accuracy', '', accuracy, accuracy, accuracy,
            'macro avg', '', precision_macro, recall_macro, f1_macro,
            'weighted avg', '', precision_weighted, recall_weighted, f1_weighted
        ) AS (row_kind, zone_label, class_precision, class_recall, class_f1)""",
        "n_samples AS support",
    )
    return class_rows.select(*summary_rows.columns).unionByName(summary_rows)


def confusion_matrix(
    outcomes: DataFrame, by: Sequence[str] = (), classes: Sequence[str] = MAIN_ZONES
) -> DataFrame:
    """Return `n_areas` for every `actual_zone` and `predicted_zone` pair in `classes`, including zero counts."""
    cells_sql = array_of(
        f"""struct({actual} AS actual_zone, {predicted} AS predicted_zone,
            coalesce(sum(n) FILTER (WHERE truth = {actual} AND predicted = {predicted}), 0) AS n_areas)"""
        for actual, predicted in product(map(literal, classes), repeat=2)
    )
    return summarize(outcomes, by, cells=cells_sql).selectExpr(*by, "inline(cells)")


def model_confusion_matrices(
    outcomes: DataFrame, model_names: Sequence[str] = MODELS
) -> DataFrame:
    """Return a confusion matrix for each `model`. A model with no predictions gets all zeros."""
    models = outcomes.sparkSession.sql(
        f"SELECT explode({array_of(map(literal, model_names))}) AS model"
    )
    return confusion_matrix(
        outcomes.unionByName(models, allowMissingColumns=True), ["model"]
    )


def compute_metric_deltas(
    summary: DataFrame, by: Sequence[str] = (), model_names: Sequence[str] = MODELS
) -> DataFrame:
    """Return both models' scores per headline `metric`, and the second minus the first in percentage points."""
    dbscan_score, knn_score = (
        f"max(score) FILTER (WHERE model = {literal(name)})" for name in model_names
    )
    unpivoted = summary.unpivot(
        [*by, "model"], list(HEADLINE_METRICS), "metric", "score"
    )
    scores = summarize(
        unpivoted, [*by, "metric"], dbscan_score=dbscan_score, knn_score=knn_score
    )
    return with_sql_columns(
        scores, delta_points="100 * (knn_score - dbscan_score)"
    ).filter("delta_points IS NOT NULL")


def count_recorded_and_predicted(
    classified_df: DataFrame,
    by: Sequence[str] = (),
    classes: Sequence[str] = MAIN_ZONES,
) -> DataFrame:
    """Return `n_recorded` and `n_predicted` for each `zone_label`, with null in place of a zero count."""
    zone_counts_sql = array_of(
        f"""struct({zone} AS zone_label, nullif(count_if({LABEL} = {zone}), 0) AS n_recorded,
            nullif(count_if(zone_knn = {zone}), 0) AS n_predicted)"""
        for zone in map(literal, classes)
    )
    return summarize(classified_df, by, zones=zone_counts_sql).selectExpr(
        *by, "inline(zones)"
    )
