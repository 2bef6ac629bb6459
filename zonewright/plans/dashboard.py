"""Precompute the dashboard tables for all uploads in a single job."""

from pyspark.sql import DataFrame, SparkSession

from zonewright.functions.expressions import array_of, with_sql_columns, literal
from zonewright.operators import charts, metrics, profiling
from zonewright.operators.correlation import vector_correlations
from zonewright.operators.k_distance import distance_curve
from zonewright.operators.sensitivity import feature_importance, voter_sweep
from zonewright.operators.silhouette import silhouettes
from zonewright.operators.views import zone_samples
from zonewright.operators.zoning import ZoneModel
from zonewright.plans.reports import Tables
from zonewright.plans.uploads import MODEL_NAMES, fit_uploads, read_uploads
from zonewright.schema import BOX_PLOT_MEASURES, COORDINATES, LABEL, UPLOAD_KEYS
from zonewright.scratch import checkpoint, resolve_output_dir
from zonewright.sources.tables import write_table, write_tables
from zonewright.sources.uploads import RECORD, Uploads, field

HISTOGRAM_BINS = 20
_CHART_COLUMNS_EXPR = (
    f"array_except(numeric_names, {array_of(map(literal, COORDINATES))})"
)


def upload_dashboard_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one table per dashboard panel, keyed by upload, and return the `overview` of every upload.

    The overview holds the upload's status and size, its cluster counts and silhouette score, and the final
    model's headline metrics if the upload has labels.
    """
    output_path = resolve_output_dir(spark, output_dir)
    uploads = read_uploads(spark, data_dir)
    model = fit_uploads(uploads)
    panels = (
        _build_model_panels(uploads, model)
        | _build_evaluation_panels(model)
        | _build_data_panels(uploads)
    )
    tables = write_tables(spark, output_path, panels)

    final_scores = (
        tables["scores"]
        .filter(f"model = {literal(MODEL_NAMES[1])}")
        .select(*UPLOAD_KEYS, *metrics.HEADLINE_METRICS)
    )
    overview = uploads.checks().join(
        tables["cluster_quality"].drop("n_areas"), list(UPLOAD_KEYS), "left"
    )
    return write_table(
        overview.join(final_scores, list(UPLOAD_KEYS), "left"),
        f"{output_path}/overview",
    )


def _build_data_panels(uploads: Uploads) -> Tables:
    """Build the panels for the cleaned data. Histograms and correlations use each file's own numeric columns."""
    records = uploads.layouts.join(uploads.cleaned)
    exploded = with_sql_columns(records, column_name=f"explode({_CHART_COLUMNS_EXPR})")
    values = exploded.selectExpr(
        *UPLOAD_KEYS, "column_name", f"double({field('column_name')}) AS value"
    )

    def compute_correlations() -> DataFrame:
        vector_expr = f"transform({_CHART_COLUMNS_EXPR}, name -> double({field('name')})) AS vector"
        # Range partitioning keeps a small file in one batch while still splitting a large one.
        vectors = (
            records.selectExpr(*RECORD, vector_expr)
            .repartitionByRange(*RECORD)
            .drop("record_no")
        )
        name_exprs = (
            f"{_CHART_COLUMNS_EXPR}[axis_{suffix}] AS column_{suffix}"
            for suffix in "ab"
        )
        pairs = uploads.layouts.join(vector_correlations(vectors, UPLOAD_KEYS))
        return pairs.selectExpr(*UPLOAD_KEYS, *name_exprs, "n_pairs", "correlation")

    return {
        "correlations": compute_correlations,
        "histograms": lambda: charts.histograms(values, UPLOAD_KEYS, HISTOGRAM_BINS),
        "box_stats": lambda: charts.box_stats(
            uploads.model_input, BOX_PLOT_MEASURES, [*UPLOAD_KEYS, LABEL]
        ),
        "recorded_zones": lambda: profiling.value_counts(
            uploads.model_input, LABEL, UPLOAD_KEYS
        ),
        "columns": uploads.columns,
    }


def _build_model_panels(uploads: Uploads, model: ZoneModel) -> Tables:
    """Build the panels for the clusters and the final zone predictions."""
    classified = uploads.model_input.join(model.classified().drop(LABEL), list(RECORD))

    def compute_importances() -> DataFrame:
        importances = feature_importance(model)
        return (
            uploads.layouts.join(importances)
            .filter("array_contains(features, feature)")
            .select(*importances.columns)
        )

    return {
        "feature_importance": compute_importances,
        "cluster_quality": lambda: silhouettes(model.areas, UPLOAD_KEYS),
        "k_distance_curve": lambda: distance_curve(model.areas, UPLOAD_KEYS),
        "map_layers": lambda: charts.map_layers(classified, UPLOAD_KEYS),
        "predicted_zones": lambda: profiling.value_counts(
            model.classified(), "zone_knn", UPLOAD_KEYS
        ),
        "sample_areas": lambda: zone_samples(classified, "record_no", UPLOAD_KEYS),
    }


def _build_evaluation_panels(model: ZoneModel) -> Tables:
    """Build the panels that require ground-truth labels. Unlabelled uploads produce no rows."""
    group_keys = [*UPLOAD_KEYS, "model"]
    outcomes = checkpoint(
        metrics.count_model_outcomes(model.classified(), UPLOAD_KEYS, MODEL_NAMES)
    )
    return {
        "voter_sweep": lambda: voter_sweep(
            model.areas, len(model.features), UPLOAD_KEYS
        ),
        "scores": lambda: metrics.compute_summary_scores(outcomes, group_keys),
        "score_deltas": lambda: metrics.compute_metric_deltas(
            metrics.compute_summary_scores(outcomes, group_keys),
            UPLOAD_KEYS,
            MODEL_NAMES,
        ),
        "class_reports": lambda: metrics.classification_report(outcomes, group_keys),
        "confusion_matrices": lambda: metrics.confusion_matrix(outcomes, group_keys),
    }
