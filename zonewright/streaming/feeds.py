"""Streaming jobs for field surveys and expert reviews.

Late data is always accepted, so no watermark is set and state never expires. The state holds one small entry
per survey or area and should use the RocksDB state store, which `start_session` configures.
"""

from pyspark.sql import DataFrame, SparkSession

from zonewright.functions.expressions import (
    with_sql_columns,
    melt,
    nan_to_null,
    summarize,
)
from zonewright.operators.metrics import confusion_matrix
from zonewright.operators.profiling import describe
from zonewright.operators.skew import filter_by_keys
from zonewright.operators.zoning import SavedZoneModel
from zonewright.plans.cities import fit_city_models
from zonewright.plans.surveys import SURVEY_KEYS, SURVEY_VALUE_COLUMNS
from zonewright.schema import (
    CITY_KEYS,
    MASKED_COLUMNS,
    LABEL,
    MEASURES,
    MODEL_FEATURES,
    REVIEW_RECENCY_COLUMNS,
    SURVEY_RECENCY_COLUMNS,
)
from zonewright.scratch import resolve_output_dir
from zonewright.settings import DEFAULT_SETTINGS, ZoneSettings
from zonewright.sources.tables import read_table
from zonewright.sources.versions import VersionedTable
from zonewright.streaming.runner import (
    append_batch,
    upsert_streaming_aggregate,
    read_batches,
    read_stream,
    run_batches,
)

SCORED_SCHEMA = "survey_id bigint, area_id bigint, city_id bigint, zone_knn string, vote_share double"
# Derive the date from epoch seconds so it is independent of the session time zone.
_UTC_DATE_EXPR = "date_from_unix_date(int(floor(unix_seconds(surveyed_at) / 86400)))"


def _read_deduplicated_surveys(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the survey stream and deduplicate by `survey_id` without a watermark, keeping the first delivery."""
    return (
        read_stream(spark, data_dir, "survey_feed")
        .select("survey_id", *columns)
        .dropDuplicates(["survey_id"])
    )


def stream_score_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ZoneSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> DataFrame:
    """Predict a zone for each incoming survey and append the result to `survey_scores`.

    The first run fits the city models and saves them to `model`. Subsequent runs load the saved models.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    if not SavedZoneModel.exists(spark, f"{base_dir}/model"):
        fit_city_models(read_table(spark, data_dir, "areas"), settings).save(
            f"{base_dir}/model"
        )
    model = SavedZoneModel(spark, f"{base_dir}/model", CITY_KEYS, settings.k)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            model.score(batch_df, SURVEY_KEYS), f"{base_dir}/survey_scores", batch_id
        )

    surveys_df = _read_deduplicated_surveys(
        spark, data_dir, "area_id", *CITY_KEYS, *MODEL_FEATURES
    )
    run_batches(surveys_df, f"{base_dir}/survey_scores_progress", score_batch, every)
    return read_batches(spark, f"{base_dir}/survey_scores", SCORED_SCHEMA)


def stream_latest_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest survey and the survey count for each area in the `latest_surveys` table."""
    value_columns = [*CITY_KEYS, "surveyed_at", *SURVEY_VALUE_COLUMNS]
    areas_df = summarize(
        nan_to_null(
            _read_deduplicated_surveys(spark, data_dir, "area_id", *value_columns)
        ),
        ["area_id"],
        latest=f"max_by(struct(survey_id, {', '.join(value_columns)}), struct({', '.join(SURVEY_RECENCY_COLUMNS)}))",
        n_surveys="count(*)",
    )
    path = f"{resolve_output_dir(spark, output_dir)}/latest_surveys"
    return upsert_streaming_aggregate(
        areas_df.select("area_id", "latest.*", "n_surveys"), path, ["area_id"], every
    )


def stream_zone_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running summary statistics for each zone and measure in the `zone_statistics` table."""
    surveys_df = _read_deduplicated_surveys(spark, data_dir, LABEL, *MEASURES).dropna(
        subset=[LABEL]
    )
    path = f"{resolve_output_dir(spark, output_dir)}/zone_statistics"
    return upsert_streaming_aggregate(
        describe(surveys_df, MEASURES, [LABEL]), path, [LABEL, "column_name"], every
    )


def stream_daily_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain missing-value rates per UTC survey date in `daily_gaps`. Late surveys count toward their event date."""
    surveys_df = with_sql_columns(
        _read_deduplicated_surveys(spark, data_dir, "surveyed_at", *MASKED_COLUMNS),
        survey_day=_UTC_DATE_EXPR,
    )
    group_keys = ["survey_day", "column_name"]
    missing_stats_df = summarize(
        melt(surveys_df, MASKED_COLUMNS, ["survey_day"]),
        group_keys,
        n_surveys="count(*)",
        n_missing="count_if(value IS NULL)",
        missing_pct="100 * count_if(value IS NULL) / count(*)",
    )
    return upsert_streaming_aggregate(
        missing_stats_df,
        f"{resolve_output_dir(spark, output_dir)}/daily_gaps",
        group_keys,
        every,
    )


def stream_review_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the confusion matrix of recorded zones against each area's latest expert verdict.

    The first run writes `recorded_zones`, keyed by area. Each micro-batch then reads only the affected areas from
    that table and `latest_verdicts`, decrements their old cells in `review_confusion`, and increments the new ones.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    recorded_zones_table, verdicts_table = (
        VersionedTable(spark, f"{base_dir}/{name}", ["area_id"], ordered=True)
        for name in ("recorded_zones", "latest_verdicts")
    )
    matrix_table = VersionedTable(
        spark, f"{base_dir}/review_confusion", ["actual_zone", "reviewed_zone"]
    )

    def write_matrix(counts_df: DataFrame, batch_id: int) -> None:
        matrix_df = confusion_matrix(counts_df).withColumnRenamed(
            "predicted_zone", "reviewed_zone"
        )
        matrix_table.replace(with_sql_columns(matrix_df, batch_id=f"{batch_id}L"))

    def apply_verdict_updates(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the matrix and batch ID before the verdicts, so a replay after either write cannot double-count.
        matrix_df = matrix_table.read()
        if matrix_df.first().batch_id < batch_id:
            deltas_df = with_sql_columns(batch_df, n="1L")
            if verdicts_table.exists():
                deltas_df = deltas_df.unionByName(
                    with_sql_columns(
                        filter_by_keys(verdicts_table.read(), batch_df, ["area_id"]),
                        n="-1L",
                    )
                )
            deltas_df = deltas_df.join(
                filter_by_keys(recorded_zones_table.read(), batch_df, ["area_id"]),
                "area_id",
            )
            previous_counts_df = matrix_df.selectExpr(
                "actual_zone AS truth", "reviewed_zone AS predicted", "n_areas AS n"
            )
            write_matrix(
                previous_counts_df.union(deltas_df.select(LABEL, "reviewed_zone", "n")),
                batch_id,
            )
        verdicts_table.upsert(batch_df)

    if not matrix_table.exists():
        recorded_zones_table.replace(
            read_table(spark, data_dir, "areas").select("area_id", LABEL)
        )
        write_matrix(
            spark.createDataFrame([], "truth string, predicted string, n bigint"), -1
        )
    reviews_df = read_stream(spark, data_dir, "zone_reviews").dropna(
        subset=["reviewed_zone"]
    )
    recency_expr = f"struct({', '.join(REVIEW_RECENCY_COLUMNS)})"
    latest_verdicts_df = summarize(
        reviews_df, ["area_id"], reviewed_zone=f"max_by(reviewed_zone, {recency_expr})"
    )
    run_batches(
        latest_verdicts_df,
        f"{base_dir}/review_confusion_progress",
        apply_verdict_updates,
        every,
        "update",
    )
    return matrix_table.read().drop("batch_id")
