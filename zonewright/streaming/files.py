"""Streaming jobs for CSV input: census lines and uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from zonewright.operators.profiling import value_counts
from zonewright.plans.uploads import classified_records
from zonewright.schema import COORDINATES, LABEL, UPLOAD_KEYS
from zonewright.scratch import resolve_output_dir
from zonewright.sources.census import accepted_lines, parse_lines, rejected_lines
from zonewright.sources.uploads import Uploads
from zonewright.streaming.runner import (
    append_batch,
    read_batches,
    read_stream,
    run_batches,
)


def stream_census_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate census lines as they arrive, and return each line's outcome.

    Appends to the tables `accepted_lines` and `quarantined_lines`.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    parsed_df = parse_lines(read_stream(spark, data_dir, "census_lines"))
    filters_by_table = {
        "accepted_lines": accepted_lines,
        "quarantined_lines": rejected_lines,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, filter_fn in filters_by_table.items():
            append_batch(filter_fn(batch_df), f"{base_dir}/{name}", batch_id)

    run_batches(parsed_df, f"{base_dir}/census_progress", write_batch, every)
    accepted_df, rejected_df = (
        read_batches(spark, f"{base_dir}/{name}", filter_fn(parsed_df).schema)
        for name, filter_fn in filters_by_table.items()
    )
    return accepted_df.selectExpr(
        "line_id", "'accepted' AS outcome", "area_id", *COORDINATES, LABEL
    ).unionByName(
        rejected_df.selectExpr("line_id", "reason AS outcome"), allowMissingColumns=True
    )


def stream_classify_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Classify each upload as it arrives, and return record counts per upload and zone.

    Appends to the tables `upload_records` and `failed_uploads`.
    """
    base_dir = resolve_output_dir(spark, output_dir)

    def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
        uploads = Uploads(batch_df)
        append_batch(uploads.rejected(), f"{base_dir}/failed_uploads", batch_id)
        append_batch(
            classified_records(uploads), f"{base_dir}/upload_records", batch_id
        )

    run_batches(
        read_stream(spark, data_dir, "upload_files"),
        f"{base_dir}/uploads_progress",
        classify_batch,
        every,
    )
    records_df = read_batches(
        spark, f"{base_dir}/upload_records", "upload_id bigint, zone_knn string"
    )
    return value_counts(records_df, "zone_knn", UPLOAD_KEYS).selectExpr(
        *UPLOAD_KEYS, "zone_knn", "n_areas AS n_records", "pct"
    )
