"""Tests that reclassification does not recompute the survey merge on every pass of model fitting."""

from pyspark.sql.functions import udf

from zonewright.plans import surveys


def test_survey_merge_is_computed_once(spark, sample_dir, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_merge = surveys.merge_surveys
    row_counts = []
    counting_udf = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def counting_merge(*args):
        merged_df = original_merge(*args)
        row_counts.append(merged_df.count())
        return merged_df.filter(counting_udf("area_id"))

    monkeypatch.setattr(surveys, "merge_surveys", counting_merge)
    assert surveys.reclassify_after_surveys(spark, sample_dir).count() > 0
    assert [rows_read.value] == row_counts
