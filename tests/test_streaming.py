"""Tests that streaming results match batch results across incremental input, restarts and a replayed micro-batch."""

import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import collect_column
from zonewright.plans import surveys_sql
from zonewright.streaming import feeds, feeds_sql, files, files_sql, runner

STREAMS = {
    files.stream_classify_uploads: ("upload_files", files_sql.UPLOAD_ZONE_COUNTS),
    files.stream_census_ingest: ("census_lines", files_sql.LINE_OUTCOMES),
    feeds.stream_score_surveys: ("survey_feed", surveys_sql.SCORED_SURVEYS),
    feeds.stream_latest_surveys: ("survey_feed", feeds_sql.LATEST_SURVEYS),
    feeds.stream_zone_statistics: ("survey_feed", feeds_sql.ZONE_STATISTICS),
    feeds.stream_daily_gaps: ("survey_feed", feeds_sql.DAILY_MISSING_VALUES),
    feeds.stream_review_confusion: ("zone_reviews", feeds_sql.REVIEW_CONFUSION),
}


def test_batch_compaction_reduces_directories_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MERGED_BATCHES", 2)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        runner.append_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            str(tmp_path),
            batch_id,
        )
    df = runner.read_batches(spark, str(tmp_path), "id bigint")
    assert collect_column(df, "id") == list(range(7))
    assert len({Path(file).parent for file in df.inputFiles()}) == 3
