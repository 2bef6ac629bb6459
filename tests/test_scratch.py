"""Tests that completed steps release their disk space."""

import time
from pathlib import Path

from zonewright.scratch import checkpoint, release_unused


def test_upstream_shuffle_files_are_released_after_checkpoint(spark):
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(3)
    checkpointed_df = checkpoint(shuffled_df)
    new_files = list_shuffle_files() - existing_files
    del shuffled_df
    deadline = time.monotonic() + 60
    while new_files & list_shuffle_files() and time.monotonic() < deadline:
        assert checkpointed_df.count() == 1000
        release_unused(spark)
    assert new_files and not new_files & list_shuffle_files()
    assert checkpointed_df.count() == 1000
