"""Tests for job outputs and job behaviour on reruns, interruptions and invalid input."""

import csv
import io

import pandas as pd
import pyarrow as pa
import pytest
from tests.support import copy_tables, rows
from zonewright import cli
from zonewright.plans.stages import run_census_stages


def column_transform(column, transform):
    """Return a table transform for `copy_tables` that applies `transform` to one column."""
    return lambda table: table.set_column(
        table.column_names.index(column), column, transform(table[column])
    )


def test_cli_shows_job_help_and_rejects_invalid_settings(capsys):
    for job_name in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job_name, "--help"])
    assert "classify_city_zones" in cli.build_parser().format_help()
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["cluster_summary", "anywhere", "--output-dir", "nowhere", "--eps", "-1"]
        )
    assert "eps must be a positive number" in capsys.readouterr().err
