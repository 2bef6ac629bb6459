"""Batch jobs, organised by topic.

Each job takes a SparkSession and the directory containing the input tables, and returns its main result.
Jobs that also write tables put them under `output_dir`, or in a new directory on shared storage if none
is given. Each `<topic>_sql` module contains the DuckDB reference queries for `<topic>`, which the tests
use to validate the jobs' results.
"""
