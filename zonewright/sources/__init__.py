"""Readers and writers for Parquet tables, CSV files, census exports and uploaded files."""
