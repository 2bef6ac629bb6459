"""Helpers for building DataFrames and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def create_points_df(spark, vectors, ids=None, **columns):
    """Create a DataFrame of points with `id`, `vector` and any additional columns."""
    vectors = np.asarray(vectors, float)
    ids = np.arange(len(vectors)) if ids is None else ids
    table = pa.table(
        {
            "id": ids,
            "vector": pa.array(list(vectors), pa.list_(pa.float64())),
            **columns,
        }
    )
    return spark.createDataFrame(table)


def collinear_points(*positions):
    return [(position, 0) for position in positions]


def collect_column(df, column, order="id"):
    """Collect a column's values, sorted by the `order` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order])]


def rows(df, *columns):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Materialize as tables, because DuckDB can optimize away NaN checks based on Parquet statistics.
            connection.execute(f"CREATE TABLE {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def copy_tables(source, target, **transforms):
    """Copy Parquet tables, applying any Arrow transforms keyed by table name, and return the target path."""
    target.mkdir()
    for path in Path(source).glob("*.parquet"):
        pq.write_table(
            transforms.get(path.stem, lambda table: table)(pq.read_table(path)),
            target / path.name,
        )
    return str(target)


def submit_jobs_concurrently(request, run_job):
    """Submit `run_job` for the `job` of each selected test that uses the requesting fixture, and return futures.

    On tiny tables, query planning dominates job runtime, so running jobs concurrently saves minutes.
    """
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def modification_times(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def read_csv_folder(path):
    """Read a directory of CSV part files with pandas, independently of Spark."""
    parts = [
        pd.read_csv(file, float_precision="round_trip")
        for file in sorted(Path(path).glob("part-*"))
    ]
    return pd.concat(
        [part for part in parts if len(part)] or parts[:1], ignore_index=True
    )
