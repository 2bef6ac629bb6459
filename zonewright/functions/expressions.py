"""Helpers for building DataFrames from SQL expressions.

Most operators apply the same formula to twenty columns. A SQL string costs one JVM call per
column, whereas the equivalent tree of Column objects costs dozens.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_of(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def array_sum(array_expr: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({array_expr}, 0D, (sum, part) -> sum + part)"


def number(name: str) -> str:
    """Cast a numeric column to double and replace NaN with null, since Spark aggregates do not skip NaN."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def with_sql_columns(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the DataFrame's existing columns."""
    return frame.withColumns({name: expr(sql) for name, sql in columns.items()})


def summarize(frame: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Return one row per group, with a column for each SQL aggregate."""
    return frame.groupBy(*by).agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    )


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return with_sql_columns(
        frame, **{name: f"nanvl({quoted(name)}, NULL)" for name in float_columns}
    )


def append_null_row(frame: DataFrame) -> DataFrame:
    """Append an all-null row so that empty input still yields statistics. Those over non-null values are unaffected."""
    return frame.unionByName(
        frame.sparkSession.range(0, 1, numPartitions=1).drop("id"),
        allowMissingColumns=True,
    )


def melt(
    frame: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of `id_columns`, `column_name` and `value` (null when missing)."""
    numeric_df = frame.selectExpr(
        *map(quoted, id_columns),
        *(f"{number(name)} AS {quoted(name)}" for name in columns),
    )
    return numeric_df.unpivot(
        list(id_columns), list(map(quoted, columns)), "column_name", "value"
    )


def melt_by_axis(
    frame: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like `melt`, but identify each column by its position (`axis`) instead of its name."""
    return frame.selectExpr(
        *map(quoted, id_columns),
        f"posexplode({array_of(map(number, columns))}) AS (axis, value)",
    )
