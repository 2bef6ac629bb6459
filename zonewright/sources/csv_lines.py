"""Parallel parsing of a CSV file with an unknown schema, stored as one row per line."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from zonewright.functions import csv_text
from zonewright.functions.expressions import with_sql_columns, literal, summarize
from zonewright.schema import require_columns
from zonewright.scratch import checkpoint


def read_header(lines: DataFrame) -> tuple[str, list[str] | None]:
    """Return the first non-null, non-empty line and its parsed fields (None if the quoting is malformed)."""
    require_columns(lines, ["line_id", "line_text"], "Reading CSV lines")
    first_line = summarize(
        lines.filter("line_text != ''"), [], text="min_by(line_text, line_id)"
    )
    return tuple(
        first_line.selectExpr(
            "coalesce(text, '')", csv_text.parse_fields("text")
        ).first()
    )


class CsvLines:
    """A CSV file parsed from rows of `line_id` and `line_text`.

    The first line is the header; repeated headers and empty lines are skipped. Header names can be ambiguous in Spark
    or collide with a job's internal columns, so all columns except `known_columns` are aliased. Use `named` to
    restore the original names in a report.

    Attributes:
        names: Mapping of alias to header name, in file order. Empty if the file is unreadable, meaning it has no
            valid records, or its header has malformed quoting or an empty or duplicate name.
        rejected: Records with malformed quoting or a field count that differs from the header, with a `reason` column.
        texts: `line_id` and the fields of the valid records as strings, with missing-value markers converted to null.
    """

    def __init__(self, lines: DataFrame, known_columns: Collection[str] = ()) -> None:
        header, names = read_header(lines)
        names = names or []
        records = with_sql_columns(
            lines.filter(f"line_text NOT IN ('', {literal(header)})"),
            fields=csv_text.parse_fields("line_text"),
        )
        reason = f"IF(fields IS NULL, 'broken_quoting', IF(size(fields) = {len(names)}, NULL, 'field_count'))"
        records = with_sql_columns(
            with_sql_columns(records, reason=reason),
            line_text="IF(reason IS NULL, NULL, line_text)",
        )
        records = checkpoint(records.select("line_id", "reason", "line_text", "fields"))
        valid_records = records.filter("reason IS NULL")
        is_readable = (
            all(names) and len(set(names)) == len(names) and not valid_records.isEmpty()
        )

        self.names = {
            name if name in known_columns else f"field_{index}": name
            for index, name in enumerate(names)
            if is_readable
        }
        self.rejected = records.filter("reason IS NOT NULL").drop("fields")
        fields = (
            f"{csv_text.null_if_missing(f'fields[{index}]')} AS {alias}"
            for index, alias in enumerate(self.names)
        )
        self.texts = valid_records.selectExpr("line_id", *fields)

    def named(self, report: DataFrame, *columns: str) -> DataFrame:
        """Map aliases stored in `columns` back to header names, skipping columns that are not in the report."""
        name_map_sql = f"map({', '.join(f'{literal(alias)}, {literal(name)}' for alias, name in self.names.items())})"
        return with_sql_columns(
            report,
            **{
                column: f"{name_map_sql}[{column}]"
                for column in columns
                if column in report.columns
            },
        )

    def with_header(self, df: DataFrame) -> DataFrame:
        """Rename columns to their header names, appending '_' to resolve case-insensitive collisions."""
        header: dict[str, str] = {}
        for name in map(self.names.__getitem__, df.columns):
            while name.lower() in header:
                name += "_"
            header[name.lower()] = name
        return df.toDF(*header.values())
