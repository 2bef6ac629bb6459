"""SQL expression builders for CSV text stored in a column.

`from_csv` requires a single schema for all rows and silently repairs malformed quoting, so records that need
validation, or whose schema varies by row, are parsed with regular expressions. The patterns use possessive
quantifiers, so they run in linear time and constant stack space on input of any length.
"""

from zonewright.functions.expressions import literal

# Strings treated as null, matching the pandas defaults.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'\G({_QUOTED}|(?!")[^,]*+),'
_FILE_FIELD = rf'(?>{_QUOTED}|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
# If no valid record matches, the rest of the file is captured as one record, which then fails field parsing.
_RECORD = rf"\G((?:{_FILE_FIELD},)*+{_FILE_FIELD}(?=\r?\n|\z)|(?s:.++))(?:\r?\n|\z)"
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_NEEDS_QUOTES = r'[",\r\n]'


def split_records(text: str) -> str:
    """Split file contents into records, dropping line endings, empty lines and any leading byte-order mark."""
    without_bom = f"regexp_replace({text}, {literal(_BYTE_ORDER_MARK)}, '')"
    return f"array_remove(regexp_extract_all({without_bom}, {literal(_RECORD)}, 1), '')"


def parse_fields(record: str) -> str:
    """Parse a record into unquoted fields, or null if its quoting is malformed."""
    raw_fields = f"regexp_extract_all(concat({record}, ','), {literal(_FIELD)}, 1)"
    unquoted = """IF(startswith(raw, '"'), replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN array_join({raw_fields}, ',') = {record} THEN transform({raw_fields}, raw -> {unquoted}) END"""


def format_record(fields: str) -> str:
    """Format an array of strings as a CSV record, quoting where needed. Nulls become empty fields."""
    escaped = f"""IF(text RLIKE {literal(_NEEDS_QUOTES)}, concat('"', replace(text, '"', '""'), '"'), text)"""
    return f"array_join(transform({fields}, text -> {escaped}), ',', '')"


def null_if_missing(field: str) -> str:
    """Replace the field with null if it is one of `NULL_MARKERS`."""
    return f"IF({field} IN ({', '.join(map(literal, NULL_MARKERS))}), NULL, {field})"


def parse_double(field: str) -> str:
    """Parse the field as a finite double in decimal or scientific notation, or null if it is invalid."""
    value = f"try_cast({field} AS DOUBLE)"
    return f"IF({field} RLIKE {literal(_NUMBER)} AND abs({value}) < double('inf'), {value}, NULL)"


def parse_bigint(field: str) -> str:
    """Parse the field as a bigint, or null if it has a decimal point or exponent, or overflows."""
    return f"IF({field} RLIKE {literal(_INTEGER)}, try_cast({field} AS BIGINT), NULL)"


def inferred_type(field: str, bigint_value: str, double_value: str) -> str:
    """Build an aggregate that infers a column's type from its fields (null when missing) and their parsed values."""
    return f"""CASE
        WHEN count({bigint_value}) = count(*) THEN 'bigint'
        WHEN count({double_value}) = count({field}) THEN 'double'
        ELSE 'string' END"""
