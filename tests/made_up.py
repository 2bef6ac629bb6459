"""Small test tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import csv
import io
from datetime import UTC, datetime
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from zonewright.schema import NUMERIC_COLUMNS

NAN = float("nan")
START_TIME = datetime(2025, 3, 8, 20, tzinfo=UTC)
COUNT_COLUMNS = (
    "population",
    "household_count",
    "num_shops",
    "num_factories",
    "num_schools",
)
EDGE_CASE_LABELS = (
    None,
    None,
    None,
    "Mixed Use",
    "residential",
    "Commercial ",
    "Écoparc",
)
EDGE_CASE_TEXTS = (
    'Quay, "Old" Side',
    "  padded  ",
    "back\\slash\\",
    '\\"',
    '"',
    "#hash",
    "Žďár 🏙",
    "NA",
    "",
    None,
    "long " * 3000,
)
LINE_BREAKS = ("two\nlines", "two\r\nlines", "bare\rreturn", "\n")

_COLUMN_TYPES = {
    **dict.fromkeys((*NUMERIC_COLUMNS, "eps"), pa.float64()),
    **dict.fromkeys(
        (*COUNT_COLUMNS, "area_id", "city_id", "survey_id", "review_id"), pa.int64()
    ),
    **dict.fromkeys(("line_id", "upload_id", "vec_id"), pa.int64()),
    **dict.fromkeys(("min_samples", "k_neighbours", "label"), pa.int32()),
    **dict.fromkeys(
        ("surveyed_at", "reviewed_at", "received_at", "uploaded_at"),
        pa.timestamp("us", "UTC"),
    ),
    "zone_filter": pa.list_(pa.string()),
    "embedding": pa.list_(pa.float32()),
}


def to_arrow_table(records):
    return pa.Table.from_pylist(
        records,
        pa.schema((name, _COLUMN_TYPES.get(name, pa.string())) for name in records[0]),
    )
