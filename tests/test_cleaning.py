"""Tests for quantiles, column audits, imputation, scaling and scalar functions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.made_up import NAN
from tests.support import collect_column, rows
from zonewright.functions.scalar import (
    area_code,
    clip,
    round_half_even,
    truncated_ratio,
)
from zonewright.operators.cleaning import (
    audit_columns,
    clean,
    fill_by_label,
    fill_medians,
    get_numeric_columns,
)
from zonewright.operators.scaling import Scaler


def test_single_valued_column_with_nulls_is_not_constant(spark):
    df = spark.createDataFrame(
        [(7, 7, NAN, 1, "", 0.0), (7, None, None, 2, "", -0.0)],
        "same int, gappy int, blank double, area_id int, text string, zero double",
    )
    assert dict(rows(audit_columns(df), "column_name", "verdict")) == {
        "same": "constant",
        "gappy": "kept",
        "blank": "empty",
        "area_id": "id",
        "text": "constant",
        "zero": "constant",
    }


def test_imputation_uses_group_median_and_skips_unlabelled_rows(spark):
    values = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", NAN),
        ("b", None),
        (None, 9.0),
        (None, None),
        ("A", 5.0),
    ]
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(values)], "id int, zone string, value double"
    )
    assert collect_column(fill_medians(df, ["value"], ["zone"]), "value") == [
        1,
        2,
        1.5,
        None,
        9,
        None,
        5,
    ]


def test_unlabelled_dataset_is_imputed_with_its_overall_median(spark):
    values = [
        (1, "a", 4),
        (1, "a", None),
        (1, None, None),
        (1, "", 8),
        (2, None, 1),
        (2, None, 2),
        (2, None, None),
    ]
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(values)], "id int, g int, zone string, v int"
    )
    assert collect_column(fill_by_label(df, ["v"], ["g"], "zone"), "v") == [
        4,
        4,
        None,
        8,
        1,
        2,
        1.5,
    ]


def test_clean_uses_global_median_when_label_column_is_dropped(spark):
    df = spark.createDataFrame(
        [(1, "x", 1.0), (2, "x", None), (3, "x", 4.0)],
        "area_id int, zone_type string, `rate.per day` double",
    )
    cleaned_df = clean(df)
    assert cleaned_df.columns == ["rate.per day"]
    assert rows(cleaned_df) == [(1.0,), (2.5,), (4.0,)]


def test_get_numeric_columns_returns_existing_columns_in_requested_order(spark):
    df = spark.createDataFrame([], "a int, b string, c double, d long")
    assert get_numeric_columns(df, exclude=["d"]) == ["a", "c"]
    assert get_numeric_columns(df, ["d", "b", "absent", "a"]) == ["d", "a"]


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = spark.createDataFrame(
        [(i, value, 0.1) for i, value in enumerate([1.0, 2.0, 3.0, 4.0, NAN])]
    )
    df = df.toDF("id", "a", "b")
    scaler = Scaler.fit(df, ["a", "b"])
    vectors = np.array(collect_column(scaler.vectors(df, "id"), "vector"))
    assert vectors[:, 0] == pytest.approx(
        np.array([-1.5, -0.5, 0.5, 1.5, 0]) / 1.25**0.5
    )
    assert not vectors[:, 1].any()
    assert collect_column(scaler.z_scores(df, "id"), "z_a")[4] is None


def test_scalar_functions(spark):
    null_double = lit(None).cast("double")
    cases = [
        *(
            (round_half_even(lit(value), 2), float(np.round(value, 2)))
            for value in (0.125, 1.015, 2.675, -0.375)
        ),
        (clip(lit(-3), 0, 9), 0),
        (clip(lit(12), 0, 9), 9),
        (clip(lit(12), 0), 12),
        (clip(null_double, 0, 9), None),
        (truncated_ratio(lit(-7), lit(2.0)), -3),
        *(
            (truncated_ratio(lit(7), lit(divisor)), None)
            for divisor in (0.0, NAN, 1e-300)
        ),
        (area_code(lit("Commercial"), lit(2417)), "COM-2417"),
        (area_code(lit("ßé"), lit(-1)), "SSÉ--1"),
        (area_code(lit(None), lit(1)), None),
    ]
    assert list(spark.range(1).select(*(expr for expr, _ in cases)).first()) == [
        expected for _, expected in cases
    ]
