"""Tests for classification metrics on confusion matrices with known scores."""

import pytest

from tests.support import rows
from zonewright.operators import metrics
from zonewright.schema import MAIN_ZONES

# Two confusion matrices for a 490-area city, with their expected accuracy and macro and weighted scores.
KNOWN_SCORES = [
    (
        [[229, 0, 0], [60, 67, 1], [1, 0, 105]],
        (0.866091, 0.926740, 0.838001, 0.853404, 0.893804, 0.866091, 0.853226, 463),
    ),
    (
        [[240, 0, 0], [61, 68, 1], [1, 0, 119]],
        (0.871429, 0.928790, 0.838248, 0.854715, 0.897405, 0.871429, 0.858855, 490),
    ),
]


@pytest.fixture
def outcomes(spark):
    pairs = [("A", "A"), ("A", "C"), ("B", "B"), (None, "A"), ("B", None)]
    return metrics.count_outcomes(
        spark.createDataFrame(pairs, "zone string, guess string"), "zone", "guess"
    )


@pytest.mark.parametrize(("matrix", "expected"), KNOWN_SCORES)
def test_metrics_match_known_scores(spark, matrix, expected):
    cells = [
        (truth, predicted, n)
        for truth, row in zip(MAIN_ZONES, matrix)
        for predicted, n in zip(MAIN_ZONES, row)
    ]
    outcomes_df = spark.createDataFrame(
        [cell for cell in cells if cell[2]], "truth string, predicted string, n long"
    )
    assert tuple(metrics.compute_summary_scores(outcomes_df).first()) == pytest.approx(
        expected, abs=1e-6
    )
    assert sorted(rows(metrics.confusion_matrix(outcomes_df))) == sorted(cells)


def test_macro_scores_include_classes_seen_only_in_predictions(outcomes):
    report = {
        (kind, label): scores
        for kind, label, *scores in rows(metrics.classification_report(outcomes))
    }
    assert report["class", "C"] == [0, 0, 0, 0]
    assert report["macro avg", ""] == pytest.approx([2 / 3, 1 / 2, 5 / 9, 3])
    assert report["weighted avg", ""] == pytest.approx([1, 2 / 3, 7 / 9, 3])


def test_confusion_matrix_is_all_zeros_without_predictions(spark):
    empty_df = spark.createDataFrame(
        [], "model string, truth string, predicted string, n long"
    )
    assert rows(metrics.model_confusion_matrices(empty_df), "n_areas") == [(0,)] * 18


def test_evaluation_raises_on_missing_label_column(spark):
    with pytest.raises(ValueError, match="Evaluation needs the column.*zone_type"):
        metrics.count_model_outcomes(
            spark.createDataFrame(
                [], "dbscan_cluster long, zone_dbscan string, zone_knn string"
            )
        )
