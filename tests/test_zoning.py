"""Tests for the zone model on a dataset small enough to verify by hand."""

import os

import pytest

from tests.support import collect_column, rows
from zonewright.operators.zoning import SavedZoneModel, ZoneModel
from zonewright.settings import ZoneSettings

SCHEMA = "area long, latitude double, longitude double, num_shops int, zone_type string"


@pytest.fixture(scope="module")
def model(spark):
    homes = [
        (i, 0.0, i / 1000, 2, zone)
        for i, zone in enumerate(["Homes", "Homes", "Shops"])
    ]
    shops = [(i, 0.0, 1 + i / 1000, 90, None) for i in (3, 4, 5)]
    outlier = (6, 0.0, 0.4, 88, "Homes")
    return ZoneModel(
        spark.createDataFrame([*homes, *shops, outlier], SCHEMA),
        "area",
        settings=ZoneSettings(0.1, 3, 3),
    )


def test_outlier_is_classified_by_feature_similarity_not_geographic_distance(model):
    assert model.features == ["latitude", "longitude", "num_shops"]
    assert collect_column(model.classified(), "zone_dbscan", "area") == [
        "Homes"
    ] * 3 + ["Zone_1"] * 3 + ["Unclassified"]
    assert (
        collect_column(model.classified(), "zone_knn", "area")
        == ["Homes"] * 3 + ["Zone_1"] * 4
    )


def test_saved_model_scores_new_rows_and_rejects_incomplete_save(
    spark, model, tmp_path
):
    model.save(str(tmp_path))
    new_areas_df = spark.createDataFrame([(7, None, 0.1, None, None)], SCHEMA)
    assert rows(
        SavedZoneModel(spark, str(tmp_path), k=3).score(new_areas_df, ["area"])
    ) == [(7, "Homes", 1)]
    # A `voters` table older than the saved scaler is stale training data from a previous model.
    os.utime(tmp_path / "voters" / "_SUCCESS", (1, 1))
    with pytest.raises(FileNotFoundError, match="no completely saved"):
        SavedZoneModel(spark, str(tmp_path))
