"""Survey feed jobs: conforming, scoring, merging and reclassifying."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from zonewright.functions.expressions import with_sql_columns, nan_to_null, quoted
from zonewright.functions.scalar import (
    area_code,
    clip,
    round_half_even,
    truncated_ratio,
)
from zonewright.operators.ranking import get_latest_rows
from zonewright.operators.skew import Lookup
from zonewright.operators.zoning import SavedZoneModel
from zonewright.plans.cities import fit_city_models
from zonewright.plans.preparation import AREA_KEYS
from zonewright.schema import (
    CITY_KEYS,
    LABEL,
    MEASURE_UPPER_BOUNDS,
    MEASURE_DECIMALS,
    MEASURES,
    MODEL_FEATURES,
    NUMERIC_COLUMNS,
    SURVEY_RECENCY_COLUMNS,
)
from zonewright.scratch import resolve_output_dir, new_scratch_dir
from zonewright.session import run_concurrently
from zonewright.settings import DEFAULT_SETTINGS, ZoneSettings
from zonewright.sources.csv_files import write_csv
from zonewright.sources.tables import read_table, write_table
from zonewright.sources.versions import VersionedTable

SURVEY_KEYS = ("survey_id", *AREA_KEYS)
SURVEY_VALUE_COLUMNS = (*NUMERIC_COLUMNS, LABEL)
_HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"


def _read_deduplicated_surveys(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and deduplicate the survey feed. Redelivered records are exact duplicates."""
    return nan_to_null(
        read_table(spark, data_dir, "survey_feed").select("survey_id", *columns)
    ).distinct()


def conform_survey_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip survey measures to their valid ranges, round them to the stored precision, and count clipped values."""
    surveys = _read_deduplicated_surveys(spark, data_dir, *MEASURES)
    conformed = {}
    for name, decimals in MEASURE_DECIMALS.items():
        clipped = clip(col(name), 0, MEASURE_UPPER_BOUNDS.get(name))
        is_double = isinstance(surveys.schema[name].dataType, DoubleType)
        conformed[name] = round_half_even(clipped, decimals) if is_double else clipped
    out_of_range = [
        *(f"{name} < 0" for name in MEASURES),
        *(f"{name} > {bound}" for name, bound in MEASURE_UPPER_BOUNDS.items()),
    ]
    return with_sql_columns(
        surveys,
        n_clipped=" + ".join(f"IF({condition}, 1, 0)" for condition in out_of_range),
    ).withColumns(conformed)


def derive_area_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each surveyed area's zone-prefixed code and the household count that its population implies."""
    household_columns = ("population", "avg_household_size", "household_count")
    return _read_deduplicated_surveys(
        spark, data_dir, "area_id", LABEL, *household_columns
    ).select(
        "survey_id",
        area_code(col(LABEL), col("area_id")).alias("area_code"),
        truncated_ratio(col("population"), col("avg_household_size")).alias(
            "implied_households"
        ),
        "household_count",
    )


def survey_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed, including free text, to the CSV directory `surveys` for the next stage, and read it back."""
    feed = read_table(spark, data_dir, "survey_feed", spread=True)
    return write_csv(feed, f"{resolve_output_dir(spark, output_dir)}/surveys")


def score_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ZoneSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save each city's zone model, then load it to assign a zone to every survey.

    Writes `model` and `scored_surveys`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    fit_city_models(read_table(spark, data_dir, "areas"), settings).save(
        f"{output_path}/model"
    )
    surveys = _read_deduplicated_surveys(spark, data_dir, *AREA_KEYS, *NUMERIC_COLUMNS)
    scored = SavedZoneModel(spark, f"{output_path}/model", CITY_KEYS, settings.k).score(
        surveys, SURVEY_KEYS
    )
    return write_table(scored, f"{output_path}/scored_surveys")


def build_survey_upserts(target: DataFrame, surveys: DataFrame) -> DataFrame:
    """Build an upsert row from each area's latest survey with coordinates, if newer than any already applied.

    Null survey values fall back to the pre-survey baseline stored in `unsurveyed`, never to an older survey, so the
    result is independent of arrival order. Existing areas keep their other columns.
    """
    latest_surveys = get_latest_rows(
        surveys.filter(_HAS_COORDINATES), ["area_id"], SURVEY_RECENCY_COLUMNS
    )
    target = with_sql_columns(
        target,
        unsurveyed=f"IF(survey_id IS NULL, struct({', '.join(SURVEY_VALUE_COLUMNS)}), unsurveyed)",
    )
    joined = latest_surveys.alias("new").join(target.alias("old"), "area_id", "left")
    is_newer = "old.survey_id IS NULL OR (new.surveyed_at, new.survey_id) > (old.surveyed_at, old.survey_id)"
    is_original_area = "old.outcome != 'inserted'"
    update_exprs = {
        "area_id": "area_id",
        "city_id": f"IF({is_original_area}, old.city_id, new.city_id)",
        **{
            name: f"coalesce(new.{name}, old.unsurveyed.{name})"
            for name in SURVEY_VALUE_COLUMNS
        },
        **{name: f"new.{name}" for name in SURVEY_RECENCY_COLUMNS},
        "outcome": f"IF({is_original_area}, 'updated', 'inserted')",
    }
    columns = (
        f"{update_exprs.get(name, f'old.{quoted(name)}')} AS {quoted(name)}"
        for name in target.columns
    )
    return joined.filter(is_newer).selectExpr(*columns)


def merge_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically upsert each area's latest survey with coordinates into a stored copy of the areas table.

    The first run seeds the versioned table `merged_areas`. Later runs merge incrementally, with the same result as
    merging all surveys at once. Surveys with a missing coordinate are written to `unlocated_surveys`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    surveys = nan_to_null(read_table(spark, data_dir, "survey_feed"))
    table = VersionedTable(spark, f"{output_path}/merged_areas", ["area_id"])

    def upsert_surveys() -> None:
        if not table.exists():
            areas = nan_to_null(read_table(spark, data_dir, "areas"))
            areas = with_sql_columns(
                areas,
                unsurveyed=f"IF(false, struct({', '.join(SURVEY_VALUE_COLUMNS)}), NULL)",
            )
            table.replace(
                with_sql_columns(
                    areas,
                    survey_id="bigint(NULL)",
                    outcome="'untouched'",
                    surveyed_at="timestamp(NULL)",
                )
            )
        table.upsert(build_survey_upserts(table.read(), surveys))

    unlocated_surveys = surveys.filter(f"NOT ({_HAS_COORDINATES})").distinct()
    run_concurrently(
        spark,
        upsert_surveys,
        lambda: write_table(unlocated_surveys, f"{output_path}/unlocated_surveys"),
    )
    return table.read().select(
        *AREA_KEYS, *SURVEY_VALUE_COLUMNS, "survey_id", "outcome"
    )


def reclassify_after_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ZoneSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reclassify the merged areas and return those that are new or whose zone changed.

    Zone medians are computed across all cities, so any city can change. Changed cities are fully overwritten in the
    versioned table `city_zones`. Also writes `zone_changes` and the outputs of `merge_surveys`.
    """
    output_path = resolve_output_dir(spark, output_dir)

    def materialize_merged_areas() -> DataFrame:
        # Fitting scans its input many times, and each scan of a versioned table would rejoin its versions.
        merged = merge_surveys(spark, data_dir, output_path).select(
            *AREA_KEYS, *MODEL_FEATURES, LABEL
        )
        return write_table(merged, new_scratch_dir(spark))

    zones_before, zones_after = run_concurrently(
        spark,
        lambda: fit_city_models(
            read_table(spark, data_dir, "areas"), settings
        ).classified(),
        lambda: fit_city_models(materialize_merged_areas(), settings).classified(),
    )
    joined = zones_after.alias("new").join(zones_before.alias("old"), "area_id", "left")
    changes = joined.filter(
        "old.city_id IS NULL OR new.zone_knn IS DISTINCT FROM old.zone_knn"
    ).selectExpr(
        "area_id",
        "new.city_id",
        "old.zone_knn AS zone_before",
        "new.zone_knn AS zone_after",
        "old.city_id IS NULL AS is_new",
    )

    def refresh_city_zones() -> None:
        table = VersionedTable(spark, f"{output_path}/city_zones", CITY_KEYS)
        if not table.exists():
            table.replace(zones_before)
        stale_cities = Lookup(
            zones_after.subtract(table.read()).select(*CITY_KEYS).distinct(), CITY_KEYS
        )
        if stale_cities.rows:
            table.upsert(stale_cities.join(zones_after, "semi"))

    return run_concurrently(
        spark,
        lambda: write_table(changes, f"{output_path}/zone_changes"),
        refresh_city_zones,
    )[0]
