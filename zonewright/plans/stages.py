"""Resumable census pipeline from raw lines to evaluation metrics, with intermediate CSV files between stages."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from zonewright.functions.expressions import summarize
from zonewright.operators.districts import count_clusters
from zonewright.operators.scaling import to_scaled_points
from zonewright.operators.skew import Lookup
from zonewright.plans import reports
from zonewright.plans.census import clean_census_csv, write_classification
from zonewright.schema import LABEL, MODEL_FEATURES, RESULT_COLUMNS
from zonewright.scratch import checkpoint, resolve_output_dir
from zonewright.settings import DEFAULT_SETTINGS, ZoneSettings
from zonewright.sources.census import CENSUS_FIELDS, require_label
from zonewright.sources.csv_files import read_csv, write_csv
from zonewright.sources.tables import (
    list_completed_tables,
    read_table,
    write_table,
    write_tables,
)

# Data types of all columns that can appear in an intermediate file.
_INTERMEDIATE_COLUMN_TYPES = {
    "line_id": "bigint",
    **CENSUS_FIELDS,
    "dbscan_cluster": "bigint",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CensusRun:
    """A pipeline run that writes to a single output directory."""

    spark: SparkSession
    data_dir: str
    folder: str
    settings: ZoneSettings = DEFAULT_SETTINGS

    def run(self, stage: str | None = None) -> list[str]:
        """Run `stage` even if complete, or all pending stages by default. Return the names of the stages run."""
        if stage is not None and stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        pending = self.unfinished()
        if stage in pending[1:]:
            raise ValueError(
                f"the stage {stage!r} needs the stage {pending[0]!r} to be finished"
            )
        stages_to_run = pending if stage is None else [stage]
        for name in stages_to_run:
            log.info("Running the stage %r", name)
            STAGES[name].action(self)
        return stages_to_run

    def unfinished(self) -> list[str]:
        """Return the first stage with incomplete outputs, stale outputs or changed settings, and all later stages."""
        completed = list_completed_tables(self.spark, self.folder)
        latest_input_time = 0
        for index, stage in enumerate(STAGES.values()):
            output_times = [completed.get(name, -1) for name in stage.outputs]
            if min(output_times) < latest_input_time:
                return list(STAGES)[index:]
            # Settings are written last, so any newer output of this stage comes from an interrupted run.
            if "settings" in stage.outputs and (
                output_times[-1] < max(output_times)
                or self.stored_settings() != self.settings
            ):
                return list(STAGES)[index:]
            latest_input_time = max(output_times)
        return []

    def stored_settings(self) -> ZoneSettings:
        """Load the settings used for the stored classification."""
        return ZoneSettings(
            **self.spark.read.parquet(f"{self.folder}/settings").first().asDict()
        )

    def read(self, name: str, required: tuple[str, ...] = ()) -> DataFrame:
        """Read an intermediate file, validate its columns, and restore the columns dropped during cleaning."""
        schema = StructType.fromDDL(
            ", ".join(
                f"{column} {data_type}"
                for column, data_type in _INTERMEDIATE_COLUMN_TYPES.items()
            )
        )
        report = self.column_report().collect()
        retained_columns = [row.column_name for row in report if row.verdict == "kept"]
        df = read_csv(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            ["line_id", *retained_columns, *required],
        )
        dropped_values = {
            row.column_name: row.constant_value
            for row in report
            if row.verdict != "kept"
        }
        return df.withColumns(
            {
                name: lit(value).cast(CENSUS_FIELDS[name])
                for name, value in dropped_values.items()
            }
        )

    def column_report(self) -> DataFrame:
        """Read the cleaning stage's report on each census column, with all values as strings."""
        required = ["column_name", "verdict", "constant_value"]
        return read_csv(
            self.spark, f"{self.folder}/column_report", StructType(), required
        )


def _run_clean_stage(run: CensusRun) -> None:
    require_label(read_table(run.spark, run.data_dir, "census_lines"))
    clean_census_csv(run.spark, run.data_dir, run.folder)


def _run_classify_stage(run: CensusRun) -> None:
    write_classification(
        checkpoint(run.read("cleaned")), run.column_report(), run.folder, run.settings
    )
    write_table(
        run.spark.createDataFrame([asdict(run.settings)]).coalesce(1),
        f"{run.folder}/settings",
    )


def _run_evaluate_stage(run: CensusRun) -> None:
    classified = checkpoint(run.read("classified", RESULT_COLUMNS))
    points = to_scaled_points(
        classified, "line_id", MODEL_FEATURES, keep=[LABEL, *RESULT_COLUMNS]
    )
    points = checkpoint(
        Lookup(count_clusters(classified).select("n_clustered"), []).join(points)
    )
    tables = reports.evaluation_tables(classified, points, len(MODEL_FEATURES))
    write_tables(run.spark, run.folder, tables, write_csv)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its action and the outputs that must be fully written for it to be complete."""

    action: Callable[[CensusRun], None]
    outputs: tuple[str, ...]


STAGES = {
    "clean": Stage(_run_clean_stage, ("cleaned", "column_report", "rejected_lines")),
    "classify": Stage(
        _run_classify_stage,
        ("classified", "cluster_summary", "zone_counts", "settings"),
    ),
    "evaluate": Stage(
        _run_evaluate_stage,
        ("evaluation_summary", "class_reports", "confusion_matrices", "voter_sweep"),
    ),
}


def run_census_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ZoneSettings = DEFAULT_SETTINGS,
    stage: str | None = None,
) -> DataFrame:
    """Clean, classify and evaluate the census, and count its rows by recorded, cluster and final zone.

    A rerun on the same directory skips completed stages and recomputes outputs produced with different settings.
    If `stage` is given, run only that stage, even if complete, and return the column report instead.
    """
    output_path = resolve_output_dir(spark, output_dir)
    run = CensusRun(spark, data_dir, output_path, settings)
    if stage is not None:
        run.run(stage)
        return run.column_report()
    if "clean" in run.unfinished():
        run.run("clean")
    # All state is in the output directory, so this is equivalent to a restart after cleaning.
    CensusRun(spark, data_dir, output_path, settings).run()
    return summarize(
        run.read("classified", RESULT_COLUMNS),
        [LABEL, "zone_dbscan", "zone_knn"],
        n_rows="count(*)",
    )
