"""The command line: `python -m zonewright JOB INPUT --output-dir FOLDER [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from zonewright.plans import (
    census,
    cities,
    clustering,
    csv_workflow,
    dashboard,
    evaluation,
    exploration,
    prediction,
    preparation,
    proximity,
    stages,
    surveys,
    uploads,
)
from zonewright.session import start_session
from zonewright.settings import DEFAULT_SETTINGS, ZoneSettings
from zonewright.sources.tables import write_table
from zonewright.streaming import feeds, files

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    csv_workflow,
    census,
    stages,
    preparation,
    exploration,
    proximity,
    clustering,
    cities,
    evaluation,
    prediction,
    surveys,
    uploads,
    dashboard,
    feeds,
    files,
)
# A job is a public function that takes a SparkSession and an input path and returns a DataFrame.
JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    if "spark" in job.__annotations__ and job.__annotations__["return"] is DataFrame
}

_OPTIONS = {
    "eps": {"type": float, "help": "clustering radius, in standard deviations"},
    "min_samples": {"type": int, "help": "areas within the radius that make a core"},
    "k": {"type": int, "help": "number of voters or neighbours"},
    "radius": {"type": int, "help": "radius in millionths of a degree"},
    "seed": {"type": int, "help": "seed of the random draws"},
    "zones": {"nargs": "*", "help": "predicted zones to export"},
    "stage": {"choices": list(stages.STAGES), "help": "run only this stage"},
    "line_breaks": {"action": "store_true", "help": "quoted fields may span lines"},
    "csv_files": {
        "action": "store_true",
        "help": "the input is a CSV file or a folder of them",
    },
    "estimate": {
        "action": "store_true",
        "help": "estimate the silhouette and the importances, which is cheaper",
    },
    "agreement": {
        "type": float,
        "help": "least share of areas that must get exactly their true voters",
    },
    "every": {
        "help": "keep running and look for new files at this interval, such as '1 minute'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's parameters."""
    parser = argparse.ArgumentParser(
        prog="zonewright", description="Land-use zoning jobs on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = commands.add_parser(
            name,
            help=job.__doc__.split("\n")[0].replace("%", "%%"),
            description=job.__doc__,
        )
        command.add_argument(
            "input", help="folder of the input tables, or the CSV path for classify_csv"
        )
        command.add_argument(
            "--output-dir",
            required=True,
            help="folder for the table 'result' and all others",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        defaults = {
            key: parameter.default
            for key, parameter in inspect.signature(job).parameters.items()
        }
        if "settings" in defaults:
            defaults |= asdict(DEFAULT_SETTINGS)
        for key in filter(defaults.__contains__, _OPTIONS):
            command.add_argument(
                f"--{key.replace('_', '-')}", default=defaults[key], **_OPTIONS[key]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write its output to the `result` table, and show the first rows."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    input_path = options.pop("input")
    output_dir = options.pop("output_dir")
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        options["output_dir"] = output_dir
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("zonewright").setLevel(logging.INFO)
    try:
        if "settings" in parameters:
            options["settings"] = ZoneSettings(
                **{key: options.pop(key) for key in asdict(DEFAULT_SETTINGS)}
            )
        spark = start_session(
            options=dict(setting.split("=", 1) for setting in options.pop("conf"))
        )
        write_table(job(spark, input_path, **options), f"{output_dir}/result").show()
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
