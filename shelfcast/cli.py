"""Command-line interface: `python -m shelfcast JOB --input FOLDER --output FOLDER [options]`.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfcast.cluster import build_session
from shelfcast.plans import (
    demand,
    features,
    forecasting,
    ingest,
    maintenance,
    panel,
    scoring,
)
from shelfcast.schema import InputError
from shelfcast.sources.tables import Workspace
from shelfcast.streaming import prices, sales

JOB_MODULES = (
    ingest,
    panel,
    features,
    forecasting,
    scoring,
    demand,
    maintenance,
    sales,
    prices,
)
COMMON_PARAMETERS = ("spark", "input_dir", "output_dir")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job modules whose first parameters are `spark, input_dir`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and tuple(inspect.signature(function).parameters)[:2] == COMMON_PARAMETERS[:2]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run a retail forecasting job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, help="folder with the raw tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for saved tables and models"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets one"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in COMMON_PARAMETERS and not callable(
                parameter.default
            ):
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, save its result if it is not already saved, and print the first rows."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    spark = build_session(options.pop("master"))
    job = discover_jobs()[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    try:
        result = job(spark, input_dir, **options)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    workspace = Workspace(spark, output_dir)
    if not workspace.holds(result):
        result = workspace.table(f"results/{name}").save(result)
    result.show(truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    is_flag = isinstance(parameter.default, bool)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=argparse.SUPPRESS,
        help=f"default: {json.dumps(parameter.default)}",
        **(
            {"action": argparse.BooleanOptionalAction}
            if is_flag
            else {"type": _parse_json_or_text}
        ),
    )


def _parse_json_or_text(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
