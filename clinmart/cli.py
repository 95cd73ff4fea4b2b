"""Command-line interface: `clinmart JOB FOLDER [options]`, with one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinmart.operators.preparation import CHOICES, Options
from clinmart.plans import (
    cleaning,
    database,
    exploration,
    features,
    ingestion,
    loading,
    mining,
    modelling,
    replays,
    reports,
    watchers,
)
from clinmart.session import build_session

MODULES = (
    ingestion,
    exploration,
    cleaning,
    features,
    loading,
    database,
    reports,
    modelling,
    mining,
    watchers,
    replays,
)


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame | StreamingQuery]]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if annotation is Options:
        for name, choices in CHOICES.items():
            parser.add_argument(
                f"--{name}", choices=choices, default=getattr(parameter.default, name)
            )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    else:
        value_type = (typing.get_args(annotation) or [annotation])[0]
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=datetime.fromisoformat if value_type is datetime else value_type,
            nargs="+" if typing.get_origin(annotation) is Sequence else None,
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
        )


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="clinmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the returned table to this new folder",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Run a job, then preview its result, write it to Parquet, or await its streaming query."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job = arguments.pop("job")
    result_path = arguments.pop("save_result")
    if "gaps" in arguments:
        arguments["options"] = Options(
            **{name: arguments.pop(name) for name in CHOICES}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clinmart").setLevel(logging.INFO)

    result = job(SparkSession.getActiveSession() or build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result_path:
        result.write.parquet(result_path)
    else:
        result.show(50, truncate=40)
