"""Command-line interface with one subcommand per entry point and one option per parameter."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from firmbell import jobs, models, reports, streaming
from firmbell.session import build_session
from firmbell.sources.scratch import own_scratch
from firmbell.sources.warehouse import Warehouse

EntryPoint = Callable[..., DataFrame]

_LOCATION_PARAMS = ("spark", "data_dir", "source", "output_dir")


def discover_entry_points() -> dict[str, EntryPoint]:
    """Return all job, report, streaming and model entry points, keyed by name.

    An entry point is a public function whose second parameter, after the session, is ``data_dir`` or ``source``.
    """
    entry_points = {}
    for package in (jobs, reports, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                is_public_function = (
                    inspect.isfunction(member)
                    and member.__module__ == module.name
                    and not name.startswith("_")
                )
                if is_public_function and list(inspect.signature(member).parameters)[
                    1:2
                ] in (["data_dir"], ["source"]):
                    entry_points[name] = member
    return entry_points


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    arg_type, *optional = typing.get_args(parameter.annotation) or [
        parameter.annotation
    ]
    if arg_type in (date, datetime):
        # Require an explicit value, or a scheduled run would silently keep processing the default date.
        subparser.add_argument(
            option,
            type=arg_type.fromisoformat,
            required=not optional,
            help=f"ISO {arg_type.__name__}, in UTC",
        )
    elif arg_type is bool:
        subparser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        default = None if optional else parameter.default
        subparser.add_argument(
            option, type=arg_type, default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="firmbell", description="Track firmware releases and notify subscribers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, entry_point in discover_entry_points().items():
        docstring = inspect.getdoc(entry_point)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        parameters = inspect.signature(entry_point).parameters
        subparser.set_defaults(function=entry_point)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            required="output_dir" in parameters,
            help="output folder of the jobs",
        )
        subparser.add_argument(
            "--save",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
        for parameter in parameters.values():
            if parameter.name not in _LOCATION_PARAMS:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Exceptions propagate, so a failure exits the process with a nonzero status."""
    options = vars(build_parser().parse_args(argv))
    entry_point, data_dir, output_dir, save_path = (
        options.pop(name) for name in ("function", "data", "output", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmbell").setLevel(logging.INFO)
    spark = build_session()
    with own_scratch(spark):
        if "output_dir" in inspect.signature(entry_point).parameters:
            result_df = entry_point(spark, data_dir, output_dir, **options)
        else:
            result_df = entry_point(
                spark,
                Warehouse(spark, data_dir, output_dir) if output_dir else data_dir,
                **options,
            )
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(truncate=60)
