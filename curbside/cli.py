"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from curbside.plans import (
    backfill,
    days,
    demand,
    enrichment,
    explore,
    formats,
    ingest,
    landing,
    market,
    network,
    periods,
    quality,
    streams,
    zones,
)
from curbside.session import build_session

JOB_MODULES = (
    ingest,
    landing,
    quality,
    formats,
    explore,
    enrichment,
    zones,
    days,
    periods,
    market,
    network,
    demand,
    backfill,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the job modules' public functions with a ``spark`` parameter."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _periods(text: str) -> dict[str, tuple[int, int]]:
    year_ranges = {}
    for entry in text.split(","):
        match = re.fullmatch(r"(.+)=(\d{4})(?:-(\d{4}))?", entry)
        if not match or match[1] in year_ranges or match[2] > (match[3] or match[2]):
            raise argparse.ArgumentTypeError(f"{entry!r} is not a new NAME=FIRST-LAST")
        year_ranges[match[1]] = (int(match[2]), int(match[3] or match[2]))
    return year_ranges


def _get_argument_options(type_hint: object) -> dict | None:
    """Return the ``add_argument`` options for a type hint, or None if it is unsupported."""
    if get_origin(type_hint) is UnionType:
        (type_hint,) = set(get_args(type_hint)) - {NoneType}
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(type_hint) is Mapping:
        return {"type": _periods, "metavar": "NAME=FIRST-LAST,..."}
    if get_origin(type_hint) is Sequence:
        item_options = _get_argument_options(get_args(type_hint)[0])
        return item_options and {**item_options, "nargs": "+"}
    return {"type": type_hint} if type_hint in (str, int, float) else None


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "curbside", description="Trip-record analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        type_hints = get_type_hints(job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            arg_options = _get_argument_options(type_hints[parameter.name])
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            elif arg_options:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **arg_options)
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result as new Parquet table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, optionally save its result, and print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    save_path = options.pop("save")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbside").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.schema(result_df.schema).parquet(save_path)
    if show_rows:
        result_df.show(show_rows, truncate=False)
