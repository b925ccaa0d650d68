"""Command-line interface: ``viewtide JOB DATA_DIR [options]``. Options are generated from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import types
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from viewtide.functions.dates import Period
from viewtide.operators.sheets import Question
from viewtide.plans import (
    anniversary,
    archive,
    catalog,
    collection,
    comments,
    daily,
    history,
    listings,
    migration,
    rankings,
    sheets,
    trends,
    videos,
    viewers,
)
from viewtide.session import build_session
from viewtide.streaming import (
    catalog_upsert,
    keyword_counts,
    latest_gains,
    stats_ingest,
)

Job = Callable[..., DataFrame]

BATCH_MODULES = (
    daily,
    collection,
    listings,
    catalog,
    archive,
    migration,
    history,
    trends,
    rankings,
    anniversary,
    videos,
    sheets,
    comments,
    viewers,
)
STREAM_MODULES = (stats_ingest, latest_gains, catalog_upsert, keyword_counts)
MODULES = (*BATCH_MODULES, *STREAM_MODULES)

_PARSERS = {date: date.fromisoformat, Period: Period.parse, Question: Question.parse}


def discover_jobs(module: types.ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = get_args(param_type)[0]
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        options["action"] = argparse.BooleanOptionalAction
    elif get_origin(param_type) is Sequence:
        (element_type,) = get_args(param_type)
        options |= {"nargs": "*", "type": _PARSERS.get(element_type, element_type)}
    else:
        options["type"] = _PARSERS.get(param_type, param_type)
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **options)


def build_parser(
    modules: Sequence[types.ModuleType] = MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each job in ``modules``."""
    parser = argparse.ArgumentParser(
        prog="viewtide", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for module in modules:
        for name, job in discover_jobs(module).items():
            description = inspect.getdoc(job).replace("``", "")
            subparser = subparsers.add_parser(
                name,
                help=description.splitlines()[0].replace("%", "%%"),
                description=description,
            )
            subparser.set_defaults(job=job)
            subparser.add_argument("data_dir", help="the folder with the input tables")
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the result as Parquet instead of showing it",
            )
            for parameter in list(
                inspect.signature(job, eval_str=True).parameters.values()
            )[2:]:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = MODULES
) -> None:
    """Run the selected job and show its first rows, or write the full result as Parquet if ``--save`` is given."""
    args = vars(build_parser(modules).parse_args(argv))
    job, save_path = args.pop("job"), args.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewtide").setLevel(logging.INFO)
    result_df = job(build_session(f"viewtide {job.__name__}"), **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
