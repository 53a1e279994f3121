"""Command-line interface: ``coverlens JOB FOLDER [options]``.

Each job is a subcommand whose keyword parameters are exposed as options. Config dataclass
fields become options too, so ``--horizon 12`` sets the horizon of a job's ``ForecastSetup``.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from functools import partial
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from coverlens.plans.catalogue import JOBS
from coverlens.session import build_session
from coverlens.sources.csv_files import UTF8_CSV
from coverlens.sources.releases import NamedTables
from coverlens.sources.storage import Folder, publish_table
from coverlens.workspace import delete_materialized_tables


def _parse(kind: Any, text: str) -> Any:
    """Parse ``text`` as type ``kind``. Lists are comma-separated and nested values are JSON."""
    origin = get_origin(kind)
    type_args = get_args(kind)
    if origin is UnionType:
        return (
            None
            if text.lower() == "none" and NoneType in type_args
            else _parse(type_args[0], text)
        )
    if origin is Sequence and is_dataclass(type_args[0]):
        return tuple(type_args[0](**kwargs) for kwargs in json.loads(text))
    if origin is Sequence:
        return tuple(_parse(type_args[0], item) for item in text.split(",") if item)
    if origin is Mapping:
        return json.loads(text)
    if kind is bool:
        return ["false", "true"].index(text.lower()) == 1
    return date.fromisoformat(text) if kind is date else kind(text)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def _options(job: Callable) -> dict[str, tuple[Any, Any]]:
    """Map each option to its type and default. Config fields with the same name share an option."""
    options = {}
    for param in _get_job_parameters(job):
        if is_dataclass(config := param.default):
            options |= {
                f.name: (f.type, getattr(config, f.name)) for f in fields(config)
            }
        else:
            options[param.name] = param.annotation, param.default
    return options


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    parse = partial(_parse, kind)
    parse.__name__ = name
    if isinstance(default, tuple):
        default = ",".join(map(str, default))
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=parse,
        default=argparse.SUPPRESS,
        help=f"default: {default}",
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="coverlens", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder that the job reads")
        subparser.add_argument(
            "--save", metavar="DIR", help="publish the result as a table in DIR"
        )
        subparser.add_argument(
            "--save-as", metavar="NAME", help="keep versions there, under a name"
        )
        subparser.add_argument(
            "--save-csv", action="store_true", help="as CSV instead of Parquet"
        )
        for option, (kind, default) in _options(job).items():
            _add_option(subparser, option, kind, default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments and save its result if requested."""
    job, arg_values, job_kwargs = args.job, vars(args), {}
    for param in _get_job_parameters(job):
        if is_dataclass(param.default):
            overrides = {
                f.name: arg_values[f.name]
                for f in fields(param.default)
                if f.name in arg_values
            }
            job_kwargs[param.name] = replace(param.default, **overrides)
        elif param.name in arg_values:
            job_kwargs[param.name] = arg_values[param.name]
    if not args.save and (args.save_as or args.save_csv):
        raise ValueError("Name the folder to save in with --save.")
    result = job(spark, args.folder, **job_kwargs)
    return _save_result(result, Folder(spark, args.save), args) if args.save else result


def _save_result(
    result: DataFrame, folder: Folder, args: argparse.Namespace
) -> DataFrame:
    table_name = args.save_as
    dialect = UTF8_CSV if args.save_csv else None
    if table_name:
        return NamedTables(folder, table_name).publish({table_name: result}, dialect)[
            table_name
        ]
    return dialect.publish(result, folder) if dialect else publish_table(result, folder)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, show the first rows of its result, and delete its intermediate tables."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("coverlens").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args).show(truncate=40)
    finally:
        delete_materialized_tables(spark)
