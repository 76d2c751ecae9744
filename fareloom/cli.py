"""Command-line interface: ``python -m fareloom <job> <source> [options]``."""

import argparse
import inspect
import json
import types
import typing
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs import JOBS, Job
from fareloom.plans.relations import Relations
from fareloom.session import get_session
from fareloom.sources.database import Database, extract_database
from fareloom.streaming.runner import TriggerConfig
from fareloom.warehouse.catalog import Warehouse

# Source argument that selects the published warehouse instead of raw tables.
PUBLISHED_SOURCE = "published"

_EXTRACT_COMMAND = "extract_database"
_FINDINGS_EXIT_CODE = 3

# Parser and metavar for each option type. Other types are parsed by their own constructor.
_ARGUMENT_PARSERS = {
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (lambda text: timedelta(minutes=float(text)), "MINUTES"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the process exit code."""
    options = build_parser().parse_args(argv)
    result = _run_job(spark or get_session(), options)
    if options.save:
        result.write.save(options.save, options.format, header=True)
    else:
        result.show(options.show, truncate=60)

    if options.strict and "status" in result.columns:
        if not result.filter("status IN ('fail', 'error')").isEmpty():
            return _FINDINGS_EXIT_CODE
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(
        "fareloom", description="Ride-hailing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    for name, job in JOBS.items():
        command = _add_command(subparsers, name, job)
        command.add_argument(
            "source",
            nargs="+",
            help=f"folders of raw tables, catalog:<namespace>, or '{PUBLISHED_SOURCE}' for the warehouse",
        )
        command.add_argument(
            "--namespace", action="append", default=[], metavar="LAYER=NAME"
        )
        for parameter in _get_job_parameters(job):
            _add_option(command, parameter)

    command = _add_command(subparsers, _EXTRACT_COMMAND, extract_database)
    command.add_argument("url", help="JDBC URL of the transactional database")
    command.add_argument(
        "--properties", type=Path, help="JSON file with connection properties"
    )
    command.add_argument("--schema")
    command.add_argument("--extracted-at", type=datetime.fromisoformat, required=True)
    command.add_argument("--output", required=True)
    return parser


def _add_command(subparsers, name: str, job: Job) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    group = command.add_argument_group("result")
    group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    group.add_argument(
        "--save", metavar="PATH", help="write the result to a new folder instead"
    )
    group.add_argument(
        "--format", choices=("parquet", "orc", "json", "csv"), default="parquet"
    )
    group.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with {_FINDINGS_EXIT_CODE} if the result has a failed check or a stale source",
    )
    return command


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "namespaces":
        return
    if parameter.annotation is TriggerConfig:
        command.add_argument(
            "--interval", help="keep running, with a batch this often: '1 minute'"
        )
        command.add_argument("--files-per-batch", type=int)
        command.add_argument(
            "--rows-per-step", type=int, default=TriggerConfig.rows_per_step
        )
        return

    value_type = parameter.annotation
    origin = typing.get_origin(parameter.annotation)
    if origin in (types.UnionType, Sequence):
        value_type = typing.get_args(value_type)[0]
    value_parser, metavar = _ARGUMENT_PARSERS.get(value_type, (value_type, None))
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=value_parser,
        metavar=metavar,
        nargs="*" if origin is Sequence else None,
        default=parameter.default,
        help=None if origin else "default: %(default)s",
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.job == _EXTRACT_COMMAND:
        properties = (
            json.loads(options.properties.read_text()) if options.properties else {}
        )
        database = Database(options.url, properties, options.schema)
        return extract_database(spark, database, options.extracted_at, options.output)

    job_args = {
        **vars(options),
        "namespaces": dict(pair.split("=", 1) for pair in options.namespace),
    }
    if "interval" in job_args:
        job_args["pace"] = TriggerConfig(
            options.interval, options.files_per_batch, options.rows_per_step
        )
    if options.source == [PUBLISHED_SOURCE]:
        source = Warehouse(spark, job_args["namespaces"])
    else:
        source = Relations(spark, *options.source)
    job = JOBS[options.job]
    return job(
        spark,
        source,
        **{param.name: job_args[param.name] for param in _get_job_parameters(job)},
    )
