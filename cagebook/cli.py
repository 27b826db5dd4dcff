"""Command-line interface: ``python -m cagebook <job> <source> [--out FOLDER] [options]``."""

import argparse
import inspect
import logging
import os
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from cagebook.catalog import JOBS, Job
from cagebook.session import cluster_session, local_session
from cagebook.sinks.output import Output

# Results are sorted by whichever of these columns they contain.
_ORDINAL_COLUMNS = {"cohort", "pattern", "rank_no", "spelling_no"}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


class _KeyValueAction(argparse.Action):
    """Parse ``KEY=VALUE`` arguments into a dict, preserving their order."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes words of the form KEY=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if get_origin(annotation) is UnionType:
        return _get_argparse_kwargs(
            next(member for member in get_args(annotation) if member is not NoneType)
        )
    if get_origin(annotation) is Sequence:
        return _get_argparse_kwargs(get_args(annotation)[0]) | {"nargs": "*"}
    if get_origin(annotation) is Mapping:
        return {"action": _KeyValueAction, "nargs": "*", "metavar": "KEY=VALUE"}
    if get_origin(annotation) is tuple:
        return _get_argparse_kwargs(get_args(annotation)[0]) | {
            "nargs": len(get_args(annotation))
        }
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as flags."""
    parser = argparse.ArgumentParser(
        prog="cagebook", description="Run a job on colony records."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="folder of input tables or files")
        subparser.add_argument(
            "--out", help="folder to write to; without it, first rows are shown"
        )
        subparser.add_argument(
            "--report-date",
            default=date.today(),
            help="date in report names",
            **_get_argparse_kwargs(date),
        )
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(option.annotation),
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job. If it has no outputs of its own, write its result as a report."""
    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    out = Output(args.out, args.report_date) if args.out else None
    if out and "out" in inspect.signature(job).parameters:
        job(spark, args.source, out, **options)
        return

    result_df = job(spark, args.source, **options)
    if sort_columns := [
        column for column in result_df.columns if column in _ORDINAL_COLUMNS
    ]:
        result_df = result_df.sort(*sort_columns)
    if out:
        out.report(args.job, result_df)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cagebook").setLevel(logging.INFO)
    # spark-submit launches the JVM itself and passes the gateway port to Python in this variable.
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    session_factory = cluster_session if is_spark_submit else local_session
    with session_factory(f"cagebook {args.job}") as spark:
        run(spark, args)
