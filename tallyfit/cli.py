"""Command-line interface: ``python -m tallyfit <job> <arguments>``.

Each job is a plain function whose subcommand is generated from its signature. Required parameters
become positional arguments, and parameters with defaults become options.
"""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfit.plans import (
    advertising,
    bikes,
    cards,
    flowers,
    log_files,
    logs,
    mail,
    points,
    posts,
)
from tallyfit.session import LOCAL_SETTINGS, build_session
from tallyfit.sources.tables import write_table
from tallyfit.streaming import logs as log_streams
from tallyfit.streaming import models as model_streams

JOB_MODULES = (log_files, logs, advertising, bikes, cards, mail, posts, points, flowers)

# Maps each streaming job to its source reader.
STREAMS = {
    log_streams.stream_log_ingest: log_streams.read_log_inbox,
    log_streams.stream_hourly_status: log_streams.read_log_inbox,
    log_streams.stream_host_totals: log_streams.read_log_inbox,
    log_streams.stream_daily_unique_hosts: log_streams.read_log_inbox,
    log_streams.stream_error_alerts: log_streams.read_log_inbox,
    model_streams.stream_post_scoring: model_streams.read_post_inbox,
    model_streams.stream_regression_refresh: model_streams.read_market_inbox,
}


def get_jobs() -> list[Callable]:
    """Return all batch and streaming jobs."""
    return [*get_public_functions(*JOB_MODULES), *STREAMS]


def get_public_functions(*modules: types.ModuleType) -> list[Callable]:
    """Return the public functions defined in the given modules, excluding imported ones."""
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def build_parser(offered: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, defaulting to ``get_jobs()``."""
    parser = argparse.ArgumentParser(prog="tallyfit", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in offered or get_jobs():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for step in _steps(job):
            for parameter in _get_job_parameters(step):
                _add_argument(command, parameter)
        command.add_argument(
            "--save", metavar="PATH", help="store the whole result as Parquet"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=50, help="rows to print"
        )
        command.add_argument(
            "--local", action="store_true", help="tune Spark for small local data"
        )
        command.set_defaults(job=job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a parsed command and return its result, if the job has one."""
    result = spark
    for step in _steps(args.job):
        param_names = (parameter.name for parameter in _get_job_parameters(step))
        result = step(result, **{name: getattr(args, name) for name in param_names})
    return (
        write_table(result, args.save) if args.save and result is not None else result
    )


def main(argv: Sequence[str] | None = None, offered: Sequence[Callable] = ()) -> None:
    """Run the job selected on the command line and show the first rows of its result."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    settings = LOCAL_SETTINGS if args.local else None
    result = run(build_session(f"tallyfit {args.job.__name__}", settings), args)
    if result is not None:
        result.show(args.show, truncate=False)


def _steps(job: Callable) -> list[Callable]:
    """Return the functions to chain: the source reader (streaming jobs only), then the job."""
    return [STREAMS[job], job] if job in STREAMS else [job]


def _get_job_parameters(step: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(step).parameters.values())[1:]


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, options = parameter.annotation, {}
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type) is Sequence:
        arg_type, options["nargs"] = typing.get_args(arg_type)[0], "+"
    if arg_type is bool:
        options["action"] = argparse.BooleanOptionalAction
    else:
        options["type"] = date.fromisoformat if arg_type is date else arg_type

    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, **options)
    else:
        options |= {"default": parameter.default, "help": "default: %(default)s"}
        command.add_argument("--" + parameter.name.replace("_", "-"), **options)
