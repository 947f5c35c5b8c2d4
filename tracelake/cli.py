"""Command-line interface: `python -m tracelake JOB --data-dir DIR [--out-dir DIR]`."""

from __future__ import annotations

import argparse
import inspect
import signal
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tracelake.plans.definitions import Job, get_all_jobs
from tracelake.session import DEDICATED_SETTINGS, scratch_space
from tracelake.sources.store import Table
from tracelake.streaming.job import Live

_DIR_OPTION_HELP = {
    "data_dir": "folder that holds the input tables",
    "out_dir": "folder for the job's tables; name the same one again to resume or rerun",
    "state_dir": "folder for the stream's progress, if not inside the output folder",
}


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter after the Spark session, plus `--save`."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        if name == "live":
            parser.add_argument(
                flag,
                nargs="?",
                type=Live,
                const=Live(),
                metavar="EVERY",
                help="keep running until interrupted",
            )
        elif name in _DIR_OPTION_HELP:
            parser.add_argument(
                flag, required=name != "state_dir", help=_DIR_OPTION_HELP[name]
            )
        elif isinstance(parameter.default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            parser.add_argument(
                flag,
                type=type(parameter.default),
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--save",
        metavar="TABLE_DIR",
        help="store the result as a table instead of showing its start",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracelake", description="Distributed-trace analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        _add_options(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(_build_parser().parse_args(argv))
    job, save_path = args.pop("job"), args.pop("save")
    spark = (
        SparkSession.builder.appName(f"tracelake {job.__name__}")
        .config(map=DEDICATED_SETTINGS)
        .getOrCreate()
    )
    if live_config := args.get("live"):
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: live_config.stop.set())
    with scratch_space():
        result_df = job(spark, **args)
        if save_path:
            Table(spark, save_path).write(result_df)
        else:
            result_df.show(truncate=40)
