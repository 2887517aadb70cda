"""Command-line interface with one subcommand per job, plus ``sql`` for ad hoc queries.

Help text is generated from each job's docstring and options from its keyword arguments, keeping
the CLI in sync with the library. The exit status is 1 if a table is missing or fails validation.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playledger.jobs import JOBS
from playledger.plans.maintenance import unused_folders
from playledger.quality.constraints import DataQualityError
from playledger.quality.gate import raise_if_failed, validate_warehouse
from playledger.session import build_session
from playledger.sources.views import run_sql
from playledger.streaming.changes import follow_store
from playledger.streaming.runner import StreamOptions

log = logging.getLogger(__name__)

COMMANDS = {
    **JOBS,
    "sql": run_sql,
    "follow_store": follow_store,
    "unused_folders": unused_folders,
}

# argparse settings, keyed by job parameter name.
_ARGUMENTS = {
    "source": {"help": "folder of input tables, or a store"},
    "statement": {"help": "a Spark SQL query"},
    "store_dir": {
        "help": "store to write to; without it the run is a trial that keeps nothing"
    },
    "landing_dir": {
        "help": "new folder for the JSON files; without it they are not kept"
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "time to stamp on rows, ISO-8601",
    },
    "strict": {
        "action": "store_true",
        "help": "refuse to load if any payload is damaged",
    },
    "retry_delay": {"type": float, "help": "seconds between attempts (%(default)s)"},
    "limit": {"type": int, "help": "length of each list (%(default)s)"},
    "last_day": {
        "type": date.fromisoformat,
        "help": "last day of the period, yyyy-mm-dd",
    },
    "days": {"type": int, "help": "length of the period (%(default)s)"},
    "ahead": {
        "action": "store_true",
        "help": "predict the coming days instead of a backtest",
    },
    "held_out_days": {
        "type": int,
        "help": "last days to keep from the model (%(default)s)",
    },
    "segments": {"type": int, "help": "number of segments (%(default)s)"},
    "accounts": {
        "type": int,
        "nargs": "+",
        "help": "listeners to erase; by default the unlisted",
    },
    "files_per_batch": {"type": int, "help": "most files in one micro-batch"},
    "interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    job = COMMANDS[args.command]
    try:
        result_df = job(spark, **_build_job_kwargs(job, args))
        _output_result(result_df, args)
        if job is validate_warehouse:
            raise_if_failed(result_df.first())
    except (DataQualityError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playledger", description="Run a job of the warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (%(default)s)"
        )
        subparser.add_argument(
            "--master", help="Spark master; spark-submit sets it otherwise"
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "pace":
        for stream_parameter in _get_job_parameters(StreamOptions):
            _add_argument(parser, stream_parameter)
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **_ARGUMENTS[parameter.name])
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, **_ARGUMENTS[parameter.name]
        )


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    arg_values = vars(args)
    return {
        p.name: (
            StreamOptions(**_build_job_kwargs(StreamOptions, args))
            if p.name == "pace"
            else arg_values[p.name]
        )
        for p in _get_job_parameters(job)
    }


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)
