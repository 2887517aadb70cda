"""Command-line interface for text corpora: each step reads a Parquet table and writes a new one.

A step's help text comes from its docstring, and its options come from its parameters.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from playledger.llm.steps import STEPS
from playledger.session import build_session
from playledger.sources.files import Location

# Keyword arguments for ``add_argument``, keyed by step parameter name.
_OPTIONS = {
    "labels": {
        "help": "Parquet table of doc_id with the labels quality and toxic, 0 or 1"
    },
    "threshold": {"type": float, "help": "from 0 to 1 (%(default)s)"},
    "width": {"type": int, "help": "words in a shingle (%(default)s)"},
    "window": {"type": int, "help": "words in the shortest repeat (%(default)s)"},
    "length": {"type": int, "help": "bytes in the shortest repeat (%(default)s)"},
    "weights": {
        "type": json.loads,
        "help": 'by source, in JSON: {"web": 3, "books": 1}',
    },
    "budget": {
        "type": float,
        "help": "words of the mix per word of the table (%(default)s)",
    },
    "epochs": {"type": int, "help": "most uses of one document (%(default)s)"},
    "seed": {"type": int, "help": "picks the shuffled order (%(default)s)"},
    "record_column": {"help": "column of chat records, as JSON text or structs"},
    "rank_file": {
        "help": "the vocabulary; by default the one in the folder TOKENIZER_DIR"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    # Fail fast: Spark only checks the output path on write, after most of the step has run.
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    step_kwargs = {
        param.name: vars(args)[param.name] for param in _get_step_parameters(args.step)
    }
    args.step(spark.read.parquet(args.input), **step_kwargs).write.parquet(args.output)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m playledger.llm", description="Prepare a corpus."
    )
    subparsers = parser.add_subparsers(metavar="STEP", required=True)
    for step in STEPS:
        doc = inspect.getdoc(step)
        subparser = subparsers.add_parser(
            step.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(step=step)
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument("output", help="new folder to write the result to")
        for param in _get_step_parameters(step):
            flag = "--" + param.name.replace("_", "-")
            required = param.default is param.empty
            option_kwargs = _OPTIONS[param.name]
            subparser.add_argument(
                flag, default=param.default, required=required, **option_kwargs
            )
        subparser.add_argument(
            "--master", help="Spark master; spark-submit sets it otherwise"
        )
    return parser


def _get_step_parameters(step: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(step).parameters.values())[1:]
