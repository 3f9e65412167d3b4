"""Run a batch job, a streaming job or a predefined query.

Input paths must point to a published table or plain Parquet data, unless --raw is given.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wickline.cli.commands import COMMANDS
from wickline.cli.options import OPTIONS
from wickline.runtime import session_builder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=inspect.getdoc(handler),
            description=inspect.getdoc(handler),
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, starting a session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if spark is not None:
        return args.run(spark, args) or 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    with session_builder().getOrCreate() as session:
        return args.run(session, args) or 0
