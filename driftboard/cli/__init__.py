"""Command-line interface with one subcommand per job, for manual and scheduled runs.

Exit codes: 0 on success, 1 if a check or the job failed, and 2 on a usage error.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from driftboard.cli import checks, queries, streams, tables
from driftboard.cli.options import OK, setting
from driftboard.session import build_session

COMMANDS = (*streams.COMMANDS, *tables.COMMANDS, *checks.COMMANDS, *queries.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "driftboard", description="Transit reliability jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.run.__doc__
        )
        subparser.set_defaults(command=command)
        for add_option in command.options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("driftboard").setLevel(logging.INFO)
    if spark is None:
        spark = build_session(
            f"driftboard {args.command.name}", args.master, dict(args.conf or ())
        )
    return args.command.run(spark, args) or OK
