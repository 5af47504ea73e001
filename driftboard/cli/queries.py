"""Command for running a predefined query on a dataset directory."""

import argparse
from argparse import Namespace

from pyspark.sql import SparkSession

from driftboard.cli.options import REPORT_OPTIONS, command, first_line, option, report
from driftboard.plans.catalogue import get_all_plans


def _add_query_name_argument(parser: argparse.ArgumentParser) -> None:
    plans = get_all_plans()
    parser.add_argument(
        "name", choices=plans, metavar="NAME", help="one of the queries below"
    )
    help_entries = (
        f"  {name}\n      {first_line(plan.__doc__)}" for name, plan in plans.items()
    )
    parser.epilog = "\n".join(["queries:", *help_entries])
    parser.formatter_class = argparse.RawDescriptionHelpFormatter


@command(
    _add_query_name_argument,
    option("folder", "dataset folder, with one <table>.parquet each"),
    *REPORT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset directory."""
    report(get_all_plans()[args.name](spark, args.folder), args)


COMMANDS = (query,)
