"""Run one of the ready-made corpus reports over a dataset folder, and store it as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from driftboard.llm.plans import REPORTS
from driftboard.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, creating a Spark session if none is provided."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser("python -m driftboard.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("dataset", help="folder that holds the tables")
    parser.add_argument("output", help="new folder for the report")
    args = parser.parse_args(argv)
    session = spark or build_session(f"driftboard {args.report}")
    reports[args.report](session, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
