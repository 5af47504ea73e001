"""Data quality and monitoring commands. Each prints its report before signalling a failure."""

from argparse import Namespace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from driftboard.cli.options import (
    BRONZE_OPTION,
    LINES_OPTION,
    LOG_OPTION,
    OK,
    RAW_OPTION,
    REPORT_OPTIONS,
    ROOT_OPTION,
    command,
    instant,
    report_check_results,
    option,
    path,
    report,
)
from driftboard.jobs import lag, warehouse
from driftboard.operators import calibration, loads, reconciliation
from driftboard.operators.data_tests import ERROR
from driftboard.sources import parquet, schemas
from driftboard.streaming import progress

DAY_OPTION = option(
    "--day", "only this UTC day, as YYYY-MM-DD", type=date.fromisoformat
)


@command(RAW_OPTION, LINES_OPTION, ROOT_OPTION, *REPORT_OPTIONS)
def build_warehouse(spark: SparkSession, args: Namespace) -> int:
    """Build and test the lines, staging and predictions tables; fail on errors, not warnings."""
    lines_df = warehouse.read_lines_csv(spark, args.lines)
    test_results_df = warehouse.build_and_test(
        spark.read.parquet(args.raw), lines_df, args.root
    )
    return report_check_results(
        test_results_df, F.col("status") == ERROR, args, "model", "test", "column_name"
    )


@command(
    RAW_OPTION,
    option("--at", "time of the check; by default now", type=instant),
    *REPORT_OPTIONS
)
def check_freshness(spark: SparkSession, args: Namespace) -> int:
    """Check warehouse freshness: warn after 30 minutes without a load, fail after two hours."""
    freshness_df = loads.check_freshness_at(
        spark.read.parquet(args.raw), args.at or datetime.now(timezone.utc)
    )
    return report_check_results(
        freshness_df, F.col("status") == ERROR, args, "checked_at"
    )


@command(LOG_OPTION, RAW_OPTION, DAY_OPTION, *REPORT_OPTIONS)
def reconcile(spark: SparkSession, args: Namespace) -> int:
    """Reconcile daily log and warehouse totals for one day or all days; fail on a mismatch."""
    log_df = args.log.read(spark, args.day)
    raw_df = spark.read.parquet(args.raw)
    results_df = reconciliation.reconcile_daily_totals(log_df, raw_df, args.day)
    return report_check_results(results_df, F.col("exit_code") != OK, args, "day")


@command(LOG_OPTION, RAW_OPTION, DAY_OPTION, *REPORT_OPTIONS)
def reconcile_hours(spark: SparkSession, args: Namespace) -> None:
    """Compare hourly log message counts with warehouse row counts."""
    log_df = args.log.read(spark, args.day)
    raw_df = spark.read.parquet(args.raw)
    report(
        reconciliation.reconcile_by_hour(log_df, raw_df, args.day).orderBy(
            "hour_start"
        ),
        args,
    )


@command(LOG_OPTION, RAW_OPTION, DAY_OPTION, *REPORT_OPTIONS)
def reconcile_messages(spark: SparkSession, args: Namespace) -> int:
    """Report valid log messages missing from the warehouse by time window; fail if any are."""
    log_df = args.log.read(spark, args.day)
    raw_df = spark.read.parquet(args.raw)
    if args.day is not None:
        # Include the next day: a message received just before midnight may be published after it.
        log_df = log_df.union(args.log.read(spark, args.day + timedelta(days=1)))
    windows_df = reconciliation.reconcile_by_message(log_df, raw_df, args.day)
    return report_check_results(
        windows_df, F.col("n_missing") > 0, args, "window_start"
    )


@command(
    RAW_OPTION,
    option("--loaded-since", "only rows loaded from then on", type=instant),
    *REPORT_OPTIONS
)
def load_latency(spark: SparkSession, args: Namespace) -> None:
    """Report warehouse load latency by ingestion hour."""
    report(loads.latency_by_hour(spark.read.parquet(args.raw), args.loaded_since), args)


@command(
    LOG_OPTION,
    path("--event-types", "table for the record count of each event type"),
    *REPORT_OPTIONS
)
def measure_lag(spark: SparkSession, args: Namespace) -> None:
    """Report the lag between event time and ingestion time in the arrival log."""
    report(lag.measure_lag(args.log.read(spark), args.event_types), args)


@command(BRONZE_OPTION, *REPORT_OPTIONS)
def explain_cutoff(spark: SparkSession, args: Namespace) -> None:
    """Report how many bronze arrivals the stream has finalised and how many remain in state."""
    bronze_df = parquet.read(spark, args.bronze, schemas.ARRIVAL.fields)
    report(calibration.stream_cutoff(bronze_df), args)


@command(
    option("checkpoints", "checkpoints of streams", nargs="+", metavar="PATH"),
    *REPORT_OPTIONS
)
def stream_progress(spark: SparkSession, args: Namespace) -> None:
    """Report each stream's rows read, written and dropped, longest batch and peak state size."""
    report(
        progress.summarise_progress(progress.read_progress(spark, *args.checkpoints)),
        args,
    )


COMMANDS = (
    build_warehouse,
    check_freshness,
    reconcile,
    reconcile_hours,
    reconcile_messages,
    load_latency,
    measure_lag,
    explain_cutoff,
    stream_progress,
)
