"""Batch commands that build, refresh or repair tables."""

import logging
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.cli.options import (
    BRONZE_OPTION,
    GAP_OPTION,
    LENGTH_OPTION,
    LINES_OPTION,
    LOG_OPTION,
    RAW_OPTION,
    REPORT_OPTIONS,
    ROOT_OPTION,
    TABLE_OPTION,
    TOPIC_OPTION,
    command,
    duration,
    instant,
    report_check_results,
    log,
    option,
    past_day,
    path,
    report,
    yesterday,
)
from driftboard.jobs import (
    compaction,
    gap_repair,
    marts,
    publishing,
    recovery,
    silver,
    warehouse,
)
from driftboard.jobs.end_to_end import polls_to_arrivals
from driftboard.jobs.file_load import FAILED, FileLoader
from driftboard.jobs.incremental import RECHECK_LOOKBACK, IncrementalWarehouse
from driftboard.operators.loads import LOADER_TIMEZONE
from driftboard.sources import parquet, schemas

logger = logging.getLogger(__name__)

ARRIVALS = path("--arrivals", "stored arrivals table")


def _read_arrivals(spark: SparkSession, args: Namespace) -> DataFrame:
    return parquet.read(spark, args.arrivals, schemas.ARRIVAL_TRIP)


@command(
    TOPIC_OPTION,
    path("--polls", "Parquet table of API responses"),
    LOG_OPTION,
    path("--rejects", "folder for what can't become a message"),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Convert a batch of polled API responses to messages and publish them to a log."""
    schema = (
        schemas.MODE_POLL if args.topic == schemas.STATUS.topic else schemas.LINE_POLL
    )
    publishing.publish(
        parquet.read(spark, args.polls, schema), args.topic, args.log, args.rejects
    )


@command(BRONZE_OPTION, TABLE_OPTION, GAP_OPTION)
def rebuild_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the arrivals table with a full rebuild from bronze."""
    bronze_df = parquet.read(spark, args.bronze, schemas.ARRIVAL.fields)
    silver.rebuild_arrivals(bronze_df, args.table, args.gap)


@command(ARRIVALS, TABLE_OPTION, LENGTH_OPTION)
def publish_windows(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the reliability windows from the arrivals table, unless arrivals would be lost."""
    silver.publish_windows(_read_arrivals(spark, args), args.table, args.length)


@command(LOG_OPTION, ROOT_OPTION)
def log_to_windows(spark: SparkSession, args: Namespace) -> None:
    """Refresh bronze, arrivals and reliability windows from the arrival log."""
    silver.log_to_windows(spark, args.log, args.root)


@command(ARRIVALS, LINES_OPTION, ROOT_OPTION, *REPORT_OPTIONS)
def publish_marts(spark: SparkSession, args: Namespace) -> int:
    """Overwrite the window, hourly and daily marts; fail if their totals do not reconcile."""
    lines_df = warehouse.read_lines_csv(spark, args.lines)
    totals_df = marts.publish_summaries(
        _read_arrivals(spark, args), lines_df, args.root
    )
    return report_check_results(totals_df, ~F.col("conserved"), args, "day", "summary")


@command(ARRIVALS, log("--status-log", "status log"), ROOT_OPTION)
def publish_lead_times(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the status history and disruption detection lead time tables."""
    status_history_df = marts.publish_status_history(
        args.status_log.read(spark), args.root
    )
    marts.publish_lead_times(_read_arrivals(spark, args), status_history_df, args.root)


@command(ROOT_OPTION)
def build_warehouse_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse arrivals table from the predictions written by build-warehouse."""
    warehouse.build_arrivals(spark.read.parquet(f"{args.root}/predictions"), args.root)


@command(
    RAW_OPTION,
    ROOT_OPTION,
    option("--run-date", "last load date; by default yesterday", type=past_day),
    option(
        "--recheck",
        "how far back to look for late loads",
        type=duration,
        default=RECHECK_LOOKBACK,
    ),
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge each day's new loads into predictions, arrivals and the daily mart, oldest first."""
    run_date = args.run_date or yesterday()
    incremental_warehouse = IncrementalWarehouse(
        spark.read.parquet(args.raw), args.root
    )
    processed_dates = incremental_warehouse.catch_up(run_date, args.recheck)
    logger.info("%d load dates taken in, up to %s", len(processed_dates), run_date)


@command(
    RAW_OPTION,
    TABLE_OPTION,
    option("--zone", "zone of the wrong stamps", default=LOADER_TIMEZONE),
    *REPORT_OPTIONS,
)
def repair_clock(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the raw table, correcting load timestamps recorded in local time."""
    loads_df = warehouse.repair_load_timestamps(
        spark.read.parquet(args.raw), args.table, args.zone
    )
    report(loads_df.filter("shifted").orderBy("stored_loaded_at"), args)


@command(
    TOPIC_OPTION,
    BRONZE_OPTION,
    TABLE_OPTION,
    option("--since", "first day to look at", type=date.fromisoformat),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Maintain a compacted copy of bronze, rewriting only the hourly partitions that changed."""
    message_kind = schemas.MESSAGE_KINDS[args.topic]
    compaction.compact(spark, args.bronze, args.table, message_kind, args.since)


@command(
    TOPIC_OPTION,
    LOG_OPTION,
    TABLE_OPTION,
    path("--set-aside", "table for what can't be replayed"),
    option("--since", "spare hours that begin earlier", type=instant),
    *REPORT_OPTIONS,
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the hourly partitions of a compacted bronze table that the retained log covers."""
    message_kind = schemas.MESSAGE_KINDS[args.topic]
    partitions_df = recovery.replay(
        spark, args.log, args.table, args.set_aside, message_kind, args.since
    )
    report(partitions_df.filter("replaced").orderBy("date", "hour"), args)


@command(
    TOPIC_OPTION,
    BRONZE_OPTION,
    TABLE_OPTION,
    path("--orphans", "table that lists the orphan files"),
    *REPORT_OPTIONS,
)
def audit_orphans(spark: SparkSession, args: Namespace) -> None:
    """List orphan files left in bronze by aborted batches, and publish a copy without them."""
    message_kind = schemas.MESSAGE_KINDS[args.topic]
    partitions_df = recovery.audit_orphans(
        spark, args.bronze, args.table, args.orphans, message_kind
    )
    report(partitions_df.filter("has_orphans").orderBy("date", "hour"), args)


@command(BRONZE_OPTION, ROOT_OPTION, *REPORT_OPTIONS)
def load_files(spark: SparkSession, args: Namespace) -> int:
    """Load new bronze files and record the load history; fail if any file is unreadable."""
    attempts_df = FileLoader(spark, args.bronze, args.root).run()
    return report_check_results(
        attempts_df, F.col("status") == FAILED, args, "status", "file_name"
    )


@command(LOG_OPTION, RAW_OPTION, *REPORT_OPTIONS)
def repair_gaps(spark: SparkSession, args: Namespace) -> None:
    """Backfill messages missing from a raw table using the retained log."""
    report(gap_repair.repair_gaps(args.log.read(spark), args.raw).appended, args)


@command(
    path("--polls", "Parquet table of prediction responses"),
    ROOT_OPTION,
    *REPORT_OPTIONS,
)
def polls_to_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Process new responses end to end (log, bronze, raw, arrivals) and compare the counts."""
    responses_df = parquet.read(spark, args.polls, schemas.LINE_POLL)
    report(polls_to_arrivals(responses_df, args.root).orderBy("line_id"), args)


COMMANDS = (
    publish,
    rebuild_arrivals,
    publish_windows,
    log_to_windows,
    publish_marts,
    publish_lead_times,
    build_warehouse_arrivals,
    refresh,
    repair_clock,
    compact,
    replay,
    audit_orphans,
    load_files,
    repair_gaps,
    polls_to_warehouse,
)
