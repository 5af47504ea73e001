"""Commands that run a streaming query until it is stopped or has processed all available data."""

import argparse
from argparse import Namespace

from pyspark.sql import SparkSession

from driftboard import rules
from driftboard.cli.options import (
    BRONZE_OPTION,
    GAP_OPTION,
    LENGTH_OPTION,
    LOG_OPTION,
    TABLE_OPTION,
    TOPIC_OPTION,
    Option,
    command,
    duration,
    log,
    option,
    path,
)
from driftboard.sources.schemas import MESSAGE_KINDS
from driftboard.streaming.alerts import ALERTING_TRIGGER, AlertStream
from driftboard.streaming.bronze import (
    LANDING_PACE,
    LOADING_PACE,
    BronzeLanding,
    RawLoad,
)
from driftboard.streaming.dashboards import (
    MONITORING_TRIGGER,
    CurrentStatusStream,
    FeedQualityStream,
    LineScoreStream,
)
from driftboard.streaming.dedupe import PredictionDedupeStream, StatusDedupeStream
from driftboard.streaming.runner import Pace, await_streams
from driftboard.streaming.silver import SILVER_PACE, ArrivalStream, WindowStream

CHECKPOINT_OPTION = path(
    "--checkpoint", "folder for the stream's progress; each table needs its own"
)
DELAY_OPTION = option(
    "--delay", "watermark delay", type=duration, default=rules.WATERMARK_DELAY
)


def _stream_options(defaults: Pace) -> Option:
    """Define the common streaming options: output table, checkpoint, trigger and rate limits."""

    def add_options(parser: argparse.ArgumentParser) -> None:
        TABLE_OPTION(parser)
        CHECKPOINT_OPTION(parser)
        trigger_group = parser.add_mutually_exclusive_group()
        option(
            "--every", "time between batches", type=duration, default=defaults.interval
        )(trigger_group)
        trigger_group.add_argument(
            "--once", "--backlog", action="store_true", help="catch up, then stop"
        )
        option(
            "--max-records", "records a batch", type=int, default=defaults.max_records
        )(parser)
        option(
            "--max-files", "bronze files a batch", type=int, default=defaults.max_files
        )(parser)

    return add_options


def get_trigger_settings(args: Namespace) -> Pace:
    """Build the trigger settings and rate limits from the parsed arguments."""
    settings = Pace(args.every, args.max_records, args.max_files)
    return settings.once() if args.once else settings


@command(
    TOPIC_OPTION,
    LOG_OPTION,
    path("--quarantine", "folder for unreadable records"),
    _stream_options(LANDING_PACE),
)
def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest a message log into a bronze table partitioned by hour; quarantine malformed records."""
    message_kind = MESSAGE_KINDS[args.topic]
    stream = BronzeLanding(
        spark, args.log, message_kind, args.table, args.quarantine, args.checkpoint
    )
    stream.run(get_trigger_settings(args))


@command(BRONZE_OPTION, _stream_options(LOADING_PACE))
def load_raw(spark: SparkSession, args: Namespace) -> None:
    """Load each bronze file once into the warehouse's schemaless raw table."""
    await_streams(
        RawLoad(spark, args.bronze, args.table, args.checkpoint).start(
            get_trigger_settings(args)
        )
    )


@command(BRONZE_OPTION, _stream_options(SILVER_PACE), DELAY_OPTION, GAP_OPTION)
def stream_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Append each train arrival to a table once the watermark has finalised it."""
    stream = ArrivalStream(
        spark, args.bronze, args.table, args.checkpoint, args.delay, args.gap
    )
    stream.run(get_trigger_settings(args))


@command(BRONZE_OPTION, TABLE_OPTION, CHECKPOINT_OPTION, DELAY_OPTION, GAP_OPTION)
def drain_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Flush pending arrivals from the state of a stopped arrivals stream."""
    ArrivalStream(
        spark, args.bronze, args.table, args.checkpoint, args.delay, args.gap
    ).drain()


@command(
    BRONZE_OPTION, _stream_options(SILVER_PACE), DELAY_OPTION, GAP_OPTION, LENGTH_OPTION
)
def stream_windows(spark: SparkSession, args: Namespace) -> None:
    """Append each reliability window to a table as soon as it is final."""
    durations = args.delay, args.gap, args.length
    stream = WindowStream(spark, args.bronze, args.table, args.checkpoint, *durations)
    stream.run(get_trigger_settings(args))


@command(BRONZE_OPTION, _stream_options(SILVER_PACE), DELAY_OPTION)
def stream_predictions(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate predictions across polls and append them to a table."""
    stream = PredictionDedupeStream(
        spark, args.bronze, args.table, args.checkpoint, args.delay
    )
    stream.run(get_trigger_settings(args))


@command(BRONZE_OPTION, _stream_options(SILVER_PACE))
def stream_line_scores(spark: SparkSession, args: Namespace) -> None:
    """Maintain each line's on-time score over its latest hour of data."""
    stream = LineScoreStream(spark, args.bronze, args.table, args.checkpoint)
    stream.run(get_trigger_settings(args))


@command(LOG_OPTION, _stream_options(LANDING_PACE))
def stream_status_contents(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate status messages by content, emitting each once per day."""
    stream = StatusDedupeStream(spark, args.log, args.table, args.checkpoint)
    stream.run(get_trigger_settings(args))


@command(LOG_OPTION, _stream_options(MONITORING_TRIGGER))
def stream_current_status(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest reported status for each line."""
    stream = CurrentStatusStream(spark, args.log, args.table, args.checkpoint)
    stream.run(get_trigger_settings(args))


@command(LOG_OPTION, _stream_options(MONITORING_TRIGGER))
def stream_feed_quality(spark: SparkSession, args: Namespace) -> None:
    """Count valid, invalid and stale arrival log records in five-minute windows."""
    stream = FeedQualityStream(spark, args.log, args.table, args.checkpoint)
    stream.run(get_trigger_settings(args))


@command(
    BRONZE_OPTION,
    log("--status-log", "status log"),
    _stream_options(ALERTING_TRIGGER),
    option(
        "--close",
        "after catching up, decide the trains that still wait",
        action="store_true",
    ),
)
def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for each long delay on a line with no recently reported disruption."""
    stream = AlertStream(
        spark, args.bronze, args.status_log, args.table, args.checkpoint
    )
    stream.run(get_trigger_settings(args))
    if args.close:
        stream.close(get_trigger_settings(args))


COMMANDS = (
    land,
    load_raw,
    stream_arrivals,
    drain_arrivals,
    stream_windows,
    stream_predictions,
    stream_line_scores,
    stream_status_contents,
    stream_current_status,
    stream_feed_quality,
    stream_alerts,
)
