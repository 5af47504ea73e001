"""Jobs that rebuild the arrivals table and publish reliability windows from it."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from driftboard import rules
from driftboard.functions.measures import arrival_counts, is_unattributable, total
from driftboard.functions.times import utc_date
from driftboard.jobs.conservation import CountMismatchError, require_equal
from driftboard.operators import reliability
from driftboard.operators.arrivals import arrivals_from_rows
from driftboard.operators.joins import labels, union_by_name
from driftboard.sources import parquet, schemas, storage
from driftboard.sources.message_log import MessageLog
from driftboard.sources.scratch import materialise
from driftboard.sources.staged import DAY_COLUMN, stored_days
from driftboard.streaming.bronze import (
    LANDING_PACE,
    LANDING_STREAM,
    QUARANTINE_STREAM,
    BronzeLanding,
)
from driftboard.streaming.progress import read_progress, summarise_progress
from driftboard.streaming.runner import Pace
from driftboard.streaming.silver import ARRIVALS_STREAM, SILVER_PACE, ArrivalStream

logger = logging.getLogger(__name__)


def rebuild_arrivals(
    bronze_df: DataFrame, output_path: str, trip_gap: timedelta = rules.TRIP_GAP
) -> DataFrame:
    """Overwrite the arrivals table from all bronze rows and log the unattributable row count."""
    arrivals_df = parquet.replace_table(
        arrivals_from_rows(bronze_df, trip_gap), output_path
    )
    n_unattributable = bronze_df.filter(is_unattributable()).count()
    logger.info("%d rows of unidentified trains were left out", n_unattributable)
    return arrivals_df


def publish_windows(
    arrivals: DataFrame,
    output_path: str,
    window_length: timedelta = rules.WINDOW_LENGTH,
) -> DataFrame:
    """Overwrite the window table from stored arrivals, but only if the totals reconcile."""
    windows = reliability.by_window(arrivals, window_length)
    return parquet.replace_table(
        windows, output_path, verify=partial(_validate_window_totals, arrivals)
    )


def _validate_window_totals(arrivals: DataFrame, windows: DataFrame) -> None:
    expected = tuple(arrivals.agg(*arrival_counts("n_total", "n_completed")).first())
    actual = tuple(windows.agg(total("n_total"), total("n_completed")).first())
    require_equal("arrivals and completed arrivals in the windows", expected, actual)
    logger.info("the windows account for all %d arrivals", expected[0])


class SilverChain:
    """Pipeline from the arrival log to bronze, finalised arrivals and windows under ``root``.

    Each stage reads the table written by the previous one, so an incorrect value can be traced to
    its stage. Streams resume from checkpoints, so a run's cost scales with the days it processes.
    """

    def __init__(self, spark: SparkSession, log: MessageLog, root: str):
        self.spark = spark
        self.windows = f"{root}/windows"
        self.bronze = BronzeLanding.under(root, spark, log, schemas.ARRIVAL)
        stream_paths = (
            self.bronze.table,
            f"{root}/arrivals",
            f"{root}/checkpoints/silver",
        )
        self.silver = ArrivalStream(spark, *stream_paths)

    def catch_up(
        self, bronze_pace: Pace = LANDING_PACE, silver_pace: Pace = SILVER_PACE
    ) -> None:
        """Process all available log records and reconcile row counts across the streams."""
        bronze_totals, quarantine_totals = (
            stream.totals for stream in self.bronze.run(bronze_pace.once())
        )
        # After a crash, or while the log grows, the two streams don't read the same records.
        if bronze_totals["n_input"] == quarantine_totals["n_input"]:
            n_written = bronze_totals["n_written"] + quarantine_totals["n_written"]
            require_equal(
                "log records in bronze and quarantine",
                bronze_totals["n_input"],
                n_written,
            )
        n_read = self.silver.run(silver_pace.once()).totals["n_input"]
        if n_read < bronze_totals["n_kept"]:
            raise CountMismatchError(
                f"arrivals were built from {n_read} of {bronze_totals['n_kept']} kept rows"
            )

    def publish_windows(self) -> DataFrame:
        """Overwrite windows from the last published day on, as arrivals finalise in time order."""
        marker_dir = f"{self.windows}/_published_until"
        last_published_day = max(
            map(date.fromisoformat, storage.list_dir(self.spark, marker_dir)),
            default=None,
        )
        arrivals = self.silver.read(last_published_day)
        windows = materialise(reliability.by_window(arrivals), "windows")
        _validate_window_totals(arrivals, windows)
        windows_with_day = windows.withColumn(DAY_COLUMN, utc_date("window_start"))
        parquet.replace_partitions(windows_with_day, self.windows, [DAY_COLUMN])
        # Write the marker last so that an interrupted run restarts from the same day.
        if days := stored_days(self.spark, self.windows):
            storage.touch(self.spark, f"{marker_dir}/{days[-1]}")
        return parquet.read_or_empty(
            self.spark, self.windows, schemas.RELIABILITY_WINDOW
        )

    def progress(self) -> DataFrame:
        """Return one row for each of the three streams, aggregating all its completed batches."""
        progress_df = read_progress(
            self.spark, *self.bronze.checkpoints, self.silver.checkpoint
        )
        stream_names = [LANDING_STREAM, QUARANTINE_STREAM, ARRIVALS_STREAM]
        return summarise_progress(
            union_by_name(progress_df, labels(self.spark, "stream_name", stream_names))
        )


def log_to_windows(spark: SparkSession, log: MessageLog, root: str) -> DataFrame:
    """Run a :class:`SilverChain` incrementally; idempotent when there are no new messages."""
    pipeline = SilverChain(spark, log, root)
    pipeline.catch_up()
    return pipeline.publish_windows()
