"""Helpers to start named streaming queries, configure their triggers and await termination."""

import json
import logging
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import takewhile

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from driftboard.functions.times import interval
from driftboard.session import applied
from driftboard.sources import parquet
from driftboard.streaming.progress import BatchRecord, get_observed_counts
from driftboard.streaming.settings import stream_defaults

logger = logging.getLogger(__name__)

_POLL_INTERVAL_S = 0.2


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a stream.

    Without an ``interval`` the stream processes all available input and then stops. ``max_records``
    limits batches from a message log, and ``max_files`` limits batches from a file source.
    """

    interval: timedelta | None = None
    max_records: int | None = None
    max_files: int | None = None

    def once(self) -> "Pace":
        """Return a copy that uses the ``availableNow`` trigger with the same batch size limits."""
        return replace(self, interval=None)


# Start the next batch as soon as there is input.
EAGER_TRIGGER = Pace(interval=timedelta(0))


class RunningStream:
    """A started streaming query that persists batch metrics and warns about dropped late rows.

    ``totals`` accumulates this run's ``n_input``, ``n_dropped`` and observed counts.
    ``file_settings`` stay applied to the session until :meth:`stop`, because file sources and sinks
    read the session config in every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        writer: DataStreamWriter,
        checkpoint: str,
        pace: Pace,
        file_settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.checkpoint = checkpoint
        self.totals: Counter[str] = Counter()
        self.last_batch: BatchRecord | None = None
        if pace.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval(pace.interval))
        # Active query names must be unique per session, even when one job runs for two tables.
        writer = writer.queryName(f"{name}_{zlib.crc32(checkpoint.encode()):08x}")
        with ExitStack() as stack, stream_defaults(spark, checkpoint):
            stack.enter_context(applied(spark, file_settings or {}))
            self.query = writer.option("checkpointLocation", checkpoint).start()
            self._held_settings = stack.pop_all()

    def has_ended(self) -> bool:
        """Wait briefly and return whether the stream has terminated, raising if it failed."""
        with self._watching():
            return self.query.awaitTermination(_POLL_INTERVAL_S)

    def catch_up(self) -> None:
        """Block until the stream has processed all input available before this call."""
        with self._watching():
            # The first call can return early if a trigger listed its input before new data arrived.
            self.query.processAllAvailable()
            self.query.processAllAvailable()
        if not self.query.isActive:
            raise RuntimeError(
                f"the stream {self.name} was stopped before it had caught up"
            )

    def stop(self) -> None:
        """Stop the stream; it can be resumed from its checkpoint."""
        with self._held_settings:
            self.query.stop()
        self._record_batches()
        if "n_written" in self.totals:
            counts = (
                self.totals[name] for name in ("n_input", "n_written", "n_dropped")
            )
            logger.info("%s read %d rows, wrote %d and dropped %d", self.name, *counts)

    @contextmanager
    def _watching(self) -> Iterator[None]:
        try:
            yield
        except StreamingQueryException as error:
            error.add_note(f"The stream {self.name} failed.")
            raise
        finally:
            self._record_batches()

    def _record_batches(self) -> None:
        last_batch_id = self.last_batch.batch_id if self.last_batch else -1
        # The public recentProgress converts all 100 reports field by field, too slowly for polling.
        newest_first = (
            json.loads(p.json()) for p in reversed(self.query._jsq.recentProgress())
        )
        for progress in reversed(
            list(takewhile(lambda p: p["batchId"] > last_batch_id, newest_first))
        ):
            if "addBatch" in progress["durationMs"]:
                self.last_batch = batch = BatchRecord.of(self.name, progress)
                batch.store(self.spark, self.checkpoint)
                counts = get_observed_counts(progress) | {"n_input": batch.n_input}
                self.totals.update(counts, n_dropped=batch.n_dropped)
                if batch.n_dropped:
                    logger.warning(
                        "%s dropped %d late rows", self.name, batch.n_dropped
                    )


def append_to_table(
    name: str,
    df: DataFrame,
    path: str,
    checkpoint: str,
    pace: Pace,
    partition_by: Sequence[str] = (),
    file_settings: Mapping[str, str] | None = None,
    **writer_options: str,
) -> RunningStream:
    """Append a stream to a Parquet table, whose commit log provides exactly-once semantics."""
    writer = (
        _build_observed_writer(df)
        .format("parquet")
        .options(path=path, **writer_options)
    )
    writer = writer.partitionBy(*partition_by)
    return RunningStream(df.sparkSession, name, writer, checkpoint, pace, file_settings)


def for_each_batch(
    name: str,
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: Pace,
    mode: str = "append",
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> RunningStream:
    """Pass each non-empty micro-batch to ``handler``, which must be idempotent.

    The batch is materialised first, after applying ``condense`` if given. The upstream plan then
    runs only once, even if ``handler`` reads the batch repeatedly or an executor is lost.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reduced_df = condense(batch_df) if condense else batch_df
        materialised_df = parquet.overwrite_table(reduced_df, f"{checkpoint}/batch")
        if not materialised_df.isEmpty():
            handler(materialised_df, batch_id)

    writer = _build_observed_writer(df).outputMode(mode).foreachBatch(process_batch)
    return RunningStream(df.sparkSession, name, writer, checkpoint, pace)


def await_streams(*streams: RunningStream) -> None:
    """Block until all streams terminate. If one fails, stop the others and raise its error."""
    with stopping(*streams):
        active_streams = list(streams)
        while active_streams:
            active_streams = [
                stream for stream in active_streams if not stream.has_ended()
            ]


def finish(stream: RunningStream) -> RunningStream:
    """Block until the stream terminates, then return it."""
    await_streams(stream)
    return stream


@contextmanager
def stopping(*streams: RunningStream) -> Iterator[None]:
    """Stop the streams on exit, even if the block raises an exception."""
    try:
        yield
    finally:
        for stream in streams:
            stream.stop()


def _build_observed_writer(df: DataFrame) -> DataStreamWriter:
    return df.observe("output", F.count("*").alias("n_written")).writeStream
