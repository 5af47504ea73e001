"""Streaming deduplication of predictions and daily statuses, emitting new rows immediately."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from driftboard import rules
from driftboard.functions.times import interval, utc_date
from driftboard.operators.messages import parse_messages_of_kind
from driftboard.sources import parquet, schemas
from driftboard.sources.message_log import MessageLog
from driftboard.sources.staged import DAY_COLUMN, append_unseen
from driftboard.streaming.bronze import LANDING_PACE
from driftboard.streaming.ordering import OrderedFeed
from driftboard.streaming.runner import (
    Pace,
    RunningStream,
    append_to_table,
    for_each_batch,
    finish,
)
from driftboard.streaming.silver import SILVER_PACE

_PREDICTION_DETAIL_COLUMNS = (
    "ingested_at",
    "platform_name",
    "time_to_station",
    "expected_arrival",
)
PREDICTION_SCHEMA = StructType(
    [
        schemas.ARRIVAL.fields[name]
        for name in (*rules.PREDICTION_KEY, *_PREDICTION_DETAIL_COLUMNS)
    ]
)
DEDUPED_STATUS_SCHEMA = schemas.build_struct(
    schemas.build_struct(day=DateType()),
    schemas.STATUS.payload,
    msg_offset=schemas.BIGINT,
    event_ts=schemas.TIMESTAMP,
)


def one_per_prediction(rows: DataFrame) -> DataFrame:
    """Deduplicate on the prediction key, keeping an arbitrary row per key (batch or streaming)."""
    return rows.dropDuplicates(list(reversed(rules.PREDICTION_KEY)))


@dataclass(frozen=True)
class PredictionDedupeStream:
    """Appends deduplicated predictions to ``table``, evicting state older than the watermark."""

    spark: SparkSession
    bronze: str
    table: str
    checkpoint: str
    delay: timedelta = rules.WATERMARK_DELAY

    def run(self, pace: Pace = SILVER_PACE) -> RunningStream:
        """Run the stream until it terminates, resuming from its checkpoint."""
        # Only batch queries deduplicate before the shuffle, so pre-deduplicate to shrink hot keys.
        feed = OrderedFeed(
            self.spark, self.bronze, self.checkpoint, thin=one_per_prediction
        )
        return feed.run(self._start, pace)

    def read(self) -> DataFrame:
        """Return the predictions written so far."""
        return parquet.read_or_empty(self.spark, self.table, PREDICTION_SCHEMA)

    def _start(self, rows: DataFrame, pace: Pace) -> RunningStream:
        predictions = one_per_prediction(
            rows.withWatermark("event_ts", interval(self.delay))
        )
        predictions = predictions.select(*PREDICTION_SCHEMA.names)
        return append_to_table(
            "predictions", predictions, self.table, self.checkpoint, pace
        )


@dataclass(frozen=True)
class StatusDedupeStream:
    """Appends status messages to ``table``, deduplicated by payload and UTC send date.

    Each batch is deduplicated against the target table, reading only the dates in that batch. No
    state is held for past days, and records are never dropped for being late.
    """

    spark: SparkSession
    log: MessageLog
    table: str
    checkpoint: str

    def run(self, pace: Pace = LANDING_PACE) -> RunningStream:
        """Run the stream until it terminates, resuming from its checkpoint."""
        payload_columns = schemas.STATUS.payload.names
        records = self.log.read_stream(self.spark, pace.max_records)
        statuses = parse_messages_of_kind(records, schemas.STATUS, payload_columns)
        dated_df = statuses.withColumn(DAY_COLUMN, utc_date("msg_ts")).select(
            *DEDUPED_STATUS_SCHEMA.names
        )
        stream = for_each_batch(
            "status_contents",
            dated_df,
            lambda batch_df, _: append_unseen(batch_df, self.table, payload_columns),
            self.checkpoint,
            pace,
            condense=lambda batch_df: batch_df.dropDuplicates(
                [DAY_COLUMN, *payload_columns]
            ),
        )
        return finish(stream)

    def read(self) -> DataFrame:
        """Return the status messages written so far."""
        return parquet.read_or_empty(self.spark, self.table, DEDUPED_STATUS_SCHEMA)
