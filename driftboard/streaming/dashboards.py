"""Streaming jobs that maintain small dashboard tables by upserting each micro-batch."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftboard import rules
from driftboard.functions.measures import (
    arrival_counts,
    is_valid_prediction,
    is_unattributable,
    measured_delay,
)
from driftboard.functions.times import HOUR, floor_to, to_micros, shift_timestamp
from driftboard.operators.calibration import receipt_skew
from driftboard.operators.joins import join_lookup, upsert
from driftboard.operators.messages import parse_records
from driftboard.operators.status import parse_declared_statuses
from driftboard.session import applied
from driftboard.sources import schemas
from driftboard.sources.message_log import MessageLog
from driftboard.sources.schemas import BIGINT, DOUBLE, TIMESTAMP, STRING
from driftboard.sources.staged import StagedTable
from driftboard.streaming.carried import DoubleBufferedState
from driftboard.streaming.runner import Pace, RunningStream, finish, for_each_batch
from driftboard.streaming.settings import SHUFFLE_PARTITIONS_KEY
from driftboard.streaming.silver import SILVER_PACE, arrival_feed, finalised_arrivals

MONITORING_TRIGGER = Pace(interval=timedelta(seconds=30), max_records=200_000)

# Lookback window for a line's score, ending at its latest finalised arrival.
SCORING_WINDOW = HOUR

# Enough for years of five-minute windows; each extra state partition adds a task to every batch.
_WINDOW_STATE_PARTITIONS = 4

CURRENT_STATUS_SCHEMA = schemas.build_struct(
    schemas.STATUS.payload, event_ts=TIMESTAMP, msg_offset=BIGINT
)
FEED_QUALITY_SCHEMA = schemas.build_struct(
    window_start=TIMESTAMP,
    n_records=BIGINT,
    n_quarantined=BIGINT,
    n_unattributable=BIGINT,
    n_kept=BIGINT,
    n_stale=BIGINT,
)
_COUNTS_SCHEMA = schemas.build_struct(
    n_total=BIGINT, n_completed=BIGINT, n_on_time=BIGINT
)
LINE_SCORE_SCHEMA = schemas.build_struct(
    schemas.build_struct(line_id=STRING, as_of=TIMESTAMP),
    _COUNTS_SCHEMA,
    score=DOUBLE,
    avg_delay_s=DOUBLE,
)
_PARTIAL_AGGREGATE_SCHEMA = schemas.build_struct(
    _COUNTS_SCHEMA,
    n_measured=BIGINT,
    summed_s=BIGINT,
    line_id=STRING,
    last_event_seen=TIMESTAMP,
)


def _create_upsert_table(stream, schema: StructType) -> StagedTable:
    """Return the target table, staging changes in the checkpoint because they use its batch IDs."""
    return StagedTable(
        stream.spark, stream.table, f"{stream.checkpoint}/staged", schema
    )


def newest_statuses(statuses: DataFrame) -> DataFrame:
    """Return the latest status per line, breaking ties by worst severity, then highest offset."""
    severity = F.col("status_severity").cast("long")
    precedence = F.struct("event_ts", (-severity).alias("badness"), "msg_offset")
    latest_status = F.max_by(F.struct(*CURRENT_STATUS_SCHEMA.names), precedence)
    return (
        statuses.groupBy("line_id")
        .agg(latest_status.alias("newest"))
        .select("newest.*")
    )


@dataclass(frozen=True)
class CurrentStatusStream:
    """Maintains each line's current declared status in ``table``.

    The target table serves as the state. Each batch is merged with the existing rows, so
    out-of-order and duplicate messages don't affect the result.
    """

    spark: SparkSession
    log: MessageLog
    table: str
    checkpoint: str

    def run(self, pace: Pace = MONITORING_TRIGGER) -> RunningStream:
        """Run the stream until it terminates, resuming from its checkpoint."""
        records = self.log.read_stream(self.spark, pace.max_records)
        statuses = parse_declared_statuses(records, *schemas.STATUS.payload.names)
        updates = statuses.select(*CURRENT_STATUS_SCHEMA.names)
        stream = for_each_batch(
            "current_status",
            updates,
            self._merge,
            self.checkpoint,
            pace,
            condense=newest_statuses,
        )
        return finish(stream)

    def read(self) -> DataFrame:
        """Return the current status of every line."""
        return _create_upsert_table(self, CURRENT_STATUS_SCHEMA).read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        _create_upsert_table(self, CURRENT_STATUS_SCHEMA).rewrite(
            str(batch_id),
            lambda existing_df: newest_statuses(existing_df.unionByName(batch_df)),
        )


def compute_feed_quality(records: DataFrame) -> DataFrame:
    """Compute data quality counts for the arrival log per ``msg_ts`` window (batch or streaming)."""
    is_well_formed = F.isnull("flaw")
    is_stale = receipt_skew() > to_micros(rules.WATERMARK_DELAY)
    return (
        parse_records(records, schemas.ARRIVAL, ["ingested_at", "vehicle_id"])
        .groupBy(floor_to("msg_ts", rules.WINDOW_LENGTH).alias("window_start"))
        .agg(
            F.count("*").alias("n_records"),
            F.count("flaw").alias("n_quarantined"),
            F.count_if(is_well_formed & is_unattributable()).alias("n_unattributable"),
            F.count_if(is_well_formed & is_valid_prediction()).alias("n_kept"),
            F.count_if(is_well_formed & is_valid_prediction() & is_stale).alias(
                "n_stale"
            ),
        )
    )


@dataclass(frozen=True)
class FeedQualityStream:
    """Maintains :func:`compute_feed_quality` results in ``table`` by upserting changed windows.

    There is no watermark, because monitoring must count every record however late it arrives. The
    state is one small row per window, or 288 rows a day regardless of volume.
    """

    spark: SparkSession
    log: MessageLog
    table: str
    checkpoint: str

    def run(self, pace: Pace = MONITORING_TRIGGER) -> RunningStream:
        """Run the stream until it terminates, resuming from its checkpoint."""
        window_counts = compute_feed_quality(
            self.log.read_stream(self.spark, pace.max_records)
        )
        with applied(
            self.spark, {SHUFFLE_PARTITIONS_KEY: str(_WINDOW_STATE_PARTITIONS)}
        ):
            stream = for_each_batch(
                "feed_quality",
                window_counts,
                self._merge,
                self.checkpoint,
                pace,
                mode="update",
            )
        return finish(stream)

    def read(self) -> DataFrame:
        """Return the counts for every window processed so far."""
        return _create_upsert_table(self, FEED_QUALITY_SCHEMA).read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        _create_upsert_table(self, FEED_QUALITY_SCHEMA).rewrite(
            str(batch_id),
            lambda existing_df: upsert(existing_df, batch_df, ["window_start"]),
        )


@dataclass(frozen=True)
class LineScoreStream:
    """Maintains each line's on-time rate over its latest hour of finalised arrivals in ``table``.

    The state holds only that hour, as one partial aggregate per line and timestamp.
    """

    spark: SparkSession
    bronze: str
    table: str
    checkpoint: str

    def run(self, pace: Pace = SILVER_PACE) -> RunningStream:
        """Run the stream until it terminates, resuming from its checkpoint."""
        return arrival_feed(self.spark, self.bronze, self.checkpoint).run(
            self._start, pace
        )

    def read(self) -> DataFrame:
        """Return the latest score of every line."""
        return _create_upsert_table(self, LINE_SCORE_SCHEMA).read()

    def _start(self, df: DataFrame, pace: Pace) -> RunningStream:
        arrivals = finalised_arrivals(df)
        outcomes = arrivals.select("line_id", "last_event_seen", "completed", "delay_s")
        return for_each_batch(
            "line_scores",
            outcomes,
            self._rescore,
            self.checkpoint,
            pace,
            condense=_aggregate_arrivals,
        )

    def _rescore(self, batch_aggregates: DataFrame, batch_id: int) -> None:
        state = DoubleBufferedState(
            self.spark, f"{self.checkpoint}/recent", _PARTIAL_AGGREGATE_SCHEMA
        )
        aggregates = state.before(batch_id).unionByName(batch_aggregates)
        scores = _compute_line_scores(
            state.save(batch_id, _filter_latest_period(aggregates))
        )
        _create_upsert_table(self, LINE_SCORE_SCHEMA).rewrite(
            str(batch_id), lambda existing_df: upsert(existing_df, scores, ["line_id"])
        )


def _aggregate_arrivals(arrivals: DataFrame) -> DataFrame:
    grouped = arrivals.filter(F.isnotnull("line_id")).groupBy(
        "line_id", "last_event_seen"
    )
    return grouped.agg(
        *arrival_counts(*_COUNTS_SCHEMA.names, "n_measured"),
        F.sum(measured_delay()).alias("summed_s"),
    )


def _filter_latest_period(aggregates: DataFrame) -> DataFrame:
    latest_per_line = aggregates.groupBy("line_id").agg(
        F.max("last_event_seen").alias("as_of")
    )
    in_scoring_window = F.col("last_event_seen") > shift_timestamp(
        "as_of", -SCORING_WINDOW
    )
    return join_lookup(aggregates, latest_per_line, ["line_id"]).filter(
        in_scoring_window
    )


def _compute_line_scores(aggregates: DataFrame) -> DataFrame:
    return aggregates.groupBy("line_id").agg(
        F.max("last_event_seen").alias("as_of"),
        *(F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names),
        (F.sum("n_on_time") / F.sum("n_total")).alias("score"),
        F.try_divide(F.sum("summed_s"), F.sum("n_measured")).alias("avg_delay_s"),
    )
