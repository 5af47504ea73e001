"""Alerts for long train delays on lines with no recently declared disruption.

A stream-stream join would pair every late train with every status message of its line, in one task
per line. Instead, the two streams alternately update a small state table holding pending late
trains, one disruption coverage row per line and half hour, and each stream's high-water marks. The
status stream is always fully consumed before a train is evaluated.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftboard import rules
from driftboard.functions.measures import is_long_delay
from driftboard.functions.times import to_micros, shift_timestamp, utc_date
from driftboard.operators import signals
from driftboard.operators.joins import join_lookup, union_by_name
from driftboard.operators.status import parse_declared_statuses
from driftboard.sources import parquet, schemas
from driftboard.sources.message_log import MessageLog
from driftboard.sources.schemas import TIMESTAMP
from driftboard.sources.staged import DAY_COLUMN, append_unseen
from driftboard.streaming.carried import DoubleBufferedState
from driftboard.streaming.runner import Pace, RunningStream, finish, for_each_batch
from driftboard.streaming.silver import arrival_feed, finalised_arrivals

ALERTING_TRIGGER = Pace(
    interval=timedelta(seconds=30), max_records=200_000, max_files=200
)

ALERT_SCHEMA = StructType(
    [
        schemas.ARRIVAL_TRIP[name]
        for name in (*rules.ARRIVAL_KEY, "last_event_seen", "delay_s")
    ]
)
STATE_SCHEMA = schemas.build_struct(
    ALERT_SCHEMA,
    waiting_since=TIMESTAMP,
    slot=TIMESTAMP,
    covered_from=TIMESTAMP,
    covered_until=TIMESTAMP,
    declared_until=TIMESTAMP,
    finalised_until=TIMESTAMP,
)


@dataclass(frozen=True)
class AlertStream:
    """Writes each unexplained long delay to ``table`` exactly once.

    A log only guarantees ordering within a line, so a late train is evaluated once its line has a
    status at least ``patience`` after its last event. On an idle line, it is evaluated in the first
    batch after ``patience`` has elapsed in processing time, or by :meth:`close`.
    """

    spark: SparkSession
    bronze: str
    status_log: MessageLog
    table: str
    checkpoint: str
    patience: timedelta = rules.WATERMARK_DELAY

    def run(self, trigger: Pace = ALERTING_TRIGGER) -> RunningStream:
        """Run the streams until they terminate, resuming from their checkpoints."""

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            self._add_arrivals(batch)
            self._decide(trigger)

        def start_query(df: DataFrame, query_trigger: Pace) -> RunningStream:
            arrivals = finalised_arrivals(df)
            return for_each_batch(
                "alerts",
                arrivals,
                process_batch,
                self.checkpoint,
                query_trigger,
                condense=_get_late_or_latest_arrivals,
            )

        stream = arrival_feed(self.spark, self.bronze, self.checkpoint).run(
            start_query, trigger
        )
        self._decide(trigger)
        return stream

    def close(self, trigger: Pace = ALERTING_TRIGGER) -> None:
        """Evaluate all pending trains. Call this once no more statuses are expected."""
        self._decide(trigger, all_waiting=True)

    def read(self) -> DataFrame:
        """Read the alerts raised so far."""
        return parquet.read_or_empty(self.spark, self.table, ALERT_SCHEMA)

    @property
    def carried(self) -> DoubleBufferedState:
        """The state table shared by the arrival and status streams."""
        return DoubleBufferedState(
            self.spark, f"{self.checkpoint}/carried", STATE_SCHEMA
        )

    def _add_arrivals(self, batch: DataFrame) -> None:
        # Arrivals finalise in event-time order, so the high-water mark filters out replayed rows.
        state = self.carried.latest()
        (high_water_mark,) = state.agg(F.max(F.unix_micros("finalised_until"))).first()
        if high_water_mark is not None:
            batch = batch.filter(F.unix_micros("finalised_until") > high_water_mark)
        self.carried.advance(union_by_name(state, batch))

    def _add_statuses(self, batch: DataFrame, _batch_id: int) -> None:
        status_progress = batch.groupBy("line_id").agg(
            F.max("event_ts").alias("declared_until")
        )
        self.carried.advance(
            union_by_name(
                self.carried.latest(),
                status_progress,
                signals.build_disruption_coverage(batch),
            )
        )

    def _decide(self, trigger: Pace, all_waiting: bool = False) -> None:
        records = self.status_log.read_stream(self.spark, trigger.max_records)
        statuses = parse_declared_statuses(records).select(
            "line_id", "event_ts", "status_severity"
        )
        status_checkpoint = f"{self.checkpoint}/statuses"
        finish(
            for_each_batch(
                "alert_statuses",
                statuses,
                self._add_statuses,
                status_checkpoint,
                trigger.once(),
            )
        )

        state = self.carried.latest()
        coverage = signals.merge_coverage(state.filter(F.isnotnull("slot")))
        status_progress = state.groupBy("line_id").agg(
            F.max("declared_until").alias("declared_until")
        )
        is_status_caught_up = F.col("declared_until") >= shift_timestamp(
            "last_event_seen", self.patience
        )
        is_timed_out = F.current_timestamp() >= shift_timestamp(
            "waiting_since", self.patience
        )
        is_due = (F.lit(all_waiting) | is_status_caught_up | is_timed_out).eqNullSafe(
            True
        )
        trains = state.filter(F.isnotnull("last_event_seen")).select(
            *ALERT_SCHEMA.names, "waiting_since"
        )
        trains = join_lookup(trains, status_progress, ["line_id"]).withColumn(
            "is_due", is_due
        )
        trains = parquet.overwrite_table(
            trains.drop("declared_until"), f"{self.checkpoint}/trains"
        )

        alerts = signals.find_unexplained_arrivals(
            trains.filter("is_due").select(*ALERT_SCHEMA.names), coverage
        )
        dated_alerts = alerts.withColumn(DAY_COLUMN, utc_date("last_event_seen"))
        append_unseen(dated_alerts, self.table, rules.ARRIVAL_KEY)

        arrival_progress = state.agg(F.max("finalised_until").alias("finalised_until"))
        pending_state = union_by_name(trains.filter(~F.col("is_due")), arrival_progress)
        min_event_time = F.min(
            F.unix_micros(F.coalesce("last_event_seen", "finalised_until"))
        )
        if (
            retention_cutoff := pending_state.agg(min_event_time).first()[0]
        ) is not None:
            slot_end = F.unix_micros("slot") + to_micros(rules.DECLARATION_HORIZON)
            coverage = coverage.filter(slot_end > retention_cutoff)
        self.carried.advance(
            union_by_name(pending_state, coverage, status_progress.dropna())
        )


def _get_late_or_latest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return one row per late train, plus one with the latest event time of all other arrivals."""
    late_train = F.when(
        is_long_delay() & F.isnotnull("line_id"), F.struct(*ALERT_SCHEMA.names)
    )
    return (
        arrivals.groupBy(late_train.alias("train"))
        .agg(F.max("last_event_seen").alias("finalised_until"))
        .select(
            "train.*", "finalised_until", F.current_timestamp().alias("waiting_since")
        )
    )
