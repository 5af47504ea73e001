"""Deduplicate board rows into predictions and sessionise predictions into arrivals.

The feed contains only forecasts, with no timetable or actual arrival times. An arrival is
therefore *completed* if its countdown got close to zero, and its *delay* is the change in expected
arrival time between the train's first and last predictions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.keys import nulls_last_sort_key
from driftboard.functions.measures import is_valid_prediction
from driftboard.functions.times import parse_timestamp, seconds_between
from driftboard.operators.sessions import Span, sessionise
from driftboard.sources import schemas

ARRIVAL_COLUMNS = tuple(schemas.ARRIVAL_TRIP.names)

# Board row fields required to derive arrivals.
SOURCE_FIELDS = (
    "event_type",
    *rules.PREDICTION_KEY,
    "ingested_at",
    "time_to_station",
    "expected_arrival",
    "direction",
)

TRIP_SPAN = Span(
    start="first_event_seen",
    end="last_event_seen",
    first=("first_expected",),
    last=("last_expected",),
    least=("lowest_tts",),
    summed=("n_predictions",),
)


def deduplicate_predictions(valid_rows: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Deduplicate by prediction key, in a batch or a stream watermarked on ``event_ts``.

    Keep the earliest ingested row, breaking ties by lowest countdown, then earliest expected
    arrival. ``direction`` is the minimum across duplicates. ``extra_aggs`` defines additional
    aggregates over each group of duplicates.
    """
    earliest_record = F.min(
        nulls_last_sort_key("ingested_at", "time_to_station", "expected_arrival")
    )
    extra_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return (
        valid_rows.withColumn(
            "expected_arrival", parse_timestamp(F.col("expected_arrival"))
        )
        # Group by the most selective column first to reduce the aggregation's sort cost.
        .groupBy(*reversed(rules.PREDICTION_KEY))
        .agg(
            earliest_record.alias("copy"),
            F.min("direction").alias("direction"),
            *extra_exprs,
        )
        .select(
            *rules.PREDICTION_KEY,
            "copy.ingested_at",
            "copy.time_to_station",
            "copy.expected_arrival",
            "direction",
            *extra_aggs,
        )
    )


def predictions_from_rows(board_rows: DataFrame) -> DataFrame:
    """Return deduplicated predictions for identified trains."""
    return deduplicate_predictions(board_rows.filter(is_valid_prediction()))


def to_trip_spans(predictions: DataFrame) -> DataFrame:
    """Convert each prediction to a single-event trip span for sessionisation."""
    return predictions.select(
        "*",
        # Clear the metadata so that only event_ts carries the streaming watermark.
        F.col("event_ts").alias("first_event_seen", metadata={}),
        F.col("event_ts").alias("last_event_seen", metadata={}),
        F.col("expected_arrival").alias("first_expected"),
        F.col("expected_arrival").alias("last_expected"),
        F.col("time_to_station").alias("lowest_tts"),
        F.lit(1).alias("n_predictions"),
    )


def with_outcome(trips: DataFrame) -> DataFrame:
    """Add ``completed`` and ``delay_s`` columns, propagating nulls from their inputs."""
    return trips.withColumns(
        {
            "completed": F.col("lowest_tts") <= rules.COMPLETION_THRESHOLD_S,
            "delay_s": seconds_between("first_expected", "last_expected"),
        }
    )


def arrivals_from_predictions(
    predictions: DataFrame,
    gap: timedelta = rules.TRIP_GAP,
    **cols_by_agg: tuple[str, ...]
) -> DataFrame:
    """Sessionise predictions into one row per vehicle trip to a station.

    ``cols_by_agg`` lists additional prediction columns to keep, keyed by their :class:`Span`
    aggregation rule, e.g. ``last=("direction",)``.
    """
    trips = sessionise(
        to_trip_spans(predictions),
        rules.STOP_KEY,
        TRIP_SPAN.with_more(**cols_by_agg),
        gap,
    )
    extra_cols = [name for names in cols_by_agg.values() for name in names]
    return with_outcome(trips).select(*ARRIVAL_COLUMNS, *extra_cols)


def arrivals_from_rows(
    board_rows: DataFrame, gap: timedelta = rules.TRIP_GAP
) -> DataFrame:
    """Return all arrivals in a batch of board rows, including trips that may still be open."""
    return arrivals_from_predictions(predictions_from_rows(board_rows), gap)
