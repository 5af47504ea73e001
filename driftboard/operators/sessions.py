"""Gap-based sessionisation that avoids processing all of a hot key's events in one task.

Events are bucketed into time slots as wide as the inactivity gap. A key's events in one slot always
share a session, so each slot is reduced to a single span with map-side partial aggregation. Only
spans are then sorted per key: at most 144 a day for a ten-minute gap, regardless of row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftboard.functions.times import (
    interval_boundaries,
    floor_to,
    to_micros,
    micros_between,
)
from driftboard.operators.joins import join_lookup


@dataclass(frozen=True)
class Span:
    """The columns of a time interval and the aggregation applied to each when spans are merged."""

    start: str
    end: str
    first: tuple[str, ...] = ()
    last: tuple[str, ...] = ()
    least: tuple[str, ...] = ()
    greatest: tuple[str, ...] = ()
    summed: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All column names in this span."""
        value_cols = (
            *self.first,
            *self.last,
            *self.least,
            *self.greatest,
            *self.summed,
        )
        return (self.start, self.end, *value_cols)

    def with_more(self, **columns: tuple[str, ...]) -> "Span":
        """Return a copy with additional columns, e.g. ``with_more(last=("direction",))``."""
        extended = {
            field: getattr(self, field) + names for field, names in columns.items()
        }
        return Span(**{**vars(self), **extended})

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions that merge a group of spans into one."""
        return [
            *(F.min(name).alias(name) for name in (self.start, *self.least)),
            *(F.max(name).alias(name) for name in (self.end, *self.greatest)),
            *(F.min_by(name, self.start).alias(name) for name in self.first),
            *(F.max_by(name, self.end).alias(name) for name in self.last),
            *(F.sum(name).alias(name) for name in self.summed),
        ]


def sessionise(
    events: DataFrame, keys: Sequence[str], span: Span, gap: timedelta
) -> DataFrame:
    """Aggregate events, given as zero-length spans, into one row per key and session.

    Events exactly ``gap`` apart stay in the same session. ``session_no`` starts at 1 for each key.
    """
    slot_spans = events.groupBy(floor_to(span.start, gap).alias("_slot"), *keys).agg(
        *span.aggregates()
    )
    return merge_spans(slot_spans, keys, span, F.lit(to_micros(gap)))


def merge_spans(
    spans: DataFrame, keys: Sequence[str], span: Span, gap_micros: Column
) -> DataFrame:
    """Merge each key's non-overlapping spans that are at most ``gap_micros`` apart."""
    key_window = Window.partitionBy(*keys).orderBy(span.start)
    is_within_gap = (
        micros_between(F.lag(span.end).over(key_window), span.start) <= gap_micros
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn(
            "session_no",
            F.sum(F.when(is_within_gap, 0).otherwise(1)).over(running_window),
        )
        .groupBy(*keys, "session_no")
        .agg(*span.aggregates())
    )


def attach_session(
    events: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: Span,
    gap: timedelta,
) -> DataFrame:
    """Join each event to its session, dropping unmatched events.

    No two sessions of a key share a time slot, so this is an equi-join with at most one match.
    """
    session_slots = interval_boundaries(floor_to(span.start, gap), span.end, gap)
    return join_lookup(
        events.withColumn("_slot", floor_to(time_col, gap)),
        sessions.withColumn("_slot", F.explode(session_slots)),
        [*keys, "_slot"],
        "inner",
    ).drop("_slot")
