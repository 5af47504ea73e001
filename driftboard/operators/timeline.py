"""Skew-resistant time-series operators that never sort all of a key's rows in one task.

Each operator buckets rows into fixed time slots and does the row-level work per key and slot. State
is carried across slot boundaries in one summary row per slot, so the only per-key step scales with
the time range rather than the row count.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftboard.functions.measures import total
from driftboard.functions.times import HOUR, MINUTE, floor_to, shift_timestamp
from driftboard.operators.joins import join_lookup, union_by_name


def collect_distinct_dates(df: DataFrame, date_col: Column) -> list[date]:
    """Collect the distinct dates to the driver, oldest first. The date range bounds the list size."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    slot_length: timedelta = HOUR,
) -> DataFrame:
    """Add ``previous_<column>``, equivalent to ``lag`` over each key and null for its first row.

    ``order_by`` must start with a timestamp column and be unique within a key.
    """
    lag_names = {name: f"previous_{name}" for name in columns}
    bucketed = df.withColumn("_slot", floor_to(order_by[0], slot_length)).repartition(
        "_slot", *keys
    )

    slot_window = Window.partitionBy("_slot", *keys).orderBy(*order_by)
    non_first_rows = bucketed.select(
        *df.columns,
        *(
            F.lag(name).over(slot_window).alias(lag_name)
            for name, lag_name in lag_names.items()
        ),
        F.lag(order_by[0]).over(slot_window).isNotNull().alias("_follows"),
    ).filter("_follows")

    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    slot_summaries = bucketed.groupBy("_slot", *keys).agg(
        *(
            F.min_by(name, sort_key).alias(name)
            for name in df.columns
            if name not in keys
        ),
        *(
            F.max_by(name, sort_key).alias(lag_name)
            for name, lag_name in lag_names.items()
        ),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    first_rows = slot_summaries.select(
        *df.columns,
        *(F.lag(name).over(key_window).alias(name) for name in lag_names.values()),
    )
    return non_first_rows.drop("_follows").unionByName(first_rows)


def join_as_of(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
    slot_length: timedelta = MINUTE,
) -> DataFrame:
    """Join each row to its key's latest change at or before ``time_col``, with nulls if none exists.

    ``changes`` must have one row per key and ``valid_from_col``. The match is computed once per
    distinct key and timestamp and joined back, so ``df`` is read twice.
    """
    value_cols = [
        name for name in changes.columns if name not in (*keys, valid_from_col)
    ]
    time_points = (
        union_by_name(
            df.select(*keys, F.col(time_col).alias("_at")),
            changes.select(
                *keys,
                F.col(valid_from_col).alias("_at"),
                F.struct(valid_from_col, *value_cols).alias("_change"),
            ),
        )
        .groupBy("_at", *keys)
        .agg(F.max("_change").alias("_change"))
        .withColumn("_slot", floor_to("_at", slot_length))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_initial_states = (
        time_points.groupBy("_slot", *keys)
        .agg(F.max("_change").alias("_change"))
        .withColumn(
            "_change", F.last("_change", ignorenulls=True).over(preceding_window)
        )
    )
    running_window = (
        Window.partitionBy("_slot", *keys)
        .orderBy(F.asc_nulls_first("_at"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = (
        union_by_name(time_points, slot_initial_states)
        .withColumn("_change", F.last("_change", ignorenulls=True).over(running_window))
        .filter(F.isnotnull("_at"))
        .select(*keys, F.col("_at").alias(time_col), "_change.*")
    )
    return join_lookup(df, forward_filled, [*keys, time_col])


def sum_events_in_span(
    spans: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span_length: timedelta,
) -> DataFrame:
    """Sum events in ``[span_start, span_start + span_length)`` per distinct key and ``span_start``.

    All columns of ``events`` other than the keys and ``time_col`` are summed, giving 0 for an
    empty span. Slots are as long as spans, so each span is a suffix of one slot plus a prefix of
    the next. Both are computed from running sums, which avoids a range join between spans and
    events.
    """
    measure_cols = [name for name in events.columns if name not in (*keys, time_col)]
    timestamp_totals = events.groupBy(*keys, F.col(time_col).alias("_at")).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    boundary_structs = F.array(
        F.struct(F.col("span_start").alias("_at"), F.lit(True).alias("_opens")),
        F.struct(
            shift_timestamp("span_start", span_length).alias("_at"),
            F.lit(False).alias("_opens"),
        ),
    )
    boundaries = (
        spans.select(*keys, "span_start")
        .distinct()
        .select("*", F.inline(boundary_structs))
    )

    # Span boundaries sort before events with the same timestamp, which makes spans half-open.
    slot_window = Window.partitionBy("_slot", *keys).orderBy(
        "_at", F.asc_nulls_last("_opens")
    )
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_partial_sum(name: str):
        prefix_sum = F.coalesce(F.sum(name).over(running_window), F.lit(0))
        return F.when(
            F.col("_opens"), F.sum(name).over(full_window) - prefix_sum
        ).otherwise(prefix_sum)

    return (
        union_by_name(timestamp_totals, boundaries)
        .withColumn("_slot", floor_to("_at", span_length))
        .withColumns({name: compute_partial_sum(name) for name in measure_cols})
        .filter(F.isnotnull("_opens"))
        .groupBy(*keys, "span_start")
        .agg(*(total(name).alias(name) for name in measure_cols))
    )
