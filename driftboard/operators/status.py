"""Build operator-declared status periods and relate them to arrivals and disruption notices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.keys import content_fingerprint
from driftboard.functions.measures import is_disruption, measured_delay
from driftboard.functions.times import (
    DAY,
    HOUR,
    interval_boundaries,
    floor_to,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from driftboard.operators import timeline
from driftboard.operators.joins import join_lookup, with_group_minimum
from driftboard.operators.messages import parse_messages_of_kind
from driftboard.sources import schemas
from driftboard.sources.scratch import materialise

PERIOD_COLUMNS = (
    "line_id",
    "period_start",
    "period_end",
    "status_severity",
    "previous_severity",
    "n_observations",
    "is_onset",
)


def parse_declared_statuses(status_records: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse status messages with a non-null line and severity, from batch or streaming input."""
    fields = ("line_id", "status_severity", *extra_fields)
    messages = parse_messages_of_kind(status_records, schemas.STATUS, fields)
    return messages.filter(F.isnotnull("line_id") & F.isnotnull("status_severity"))


def _merge_adjacent_periods(periods: DataFrame, partition_key: Column) -> DataFrame:
    """Merge consecutive periods of equal severity within each line and ``partition_key``.

    Null ``previous_severity`` and ``period_end`` values are filled from the adjacent periods.
    """
    period_window = Window.partitionBy("line_id", "lane").orderBy("period_start")
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_same_severity = F.col("status_severity") == F.col("previous_severity")
    return (
        periods.withColumn("lane", partition_key)
        .withColumns(
            {
                "previous_severity": F.coalesce(
                    "previous_severity", F.lag("status_severity").over(period_window)
                ),
                "period_end": F.coalesce(
                    "period_end", F.lead("period_start").over(period_window)
                ),
            }
        )
        .withColumn(
            "period_no",
            F.sum(F.when(is_same_severity, 0).otherwise(1)).over(running_window),
        )
        .groupBy("line_id", "lane", "period_no", "status_severity")
        .agg(
            F.min("period_start").alias("period_start"),
            F.max("last_observed").alias("last_observed"),
            F.max_by("period_end", "period_start").alias("period_end"),
            F.min_by("previous_severity", "period_start").alias("previous_severity"),
            F.sum("n_observations").alias("n_observations"),
        )
    )


def _build_periods(statuses: DataFrame) -> DataFrame:
    """Build periods per line and hour, then merge only each hour's first and last across hours."""
    observations = (
        statuses.groupBy("line_id", F.col("event_ts").alias("period_start"))
        .agg(F.min("status_severity").alias("status_severity"))
        .withColumns(
            {
                "last_observed": F.col("period_start"),
                "period_end": F.lit(None).cast("timestamp"),
                "previous_severity": F.lit(None).cast("int"),
                "n_observations": F.lit(1),
            }
        )
    )
    hour = floor_to("period_start", HOUR)
    has_both_neighbours = F.isnotnull("previous_severity") & F.isnotnull("period_end")
    hourly_periods = _merge_adjacent_periods(observations, hour)
    return _merge_adjacent_periods(hourly_periods, F.when(has_both_neighbours, hour))


def history(statuses: DataFrame) -> DataFrame:
    """Return one row per line and period of constant severity, using the worst simultaneous status.

    An onset is a disruption period that doesn't directly follow another.
    """
    was_disrupted = F.coalesce(is_disruption("previous_severity"), F.lit(False))
    periods = _build_periods(statuses).withColumn(
        "is_onset", is_disruption() & ~was_disrupted
    )
    return periods.select(*PERIOD_COLUMNS)


def compute_daily_durations(statuses: DataFrame) -> DataFrame:
    """Compute the seconds each line spent in each status per UTC day, up to its last message."""
    start = F.col("period_start")
    end = F.coalesce("period_end", "last_observed")
    seconds = seconds_between(
        F.greatest(start, "midnight"), F.least(end, shift_timestamp("midnight", DAY))
    )
    line_day_window = Window.partitionBy("line_id", "day")
    return (
        _build_periods(statuses)
        .withColumn(
            "midnight", F.explode(interval_boundaries(floor_to(start, DAY), end, DAY))
        )
        .withColumn("seconds", seconds)
        .filter(F.col("seconds") > 0)
        .groupBy("line_id", utc_date("midnight").alias("day"), "status_severity")
        .agg(F.sum("seconds").alias("duration_s"), F.count("*").alias("n_periods"))
        .withColumn(
            "share", F.col("duration_s") / F.sum("duration_s").over(line_day_window)
        )
    )


def with_status(df: DataFrame, periods: DataFrame, time_col: str) -> DataFrame:
    """Add the declared status of each row's line as of ``time_col``. ``df`` is read twice."""
    changes = periods.select(
        "line_id", F.col("period_start").alias("status_since"), "status_severity"
    )
    return timeline.join_as_of(
        df, changes, ["line_id"], time_col, "status_since"
    ).select(
        *df.columns,
        "status_severity",
        "status_since",
        is_disruption().alias("disrupted"),
    )


def arrivals_with_status(arrivals: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each arrival's outcome with its line's status as of ``last_event_seen``."""
    outcomes = arrivals.select(
        *rules.ARRIVAL_KEY, "last_event_seen", "completed", "delay_s"
    )
    return with_status(outcomes, periods, "last_event_seen")


def detect_content_changes(polled_statuses: DataFrame) -> DataFrame:
    """Return the polls in which a line's set of statuses differs from the previous poll.

    Unlike deduplicating by content, this detects a return to normal service. Each collected set
    comes from a single response, which bounds its size.
    """
    fingerprints = F.collect_set(content_fingerprint(schemas.STATUS.payload.names))
    states = polled_statuses.groupBy("poll_id", "polled_at", "line_id").agg(
        F.sha2(F.array_join(F.sort_array(fingerprints), ""), 256).alias("state"),
        F.size(fingerprints).alias("n_statuses"),
        F.min("status_severity").alias("worst_severity"),
    )
    order_by = ("polled_at", "poll_id")
    lagged_states = timeline.with_lag(states, ["line_id"], order_by, ["state"])
    changes = lagged_states.filter(~F.col("state").eqNullSafe(F.col("previous_state")))
    changes = materialise(changes.drop("previous_state"), "status-changes")
    return with_group_minimum(
        changes, ["line_id", "state"], F.struct(*order_by), "first"
    ).select(
        "line_id",
        "poll_id",
        "polled_at",
        "n_statuses",
        "worst_severity",
        (F.col("poll_id") != F.col("first.poll_id")).alias("seen_before"),
    )


def get_affected_stops(disruption_records: DataFrame) -> DataFrame:
    """Return one row per live notice and affected station, with the notice's first announcement time.

    Notices are deduplicated by line, description and UTC day.
    """
    fields = ("line_id", "category", "description", "affected_stops")
    notice_key = ("line_id", "description", "day")
    return (
        parse_messages_of_kind(disruption_records, schemas.DISRUPTION, fields)
        .filter(
            (F.col("category") == "Live")
            & F.isnotnull("line_id")
            & F.isnotnull("description")
        )
        .withColumn("day", utc_date("event_ts"))
        .withColumn("naptan_id", F.explode_outer("affected_stops.naptanId"))
        .groupBy(*notice_key, "naptan_id")
        .agg(F.min("event_ts").alias("named_at"))
        .withColumn(
            "announced_at", F.min("named_at").over(Window.partitionBy(*notice_key))
        )
        .filter(F.isnotnull("naptan_id"))
        .select("line_id", "description", "announced_at", "naptan_id")
    )


def compute_stop_impact(
    stops: DataFrame,
    arrivals: DataFrame,
    span_length: timedelta = rules.DECLARATION_HORIZON,
) -> DataFrame:
    """Compare each affected stop's arrival count and mean delay before and after the announcement.

    ``stops`` is the output of :func:`get_affected_stops` and is read twice.
    """
    line_station_key = ("line_id", "naptan_id")
    span_starts = F.array(shift_timestamp("announced_at", -span_length), "announced_at")
    spans = stops.withColumn("span_start", F.explode(span_starts))
    arrival_measures = arrivals.select(
        *line_station_key,
        "last_event_seen",
        F.lit(1).alias("n"),
        measured_delay().isNotNull().cast("int").alias("n_measured"),
        measured_delay().alias("summed_s"),
    )
    totals = timeline.sum_events_in_span(
        spans, arrival_measures, line_station_key, "last_event_seen", span_length
    )
    is_after = F.col("span_start") == F.col("announced_at")
    mean_delay = F.try_divide("summed_s", "n_measured")
    return (
        join_lookup(spans, totals, [*line_station_key, "span_start"])
        .groupBy(*stops.columns)
        .agg(
            F.max(F.when(~is_after, F.col("n"))).alias("n_before"),
            F.max(F.when(is_after, F.col("n"))).alias("n_after"),
            F.max(F.when(~is_after, mean_delay)).alias("avg_delay_before_s"),
            F.max(F.when(is_after, mean_delay)).alias("avg_delay_after_s"),
        )
    )
