"""Detect degraded service from the arrival feed and compare it with declared disruptions.

Health windows end on five-minute boundaries, so the half hour before a declaration expands to a
short list of window ends. Every range join here can therefore be written as an equi-join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.measures import (
    arrival_counts,
    delay_statistics,
    is_disruption,
)
from driftboard.functions.times import (
    interval_boundaries,
    floor_to,
    seconds_between,
    shift_timestamp,
)
from driftboard.operators.joins import join_lookup, full_outer_join
from driftboard.operators.reliability import with_window
from driftboard.operators.sessions import Span, merge_spans
from driftboard.operators.status import with_status

# Minimum number of arrivals in a window needed to assess a line's health.
MIN_ARRIVALS = 3

_EPISODE_SPAN = Span(
    start="window_start",
    end="window_end",
    greatest=("avg_delay_s",),
    summed=("n_windows", "n_total", "n_incomplete"),
)


def compute_line_health(arrivals: DataFrame) -> DataFrame:
    """Compute line health per window: degraded if no arrival completed or the mean delay is high."""
    has_poor_service = (F.col("n_completed") == 0) | (
        F.col("avg_delay_s") >= rules.DEGRADED_THRESHOLD_S
    )
    is_degraded = F.coalesce(
        (F.col("n_total") >= MIN_ARRIVALS) & has_poor_service, F.lit(False)
    )
    return (
        with_window(arrivals.filter(F.isnotnull("line_id")))
        .groupBy("line_id", "window_start", "window_end")
        .agg(
            *arrival_counts("n_total", "n_completed", "n_incomplete"),
            *delay_statistics("avg"),
        )
        .withColumn("degraded", is_degraded)
    )


def find_degraded_episodes(health: DataFrame) -> DataFrame:
    """Merge a line's consecutive degraded windows into episodes, detected at the first window's end."""
    degraded = health.filter("degraded").withColumn("n_windows", F.lit(1))
    return merge_spans(
        degraded, ["line_id"], _EPISODE_SPAN, gap_micros=F.lit(0)
    ).select(
        "line_id",
        F.col("window_start").alias("episode_start"),
        shift_timestamp("window_start", rules.WINDOW_LENGTH).alias("detected_at"),
        F.col("window_end").alias("episode_end"),
        "n_windows",
        "n_total",
        "n_incomplete",
        F.col("avg_delay_s").alias("peak_delay_s"),
    )


def _windows_before_onsets(periods: DataFrame, horizon: timedelta) -> DataFrame:
    """Explode each onset into one row per window end in ``[onset - horizon, onset]``."""
    window_ends = interval_boundaries(
        shift_timestamp("period_start", -horizon), "period_start", rules.WINDOW_LENGTH
    )
    return periods.filter("is_onset").select(
        "line_id",
        F.col("period_start").alias("declared_at"),
        "status_severity",
        F.explode(window_ends).alias("window_end"),
    )


def with_onset_ahead(
    df: DataFrame, periods: DataFrame, window_end_col: str, horizon: timedelta
) -> DataFrame:
    """Add ``onset_ahead``: whether a disruption starts within ``horizon`` after ``window_end_col``."""
    pre_onset_windows = (
        _windows_before_onsets(periods, horizon)
        .filter(F.col("window_end") < F.col("declared_at"))
        .select(
            "line_id",
            F.col("window_end").alias(window_end_col),
            F.lit(True).alias("onset_ahead"),
        )
        .distinct()
    )
    return join_lookup(df, pre_onset_windows, ["line_id", window_end_col]).fillna(
        False, ["onset_ahead"]
    )


def compute_lead_times(health: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute each declared onset's lead time from the first degraded window within the horizon."""
    degraded_flags = health.select("line_id", "window_end", "degraded")
    return (
        _windows_before_onsets(periods, rules.DECLARATION_HORIZON)
        .join(degraded_flags, ["line_id", "window_end"], "left")
        .groupBy("line_id", "declared_at", "status_severity")
        .agg(
            F.count("degraded").alias("n_windows"),
            F.count_if("degraded").alias("n_degraded"),
            F.min(F.when(F.col("degraded"), F.col("window_end"))).alias("signal_at"),
        )
        .withColumn("lead_s", seconds_between("signal_at", "declared_at"))
    )


def compute_precision_recall(health: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute per-line precision and recall of degraded episodes as predictors of declarations.

    An episode is *known* if a disruption was already declared, *confirmed* if one is declared
    within the horizon, and otherwise a *false* positive. Both inputs are read several times.
    """
    alarms = find_degraded_episodes(health).select("line_id", "detected_at")
    alarms = with_status(alarms, periods, "detected_at").fillna(False, ["disrupted"])
    alarms = with_onset_ahead(alarms, periods, "detected_at", rules.DECLARATION_HORIZON)
    is_known = F.col("disrupted")
    has_onset_ahead = F.col("onset_ahead")
    alarm_counts = alarms.groupBy("line_id").agg(
        F.count("*").alias("n_episodes"),
        F.count_if(is_known).alias("n_known"),
        F.count_if(~is_known & has_onset_ahead).alias("n_confirmed"),
        F.count_if(~is_known & ~has_onset_ahead).alias("n_false"),
    )
    declaration_counts = (
        compute_lead_times(health, periods)
        .groupBy("line_id")
        .agg(
            F.count_if(F.col("n_windows") > 0).alias("n_declared"),
            F.count("lead_s").alias("n_foreseen"),
            F.avg("lead_s").alias("avg_lead_s"),
        )
    )
    count_cols = [
        "n_episodes",
        "n_known",
        "n_confirmed",
        "n_false",
        "n_declared",
        "n_foreseen",
    ]
    n_warnings = F.col("n_confirmed") + F.col("n_false")
    return (
        full_outer_join(["line_id"], alarm_counts, declaration_counts)
        .fillna(0, count_cols)
        .select(
            "line_id",
            *count_cols,
            F.try_divide("n_confirmed", n_warnings).alias("signal_precision"),
            F.try_divide("n_foreseen", "n_declared").alias("signal_recall"),
            "avg_lead_s",
        )
    )


def build_disruption_coverage(statuses: DataFrame) -> DataFrame:
    """Compute the time ranges covered by a recent disruption declaration, per line and half-hour slot.

    A declaration covers the rest of its own slot, and the next slot until it expires half an hour
    later. ``covered_from`` and ``covered_until`` can thus summarise any number of messages in one row.
    """
    horizon = rules.DECLARATION_HORIZON
    null_timestamp = F.lit(None).cast("timestamp")
    declared_at = F.col("event_ts")
    expires_at = shift_timestamp("event_ts", horizon)

    def build_slot_coverage(timestamp, covered_from, covered_until):
        return F.struct(
            floor_to(timestamp, horizon).alias("slot"),
            covered_from.alias("covered_from"),
            covered_until.alias("covered_until"),
        )

    covered_slots = F.array(
        build_slot_coverage(declared_at, declared_at, null_timestamp),
        build_slot_coverage(expires_at, null_timestamp, expires_at),
    )
    return merge_coverage(
        statuses.filter(is_disruption()).select("line_id", F.inline(covered_slots))
    )


def merge_coverage(coverage: DataFrame) -> DataFrame:
    """Merge batches of :func:`build_disruption_coverage` output into one row per line and slot."""
    return coverage.groupBy("line_id", "slot").agg(
        F.min("covered_from").alias("covered_from"),
        F.max("covered_until").alias("covered_until"),
    )


def find_unexplained_arrivals(arrivals: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return arrivals with no disruption declared on their line in the preceding half hour."""
    last_seen = F.col("last_event_seen")
    is_covered = (last_seen >= F.col("covered_from")) | (
        last_seen <= F.col("covered_until")
    )
    bucketed = arrivals.withColumn(
        "slot", floor_to(last_seen, rules.DECLARATION_HORIZON)
    )
    return (
        join_lookup(bucketed, coverage, ["line_id", "slot"])
        .filter(~F.coalesce(is_covered, F.lit(False)))
        .select(*arrivals.columns)
    )
