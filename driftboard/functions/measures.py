"""Predicates and aggregate expressions for reliability metrics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftboard import rules


def is_unattributable() -> Column:
    """Match rows of any event type whose train the operator could not identify."""
    return F.col("vehicle_id") == rules.UNIDENTIFIED_VEHICLE_ID


def has_vehicle_id() -> Column:
    """Match rows of any event type with an identified vehicle."""
    return F.col("vehicle_id") != rules.UNIDENTIFIED_VEHICLE_ID


def is_arrival_message() -> Column:
    """Match arrival predictions, excluding smoke tests and misspelt event types."""
    return F.col("event_type") == "arrival"


def is_valid_prediction() -> Column:
    """Match predictions with an identified vehicle, from which arrivals are built."""
    return is_arrival_message() & has_vehicle_id()


def has_measured_delay() -> Column:
    """Match completed arrivals with a non-null delay."""
    return F.col("completed") & F.isnotnull("delay_s")


def is_long_delay() -> Column:
    """Match completed arrivals whose delay exceeds the long-delay threshold."""
    return F.col("completed") & (F.col("delay_s") > rules.LONG_DELAY_THRESHOLD_S)


def is_disruption(severity_col: str = "status_severity") -> Column:
    """Match rows whose reported severity is worse than normal service."""
    return F.col(severity_col) < rules.NORMAL_SEVERITY


def all_incomplete() -> Column:
    """Match windows with at least one incomplete arrival and no completed arrivals."""
    return (F.col("n_completed") == 0) & (F.col("n_incomplete") > 0)


def measured_delay() -> Column:
    """Return the delay, or null for incomplete arrivals, whose forecast drift is not meaningful."""
    return F.when(F.col("completed"), F.col("delay_s"))


def total(column: Column | str) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def build_aggregate(column: Column | str, statistic: str) -> Column:
    """Build a ``min``, ``avg``, ``max``, ``p50``, ``p90``, ``p95`` or ``p99`` aggregate.

    Percentiles are exact and interpolated. Percentiles of the same column share one aggregation
    buffer, which holds a counter per distinct value and combines map-side. This suits
    low-cardinality values such as whole seconds and counts; for microseconds use
    :func:`driftboard.operators.percentiles.describe`.
    """
    percentiles = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    if statistic in percentiles:
        return F.percentile(column, list(percentiles.values()))[
            list(percentiles).index(statistic)
        ]
    return {"min": F.min, "avg": F.avg, "max": F.max}[statistic](column)


def build_aggregates(
    column: Column | str, suffix: str, *statistics: str
) -> list[Column]:
    """Build several aggregates of one column, each aliased as ``<statistic>_<suffix>``."""
    return [
        build_aggregate(column, statistic).alias(f"{statistic}_{suffix}")
        for statistic in statistics
    ]


def delay_statistics(*statistics: str) -> list[Column]:
    """Build delay aggregates, which are null rather than 0 for groups with no measured delays."""
    return build_aggregates(measured_delay(), "delay_s", *statistics)


def arrival_counts(*metric_names: str) -> list[Column]:
    """Build the requested count and ratio aggregates for a group of arrivals."""
    n_total = F.count("*")
    n_completed = F.count_if("completed")
    metrics: Mapping[str, Column] = {
        "n_total": n_total,
        "n_completed": n_completed,
        "n_incomplete": F.count_if(~F.col("completed")),
        "n_on_time": F.count_if(measured_delay() <= rules.ON_TIME_THRESHOLD_S),
        "n_measured": F.count(measured_delay()),
        "completed_share": F.try_divide(n_completed, n_total),
    }
    return [metrics[name].alias(name) for name in metric_names]


def reliability_metrics() -> list[Column]:
    """Build the counts and delay statistics common to all reliability tables."""
    return [
        *arrival_counts("n_total", "n_completed", "n_incomplete"),
        *delay_statistics("avg", "min", "max", "p50", "p99"),
    ]
