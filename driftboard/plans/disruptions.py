"""Plans for declared line statuses, disruption detection from the feed and detection lead time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.jobs import marts
from driftboard.operators import polls, reliability, signals, status
from driftboard.plans import inputs
from driftboard.sources.scratch import materialise, new_scratch_path


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each line's periods of constant severity, flagging the start of each disruption."""
    records = inputs.read_table(spark, data_dir, "status_topic")
    return marts.publish_status_history(records, new_scratch_path(spark, "marts"))


def status_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds spent in each declared status per line and day."""
    records = inputs.read_table(spark, data_dir, "status_topic")
    return status.compute_daily_durations(status.parse_declared_statuses(records))


def status_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each line's polled status, including reversions to earlier content."""
    polled_df = polls.parse_polled_statuses(
        inputs.read_table(spark, data_dir, "status_polls")
    )
    return status.detect_content_changes(polled_df.filter(F.isnotnull("line_id")))


def arrivals_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each arrival to its line's declared status at that point in time."""
    periods = inputs.load_status_periods(spark, data_dir)
    return status.arrivals_with_status(
        inputs.materialise_arrivals(spark, data_dir), periods
    )


def reliability_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reliability metrics by line and declared severity."""
    return reliability.aggregate_by_status(arrivals_with_status(spark, data_dir))


def disruption_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute station windows in which no predicted arrival completed."""
    return reliability.find_zero_completion_windows(
        reliability.by_window(inputs.arrivals(spark, data_dir))
    )


def line_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line-level health per five-minute window, using only arrivals."""
    return signals.compute_line_health(inputs.arrivals(spark, data_dir))


def degraded_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents in the feed by grouping each line's degraded windows into episodes."""
    return signals.find_degraded_episodes(line_health_windows(spark, data_dir))


def disruption_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lead time from degradation in the feed to each declared disruption."""
    arrivals = inputs.arrivals(spark, data_dir)
    periods = inputs.load_status_periods(spark, data_dir)
    return marts.publish_lead_times(arrivals, periods, new_scratch_path(spark, "marts"))


def signal_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-line precision and recall of feed alerts against declared disruptions."""
    line_health = materialise(line_health_windows(spark, data_dir), "health")
    return signals.compute_precision_recall(
        line_health, status_history(spark, data_dir)
    )


def disruption_stop_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare service at affected stations in the 30 minutes before and after each live notice."""
    affected_stops = status.get_affected_stops(
        inputs.read_table(spark, data_dir, "disruption_topic")
    )
    return status.compute_stop_impact(
        materialise(affected_stops, "noticed-stops"), inputs.arrivals(spark, data_dir)
    )
