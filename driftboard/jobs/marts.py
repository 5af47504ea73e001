"""Rebuild and overwrite the reporting tables, each in its own directory under ``root``."""

from pyspark.sql import DataFrame

from driftboard.functions.times import utc_date
from driftboard.jobs.silver import publish_windows
from driftboard.operators import reconciliation, reliability, signals, status
from driftboard.sources.parquet import replace_table


def publish_hourly(arrivals_df: DataFrame, root: str) -> DataFrame:
    """Publish reliability metrics per hour, line and station."""
    return replace_table(
        reliability.aggregate_by_hour(arrivals_df), f"{root}/mart_hourly"
    )


def publish_daily(arrivals_df: DataFrame, lines_df: DataFrame, root: str) -> DataFrame:
    """Publish reliability metrics per day and line."""
    return replace_table(
        reliability.aggregate_by_day_with_names(arrivals_df, lines_df),
        f"{root}/mart_daily",
    )


def publish_summaries(
    arrivals_df: DataFrame, lines_df: DataFrame, root: str
) -> DataFrame:
    """Publish window, hourly and daily summaries of stored arrivals and reconcile their totals."""
    windows_df = publish_windows(arrivals_df, f"{root}/windows")
    summaries = {
        "windows": windows_df.withColumn("day", utc_date("window_start")),
        "mart_hourly": publish_hourly(arrivals_df, root).withColumn(
            "day", utc_date("hour_start")
        ),
        "mart_daily": publish_daily(arrivals_df, lines_df, root),
    }
    return reconciliation.reconcile_summary_totals(arrivals_df, summaries)


def publish_status_history(status_records_df: DataFrame, root: str) -> DataFrame:
    """Publish each line's status history as periods of declared severity."""
    periods_df = status.history(status.parse_declared_statuses(status_records_df))
    return replace_table(periods_df, f"{root}/status_history")


def publish_lead_times(
    arrivals_df: DataFrame, periods_df: DataFrame, root: str
) -> DataFrame:
    """Publish the lead time between the feed's warning signal and each declared disruption."""
    lead_times_df = signals.compute_lead_times(
        signals.compute_line_health(arrivals_df), periods_df
    )
    return replace_table(lead_times_df, f"{root}/disruption_lead_time")
