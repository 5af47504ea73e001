"""Plans for reliability metrics by line, station and time period."""

from pyspark.sql import DataFrame, SparkSession

from driftboard.jobs import marts
from driftboard.operators import collection, network, reliability, sketches
from driftboard.plans import inputs
from driftboard.sources.scratch import new_scratch_path


def mart_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reliability metrics per hour, line and station."""
    return marts.publish_hourly(
        inputs.arrivals(spark, data_dir), new_scratch_path(spark, "marts")
    )


def mart_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reliability metrics per day and line, including the line name."""
    arrivals = inputs.arrivals(spark, data_dir)
    lines = inputs.lines(spark, data_dir)
    return marts.publish_daily(arrivals, lines, new_scratch_path(spark, "marts"))


def mart_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish windows and marts, and reconcile their daily totals with the arrival counts."""
    arrivals = inputs.materialise_arrivals(spark, data_dir)
    lines = inputs.lines(spark, data_dir)
    return marts.publish_summaries(arrivals, lines, new_scratch_path(spark, "marts"))


def line_reliability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every line in the reference table by its share of arrivals completed on time."""
    return reliability.rank_lines(
        inputs.arrivals(spark, data_dir), inputs.lines(spark, data_dir)
    )


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each line's reliability by hour of day, split into weekdays and weekends."""
    return reliability.aggregate_by_time_of_day(inputs.arrivals(spark, data_dir))


def worst_stations_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three stations with the highest forecast drift on each line."""
    stations = network.build_station_directory(inputs.board_rows(spark, data_dir))
    return reliability.find_worst_stations(inputs.arrivals(spark, data_dir), stations)


def long_delays_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all arrivals delayed by more than five minutes across the network."""
    arrivals = inputs.arrivals(spark, data_dir)
    return reliability.rank_long_delays(arrivals, inputs.lines(spark, data_dir))


def delay_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each delay relative to its line and station."""
    return reliability.score_anomalies(inputs.materialise_arrivals(spark, data_dir))


def edge_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reliability windows truncated by the start or end of a collection run."""
    windows = reliability.by_window(inputs.arrivals(spark, data_dir))
    runs = collection.build_runs(inputs.board_rows(spark, data_dir))
    return collection.flag_edge_windows(windows, runs)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles in bounded memory, per line and day, per line and overall."""
    return sketches.delay_percentiles(inputs.arrivals(spark, data_dir))
