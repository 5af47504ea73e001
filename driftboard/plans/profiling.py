"""Plans for profiling the feed and calibrating the business rules applied to it."""

from pyspark.sql import DataFrame, SparkSession

from driftboard.jobs.lag import measure_lag
from driftboard.operators import calibration, collection, profiling, sketches
from driftboard.plans.inputs import board_rows, predictions, read_table
from driftboard.sources.scratch import new_scratch_path


def skew_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the arrival log's lag from event time to ingestion to calibrate the watermark."""
    records = read_table(spark, data_dir, "arrival_topic")
    return measure_lag(records, new_scratch_path(spark, "event-types"))


def skew_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag per line to check whether one watermark suits all lines."""
    return calibration.skew_by_line(board_rows(spark, data_dir))


def approx_skew_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily tail percentiles of ingestion lag in bounded memory."""
    return sketches.skew_percentiles(board_rows(spark, data_dir))


def watermark_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and entire predictions that each candidate watermark delay could drop."""
    return calibration.watermark_sensitivity(board_rows(spark, data_dir))


def silver_cutoff_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals still in streaming state, which explain the shortfall relative to batch."""
    return calibration.stream_cutoff(board_rows(spark, data_dir))


def key_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile time gaps between predictions per train and station to calibrate the trip gap."""
    return calibration.prediction_gaps(board_rows(spark, data_dir))


def gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival counts and delays for trip gaps of 5, 10 and 15 minutes."""
    return calibration.gap_sensitivity(board_rows(spark, data_dir))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute countdown error by line and forecast horizon in minutes."""
    return calibration.forecast_errors(predictions(spark, data_dir))


def delay_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast drift with two alternative delay definitions for each line."""
    return calibration.compare_delay_definitions(predictions(spark, data_dir))


def lowest_countdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum countdown per line, vehicle and station to calibrate completion."""
    return profiling.get_min_countdowns(board_rows(spark, data_dir))


def lowest_countdown_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise minimum countdowns and the share that reaches the completion threshold."""
    return profiling.summarise_min_countdowns(board_rows(spark, data_dir))


def unattributable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows without an identified train, per line and station."""
    return profiling.unattributable_share(board_rows(spark, data_dir))


def rows_per_id_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row counts per source id to check whether ids are stable across polls."""
    return profiling.rows_per_id_summary(board_rows(spark, data_dir))


def busiest_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 source ids by row count to reveal ids shared by multiple trains."""
    return profiling.get_top_ids(board_rows(spark, data_dir))


def busiest_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent source id's rows by poll to diagnose its high row count."""
    return profiling.get_top_id_rows(board_rows(spark, data_dir))


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the number of rows per key value for each candidate prediction key."""
    return profiling.key_multiplicity(board_rows(spark, data_dir))


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates per line by cause: multiple platforms, repeated fetches or exact copies."""
    return profiling.count_duplicates_by_cause(board_rows(spark, data_dir))


def collection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's data collection runs with their row and vehicle counts."""
    return collection.build_runs_with_vehicle_counts(board_rows(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct prediction and vehicle counts per line and day, per line and overall."""
    return sketches.approx_distinct_counts(board_rows(spark, data_dir))
