"""Plans for full and incremental warehouse builds and their data quality tests."""

from pyspark.sql import DataFrame, SparkSession

from driftboard.jobs import warehouse as builds
from driftboard.jobs.incremental import IncrementalWarehouse, Layer
from driftboard.operators import audits, warehouse
from driftboard.plans import inputs
from driftboard.sources.dataset import Dataset
from driftboard.sources.scratch import new_scratch_path
from driftboard.sources.staged import DAY_COLUMN

_PREDICTION_COLUMNS = ("prediction_key", *warehouse.PREDICTION_FACT_COLUMNS)


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_table(spark, data_dir, "warehouse_raw")


def _run_incremental_loads(
    spark: SparkSession, data_dir: str, top: Layer
) -> IncrementalWarehouse:
    tables = IncrementalWarehouse(
        _read_raw(spark, data_dir), new_scratch_path(spark, "incremental"), top
    )
    tables.catch_up()
    return tables


def staging_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed staging view over the schemaless raw table."""
    return builds.create_staging_view(_read_raw(spark, data_dir))


def raw_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse five arbitrary rows as a smoke test that the raw table is readable."""
    sample_df = Dataset(spark, data_dir).read("warehouse_raw").limit(5)
    fields = ("line_id", "event_ts", "time_to_station")
    staged_df = warehouse.stage_raw_rows(sample_df, fields).select(*fields, "loaded_at")
    return staged_df.withColumnRenamed("time_to_station", "tts")


def predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest ingested row for each prediction, with a surrogate key."""
    root = new_scratch_path(spark, "warehouse")
    predictions = builds.build_predictions(staging_arrivals(spark, data_dir), root)
    return predictions.select(
        *_PREDICTION_COLUMNS, "event_type", "platform_name", "row_fingerprint"
    )


def warehouse_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions without display text columns, then build and write the arrivals."""
    root = new_scratch_path(spark, "warehouse")
    staged_df = warehouse.stage_raw_rows(
        _read_raw(spark, data_dir), warehouse.PREDICTION_FACT_COLUMNS
    )
    return builds.build_arrivals(builds.build_predictions(staged_df, root), root)


def warehouse_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lines, staging and predictions, and report each data test as pass, warn or error."""
    lines = inputs.lines(spark, data_dir).withColumnRenamed("mode_name", "mode")
    return builds.build_and_test(
        _read_raw(spark, data_dir), lines, new_scratch_path(spark, "warehouse")
    )


def predictions_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge daily loads into the prediction table and return the final table."""
    predictions = _run_incremental_loads(
        spark, data_dir, Layer.PREDICTIONS
    ).predictions.read()
    return predictions.select(
        *_PREDICTION_COLUMNS, "n_copies", "first_loaded_at", "last_loaded_at"
    )


def arrivals_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the arrivals from daily loads and return the final table."""
    return (
        _run_incremental_loads(spark, data_dir, Layer.ARRIVALS)
        .arrivals.read()
        .drop(DAY_COLUMN)
    )


def daily_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh for each load date in order and return the final mart."""
    return _run_incremental_loads(spark, data_dir, Layer.DAILY_MART).daily_mart.read()


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw rows, distinguishing file reloads from source duplicates."""
    return audits.find_duplicate_raw_rows(_read_raw(spark, data_dir))


def unknown_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse line ids that are missing from the line reference table."""
    return audits.find_unknown_lines(
        _read_raw(spark, data_dir), inputs.lines(spark, data_dir)
    )


def expected_arrival_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows whose expected arrival doesn't match event time plus countdown."""
    return audits.find_countdown_violations(_read_raw(spark, data_dir))
