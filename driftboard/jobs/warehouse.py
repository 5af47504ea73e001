"""Jobs that build the warehouse tables in dependency order and run data quality tests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard.functions.measures import total
from driftboard.jobs.conservation import require_equal
from driftboard.operators import data_tests, loads, warehouse
from driftboard.operators.joins import union_by_name
from driftboard.sources import parquet, schemas
from driftboard.sources.scratch import materialise

logger = logging.getLogger(__name__)

LINES_VIEW = "staging_lines"
ARRIVALS_VIEW = "staging_arrivals"

# A few source duplicates are expected; more than this suggests that a file was loaded twice.
MAX_DUPLICATES = 100

_NOT_NULL_COLUMNS = (
    "row_fingerprint",
    "line_id",
    "vehicle_id",
    "naptan_id",
    "event_ts",
    "ingested_at",
    "expected_arrival",
    "time_to_station",
)


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained lines seed file, preserving values exactly as written."""
    lines_df = spark.read.csv(
        path,
        schemas.LINE_SEED,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
    )
    return lines_df.fillna("")


def load_lines(lines_df: DataFrame, root: str) -> DataFrame:
    """Overwrite the lines table and return a temporary view over it."""
    return _register_view(parquet.replace_table(lines_df, f"{root}/lines"), LINES_VIEW)


def create_staging_view(raw_df: DataFrame) -> DataFrame:
    """Register and return the typed staging view over the raw table."""
    return _register_view(warehouse.stage_raw_rows(raw_df), ARRIVALS_VIEW)


def build_predictions(staged_df: DataFrame, root: str) -> DataFrame:
    """Overwrite the predictions table, deduplicating once on write rather than on every read."""
    return parquet.replace_table(
        warehouse.predictions(staged_df), f"{root}/predictions"
    )


def build_arrivals(predictions_df: DataFrame, root: str) -> DataFrame:
    """Overwrite the warehouse arrivals table from the stored predictions."""
    return parquet.replace_table(warehouse.arrivals(predictions_df), f"{root}/arrivals")


def run_data_tests(
    staged_df: DataFrame, lines_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Run all data quality tests on the staged rows and the predictions table."""
    row_tests = [
        *map(data_tests.not_null, _NOT_NULL_COLUMNS),
        data_tests.relationship("line_id", lines_df),
        data_tests.accepted_values("event_type", schemas.ARRIVAL.event_type),
        data_tests.expect_no_rows(
            "matches_countdown", "expected_arrival", warehouse.is_countdown_violation()
        ),
    ]
    uniqueness_test = data_tests.unique("row_fingerprint").warn_up_to(MAX_DUPLICATES)
    key_tests = [
        data_tests.not_null("prediction_key"),
        data_tests.unique("prediction_key"),
    ]
    return union_by_name(
        data_tests.run_tests("staging", staged_df, [*row_tests, uniqueness_test]),
        data_tests.run_tests("predictions", predictions_df, key_tests),
    )


def build_and_test(raw_df: DataFrame, lines_df: DataFrame, root: str) -> DataFrame:
    """Build lines, staging and predictions, and return their data quality report."""
    stored_lines_df = load_lines(lines_df, root)
    # Parse once, so the build and all tests read the same snapshot even during concurrent loads.
    staged_df = materialise(create_staging_view(raw_df), "staged")
    return run_data_tests(
        staged_df, stored_lines_df, build_predictions(staged_df, root)
    )


def repair_load_timestamps(
    raw_df: DataFrame, destination: str, timezone: str = loads.LOADER_TIMEZONE
) -> DataFrame:
    """Write the raw table with corrected load timestamps and return one row per load.

    ``destination`` may be the source table. The output retains the loader's original timestamps,
    which marks its rows as checked and makes the repair idempotent.
    """
    clock_shifts_df = materialise(loads.detect_clock_shift(raw_df, timezone), "loads")
    n_rows, n_shifted = clock_shifts_df.agg(
        total("n_rows"), F.count_if("shifted")
    ).first()
    parquet.replace_table(
        loads.repair_clock(raw_df, clock_shifts_df),
        destination,
        warehouse.list_date_partitions(raw_df),
        verify=lambda df: require_equal(
            "rows in the repaired table", n_rows, df.count()
        ),
    )
    logger.info("%d loads were stamped in %s", n_shifted, timezone)
    return clock_shifts_df
