"""Input DataFrames shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from driftboard.operators import status
from driftboard.operators.arrivals import (
    arrivals_from_predictions,
    predictions_from_rows,
)
from driftboard.sources.dataset import Dataset
from driftboard.sources.scratch import materialise


def board_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze arrival messages."""
    return Dataset(spark, data_dir).read("board_rows")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained line reference table."""
    return Dataset(spark, data_dir).read("transit_lines")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table by name."""
    return Dataset(spark, data_dir).read(table)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated predictions for identified trains."""
    return predictions_from_rows(board_rows(spark, data_dir))


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all arrivals lazily, for plans that read them once."""
    return arrivals_from_predictions(predictions(spark, data_dir))


def materialise_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise all arrivals, for plans that read them more than once."""
    return materialise(arrivals(spark, data_dir), "arrivals")


def load_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's periods of constant declared severity."""
    return status.history(
        status.parse_declared_statuses(read_table(spark, data_dir, "status_topic"))
    )
