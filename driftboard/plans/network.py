"""Plans for stations, train movements and the spread of service degradation across the network."""

from pyspark.sql import DataFrame, SparkSession

from driftboard.operators import network, reliability
from driftboard.operators.arrivals import arrivals_from_predictions
from driftboard.plans import inputs


def _load_arrivals_with_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals_from_predictions(
        inputs.predictions(spark, data_dir), last=("direction",)
    )


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations in the feed, using the most frequent spelling of each name."""
    return network.build_station_directory(inputs.board_rows(spark, data_dir))


def station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway regularity and expected wait time per station and direction."""
    return network.compute_headways(_load_arrivals_with_direction(spark, data_dir))


def vehicle_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vehicle journeys with their origin, destination, stops and maximum delay."""
    return network.build_journeys(_load_arrivals_with_direction(spark, data_dir))


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and slow run times for each observed line segment."""
    return network.build_segments(inputs.arrivals(spark, data_dir))


def network_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical travel time between each pair of connected stations."""
    return network.compute_travel_times(segment_run_times(spark, data_dir))


def degradation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster degraded station windows that are adjacent in time, along a line or at a station."""
    arrivals = inputs.materialise_arrivals(spark, data_dir)
    return network.find_degradation_clusters(
        reliability.by_window(arrivals), network.build_segments(arrivals)
    )
