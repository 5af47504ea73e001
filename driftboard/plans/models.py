"""Models trained on a dataset's earlier dates and scored on its later ones."""

from pyspark.sql import DataFrame, SparkSession

from driftboard.models import early_warning, first_sighting, station_types
from driftboard.operators.signals import compute_line_health
from driftboard.plans import inputs
from driftboard.sources.scratch import materialise, new_scratch_path


def early_warning_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a disruption being declared within 15 minutes, per line and window."""
    line_health = materialise(
        compute_line_health(inputs.arrivals(spark, data_dir)), "health"
    )
    periods = materialise(inputs.load_status_periods(spark, data_dir), "periods")
    return early_warning.forecast_declarations(
        line_health, periods, new_scratch_path(spark, "model")
    )


def delay_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each train's forecast drift at the time it is first observed."""
    predictions = inputs.predictions(spark, data_dir)
    return first_sighting.forecast_delays(predictions, new_scratch_path(spark, "model"))


def completion_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each arrival's risk of not completing at the time the train is first observed."""
    predictions = inputs.predictions(spark, data_dir)
    return first_sighting.predict_completion_risk(
        predictions, new_scratch_path(spark, "model")
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations across all lines into four groups by reliability profile."""
    return station_types.cluster_stations(
        station_types.build_station_profiles(inputs.arrivals(spark, data_dir))
    )
