"""Cluster stations by their reliability metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftboard.functions.measures import arrival_counts, delay_statistics
from driftboard.operators.reliability import LINE_STATION_KEY
from driftboard.sources.scratch import materialise

# Minimum number of measured arrivals required to build a station profile.
MIN_MEASURED_ARRIVALS = 3

FEATURES = ("completed_share", "p50_delay_s", "p90_delay_s")


def build_station_profiles(arrivals: DataFrame) -> DataFrame:
    """Compute the completion rate, median delay and p90 delay per line and station."""
    return (
        arrivals.filter(F.isnotnull("line_id") & F.isnotnull("naptan_id"))
        .groupBy(*LINE_STATION_KEY)
        .agg(
            *arrival_counts("n_measured", "completed_share"),
            *delay_statistics("p50", "p90")
        )
        .filter(F.col("n_measured") >= MIN_MEASURED_ARRIVALS)
        .select(*LINE_STATION_KEY, *FEATURES)
    )


def cluster_stations(
    station_profiles: DataFrame, n_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Assign a ``cluster_id`` using k-means, standardising features so they have equal weight."""
    profiles = materialise(station_profiles, "station-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    assembled_df = profiles.withColumn("measured", array_to_vector(F.array(*FEATURES)))
    scaler = StandardScaler(withMean=True, inputCol="measured", outputCol="features")
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    model = KMeans(k=n_clusters, seed=seed, predictionCol="cluster_id").fit(scaled_df)
    return model.transform(scaled_df).select(*profiles.columns, "cluster_id")
