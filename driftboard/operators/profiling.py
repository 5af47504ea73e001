"""Profiling of landed rows: causes of duplication, and which rows the rules keep or exclude."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.measures import (
    has_vehicle_id,
    is_valid_prediction,
    is_unattributable,
    build_aggregates,
    total,
)
from driftboard.operators.joins import union_by_name

# Candidate keys for a prediction; each adds one column to the previous key.
CANDIDATE_KEYS = {
    "prediction": rules.PREDICTION_KEY,
    "with_platform": (*rules.PREDICTION_KEY, "platform_name"),
    "with_location": (*rules.PREDICTION_KEY, "platform_name", "current_location"),
}

_SUMMARY_STATS = ("min", "avg", "p50", "p99", "max")


def unattributable_share(board_rows: DataFrame) -> DataFrame:
    """Count valid, unattributable (no identified train) and other rows per line and station."""
    share = F.count_if(is_unattributable()) / F.nullif(F.count("*"), F.lit(0))
    n_other = (
        F.count("*")
        - F.count_if(is_valid_prediction())
        - F.count_if(is_unattributable())
    )
    return (
        board_rows.groupBy("line_id", "naptan_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_valid_prediction()).alias("n_kept"),
            F.count_if(is_unattributable()).alias("n_unattributable"),
            n_other.alias("n_other"),
            share.alias("unattributable_share"),
        )
        .withColumn("overall_share", board_rows.agg(share).scalar())
    )


def _rows_per_id(board_rows: DataFrame) -> DataFrame:
    return board_rows.groupBy("id").agg(F.count("*").alias("n_rows"))


def rows_per_id_summary(board_rows: DataFrame) -> DataFrame:
    """Summarise the number of rows per source ID."""
    return _rows_per_id(board_rows).agg(
        F.count("*").alias("n_ids"),
        *build_aggregates("n_rows", "rows", *_SUMMARY_STATS),
    )


def _filter_to_top_ids(board_rows: DataFrame, n_ids: int) -> DataFrame:
    counts = _rows_per_id(board_rows.filter(F.isnotnull("id")))
    top_ids = counts.orderBy(F.desc("n_rows"), "id").limit(n_ids).select("id")
    return board_rows.join(F.broadcast(top_ids), "id", "left_semi")


def get_top_ids(board_rows: DataFrame, n_ids: int = 20) -> DataFrame:
    """Return the top source IDs by row count, with distinct station, train and platform counts."""
    profiles = (
        _filter_to_top_ids(board_rows, n_ids)
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("naptan_id").alias("n_stations"),
            F.count_distinct("event_ts").alias("n_event_times"),
            F.count_distinct("vehicle_id").alias("n_vehicles"),
            F.count_distinct("platform_name").alias("n_platforms"),
        )
    )
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), "id"))
    return profiles.select(rank.alias("place"), "*")


def get_top_id_rows(board_rows: DataFrame) -> DataFrame:
    """Return all rows for the most frequent source ID, ordered by ingestion time."""
    top_id_rows = _filter_to_top_ids(board_rows, 1).select(
        "id",
        "ingested_at",
        "event_ts",
        "line_id",
        "vehicle_id",
        "station_name",
        "platform_name",
        "direction",
        "current_location",
        "destination_name",
        "time_to_station",
    )
    # Break ties by input partition ID so the sort can spread many equal timestamps across tasks.
    tagged_df = top_id_rows.withColumn("split", F.spark_partition_id())
    return tagged_df.orderBy("ingested_at", "split").drop("split")


def key_multiplicity(board_rows: DataFrame) -> DataFrame:
    """Summarise the number of rows per key value for each candidate prediction key."""
    counts = board_rows.filter(has_vehicle_id()).withColumn("n", F.lit(1))
    summaries = []
    for candidate, key in reversed(CANDIDATE_KEYS.items()):
        counts = counts.groupBy(*key).agg(F.sum("n").alias("n"))
        histogram = counts.groupBy("n").agg(F.count("*").alias("n_keys"))
        summaries.append(
            histogram.agg(F.lit(candidate).alias("candidate"), *_rows_per_key_stats())
        )
    return union_by_name(*reversed(summaries))


def _rows_per_key_stats() -> list[Column]:
    """Build rows-per-key statistics from a histogram of ``n_keys`` by row count ``n``."""
    n_rows, n_keys = F.col("n"), F.col("n_keys")
    return [
        total(n_keys).alias("n_keys"),
        total(F.when(n_rows > 1, n_keys)).alias("n_repeated"),
        F.min(n_rows).alias("min_rows"),
        (F.sum(n_rows * n_keys) / F.sum(n_keys)).alias("avg_rows"),
        F.percentile(n_rows, 0.5, n_keys).alias("p50_rows"),
        F.percentile(n_rows, 0.99, n_keys).alias("p99_rows"),
        F.max(n_rows).alias("max_rows"),
    ]


def count_duplicates_by_cause(board_rows: DataFrame) -> DataFrame:
    """Count duplicates per line by cause: extra platforms, refetches and repeats within a fetch."""
    fetches = (
        board_rows.filter(is_valid_prediction())
        .groupBy(*rules.PREDICTION_KEY, "platform_name", "ingested_at")
        .agg(F.count("*").alias("rows"))
    )
    platforms = fetches.groupBy(*rules.PREDICTION_KEY, "platform_name").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("fetches")
    )
    n_rows = F.sum("rows")
    n_fetches = F.sum("fetches")
    n_platforms = F.sum("platforms")
    predictions = platforms.groupBy(*rules.PREDICTION_KEY).agg(
        n_rows.alias("rows"),
        n_fetches.alias("fetches"),
        F.count("*").alias("platforms"),
    )
    return predictions.groupBy("line_id").agg(
        n_rows.alias("n_rows"),
        F.count("*").alias("n_predictions"),
        (n_platforms - F.count("*")).alias("n_platform_extra"),
        (n_fetches - n_platforms).alias("n_refetch_extra"),
        (n_rows - n_fetches).alias("n_repeat_extra"),
    )


def get_min_countdowns(board_rows: DataFrame) -> DataFrame:
    """Return the minimum countdown for each identified train and station, across all trips."""
    identified_df = board_rows.filter(has_vehicle_id())
    return identified_df.groupBy(*rules.STOP_KEY).agg(
        F.min("time_to_station").alias("lowest_tts")
    )


def summarise_min_countdowns(board_rows: DataFrame) -> DataFrame:
    """Summarise minimum countdowns and the share that meet the completion threshold."""
    n_completed = F.count_if(F.col("lowest_tts") <= rules.COMPLETION_THRESHOLD_S)
    return get_min_countdowns(board_rows).agg(
        F.count("*").alias("n_keys"),
        *build_aggregates("lowest_tts", "tts", *_SUMMARY_STATS),
        F.try_divide(n_completed, F.count("*")).alias("completed_share"),
    )
