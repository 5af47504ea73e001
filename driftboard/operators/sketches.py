"""Fixed-memory approximate percentiles and distinct counts, for when exact ones are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.measures import (
    is_arrival_message,
    is_valid_prediction,
    has_measured_delay,
)
from driftboard.functions.times import utc_date
from driftboard.operators.calibration import receipt_skew

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
DELAY_ACCURACY = 1_000
SKEW_ACCURACY = 10_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14


def _aggregate_rollup(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per line and day, per line, and for the whole network, in one pass."""
    level = (
        F.when(F.grouping("line_id") == 1, "network")
        .when(F.grouping("day") == 1, "line")
        .otherwise("line_day")
    )
    rollup_df = df.rollup("line_id", "day").agg(*aggregates, level.alias("level"))
    return rollup_df.select("level", *rollup_df.columns[:-1])


def delay_percentiles(arrivals: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the measured delays at each rollup level."""
    quantiles = {"p50_delay_s": 0.5, "p95_delay_s": 0.95, "p99_delay_s": 0.99}
    estimates = F.percentile_approx("delay_s", list(quantiles.values()), DELAY_ACCURACY)
    measured = arrivals.filter(has_measured_delay() & F.isnotnull("line_id"))
    return _aggregate_rollup(
        measured.withColumn("day", utc_date("last_event_seen")),
        F.count("*").alias("n_measured"),
        *(estimates[i].cast("double").alias(name) for i, name in enumerate(quantiles)),
    )


def skew_percentiles(board_rows: DataFrame) -> DataFrame:
    """Compute approximate percentiles of receipt lag, in microseconds, by receipt date."""
    quantiles = {"p50_us": 0.5, "p99_us": 0.99, "p999_us": 0.999}
    estimates = F.percentile_approx(
        receipt_skew(), list(quantiles.values()), SKEW_ACCURACY
    )
    return (
        board_rows.filter(is_arrival_message() & F.isnotnull("ingested_at"))
        .groupBy(utc_date("ingested_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
            F.max(receipt_skew()).alias("max_us"),
        )
    )


def approx_distinct_counts(board_rows: DataFrame) -> DataFrame:
    """Estimate distinct prediction and vehicle counts at each rollup level.

    HyperLogLog sketches are built once per line and day, then merged for the higher levels.
    """
    keys_by_metric = {
        "est_predictions": rules.PREDICTION_KEY,
        "est_vehicles": ("line_id", "vehicle_id"),
    }
    sketches = (
        board_rows.filter(is_valid_prediction() & F.isnotnull("line_id"))
        .groupBy("line_id", utc_date("event_ts").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.xxhash64(*key), HLL_LOG_REGISTERS).alias(name)
                for name, key in keys_by_metric.items()
            ),
        )
    )
    return _aggregate_rollup(
        sketches,
        F.sum("n_rows").alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in keys_by_metric
        ),
    )
