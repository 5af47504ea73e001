"""Batch and streaming plans for arrivals and five-minute reliability windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.jobs import silver
from driftboard.plans import inputs
from driftboard.sources.dataset import Dataset
from driftboard.sources.scratch import new_scratch_path
from driftboard.streaming.silver import SILVER_PACE, ArrivalStream


def _run_arrival_stream(spark: SparkSession, data_dir: str) -> ArrivalStream:
    root = new_scratch_path(spark, "silver")
    bronze_path = Dataset(spark, data_dir).path("board_rows")
    stream = ArrivalStream(spark, bronze_path, f"{root}/arrivals", f"{root}/checkpoint")
    stream.run(SILVER_PACE.once())
    return stream


def arrivals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write every train arrival, with its completion flag and forecast drift."""
    rows = inputs.board_rows(spark, data_dir)
    return silver.rebuild_arrivals(rows, new_scratch_path(spark, "arrivals"))


def reliability_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the arrivals, then publish five-minute metrics per line and station."""
    return silver.publish_windows(
        arrivals_batch(spark, data_dir), new_scratch_path(spark, "windows")
    )


def silver_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the board rows into arrivals and return those finalised by the watermark."""
    return _run_arrival_stream(spark, data_dir).read()


def silver_graceful_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the arrival stream, then stop and drain it, flagging arrivals emitted by the drain."""
    stream = _run_arrival_stream(spark, data_dir)
    last_seen = F.unix_micros("last_event_seen")
    finalised_until = stream.read().agg(F.max(last_seen)).first()[0]
    stream.drain()
    released_by_drain = (
        F.lit(True) if finalised_until is None else last_seen > finalised_until
    )
    return stream.read().select(
        *rules.ARRIVAL_KEY,
        "last_event_seen",
        "n_predictions",
        "lowest_tts",
        "completed",
        "delay_s",
        released_by_drain.alias("released_by_drain"),
    )


def topic_to_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the arrival log through bronze and finalised arrivals into reliability windows."""
    log = Dataset(spark, data_dir).log("arrival_topic")
    return silver.log_to_windows(spark, log, new_scratch_path(spark, "chain"))
