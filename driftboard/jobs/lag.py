"""Measure ingestion lag on the arrival log, which is used to choose the watermark delay."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftboard.operators import calibration, messages
from driftboard.sources import parquet, schemas
from driftboard.sources.scratch import materialise

logger = logging.getLogger(__name__)

_LOGGED_EVENT_TYPES = 10


def measure_lag(records_df: DataFrame, event_counts_path: str) -> DataFrame:
    """Return lag statistics for arrival messages, and write record counts per event type."""
    parsed_df = messages.parse_records(records_df, schemas.ARRIVAL, ["ingested_at"])
    timestamps_df = materialise(
        parsed_df.select("event_type", "event_ts", "ingested_at"), "clocks"
    )
    counts_df = timestamps_df.groupBy("event_type").agg(F.count("*").alias("n_records"))
    written_df = parquet.replace_table(counts_df, event_counts_path)
    top_event_types = dict(
        written_df.orderBy(F.desc("n_records")).take(_LOGGED_EVENT_TYPES)
    )
    logger.info(
        "commonest event types: %s; all counts are in %s",
        top_event_types,
        event_counts_path,
    )
    return calibration.skew_summary(timestamps_df)
