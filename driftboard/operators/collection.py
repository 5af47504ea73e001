"""Identify collection runs (continuous polling of a line) and flag the windows they truncate."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftboard import rules
from driftboard.functions.measures import has_vehicle_id
from driftboard.functions.times import (
    interval_boundaries,
    floor_to,
    seconds_between,
    shift_timestamp,
)
from driftboard.operators.joins import join_lookup
from driftboard.operators.sessions import Span, attach_session, sessionise

# An ingestion gap longer than this means the poller was stopped.
RUN_GAP = timedelta(minutes=10)

# Trains seen this close to the end of a run may appear incomplete only because polling stopped.
RUN_TAIL = rules.TRIP_GAP + rules.WATERMARK_DELAY

_RUN_SPAN = Span(start="run_start", end="run_end", summed=("n_rows",))


def _filter_valid_receipts(board_rows: DataFrame) -> DataFrame:
    return board_rows.filter(F.isnotnull("line_id") & F.isnotnull("ingested_at"))


def build_runs(board_rows: DataFrame) -> DataFrame:
    """Sessionise board rows by ingestion time into one row per line and collection run."""
    ingestion_spans = _filter_valid_receipts(board_rows).select(
        "line_id",
        F.col("ingested_at").alias("run_start"),
        F.col("ingested_at").alias("run_end"),
        F.lit(1).alias("n_rows"),
    )
    return sessionise(ingestion_spans, ["line_id"], _RUN_SPAN, RUN_GAP).select(
        "line_id",
        F.col("session_no").cast("int").alias("run_no"),
        "run_start",
        "run_end",
        seconds_between("run_start", "run_end").alias("duration_s"),
        "n_rows",
    )


def build_runs_with_vehicle_counts(board_rows: DataFrame) -> DataFrame:
    """Extend :func:`build_runs` with the number of distinct identified vehicles per run."""
    runs = build_runs(board_rows)
    observations = _filter_valid_receipts(board_rows).select(
        "line_id",
        floor_to("ingested_at", RUN_GAP).alias("seen_in"),
        F.when(has_vehicle_id(), F.col("vehicle_id")).alias("vehicle_id"),
    )
    return (
        attach_session(
            observations.distinct(), runs, ["line_id"], "seen_in", _RUN_SPAN, RUN_GAP
        )
        .groupBy(*runs.columns)
        .agg(F.count_distinct("vehicle_id").alias("n_vehicles"))
    )


def flag_edge_windows(windows: DataFrame, line_runs: DataFrame) -> DataFrame:
    """Flag reliability windows that contain a run's start or end, or overlap its ``RUN_TAIL``."""
    window_length = rules.WINDOW_LENGTH
    tail_start = floor_to(shift_timestamp("run_end", -RUN_TAIL), window_length)
    starts_by_flag = {
        "at_run_start": F.array(floor_to("run_start", window_length)),
        "at_run_end": F.array(floor_to("run_end", window_length)),
        "in_run_tail": interval_boundaries(tail_start, "run_end", window_length),
    }
    flag_map = F.map_from_arrays(
        F.lit(list(starts_by_flag)), F.array(*starts_by_flag.values())
    )
    flags = (
        line_runs.select("line_id", F.explode(flag_map).alias("flag", "starts"))
        .withColumn("window_start", F.explode("starts"))
        .groupBy("line_id", "window_start")
        .agg(*(F.bool_or(F.col("flag") == flag).alias(flag) for flag in starts_by_flag))
    )
    counts = windows.select(
        "window_start", "window_end", "line_id", "naptan_id", "n_total", "n_completed"
    )
    return join_lookup(counts, flags, ["line_id", "window_start"]).fillna(
        False, list(starts_by_flag)
    )
