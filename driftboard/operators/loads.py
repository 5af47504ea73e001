"""Warehouse load monitoring: freshness, load latency and repair of incorrect load timestamps."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftboard.functions.measures import build_aggregate, build_aggregates
from driftboard.functions.times import (
    HOUR,
    MICROSECOND,
    interval_boundaries,
    ceil_to,
    floor_to,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from driftboard.operators.data_tests import ERROR, PASS, WARN
from driftboard.operators.joins import union_by_name
from driftboard.operators.warehouse import filter_by_load_date, stage_raw_rows

FRESHNESS_WARN_AFTER_S = 1800
FRESHNESS_ERROR_AFTER_S = 7200

# Hourly checks continue for this long after the last load, so that an outage is visible.
FRESHNESS_CHECK_HORIZON = timedelta(hours=3)

# The time zone that a misconfigured loader used for its load timestamps.
LOADER_TIMEZONE = "America/Los_Angeles"

# Clock skew allowed before a load timestamp is treated as being in the wrong time zone.
CLOCK_TOLERANCE = HOUR


def _with_freshness(checks: DataFrame) -> DataFrame:
    age = seconds_between("max_loaded_at", "checked_at")
    status = (
        F.when(age <= FRESHNESS_WARN_AFTER_S, PASS)
        .when(age <= FRESHNESS_ERROR_AFTER_S, WARN)
        .otherwise(ERROR)
    )
    return checks.select(
        "checked_at", "max_loaded_at", age.alias("age_s"), status.alias("status")
    )


def check_freshness_at(raw_df: DataFrame, checked_at: datetime) -> DataFrame:
    """Return one row with the freshness status at ``checked_at``; no load by then is an error."""
    loaded_df = raw_df.filter(F.col("loaded_at") <= checked_at)
    latest_load = loaded_df.agg(F.max("loaded_at").alias("max_loaded_at"))
    return _with_freshness(latest_load.withColumn("checked_at", F.lit(checked_at)))


def freshness_by_hour(raw_df: DataFrame) -> DataFrame:
    """Return the freshness status as of each whole hour since the first load.

    The unpartitioned window sorts only one row per hour with a load, regardless of data volume.
    """
    hourly_loads = raw_df.groupBy(ceil_to("loaded_at", HOUR).alias("due")).agg(
        F.min("loaded_at").alias("min_loaded_at"),
        F.max("loaded_at").alias("max_loaded_at"),
    )
    window = Window.orderBy("due")
    after_first_load = shift_timestamp(
        F.first("min_loaded_at").over(window), MICROSECOND
    )
    check_until = F.coalesce(
        shift_timestamp(F.lead("due").over(window), -HOUR),
        shift_timestamp("max_loaded_at", FRESHNESS_CHECK_HORIZON),
    )
    check_times = interval_boundaries(
        F.greatest("due", after_first_load), check_until, HOUR
    )
    return _with_freshness(
        hourly_loads.withColumn("checks", check_times).withColumn(
            "checked_at", F.explode("checks")
        )
    )


def latency_by_hour(
    raw_df: DataFrame, loaded_since: datetime | None = None
) -> DataFrame:
    """Summarise ingestion-to-load latency in seconds for each ingestion hour."""
    if loaded_since is not None:
        recent_df = filter_by_load_date(
            raw_df, loaded_since.astimezone(UTC).date(), None
        )
        raw_df = recent_df.filter(F.col("loaded_at") >= loaded_since)
    latency = seconds_between("ingested_at", "loaded_at")

    def build_rounded_percentile(name: str) -> Column:
        # These percentiles are multiples of 0.05; round twice so float error can't flip a .5 tie.
        return (
            F.round(F.round(build_aggregate(latency, name), 2))
            .cast("long")
            .alias(f"{name}_s")
        )

    return (
        stage_raw_rows(raw_df, ["ingested_at"])
        .groupBy(floor_to("ingested_at", HOUR).alias("ingest_hour"))
        .agg(
            F.count("*").alias("n_rows"),
            build_rounded_percentile("p50"),
            build_rounded_percentile("p95"),
            *build_aggregates(latency, "s", "min", "max"),
        )
        .orderBy(F.asc_nulls_last("ingest_hour"))
    )


def _with_stored_loaded_at(raw_df: DataFrame) -> DataFrame:
    """Ensure ``stored_loaded_at`` exists: the original load timestamp after a repair, else null."""
    if "stored_loaded_at" in raw_df.columns:
        return raw_df
    return raw_df.withColumn("stored_loaded_at", F.lit(None).cast("timestamp"))


def detect_clock_shift(raw_df: DataFrame, timezone: str = LOADER_TIMEZONE) -> DataFrame:
    """Return one row per load, flagged as shifted if its timestamp predates its rows' ingestion.

    Rows processed by an earlier repair are counted, but not parsed or shifted again.
    """
    loaded_at = F.col("loaded_at")
    is_new = F.isnull("stored_loaded_at")
    is_shifted = F.coalesce(
        shift_timestamp(loaded_at, CLOCK_TOLERANCE) < F.col("newest_receipt"),
        F.lit(False),
    )
    repaired_loaded_at = F.when(
        is_shifted, F.to_utc_timestamp(loaded_at, timezone)
    ).otherwise(loaded_at)
    df = _with_stored_loaded_at(raw_df)
    return (
        union_by_name(
            stage_raw_rows(df.filter(is_new), ["ingested_at"]),
            df.filter(~is_new).select(loaded_at),
        )
        .groupBy(loaded_at)
        .agg(F.max("ingested_at").alias("newest_receipt"), F.count("*").alias("n_rows"))
        .select(
            loaded_at.alias("stored_loaded_at"),
            repaired_loaded_at.alias("repaired_loaded_at"),
            is_shifted.alias("shifted"),
            "n_rows",
        )
    )


def repair_clock(raw_df: DataFrame, clock_shifts: DataFrame) -> DataFrame:
    """Correct shifted load timestamps, preserving the originals in ``stored_loaded_at``."""
    df = _with_stored_loaded_at(raw_df)
    original_loaded_at = F.col("stored_loaded_at").alias("loaded_at")
    corrections = clock_shifts.filter("shifted").select(
        original_loaded_at, "repaired_loaded_at"
    )
    repaired_loaded_at = F.when(
        F.isnull("stored_loaded_at"), F.col("repaired_loaded_at")
    )
    timestamp_cols = {
        "stored_loaded_at": F.coalesce("stored_loaded_at", "loaded_at"),
        "loaded_at": F.coalesce(repaired_loaded_at, "loaded_at"),
    }
    repaired_df = df.join(corrections, "loaded_at", "left").withColumns(timestamp_cols)
    return repaired_df.withColumn("load_date", utc_date("loaded_at")).select(
        *df.columns
    )
