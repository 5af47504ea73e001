"""Warehouse layers: schemaless raw rows, typed staging rows, predictions and arrivals."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from driftboard import rules
from driftboard.functions.keys import nulls_last_sort_key, prediction_key
from driftboard.functions.measures import has_vehicle_id
from driftboard.functions.times import (
    DAY,
    format_timestamp,
    start_of_day,
    parse_timestamp,
    seconds_between,
    utc_date,
)
from driftboard.operators.arrivals import arrivals_from_predictions
from driftboard.operators.messages import with_json_fields
from driftboard.sources import schemas
from driftboard.sources.schemas import TIMESTAMP, INT, STRING

# Staging schema for message fields. Unlike bronze, staging parses all four timestamps.
STAGED_FIELDS = schemas.build_struct(
    schemas.ENVELOPE,
    id=STRING,
    line_id=STRING,
    line_name=STRING,
    mode_name=STRING,
    vehicle_id=STRING,
    naptan_id=STRING,
    station_name=STRING,
    platform_name=STRING,
    direction=STRING,
    towards=STRING,
    current_location=STRING,
    destination_name=STRING,
    destination_naptan_id=STRING,
    time_to_station=INT,
    expected_arrival=TIMESTAMP,
    time_to_live=TIMESTAMP,
)

# Sort order for deduplicating predictions; the first row is kept.
DEDUP_ORDER = ("ingested_at", "time_to_station", "expected_arrival", "loaded_at")

# Core prediction columns, excluding the display text that makes up most of a row.
PREDICTION_FACT_COLUMNS = (*rules.PREDICTION_KEY, *DEDUP_ORDER)

# The source truncates timestamps to whole seconds, so a forecast may be off by this much.
COUNTDOWN_TOLERANCE_S = 1

# Raw rows repeat their field names and most strings, so they need a high-compression codec.
RAW_CODEC = "zstd"


def as_raw_rows(
    rows: DataFrame, loaded_at: Column | None = None, *more: Column
) -> DataFrame:
    """Convert each row to a variant with a load timestamp, which defaults to the current time."""
    load_ts = F.current_timestamp() if loaded_at is None else loaded_at
    return rows.select(
        F.to_variant_object(F.struct(*rows.columns)).alias("raw"),
        load_ts.alias("loaded_at"),
        utc_date(load_ts).alias("load_date"),
        utc_date("ingested_at").alias("receipt_date"),
        *more,
    )


def as_raw_texts(rows: DataFrame, loaded_at: Column) -> DataFrame:
    """Serialise each row to compact JSON with sorted keys, UTC timestamps and no null fields."""

    def format_column(name: str) -> Column:
        is_timestamp = rows.schema[name].dataType == TIMESTAMP
        return (format_timestamp(name, " ", "") if is_timestamp else F.col(name)).alias(
            name
        )

    json_col = F.to_json(
        F.struct(*map(format_column, sorted(rows.columns))),
        {"ignoreNullFields": "true"},
    )
    return rows.select(json_col.alias("raw_json"), loaded_at.alias("loaded_at"))


def unpack_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Parse JSON or variant rows back into the original arrival messages, plus ``loaded_at``."""
    schema = schemas.ARRIVAL.fields
    if "raw_json" in raw_df.columns:
        return with_json_fields(raw_df, "raw_json", schema).select(
            *schema.names, "loaded_at"
        )
    return raw_df.select(*map(_extract_variant_field, schema.names), "loaded_at")


def list_date_partitions(raw_df: DataFrame) -> list[str]:
    """Return a raw table's date partition columns. Tables from other loaders may have none."""
    return [name for name in schemas.RAW_PARTITION.names if name in raw_df.columns]


def filter_by_load_date(
    raw_df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter to an inclusive UTC load date range, using predicates that allow file skipping."""
    load_date = (
        F.col("load_date") if "load_date" in raw_df.columns else utc_date("loaded_at")
    )
    if start_date is not None:
        raw_df = raw_df.filter(
            (load_date >= start_date) & (F.col("loaded_at") >= start_of_day(start_date))
        )
    if end_date is not None:
        raw_df = raw_df.filter(
            (load_date <= end_date)
            & (F.col("loaded_at") < start_of_day(end_date + DAY))
        )
    return raw_df


def prune_receipt_partitions(raw_df: DataFrame, receipt_date: date | None) -> DataFrame:
    """Prune the raw table to one receipt date partition if possible, regardless of load date."""
    can_prune = receipt_date is not None and "receipt_date" in raw_df.columns
    return raw_df.filter(F.col("receipt_date") == receipt_date) if can_prune else raw_df


def stage_raw_rows(
    raw_df: DataFrame, fields: Collection[str] | None = None
) -> DataFrame:
    """Parse raw rows into typed columns, with the load timestamp and a full-row fingerprint.

    Accepts JSON text in ``raw_json`` or a variant in ``raw``. No rows are dropped, and unparseable
    fields become null. Pass ``fields`` to parse only the fields that are needed.
    """
    selected_fields = [
        field for field in STAGED_FIELDS if fields is None or field.name in fields
    ]
    if "raw_json" in raw_df.columns:
        parsed_df = (
            with_json_fields(raw_df, "raw_json", selected_fields)
            if selected_fields
            else raw_df
        )
    else:
        json_col = F.to_json("raw", {"timeZone": "UTC"}).alias("raw_json")
        parsed_df = raw_df.select(
            *map(_stage_variant_field, selected_fields), "loaded_at", json_col
        )
    return parsed_df.select(
        *(field.name for field in selected_fields),
        "loaded_at",
        F.md5("raw_json").alias("row_fingerprint"),
    ).withColumnRenamed("id", "source_prediction_id")


def _extract_variant_field(name: str) -> Column:
    source_type = schemas.ARRIVAL.fields[name].dataType
    return F.try_variant_get("raw", f"$.{name}", source_type.simpleString()).alias(name)


def _stage_variant_field(field: StructField) -> Column:
    if field.dataType == schemas.ARRIVAL.fields[field.name].dataType:
        return _extract_variant_field(field.name)
    return parse_timestamp(_extract_variant_field(field.name)).alias(field.name)


def countdown_offset() -> Column:
    """Return the offset in seconds of the expected arrival from event time plus countdown."""
    return seconds_between("event_ts", "expected_arrival") - F.col("time_to_station")


def is_countdown_violation() -> Column:
    """Check whether a staged row's countdown offset exceeds the tolerance."""
    return F.abs(countdown_offset()) > COUNTDOWN_TOLERANCE_S


def predictions(staged_df: DataFrame) -> DataFrame:
    """Deduplicate predictions for identified trains and add a surrogate key.

    Keeps the earliest ingested row, with the fingerprint as a deterministic tiebreaker. Spark
    keeps only the top row per key before the shuffle, so heavy duplication doesn't cause skew.
    """
    sort_cols = map(F.asc_nulls_last, (*DEDUP_ORDER, "row_fingerprint"))
    row_num = F.row_number().over(
        Window.partitionBy(*reversed(rules.PREDICTION_KEY)).orderBy(*sort_cols)
    )
    return (
        staged_df.filter(has_vehicle_id())
        .withColumn("place", row_num)
        .filter(F.col("place") == 1)
        .select(prediction_key().alias("prediction_key"), *staged_df.columns)
    )


def to_prediction_rows(raw_df: DataFrame) -> DataFrame:
    """Convert each raw row for an identified train to prediction facts with ``n_copies`` of 1."""
    identified_df = stage_raw_rows(raw_df, PREDICTION_FACT_COLUMNS).filter(
        has_vehicle_id()
    )
    return identified_df.select(
        *PREDICTION_FACT_COLUMNS,
        F.lit(1).cast("long").alias("n_copies"),
        F.col("loaded_at").alias("first_loaded_at"),
        F.col("loaded_at").alias("last_loaded_at"),
    )


def merge_predictions(prediction_rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`to_prediction_rows` output, tracking row counts and load time ranges.

    Uses the same ``DEDUP_ORDER`` as :func:`predictions`. The result can be merged again with later
    rows, which supports incremental loads.
    """
    aggregations = {
        "n_copies": F.sum,
        "first_loaded_at": F.min,
        "last_loaded_at": F.max,
    }
    earliest_row = F.min(nulls_last_sort_key(*DEDUP_ORDER))
    return (
        prediction_rows.groupBy(*reversed(rules.PREDICTION_KEY))
        .agg(
            earliest_row.alias("survivor"),
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
        )
        .select("*", "survivor.*")
        .select(
            prediction_key().alias("prediction_key"),
            *PREDICTION_FACT_COLUMNS,
            *aggregations,
        )
    )


def arrivals(predictions_df: DataFrame, **extra_columns: tuple[str, ...]) -> DataFrame:
    """Build arrivals from the prediction table, using the same trip rules as for board rows."""
    return arrivals_from_predictions(
        predictions_df.filter(F.isnotnull("event_ts")), **extra_columns
    )
