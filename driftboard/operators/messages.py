"""Parse log records into typed messages, in batch or streaming queries.

A record is valid if it is one complete JSON object with an event type and a parseable event time.
Any other error only sets the affected field to null.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from driftboard.functions.json_text import with_json_object
from driftboard.functions.keys import content_fingerprint
from driftboard.functions.times import parse_timestamp, utc_date, utc_hour
from driftboard.operators.joins import with_group_minimum
from driftboard.sources import schemas
from driftboard.sources.schemas import MessageKind

_TIMESTAMP_FIELDS = ("event_ts", "ingested_at")


def with_json_fields(
    df: DataFrame, json_col: str, fields: Iterable[StructField]
) -> DataFrame:
    """Add typed columns from a JSON text column, and the untyped object as ``parsed``."""
    field_types = {field.name: field.dataType for field in fields}
    timestamp_fields = {
        name for name, dtype in field_types.items() if dtype == schemas.TIMESTAMP
    }
    raw_schema = schemas.build_struct(
        **{**field_types, **dict.fromkeys(timestamp_fields, schemas.STRING)}
    )

    def extract_field(name: str) -> Column | str:
        path = f"parsed.{name}"
        return (
            parse_timestamp(F.col(path)).alias(name)
            if name in timestamp_fields
            else path
        )

    return with_json_object(df, json_col, raw_schema, "parsed").select(
        "*", *map(extract_field, field_types)
    )


def parse_records(
    records: DataFrame, kind: MessageKind, fields: Iterable[str] | None = None
) -> DataFrame:
    """Return each record's log position, raw text, typed fields and ``flaw`` (null if valid).

    Pass ``fields`` to skip parsing the fields that aren't needed.
    """
    field_names = set(kind.fields.names if fields is None else fields) | {
        "event_type",
        "event_ts",
    }
    value_str = F.col("msg_value").cast("string").alias("value_str")
    decoded_df = records.select("msg_partition", "msg_offset", "msg_ts", value_str)
    error_reason = (
        F.when(F.isnull("value_str") | (F.octet_length("value_str") == 0), "empty")
        .when(F.isnull("parsed"), "not_object")
        .when(F.isnull("event_type"), "no_event_type")
        .when(F.isnull("parsed.event_ts"), "no_event_ts")
        .when(F.isnull("event_ts"), "bad_event_ts")
    )
    parsed_df = with_json_fields(
        decoded_df, "value_str", (f for f in kind.fields if f.name in field_names)
    )
    return parsed_df.withColumn("flaw", error_reason).drop("parsed")


def parse_valid_messages(
    records: DataFrame, kind: MessageKind, fields: Iterable[str] | None = None
) -> DataFrame:
    """Return valid records of any event type, with their log position and typed fields."""
    return (
        parse_records(records, kind, fields)
        .filter(F.isnull("flaw"))
        .drop("flaw", "value_str")
    )


def parse_messages_of_kind(
    records: DataFrame, kind: MessageKind, fields: Iterable[str] | None = None
) -> DataFrame:
    """Return valid records matching the topic's event type, which excludes smoke tests."""
    return parse_valid_messages(records, kind, fields).filter(
        F.col("event_type") == kind.event_type
    )


def with_hour_partition(df: DataFrame) -> DataFrame:
    """Add the UTC ``date`` and ``hour`` partition columns from the ingestion time.

    Bronze is partitioned by ingestion time rather than event time, so that a replay writes every
    row to the same partition and late events never modify old partitions.
    """
    return df.withColumns(
        {"date": utc_date("ingested_at"), "hour": utc_hour("ingested_at")}
    )


def to_bronze_rows(records: DataFrame, kind: MessageKind) -> DataFrame:
    """Convert valid records to the bronze table schema."""
    return with_hour_partition(
        parse_valid_messages(records, kind).select(*kind.fields.names)
    )


def to_quarantine_rows(parsed_df: DataFrame) -> DataFrame:
    """Convert invalid rows from :func:`parse_records` to the quarantine table schema.

    Invalid UTF-8 bytes become replacement characters so that other tools can read the table.
    """
    value_str = F.make_valid_utf8("value_str").alias("value_str")
    return parsed_df.filter(F.isnotnull("flaw")).select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        value_str,
        F.col("flaw").alias("reason"),
    )


def get_quarantined_records(records: DataFrame, kind: MessageKind) -> DataFrame:
    """Return invalid records with their log position, raw text and rejection reason."""
    return to_quarantine_rows(parse_records(records, kind, fields=()))


def with_route_and_stop_ids(disruptions: DataFrame) -> DataFrame:
    """Flatten a disruption's nested arrays into comma-separated ``route_ids`` and ``stop_ids``."""
    flattened_df = disruptions.withColumns(
        {
            "affected_routes": F.array_join("affected_routes.id", ","),
            "affected_stops": F.array_join("affected_stops.naptanId", ","),
        }
    )
    return flattened_df.withColumnsRenamed(
        {"affected_routes": "route_ids", "affected_stops": "stop_ids"}
    )


def fingerprint_records(records: DataFrame, kind: MessageKind) -> DataFrame:
    """Fingerprint each valid record on all schema fields except the event and ingestion times."""
    content_cols = [name for name in kind.fields.names if name not in _TIMESTAMP_FIELDS]
    return parse_valid_messages(records, kind, content_cols).select(
        F.lit(kind.topic).alias("topic"),
        "msg_offset",
        "line_id",
        content_fingerprint(content_cols).alias("fingerprint"),
    )


def flag_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Add each fingerprint's ``first_offset`` in its topic, and flag that offset as ``is_new``."""
    offset = F.col("msg_offset")
    first_offsets = with_group_minimum(
        fingerprints, ["topic", "fingerprint"], offset, "first_offset"
    )
    return first_offsets.withColumn("is_new", offset == F.col("first_offset"))


def flag_already_logged(
    candidates: DataFrame, records: DataFrame, kind: MessageKind
) -> DataFrame:
    """Add ``is_logged``: whether ``records`` already contains a message with the same payload."""
    payload_cols = kind.payload.names
    fingerprint = content_fingerprint(payload_cols).alias("fingerprint")
    logged_fingerprints = (
        parse_records(records, kind, payload_cols)
        .filter(F.col("event_type") == kind.event_type)
        .select(fingerprint, F.lit(True).alias("is_logged"))
        .distinct()
    )
    flagged_df = candidates.select("*", fingerprint).join(
        logged_fingerprints, "fingerprint", "left"
    )
    return flagged_df.fillna(False, ["is_logged"]).drop("fingerprint")
