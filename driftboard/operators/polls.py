"""Convert polled API responses to messages.

A response is a JSON array. Elements missing a required key are rejected individually, so one bad
element doesn't invalidate the rest of its response. A key that is present but null is accepted.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftboard.functions.json_text import (
    try_cast_variant,
    to_json_object,
    with_json_array,
)
from driftboard.functions.measures import total
from driftboard.functions.times import format_timestamp, parse_timestamp, utc_date
from driftboard.sources import schemas
from driftboard.sources.schemas import MessageKind

# Sentinel item number for a response body that isn't a JSON array.
WHOLE_BODY_ITEM_NO = -1


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint's message kind, request parameter, element schema and required-key check."""

    kind: MessageKind
    asked_for: str
    element: StructType
    first_missing_key: Callable[[Column], Column]


def _first_missing_key(element: Column, keys: Sequence[str]) -> Column:
    return F.coalesce(*(F.when(F.isnull(element[key]), key) for key in keys))


def _parse_line_statuses(line: Column) -> Column:
    return try_cast_variant(line["lineStatuses"], schemas.LINE_STATUSES)


def _first_missing_line_key(line: Column) -> Column:
    is_missing_severity = F.exists(
        _parse_line_statuses(line), lambda status: F.isnull(status["statusSeverity"])
    )
    return F.coalesce(
        _first_missing_key(line, schemas.LINE_ELEMENT.names),
        F.when(is_missing_severity, "statusSeverity"),
    )


ARRIVALS = Endpoint(
    schemas.ARRIVAL,
    "line_id",
    schemas.PREDICTION_ELEMENT,
    lambda prediction: _first_missing_key(
        prediction, schemas.PREDICTION_REQUIRED.names
    ),
)
STATUS_ENDPOINT = Endpoint(
    schemas.STATUS, "mode_name", schemas.LINE_ELEMENT, _first_missing_line_key
)
DISRUPTION_ENDPOINT = Endpoint(
    schemas.DISRUPTION,
    "line_id",
    schemas.DISRUPTION_ELEMENT,
    lambda disruption: _first_missing_key(disruption, ["category"]),
)


def _parse_bodies(polls: DataFrame, endpoint: Endpoint) -> DataFrame:
    return with_json_array(polls, "body", endpoint.element, "items").drop("body")


def _explode_elements(polls: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per element, with any missing key, and one per unparseable response."""
    n_items = F.col("n_items")
    item_no = F.col("item_no")
    exploded_items = F.posexplode_outer("items").alias("item_no", "item")
    return (
        _parse_bodies(polls, endpoint)
        .withColumn("n_items", F.array_size("items"))
        .select("*", exploded_items)
        .filter(n_items.isNull() | item_no.isNotNull())
        .withColumns(
            {
                "item_no": F.coalesce(item_no, F.lit(WHOLE_BODY_ITEM_NO)),
                "missing_key": F.when(
                    n_items > 0, endpoint.first_missing_key(F.col("item"))
                ),
                "n_following": n_items - item_no - 1,
            }
        )
        .drop("items", "n_items")
    )


def _is_rejected() -> Column:
    return (F.col("item_no") == WHOLE_BODY_ITEM_NO) | F.isnotnull("missing_key")


def filter_accepted(elements: DataFrame) -> DataFrame:
    """Keep the elements or candidate messages that have all their required keys."""
    return elements.filter(~_is_rejected()).drop("missing_key", "n_following")


def get_rejected(elements: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the position and missing key of each row that :func:`filter_accepted` drops.

    ``n_following`` counts the subsequent elements that a fail-fast poller would have lost.
    """
    source = F.lit(endpoint.kind.topic).alias("source")
    rejected_df = elements.filter(_is_rejected())
    return rejected_df.select(
        source, "poll_id", "item_no", "missing_key", "n_following"
    )


def rejects(polls: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return unparseable responses and elements missing a required key."""
    return get_rejected(_explode_elements(polls, endpoint), endpoint)


def summarise_endpoint_health(
    polls: DataFrame, endpoint: Endpoint, lines: DataFrame
) -> DataFrame:
    """Summarise the endpoint's responses per day and requested line or mode.

    ``is_listed`` is false when the requested line or mode is missing from ``lines``.
    """
    n_items = F.array_size("items")
    rejected_items = F.filter(
        "items", lambda item: endpoint.first_missing_key(item).isNotNull()
    )
    listed_df = lines.select(
        endpoint.asked_for, F.lit(True).alias("is_listed")
    ).distinct()
    return (
        _parse_bodies(polls, endpoint)
        .groupBy(endpoint.asked_for, utc_date("polled_at").alias("day"))
        .agg(
            F.count("*").alias("n_polls"),
            F.count_if(n_items.isNull()).alias("n_unreadable"),
            F.count_if(n_items == 0).alias("n_empty"),
            total(n_items).alias("n_elements"),
            total(F.array_size(rejected_items)).alias("n_rejected"),
        )
        .join(listed_df, endpoint.asked_for, "left")
        .fillna(False, ["is_listed"])
        .withColumnRenamed(endpoint.asked_for, "asked_for")
        .select(F.lit(endpoint.kind.topic).alias("source"), "*")
    )


def _version_and_type_columns(kind: MessageKind) -> list[Column]:
    return [
        F.lit(schemas.SCHEMA_VERSION).alias("schema_version"),
        F.lit(kind.event_type).alias("event_type"),
    ]


def _serialise_message(
    kind: MessageKind, event_ts: Column, payload: Sequence[Column | str]
) -> Column:
    return to_json_object(
        *_version_and_type_columns(kind),
        event_ts.alias("event_ts"),
        format_timestamp("polled_at").alias("ingested_at"),
        *payload,
    ).alias("msg_value")


def _to_camel_case(name: str) -> str:
    return re.sub(r"_(.)", lambda match: match[1].upper(), name)


def build_candidate_arrival_messages(polls: DataFrame) -> DataFrame:
    """Build one keyed message per prediction, with typed fields, ahead of :func:`filter_accepted`.

    Duplicates are kept. The message preserves each source value, even if it has the wrong type.
    """
    payload_schema = schemas.ARRIVAL.payload
    raw_values = {
        name: F.col(f"item.{_to_camel_case(name)}") for name in payload_schema.names
    }
    event_ts = F.col("item.timestamp")
    return _explode_elements(polls, ARRIVALS).select(
        "poll_id",
        "item_no",
        "missing_key",
        "n_following",
        try_cast_variant(raw_values["line_id"], schemas.STRING).alias("msg_key"),
        _serialise_message(
            schemas.ARRIVAL, event_ts, [v.alias(name) for name, v in raw_values.items()]
        ),
        *_version_and_type_columns(schemas.ARRIVAL),
        try_cast_variant(event_ts, schemas.STRING).alias("event_ts"),
        F.col("polled_at").alias("ingested_at"),
        *(
            try_cast_variant(raw_values[field.name], field.dataType).alias(field.name)
            for field in payload_schema
        ),
    )


def parse_polled_statuses(polls: DataFrame) -> DataFrame:
    """Return one row per accepted status of each line in each poll, including duplicates."""
    status = F.col("status")
    validity_period = F.get(status["validityPeriods"], 0)
    return (
        _explode_elements(polls, STATUS_ENDPOINT)
        .filter(F.isnotnull("item.id"))
        .select(
            "poll_id",
            "polled_at",
            try_cast_variant(F.col("item.id"), schemas.STRING).alias("line_id"),
            F.explode(_parse_line_statuses(F.col("item"))).alias("status"),
        )
        .filter(F.isnotnull(status["statusSeverity"]))
        .select(
            "poll_id",
            "polled_at",
            "line_id",
            try_cast_variant(status["statusSeverity"], schemas.INT).alias(
                "status_severity"
            ),
            status["statusSeverityDescription"].alias("status_severity_description"),
            validity_period["validFrom"].alias("valid_from"),
            validity_period["validTo"].alias("valid_to"),
            status["reason"].alias("reason"),
        )
    )


def status_messages(polls: DataFrame) -> DataFrame:
    """Build one keyed message per distinct status payload, counting the duplicates skipped.

    Statuses have no usable timestamp, so the earliest poll time is used as the event time.
    """
    payload_cols = schemas.STATUS.payload.names
    return (
        parse_polled_statuses(polls)
        .groupBy(*payload_cols)
        .agg(
            F.min("polled_at").alias("polled_at"), (F.count("*") - 1).alias("n_skipped")
        )
        .select(
            F.col("line_id").alias("msg_key"),
            _serialise_message(
                schemas.STATUS, format_timestamp("polled_at"), payload_cols
            ),
            *_version_and_type_columns(schemas.STATUS),
            F.col("polled_at").alias("event_ts"),
            F.col("polled_at").alias("ingested_at"),
            *payload_cols,
            "n_skipped",
        )
    )


def disruption_messages(polls: DataFrame) -> DataFrame:
    """Build one keyed message per distinct disruption payload, counting the duplicates skipped.

    Disruptions have no line ID, so the requested line is used. The event time is the source's
    last update, falling back to the poll time.
    """
    payload_cols = schemas.DISRUPTION.payload.names
    array_fields = {
        "affected_routes": "item.affectedRoutes",
        "affected_stops": "item.affectedStops",
    }
    occurrence = F.struct(
        "polled_at",
        "poll_id",
        "item_no",
        F.nullif("item.lastUpdate", F.lit("")).alias("last_update"),
        *(F.to_json(path).alias(f"{name}_json") for name, path in array_fields.items()),
    )
    first_occurrences = (
        filter_accepted(_explode_elements(polls, DISRUPTION_ENDPOINT))
        .select(
            "line_id",
            try_cast_variant(F.col("item.category"), schemas.STRING).alias("category"),
            F.col("item.categoryDescription").alias("category_description"),
            "item.description",
            F.col("item.closureText").alias("closure_text"),
            try_cast_variant(F.col("item.affectedRoutes"), schemas.ROUTES).alias(
                "affected_routes"
            ),
            try_cast_variant(F.col("item.affectedStops"), schemas.STOPS).alias(
                "affected_stops"
            ),
            occurrence.alias("sighting"),
        )
        .groupBy(*payload_cols)
        .agg(F.min("sighting").alias("first"), (F.count("*") - 1).alias("n_skipped"))
        .select(*payload_cols, "first.*", "n_skipped")
    )
    event_ts_str = F.coalesce("last_update", format_timestamp("polled_at"))
    payload = [
        F.parse_json(f"{name}_json").alias(name) if name in array_fields else name
        for name in payload_cols
    ]
    return first_occurrences.select(
        "poll_id",
        "item_no",
        F.col("line_id").alias("msg_key"),
        _serialise_message(schemas.DISRUPTION, event_ts_str, payload),
        *_version_and_type_columns(schemas.DISRUPTION),
        parse_timestamp(event_ts_str).alias("event_ts"),
        F.col("polled_at").alias("ingested_at"),
        *payload_cols,
        "n_skipped",
    )
