"""Schemas for API responses, messages and stored tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
VARIANT = VariantType()

SCHEMA_VERSION = 1


def build_struct(*parents: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``parents`` followed by ``fields``."""
    inherited = [field for parent in parents for field in parent]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


@dataclass(frozen=True)
class MessageKind:
    """A feed message type with its topic and payload schema."""

    topic: str
    event_type: str
    payload: StructType
    optional: frozenset[str]

    @property
    def fields(self) -> StructType:
        """The message schema: envelope fields followed by payload fields."""
        return build_struct(ENVELOPE, self.payload)

    @property
    def bronze(self) -> StructType:
        """The bronze table schema: message fields followed by partition columns."""
        return build_struct(self.fields, HOUR_PARTITION)


ENVELOPE = build_struct(
    schema_version=INT, event_type=STRING, event_ts=TIMESTAMP, ingested_at=TIMESTAMP
)
ROUTES = ArrayType(build_struct(id=STRING, name=STRING))
STOPS = ArrayType(build_struct(naptanId=STRING, commonName=STRING))

ARRIVAL = MessageKind(
    topic="arrivals",
    event_type="arrival",
    payload=build_struct(
        line_id=STRING,
        time_to_station=INT,
        id=STRING,
        vehicle_id=STRING,
        naptan_id=STRING,
        station_name=STRING,
        line_name=STRING,
        platform_name=STRING,
        current_location=STRING,
        towards=STRING,
        expected_arrival=STRING,
        time_to_live=STRING,
        mode_name=STRING,
        direction=STRING,
        destination_name=STRING,
        destination_naptan_id=STRING,
    ),
    optional=frozenset(
        {"towards", "direction", "destination_name", "destination_naptan_id"}
    ),
)

STATUS = MessageKind(
    topic="status",
    event_type="line_status",
    payload=build_struct(
        line_id=STRING,
        status_severity=INT,
        status_severity_description=STRING,
        valid_from=STRING,
        valid_to=STRING,
        reason=STRING,
    ),
    optional=frozenset(
        {"status_severity_description", "valid_from", "valid_to", "reason"}
    ),
)

DISRUPTION = MessageKind(
    topic="disruptions",
    event_type="disruption",
    payload=build_struct(
        line_id=STRING,
        category=STRING,
        category_description=STRING,
        description=STRING,
        closure_text=STRING,
        affected_routes=ROUTES,
        affected_stops=STOPS,
    ),
    optional=frozenset(
        {
            "category_description",
            "description",
            "closure_text",
            "affected_routes",
            "affected_stops",
        }
    ),
)

MESSAGE_KINDS = {kind.topic: kind for kind in (ARRIVAL, STATUS, DISRUPTION)}

# Schemas for API response elements. A field is VARIANT when a missing key must be distinguished
# from a null value, or when its value must pass through to the message unchanged.
PREDICTION_REQUIRED = build_struct(
    timestamp=VARIANT,
    lineId=VARIANT,
    timeToStation=VARIANT,
    id=VARIANT,
    vehicleId=VARIANT,
    naptanId=VARIANT,
    stationName=VARIANT,
    lineName=VARIANT,
    platformName=VARIANT,
    currentLocation=VARIANT,
    expectedArrival=VARIANT,
    timeToLive=VARIANT,
    modeName=VARIANT,
)
PREDICTION_ELEMENT = build_struct(
    PREDICTION_REQUIRED,
    towards=VARIANT,
    direction=VARIANT,
    destinationName=VARIANT,
    destinationNaptanId=VARIANT,
)
LINE_ELEMENT = build_struct(lineStatuses=VARIANT, id=VARIANT)
LINE_STATUSES = ArrayType(
    build_struct(
        statusSeverity=VARIANT,
        statusSeverityDescription=STRING,
        reason=STRING,
        validityPeriods=ArrayType(build_struct(validFrom=STRING, validTo=STRING)),
    )
)
DISRUPTION_ELEMENT = build_struct(
    category=VARIANT,
    categoryDescription=STRING,
    description=STRING,
    closureText=STRING,
    affectedRoutes=VARIANT,
    affectedStops=VARIANT,
    lastUpdate=STRING,
)

LINE_POLL = build_struct(
    poll_id=BIGINT, polled_at=TIMESTAMP, line_id=STRING, body=STRING
)
MODE_POLL = build_struct(
    poll_id=BIGINT, polled_at=TIMESTAMP, mode_name=STRING, body=STRING
)
LOG_RECORD = build_struct(
    msg_offset=BIGINT,
    msg_partition=INT,
    msg_ts=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)
QUARANTINED = build_struct(
    msg_partition=INT,
    msg_offset=BIGINT,
    msg_ts=TIMESTAMP,
    value_str=STRING,
    reason=STRING,
)
HOUR_PARTITION = build_struct(date=DateType(), hour=INT)
RAW_TEXT_ROW = build_struct(raw_json=STRING, loaded_at=TIMESTAMP)
RAW_PARTITION = build_struct(load_date=DateType(), receipt_date=DateType())
RAW_VARIANT_ROW = build_struct(
    build_struct(raw=VARIANT, loaded_at=TIMESTAMP), RAW_PARTITION
)
LINE = build_struct(line_id=STRING, line_name=STRING, mode_name=STRING)
LINE_SEED = build_struct(line_id=STRING, line_name=STRING, mode=STRING)
ARRIVAL_TRIP = build_struct(
    line_id=STRING,
    vehicle_id=STRING,
    naptan_id=STRING,
    first_event_seen=TIMESTAMP,
    last_event_seen=TIMESTAMP,
    first_expected=TIMESTAMP,
    last_expected=TIMESTAMP,
    lowest_tts=INT,
    n_predictions=BIGINT,
    completed=BooleanType(),
    delay_s=BIGINT,
)
RELIABILITY_WINDOW = build_struct(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    line_id=STRING,
    naptan_id=STRING,
    n_total=BIGINT,
    n_completed=BIGINT,
    n_incomplete=BIGINT,
    avg_delay_s=DOUBLE,
    min_delay_s=BIGINT,
    max_delay_s=BIGINT,
    p50_delay_s=DOUBLE,
    p99_delay_s=DOUBLE,
)
