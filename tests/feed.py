"""Builders for small test inputs. All lines, stations and messages are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from driftboard.sources import schemas
from driftboard.sources.dataset import TABLE_SCHEMAS

# A Monday. Like all timestamps in the tests, this is a naive datetime in UTC.
NOON = datetime(2025, 3, 3, 12)

MINUTE_S, HOUR_S, DAY_S = 60, 3600, 86_400


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def iso_timestamp(seconds: float) -> str:
    """Return ``at(seconds)`` in the source's ISO 8601 format."""
    return at(seconds).isoformat() + "Z"


def make_board_row(seconds: float, countdown: int | None = 30, **overrides) -> dict:
    """Build a consistent prediction made at ``seconds`` and ingested five seconds later."""
    return {
        "schema_version": 1,
        "event_type": "arrival",
        "event_ts": at(seconds),
        "ingested_at": at(seconds + 5),
        "line_id": "amber",
        "time_to_station": countdown,
        "id": "-17",
        "vehicle_id": "042",
        "naptan_id": "S1",
        "station_name": "Mill Lane",
        "line_name": "Amber",
        "platform_name": "Platform 1",
        "current_location": "Near Mill Lane",
        "towards": "Harbour",
        "expected_arrival": iso_timestamp(int(seconds) + (countdown or 0)),
        "time_to_live": iso_timestamp(int(seconds) + 1800),
        "mode_name": "metro",
        "direction": "inbound",
        "destination_name": "Harbour",
        "destination_naptan_id": "S9",
        **overrides,
    }


def make_trip(end_s: float, delay_s: int = 0, **overrides) -> list[dict]:
    """Build the first and last row of a completed arrival delayed by ``delay_s``."""
    return [
        make_board_row(end_s - 590, 620 - delay_s, **overrides),
        make_board_row(end_s, 30, **overrides),
    ]


def status(seconds: float, severity: int | None, **overrides) -> dict:
    """Build a line status message."""
    return {
        "schema_version": 1,
        "event_type": "line_status",
        "event_ts": at(seconds),
        "ingested_at": at(seconds),
        "line_id": "amber",
        "status_severity": severity,
        **overrides,
    }


def make_prediction_element(without: str | None = None, **overrides) -> dict:
    """Build a prediction in the API response format."""
    element = {
        key: f"some {key}"
        for key in schemas.PREDICTION_REQUIRED.names
        if key != without
    }
    defaults = {
        "timestamp": iso_timestamp(0),
        "lineId": "amber",
        "timeToStation": 30,
        "vehicleId": "042",
    }
    return {
        **element,
        **{key: defaults[key] for key in defaults.keys() & element.keys()},
        **overrides,
    }


def as_json(value: object) -> str | None:
    """Serialise to JSON. Strings and None pass through so tests can supply malformed values."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, default=lambda ts: ts.isoformat() + "Z")


def make_log_records(values: Iterable[object], first_offset: int = 0) -> list[dict]:
    """Build one log record per value, timestamped with its ingestion time or else ``NOON``."""
    return [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "msg_ts": (isinstance(value, dict) and value.get("ingested_at")) or NOON,
            "msg_value": None if value is None else as_json(value).encode(),
        }
        for offset, value in enumerate(values, first_offset)
    ]


def polls(*bodies: object) -> list[dict]:
    """Build one poll response per body, at one-minute intervals."""
    request_fields = {"line_id": "amber", "mode_name": "metro"}
    return [
        {
            "poll_id": poll_id,
            "polled_at": at(poll_id * MINUTE_S),
            **request_fields,
            "body": as_json(body),
        }
        for poll_id, body in enumerate(bodies)
    ]


def make_raw_rows(rows: Iterable[object], loaded_s: float) -> list[dict]:
    """Build the raw warehouse rows for a single load."""
    return [{"raw_json": as_json(row), "loaded_at": at(loaded_s)} for row in rows]


def frame(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from dicts, filling missing keys with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def deliver(
    directory: Path, rows: list[dict], schema: StructType = schemas.ARRIVAL.fields
) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    pq.write_table(table, directory / f"{uuid.uuid4().hex}.parquet")
    return str(directory)


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        # Two files give two input splits, so query plans match those for large data.
        deliver(data_dir / f"{name}.parquet", rows[::2], schema)
        deliver(data_dir / f"{name}.parquet", rows[1::2], schema)
    return str(data_dir)
