"""Fingerprints, surrogate keys and sort keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftboard.functions.json_text import to_json_object
from driftboard.functions.times import format_timestamp


def content_fingerprint(columns: Iterable[str]) -> Column:
    """Hash the columns with SHA-256. Nulls, empty strings and empty arrays hash differently."""
    return F.sha2(to_json_object(*sorted(columns)), 256)


def prediction_key() -> Column:
    """Build an MD5 surrogate key from the pipe-delimited line, vehicle, station and event time.

    The key is null if any component is null. The timestamp has nine fractional digits, because
    predictions can be microseconds apart.
    """
    delimiter = F.lit("|")
    event_time = format_timestamp("event_ts", separator=" ", suffix="000")
    return F.md5(
        F.concat(
            "line_id",
            delimiter,
            "vehicle_id",
            delimiter,
            "naptan_id",
            delimiter,
            event_time,
        )
    )


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last.

    Its ``min`` selects a group's first row and, unlike a ranking window, aggregates map-side.
    """
    field_pairs = [
        (F.isnull(name).alias(f"no_{name}"), F.col(name)) for name in columns
    ]
    return F.struct(*(field for pair in field_pairs for field in pair))
