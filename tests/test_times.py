from datetime import date, datetime

from pyspark.sql import functions as F

from driftboard.functions import times
from driftboard.sources import schemas
from tests.comparison import collect_rows
from tests.feed import HOUR_S, NOON, at, frame


def parse_timestamps(spark, strings):
    df = frame(
        spark,
        [{"text": text} for text in strings],
        schemas.build_struct(text=schemas.STRING),
    )
    return dict(collect_rows(df.select("text", times.parse_timestamp(F.col("text")))))


def evaluate_time_columns(spark, timestamp, *columns):
    df = frame(
        spark, [{"time": timestamp}], schemas.build_struct(time=schemas.TIMESTAMP)
    )
    return collect_rows(df.select(*columns))


def test_equivalent_iso_formats_parse_to_same_timestamp(spark):
    iso_strings = [
        "2025-03-03T12:00:00Z",
        "2025-03-03T12:00:00",
        "2025-03-03 12:00:00.000000",
        "2025-03-03T13:00:00+01:00",
        "2025-03-03T07:00:00-05:00",
        "2025-03-03T12:00",
        "2025-03-03T12:00Z",
        "2025-03-03T13:00+01:00",
    ]
    assert parse_timestamps(spark, iso_strings) == dict.fromkeys(iso_strings, NOON)


def test_parse_timestamp_truncates_to_microseconds(spark):
    text = "2025-03-03T12:00:00.1234569Z"
    assert parse_timestamps(spark, [text]) == {text: at(0.123456)}


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "",
        "unknown",
        "2025",
        "10:00",
        "2025-02-30T10:00:00Z",
        "2025-03-03T25:00:00",
        None,
    ]
    assert parse_timestamps(spark, invalid_inputs) == dict.fromkeys(invalid_inputs)


def test_format_timestamp_uses_utc_with_microsecond_precision(spark):
    assert evaluate_time_columns(spark, at(0.05), times.format_timestamp("time")) == [
        ("2025-03-03T12:00:00.050000+00:00",)
    ]


def test_last_microsecond_of_day_does_not_roll_over(spark):
    columns = (
        times.utc_date("time"),
        times.utc_hour("time"),
        times.floor_to("time", times.HOUR),
    )
    assert evaluate_time_columns(spark, at(12 * HOUR_S - 0.000001), *columns) == [
        (date(2025, 3, 3), 23, datetime(2025, 3, 3, 23))
    ]


def test_interval_boundaries_include_both_endpoints(spark):
    boundaries = times.interval_boundaries(
        "time", times.shift_timestamp("time", 2 * times.MINUTE), times.MINUTE
    )
    assert evaluate_time_columns(spark, NOON, F.explode(boundaries)) == [
        (at(0),),
        (at(60),),
        (at(120),),
    ]
    assert evaluate_time_columns(spark, at(1), F.explode(boundaries)) == [
        (at(60),),
        (at(120),),
    ]
