"""Time expressions that work in UTC whatever the session's time zone is."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The parts of an ISO 8601 time.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DATETIME_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d"
_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """A duration in whole microseconds."""
    return duration // MICROSECOND


def interval(duration: timedelta) -> str:
    """A duration as the text that windows, watermarks and triggers take."""
    return f"{to_micros(duration)} microseconds"


def start_of_day(day: date) -> datetime:
    """The instant at which a UTC day begins."""
    return datetime.combine(day, time.min, timezone.utc)


def from_micros(epoch_micros: int) -> datetime:
    """The UTC instant that lies so many microseconds after the epoch."""
    return _EPOCH + epoch_micros * MICROSECOND


def parse_timestamp(text: Column) -> Column:
    """Read ISO 8601 text as an instant: UTC if it names no zone, null if it is unreadable.

    A bare cast would use the session's zone, and would take ``2025`` or ``10:00`` for instants.
    A time with seconds, the usual form, is told by its separators, which is several times cheaper
    than a regular expression; the cast then checks its digits.
    """
    has_seconds = (F.instr(text, "-") == 5) & (F.locate(":", text, 15) == 17)
    has_zone = text.endswith("Z") | text.contains("+") | (F.locate("-", text, 18) > 0)
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    with_zone = (
        F.when(has_seconds & (F.octet_length(text) >= 19), zoned)
        .when(
            text.rlike(f"^{_DATETIME_MINUTE_PATTERN}$"), F.concat(text, F.lit(":00Z"))
        )
        .when(
            text.rlike(f"^{_DATETIME_MINUTE_PATTERN}{_ZONE_PATTERN}$"),
            F.overlay(text, F.lit(":00"), 17, 0),
        )
        .when(text.rlike(f"^{_DATE_PATTERN}$"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")


def format_timestamp(
    instant: Column | str, separator: str = "T", suffix: str = "+00:00"
) -> Column:
    """Write an instant in UTC with all six fractional digits; by default as ISO 8601."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    clock = F.timestamp_add("second", F.unix_seconds(instant), epoch).cast("string")
    fraction = F.pmod(F.unix_micros(instant), MICROS_PER_SECOND).cast("string")
    return F.concat(
        F.replace(clock, F.lit(" "), F.lit(separator)),
        F.lit("."),
        F.lpad(fraction, 6, "0"),
        F.lit(suffix),
    )


def shift_timestamp(instant: Column | str, by: timedelta) -> Column:
    """An instant moved by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(by))


def floor_to(instant: Column | str, width: timedelta) -> Column:
    """The start of the clock slot of the given width that holds an instant."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(width)))


def ceil_to(instant: Column | str, width: timedelta) -> Column:
    """The first slot boundary at or after an instant."""
    return floor_to(shift_timestamp(instant, width - MICROSECOND), width)


def interval_boundaries(
    start: Column | str, end: Column | str, width: timedelta
) -> Column:
    """The array of slot boundaries from ``start`` to ``end``, both included; null if none."""
    first = F.unix_micros(ceil_to(start, width))
    last = F.unix_micros(end)
    ticks = F.when(first <= last, F.sequence(first, last, F.lit(to_micros(width))))
    return F.transform(ticks, lambda tick: F.timestamp_micros(tick))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start``, each cut to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(instant: Column | str) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """The UTC hour of the day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(instant), SECONDS_PER_DAY) / 3600).cast("int")


def is_weekend(instant: Column | str) -> Column:
    """Whether an instant falls on a Saturday or Sunday in UTC."""
    return F.weekday(utc_date(instant)) >= 5


def is_on_day(column: str, day: date) -> Column:
    """Whether a timestamp column lies in a UTC day, as a range that a scan can push down."""
    return (F.col(column) >= start_of_day(day)) & (
        F.col(column) < start_of_day(day + DAY)
    )
