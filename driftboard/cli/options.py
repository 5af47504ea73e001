"""Shared CLI helpers for declaring commands, parsing options and reporting results."""

import argparse
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from driftboard import rules
from driftboard.sources import parquet, schemas
from driftboard.sources.message_log import open_log
from driftboard.sources.scratch import materialise

OK, FAILED = 0, 1

Option = Callable[[argparse.ArgumentParser], object]
Action = Callable[[SparkSession, argparse.Namespace], int | None]

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and description come from its handler function."""

    run: Action
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        """The subcommand name, in kebab case."""
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        """The one-line summary shown in the help output."""
        return first_line(self.run.__doc__)


def command(*options: Option) -> Callable[[Action], Command]:
    """Return a decorator that wraps a ``(spark, args)`` handler in a :class:`Command`."""
    return lambda handler: Command(handler, options)


def option(name: str, help_text: str, **kwargs) -> Option:
    """Define an argument that can be reused across commands."""
    if kwargs.get("default") is not None:
        help_text += " (default: %(default)s)"
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def path(name: str, help_text: str) -> Option:
    """Define a required option for a path on any storage that Spark can access."""
    return option(name, help_text, required=True, metavar="PATH")


def log(name: str, help_text: str) -> Option:
    """Define a required message log option."""
    help_text += ": kafka://HOST:PORT/TOPIC or a folder"
    return option(name, help_text, required=True, type=open_log)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``5m``, ``2h`` or ``1d``."""
    if match := re.fullmatch(r"(\d+)([smhd])", text):
        return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})
    raise argparse.ArgumentTypeError(
        f"expected a duration such as 90s, 5m or 2h, got {text!r}"
    )


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def yesterday() -> date:
    """Return yesterday's date in UTC."""
    return datetime.now(timezone.utc).date() - timedelta(days=1)


def past_day(text: str) -> date:
    """Parse a UTC date, rejecting today and later dates because they can still receive loads."""
    day = date.fromisoformat(text)
    if day > yesterday():
        raise argparse.ArgumentTypeError(f"{day} isn't over yet")
    return day


def setting(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, value = text.split("=", 1)
    return key, value


def first_line(text: str | None) -> str:
    """Return the summary line of a docstring."""
    return (text or "").partition("\n")[0]


def report(df: DataFrame, args: argparse.Namespace) -> None:
    """Write the full report if ``--output`` is set, and print its first rows."""
    if args.output:
        df = parquet.replace_table(df, args.output)
    df.show(args.show, truncate=False)


def report_check_results(
    df: DataFrame,
    failure_condition: Column,
    args: argparse.Namespace,
    *sort_columns: str,
) -> int:
    """Report sorted check results, and return ``FAILED`` if any row failed, otherwise ``OK``."""
    materialised_df = materialise(df, "report")
    report(materialised_df.orderBy(*sort_columns), args)
    return OK if materialised_df.filter(failure_condition).isEmpty() else FAILED


REPORT_OPTIONS = (
    option("--output", "also store the whole report here, as Parquet", metavar="PATH"),
    option("--show", "print at most so many rows", type=int, default=200, metavar="N"),
)
TOPIC_OPTION = option(
    "--topic", "kind of message", choices=schemas.MESSAGE_KINDS, default="arrivals"
)
LOG_OPTION = log("--log", "message log")
BRONZE_OPTION = path("--bronze", "bronze table")
RAW_OPTION = path("--raw", "warehouse's raw table")
LINES_OPTION = path(
    "--lines", "CSV file of lines, with the header line_id,line_name,mode"
)
TABLE_OPTION = path("--table", "table to write")
ROOT_OPTION = path("--root", "folder that holds the job's tables")
GAP_OPTION = option(
    "--gap", "longest silence within a trip", type=duration, default=rules.TRIP_GAP
)
LENGTH_OPTION = option(
    "--length", "length of a window", type=duration, default=rules.WINDOW_LENGTH
)
