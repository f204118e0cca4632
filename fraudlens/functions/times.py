"""Helpers for parsing, formatting and comparing timestamps, always in UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

ColumnOrName = Column | str

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"[T ]\d{2}:\d{2}"
_SECOND_PATTERN = r":\d{2}(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

# Accepted timestamp formats: full, naive (no time zone), and minute precision with a time zone.
_FULL_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}{_TIMEZONE_PATTERN}\z"
)
_NAIVE_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?)?\z"
)
_MINUTE_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}{_HOUR_MINUTE_PATTERN})({_TIMEZONE_PATTERN})\z"
)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def epoch_micros(instant: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch, matching ``unix_micros``."""
    return duration_micros(instant - EPOCH)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and time windows."""
    return f"{duration_micros(duration)} microseconds"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1_000_000


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def utc_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, plus any fractional seconds without trailing zeros."""
    return to_utc_ntz(instant).cast("string")


def wire_time(instant: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601 UTC with second precision, such as ``2025-01-31T09:05:00Z``."""
    whole_seconds = utc_text(timestamp_seconds(unix_seconds(instant)))
    return concat(translate(whole_seconds, " ", "T"), lit("Z"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; return null for any other format or an invalid date."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 date with optional time and offset, defaulting to midnight and UTC.

    Returns null for anything else, including partial formats that Spark's lenient cast would accept.
    """
    normalized = (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .when(
            text.rlike(_NAIVE_TIMESTAMP_PATTERN),
            concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z")),
        )
        .when(
            text.rlike(_MINUTE_TIMESTAMP_PATTERN),
            regexp_replace(text, _MINUTE_TIMESTAMP_PATTERN, "$1:00$2"),
        )
    )
    return normalized.try_cast("timestamp")
