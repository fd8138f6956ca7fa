"""Parse feed strings into typed values. Invalid input returns null instead of raising.

Results are independent of the session time zone and ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_from_unix_date,
    explode,
    floor,
    get,
    lit,
    regexp_replace,
    replace,
    rlike,
    substring,
    timestamp_seconds,
    transform,
    try_to_date,
    try_to_timestamp,
    unix_seconds,
    when,
)

ColumnOrName = Column | str

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

_SECONDS_PATTERN = r"(:\d\d(\.\d+)?)"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_STRICT_TIMESTAMP_PATTERN = (
    rf"{DATE_PATTERN}[T ]\d\d:\d\d{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}"
)
_LENIENT_TIMESTAMP_PATTERN = (
    rf"{DATE_PATTERN}[T ]\d\d:\d\d{_SECONDS_PATTERN}?{_TIMEZONE_PATTERN}?"
)


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once, no matter how often `body` references it."""
    return get(transform(array(value), body), 0)


def let_sql(name: str, value: str, body: str) -> str:
    """Build the SQL equivalent of `let`, binding `value` to `name` within `body`."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def explode_non_null(value: Column) -> Column:
    """Return a generator expression that emits `value` and drops rows where it is null.

    A filter would be pushed below the projection and so evaluate `value` a second time.
    """
    return explode(array_compact(array(value)))


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def as_int(text: ColumnOrName) -> Column:
    """Cast to a 32-bit integer, returning null on failure."""
    return to_column(text).try_cast("int")


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), to_column(number))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return when(matches_pattern(text, DATE_PATTERN), try_to_date(text))


def as_feed_date(text: ColumnOrName) -> Column:
    """Parse an sw feed date with an optional `Z` suffix, e.g. `2023-07-21Z`."""
    return parse_iso_date(replace(text, lit("Z")))


def as_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp. Seconds, fraction and offset are optional; defaults to UTC."""
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    with_zone = regexp_replace(with_seconds, r"\A.{19}(\.\d+)?\z", "$0Z")
    return when(
        matches_pattern(text, _STRICT_TIMESTAMP_PATTERN), try_to_timestamp(text)
    ).when(
        matches_pattern(text, _LENIENT_TIMESTAMP_PATTERN), try_to_timestamp(with_zone)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def month_label(date: ColumnOrName) -> Column:
    """Format a date as `YYYY-MM`."""
    return substring(to_column(date).cast("string"), 1, 7)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))
