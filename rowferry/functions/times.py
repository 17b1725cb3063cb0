"""Timestamp parsing and arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def parse_iso_timestamp(value: str) -> str:
    """Parse a `yyyy-MM-ddTHH:mm:ss` string as a timestamp, dropping fractional seconds."""
    return f"try_cast(concat(substr({value}, 1, 19), 'Z') AS timestamp)"


def iso_micros(value: str) -> str:
    """Parse like `parse_iso_timestamp`, but keep fractional seconds, truncated to microseconds."""
    return f"try_cast(concat(substr({value}, 1, 26), 'Z') AS timestamp)"


def packed_to_iso_date(value: str) -> str:
    """Extract a `yyyy-MM-dd` date string from a `yyyyMMddHHmmss` value."""
    return f"concat(substr({value}, 1, 4), '-', substr({value}, 5, 2), '-', substr({value}, 7, 2))"


def parse_packed_timestamp(value: str) -> str:
    """Parse a `yyyyMMddHHmmss` string as a timestamp."""
    time_parts = f"substr({value}, 9, 2), ':', substr({value}, 11, 2), ':', substr({value}, 13, 2)"
    return f"try_cast(concat({packed_to_iso_date(value)}, 'T', {time_parts}, 'Z') AS timestamp)"


def period_index(timestamp: str, period_micros: int) -> str:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros}L)) div {period_micros}L)"


def period_start(index: str, period_micros: int) -> str:
    """Return the start timestamp of a period, given its `period_index`."""
    return f"timestamp_micros({index} * {period_micros}L)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_index(timestamp, DAY)}))"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds elapsed from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"
