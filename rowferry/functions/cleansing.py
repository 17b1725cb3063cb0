"""Cleansing rules and casts from cleansed strings to target column types."""

from __future__ import annotations

from enum import StrEnum

from rowferry.functions import sql, times
from rowferry.functions.forms import (
    DATE_PLACEHOLDER,
    PACKED_TIMESTAMP_PLACEHOLDER,
    UNIT_PLACEHOLDER,
    ValueFormat,
    is_placeholder,
)


class CleansingRule(StrEnum):
    """The transformation applied to a field's values. Each field has exactly one rule."""

    KEEP = "keep"
    STRIP_ZEROS = "strip_zeros"
    DIGITS_AS_NUMBER = "digits_as_number"
    DATE = "date"
    UNIT = "unit"
    TIME = "time"
    ISO_TIMESTAMP = "iso_timestamp"
    PACKED_TIMESTAMP = "packed_timestamp"
    PACKED_DIGITS = "packed_digits"
    ISO_MICROS = "iso_micros"


def cleanse_value(rule: CleansingRule, value: str) -> str:
    """Apply a cleansing rule to a well-formed value.

    The result is still a string, with timestamps as epoch microseconds. Empty inputs and results become null.
    """
    match rule:
        case CleansingRule.STRIP_ZEROS:
            return _null_if_empty(f"trim(LEADING '0' FROM {value})")
        case CleansingRule.DIGITS_AS_NUMBER:
            return f"IF({value} = '', NULL, coalesce({cleanse_value(CleansingRule.STRIP_ZEROS, value)}, '0'))"
        case CleansingRule.DATE:
            return _null_if_empty(f"replace({value}, '{DATE_PLACEHOLDER}', '')")
        case CleansingRule.UNIT:
            return _null_if_empty(f"replace({value}, '{UNIT_PLACEHOLDER}', '')")
        case CleansingRule.TIME:
            return _null_if_empty(f"substr({value}, 1, 8)")
        case CleansingRule.ISO_TIMESTAMP:
            return _epoch_micros(
                ValueFormat.ISO_TIMESTAMP, value, times.parse_iso_timestamp(value)
            )
        case CleansingRule.ISO_MICROS:
            return _epoch_micros(
                ValueFormat.ISO_TIMESTAMP, value, times.iso_micros(value)
            )
        case CleansingRule.PACKED_TIMESTAMP:
            return _epoch_micros(
                ValueFormat.PACKED_TIMESTAMP, value, times.parse_packed_timestamp(value)
            )
        case CleansingRule.PACKED_DIGITS:
            return (
                f"IF({value} IN ('', '{PACKED_TIMESTAMP_PLACEHOLDER}'), NULL, {value})"
            )
    return _null_if_empty(value)


def cleanse_field(value: str, field: str) -> str:
    """Apply `cleanse_value`, reading the rule from the `field` struct at query time."""
    return sql.case(
        f"{field}.rule", {rule: cleanse_value(rule, value) for rule in CleansingRule}
    )


def written(cleansed_value: str, raw_value: str, field_kind: str) -> str:
    """Return the cleansed value to write, with date placeholders set to null regardless of domain."""
    return f"IF({field_kind} = 'D' AND {raw_value} = '{DATE_PLACEHOLDER}', NULL, {cleansed_value})"


def cast_to_type(value: str, data_type: str) -> str:
    """Cast a cleansed string to its target column's type."""
    match data_type:
        case "string":
            return value
        case "timestamp":
            return f"timestamp_micros(try_cast({value} AS bigint))"
        case "date":
            # A date field configured for zero stripping may have lost the leading zeros of its year.
            return f"try_cast(lpad({value}, 10, '0') AS date)"
        case "double":
            # Zero stripping may have removed a zero mantissa, leaving only the exponent.
            return f"try_cast(regexp_replace({value}, '^(?=[Ee])', '0') AS double)"
    return f"try_cast({value} AS {data_type})"


def is_delete(operation: str) -> str:
    """Check whether the operation code is exactly `D`. Any other code, including null, is an upsert."""
    return f"({operation} <=> 'D')"


def change_type(is_deleted: str) -> str:
    """Map a delete flag to the CDC change type, `DELETE` or `UPSERT`."""
    return f"CASE {is_deleted} WHEN true THEN 'DELETE' WHEN false THEN 'UPSERT' END"


def _null_if_empty(value: str) -> str:
    return f"IF({value} = '', NULL, {value})"


def _epoch_micros(fmt: ValueFormat, value: str, timestamp: str) -> str:
    return f"IF({value} = '' OR {is_placeholder(fmt, value)}, NULL, string(unix_micros({timestamp})))"
