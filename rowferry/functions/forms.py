"""Format validation for source values, and the placeholders that represent missing values."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum
from typing import NamedTuple

from rowferry.functions import sql, times

# Placeholders that the source system sends for missing values.
DATE_PLACEHOLDER = "9999-99-99"
TIMESTAMP_PLACEHOLDER = "9999-99-99T"
PACKED_TIMESTAMP_PLACEHOLDER = "0"
UNIT_PLACEHOLDER = "undefined"

# Tokens treated as empty values in "Optimize with NULLS" mode.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_PACKED_TIMESTAMP_PATTERN = r"(?!0000)\d{8}(?:[01]\d|2[0-3])[0-5]\d[0-5]\d"


class ValueFormat(StrEnum):
    """The expected format of a field's non-empty values. Formats are checked in order, so common ones come first."""

    TEXT = "text"
    DECIMAL = "decimal"
    DIGITS = "digits"
    DATE = "date"
    INTEGER = "integer"
    ANY = "any"
    PACKED_TIMESTAMP = "packed_timestamp"
    ISO_TIMESTAMP = "iso_timestamp"
    TIME = "time"
    FLOAT = "float"
    UNIT = "unit"
    UNIT_DIGITS = "unit_digits"


class FieldLimits(NamedTuple):
    """A field's declared size limits, as integers or SQL expressions. A `max_chars` of 0 means unlimited."""

    max_chars: int | str = 0
    precision: int | str = 0
    scale: int | str = 0


def blank_null_tokens(values: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Replace null tokens in an array with empty strings."""
    return (
        f"transform({values}, token -> IF({sql.is_in('token', tokens)}, '', token))"
        if tokens
        else values
    )


def is_placeholder(fmt: ValueFormat, value: str) -> str:
    """Check whether a value is the format's missing-value placeholder."""
    match fmt:
        case ValueFormat.ISO_TIMESTAMP:
            return f"contains({value}, '{TIMESTAMP_PLACEHOLDER}')"
        case ValueFormat.PACKED_TIMESTAMP:
            return f"({value} = '{PACKED_TIMESTAMP_PLACEHOLDER}')"
        case ValueFormat.DATE:
            return f"({value} = '{DATE_PLACEHOLDER}')"
        case ValueFormat.UNIT | ValueFormat.UNIT_DIGITS:
            return f"({value} = '{UNIT_PLACEHOLDER}')"
    return "false"


def matches_format(
    fmt: ValueFormat, value: str, limits: FieldLimits = FieldLimits()
) -> str:
    """Check whether a value is empty, is a placeholder or matches the format.

    Spark's casts alone are too lenient: they trim whitespace, drop excess decimal places and accept
    a bare year as a date.
    """
    return f"({value} = '' OR {is_placeholder(fmt, value)} OR ({_format_predicate(fmt, value, limits)}))"


def matches_field_format(value: str, field: str) -> str:
    """Apply `matches_format`, reading the format and limits from the `field` struct at query time."""
    limits = FieldLimits(*(f"{field}.{name}" for name in FieldLimits._fields))
    return sql.case(
        f"{field}.form",
        {fmt: matches_format(fmt, value, limits) for fmt in ValueFormat},
    )


def is_field_placeholder(value: str, field: str) -> str:
    """Apply `is_placeholder`, reading the format from the `field` struct at query time."""
    return sql.case(
        f"{field}.form", {fmt: is_placeholder(fmt, value) for fmt in ValueFormat}
    )


def _format_predicate(fmt: ValueFormat, value: str, limits: FieldLimits) -> str:
    match fmt:
        case ValueFormat.ISO_TIMESTAMP:
            return _with_date_check(
                sql.full_match(value, f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}"),
                f"substr({value}, 1, 10)",
            )
        case ValueFormat.PACKED_TIMESTAMP:
            return _with_date_check(
                sql.full_match(value, _PACKED_TIMESTAMP_PATTERN),
                times.packed_to_iso_date(value),
            )
        case ValueFormat.DATE:
            return _with_date_check(sql.full_match(value, _DATE_PATTERN), value)
        case ValueFormat.TIME:
            return sql.full_match(value, _TIME_PATTERN)
        case ValueFormat.INTEGER:
            return sql.full_match(value, r"-?\d{1,18}")
        case ValueFormat.DECIMAL:
            matches_pattern = sql.full_match(value, r"-?\d++(?:\.\d++)?")
            integer_part = f"substring_index({value}, '.', 1)"
            return f"""{matches_pattern}
                AND length(trim(LEADING '-0' FROM {integer_part})) <= {limits.precision} - {limits.scale}
                AND length({value}) - length({integer_part}) <= {limits.scale} + 1"""
        case ValueFormat.FLOAT:
            matches_pattern = sql.full_match(
                value, r"-?\d++(?:\.\d++)?(?:[Ee][+-]?\d++)?"
            )
            return f"{matches_pattern} AND abs(try_cast({value} AS double)) < double('Infinity')"
        case ValueFormat.TEXT:
            return f"({limits.max_chars} = 0 OR length({value}) <= {limits.max_chars})"
        case ValueFormat.UNIT:
            return _format_predicate(
                ValueFormat.TEXT, f"replace({value}, '{UNIT_PLACEHOLDER}', '')", limits
            )
        case ValueFormat.DIGITS | ValueFormat.UNIT_DIGITS:
            matches_pattern = sql.full_match(value, r"\d++")
            return f"{matches_pattern} AND {_format_predicate(ValueFormat.TEXT if fmt == ValueFormat.DIGITS else ValueFormat.UNIT, value, limits)}"
    return "true"


def _with_date_check(predicate: str, date: str) -> str:
    return f"{predicate} AND try_cast({date} AS date) IS NOT NULL"
