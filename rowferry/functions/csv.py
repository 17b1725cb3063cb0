"""Parse and serialize the headerless CSV in message bodies.

`from_csv` requires a fixed schema and normalizes its input. These expressions handle any number
of values and preserve every character, including line breaks inside quotes.
"""

from __future__ import annotations

from rowferry.functions import sql

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = sql.text(rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED}|")++')
_VALUE_AFTER_COMMA = sql.text(rf",((?:{_QUOTED})?+[^,]*+)")


def records(body: str) -> str:
    """Split a body into raw records, skipping empty lines. Only a leading quote starts a quoted value."""
    return f"regexp_extract_all({body}, {_RECORD}, 0)"


def record_count(body: str) -> str:
    """Count the records in a body, returning 0 for null."""
    return f"bigint(coalesce(array_size({records(body)}), 0))"


def has_records(body: str) -> str:
    """Check whether a body contains any records without splitting it."""
    non_newline_pattern = sql.text(r"[^\r\n]")
    return f"coalesce({body} RLIKE {non_newline_pattern}, false)"


def byte_count(text: str) -> str:
    """Return the UTF-8 byte length of a string, or 0 for null."""
    return f"bigint(coalesce(octet_length({text}), 0))"


def values(record: str) -> str:
    """Split a record into unquoted values. Most records have no quotes and use a plain split as a fast path."""
    return f"""IF(
        contains({record}, '"'),
        transform(
            regexp_extract_all(concat(',', {record}), {_VALUE_AFTER_COMMA}, 1),
            raw -> IF(
                startswith(raw, '"') AND endswith(raw, '"') AND raw != '"',
                replace(substr(raw, 2, length(raw) - 2), '""', '"'),
                raw)),
        split({record}, ','))"""


def quote_value(value: str) -> str:
    """Quote a string, escaping embedded quotes by doubling them. Nulls are preserved."""
    return f"""concat('"', replace({value}, '"', '""'), '"')"""


def terminate_record(record: str) -> str:
    """Append a newline to a record. A single null value is quoted because empty lines are skipped on read."""
    return rf"""concat(coalesce(nullif({record}, ''), '""'), '\n')"""


def format_record(strings: str) -> str:
    """Serialize an array of strings as a newline-terminated record. Nulls become empty fields."""
    return terminate_record(
        f"array_join(transform({strings}, text -> {quote_value('text')}), ',', '')"
    )


def cell(value: str, data_type: str) -> str:
    """Format a typed value as a CSV field, quoting all but integers and timestamps (epoch microseconds)."""
    if data_type == "timestamp":
        return f"string(unix_micros({value}))"
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return f"string({value})"
    if data_type.startswith("decimal"):
        return quote_value(format_decimal(value, data_type))
    return quote_value(f"string({value})")


def format_decimal(value: str, data_type: str) -> str:
    """Format a decimal in plain notation at full scale. Non-ANSI casts render tiny values like `1.2E-7`."""
    scale = int(data_type.rstrip(")").split(",")[1])
    if scale <= 6:
        return f"string({value})"
    digits = f"translate(substring_index(string({value}), 'E', 1), '-.', '')"
    fraction = f"right(concat(repeat('0', {scale}), {digits}), {scale})"
    plain_notation = f"concat(IF({value} < 0, '-0.', '0.'), {fraction})"
    return (
        f"IF({value} BETWEEN -0.00001 AND 0.00001, {plain_notation}, string({value}))"
    )
