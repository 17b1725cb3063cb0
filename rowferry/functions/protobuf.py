"""Encode rows in the proto2 wire format with built-in functions.

Spark's `to_protobuf` requires an extra JAR and a compiled descriptor. These rows are flat and use only
three field types, so they are encoded directly, without either dependency or a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

# Downstream consumers depend on these names for the message and its last field.
MESSAGE_NAME = "TUNIT"
CHANGE_TYPE_FIELD = "_CHANGE_TYPE"

# Wire types of the supported field types: varint, length-delimited and fixed 32-bit.
_WIRE_TYPES = {"int64": 0, "string": 2, "float": 5}
_BYTE_LOOKUP = f"X'{bytes(range(256)).hex()}'"


def wire_type(data_type: str) -> str:
    """Map a Spark type to a protobuf field type. Decimals are encoded as 32-bit floats."""
    if data_type in ("tinyint", "smallint", "int", "bigint", "timestamp"):
        return "int64"
    return "float" if data_type.startswith("decimal") else "string"


def to_wire_value(value: str, proto_type: str, data_type: str = "string") -> str:
    """Convert a value from its Spark type to the given protobuf field type."""
    if data_type == "timestamp":
        return f"unix_micros({value})"
    if proto_type == "float":
        return f"double(float(try_cast({value} AS double)))"
    return f"try_cast({value} AS {'bigint' if proto_type == 'int64' else 'string'})"


def message(fields: Sequence[tuple[str, str]]) -> str:
    """Serialize `(wire value, protobuf type)` pairs as a message with field numbers 1 to n.

    Nulls and empty strings are omitted.
    """
    encoded_fields = [
        f"coalesce(concat({_encode_tag(field_number, proto_type)}, {_encode_payload(value, proto_type)}), X'')"
        for field_number, (value, proto_type) in enumerate(fields, start=1)
    ]
    return f"concat({', '.join(encoded_fields)})"


def definition(columns: str) -> str:
    """Build the `.proto` definition from an array of `(target, wire_type)` structs, plus the change type field."""
    declarations = f"transform({columns}, c -> concat(c.wire_type, ' ', c.target))"
    return rf"""concat(
        'syntax = "proto2";\n\nmessage {MESSAGE_NAME} {{\n',
        array_join(
            transform(
                array_append({declarations}, 'string {CHANGE_TYPE_FIELD}'),
                (declared, place) -> concat('  optional ', declared, ' = ', place + 1, ';\n')),
            ''),
        '}}\n')"""


def encode_varint(value: str, max_bytes: int = 10) -> str:
    """Encode a 64-bit integer as a varint (7-bit groups, least significant first). Negatives take ten bytes."""
    shifted_values = [
        f"shiftrightunsigned(bigint({value}), {7 * i})" for i in range(max_bytes)
    ]
    first_byte, *remaining_bytes = (
        _encode_byte(f"IF({shifted} & -128 = 0, {shifted}, {shifted} & 127 | 128)")
        for shifted in shifted_values
    )
    tail = ", ".join(
        f"IF({shifted} = 0, X'', {byte})"
        for shifted, byte in zip(shifted_values[1:], remaining_bytes)
    )
    return f"concat({first_byte}, {tail})"


def encode_float32(value: str) -> str:
    """Encode a double that holds a float32 value as four little-endian IEEE 754 bytes."""
    magnitude = f"least(abs({value}), pow(2, 128))"
    exponent = f"floor(log2(greatest({magnitude}, pow(2, -126))))"
    # The significand's leading bit carries into the exponent, which also corrects a log2 result that
    # falls just below an integer.
    bits = f"""IF({value} < 0, {1 << 31}L, 0L)
        + shiftleft({exponent} + 126, 23) + bigint({magnitude} * pow(2, 23 - {exponent}))"""
    byte_swapped = " | ".join(
        f"shiftleft(shiftright(bits, {shift}) & 255, {24 - shift})"
        for shift in (0, 8, 16, 24)
    )
    return f"IF({value} IS NULL, NULL, unhex(lpad(hex(transform(array({bits}), bits -> {byte_swapped})[0]), 8, '0')))"


def _encode_payload(value: str, proto_type: str) -> str:
    if proto_type == "int64":
        return encode_varint(value)
    if proto_type == "float":
        return encode_float32(value)
    length = f"octet_length({value})"
    return f"IF({value} != '', concat(IF({length} < 128, {_encode_byte(length)}, {encode_varint(length, 5)}), binary({value})), NULL)"


def _encode_tag(field_number: int, proto_type: str) -> str:
    tag = field_number << 3 | _WIRE_TYPES[proto_type]
    groups = [tag >> shift & 127 for shift in range(0, tag.bit_length(), 7)]
    return f"X'{bytes([*(group | 128 for group in groups[:-1]), groups[-1]]).hex()}'"


def _encode_byte(value: str) -> str:
    return f"substr({_BYTE_LOOKUP}, int({value}) + 1, 1)"
