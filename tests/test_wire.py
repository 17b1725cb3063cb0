import random
import re
import struct
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

from rowferry.functions import packing, protobuf
from rowferry.operators.changes import flag_deletes
from rowferry.plans import export
from rowferry.sinks.replica import get_quarantine_table
from rowferry.sources.datasets import read_dataset
from tests.support import (
    KEYED_FIELDS,
    OPERATION_FIELD,
    Field,
    FileStreamSource,
    message,
    collect_sorted_rows,
)


def message_class(proto_schema):
    """Build a message class from `.proto` schema text using the protobuf library."""
    file_descriptor = descriptor_pb2.FileDescriptorProto(
        name="row.proto", syntax="proto2"
    )
    row_descriptor = file_descriptor.message_type.add(
        name=re.search(r"message (\w+)", proto_schema)[1]
    )
    for field_type, name, number in re.findall(
        r"optional (\w+) (\w+) = (\d+);", proto_schema
    ):
        row_descriptor.field.add(
            name=name,
            number=int(number),
            type=f"TYPE_{field_type.upper()}",
            label="LABEL_OPTIONAL",
        )
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_descriptor)
    return message_factory.GetMessageClass(
        pool.FindMessageTypeByName(row_descriptor.name)
    )


def on_the_wire(value):
    match value:
        case datetime():
            return (value - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)
        case date():
            return value.isoformat()
        case Decimal():
            return float(value)
    return None if value == "" else value


def assign_batches_greedily(sizes, max_bytes):
    batch_numbers, batch_bytes = [], 0
    for size in sizes:
        fits = batch_numbers and batch_bytes + size <= max_bytes
        batch_numbers.append(batch_numbers[-1] + (not fits) if batch_numbers else 0)
        batch_bytes = batch_bytes + size if fits else size
    return tuple(batch_numbers)


def test_encoding_matches_known_bytes(spark):
    encoded_expr = protobuf.message(
        [("'42'", "string"), ("300L", "int64"), ("'UPSERT'", "string")]
    )
    assert (
        spark.range(1).selectExpr(f"hex({encoded_expr})").first()[0]
        == "0A02343210AC021A06555053455254"
    )


def test_floats_are_encoded_bit_for_bit(spark):
    edge_cases = [
        sign | exponent << 23 | mantissa
        for sign in (0, 1 << 31)
        for exponent in range(255)
        for mantissa in (0, 1, 2**23 - 1)
    ]
    patterns = [
        struct.pack("<I", bits)
        for bits in [*edge_cases, 0x7F800000, 0xFF800000]
        if bits != 1 << 31
    ]
    floats = pa.table(
        {
            "bytes": patterns,
            "number": [struct.unpack("<f", pattern)[0] for pattern in patterns],
        }
    )
    assert (
        spark.createDataFrame(floats)
        .filter(f"NOT bytes <=> {protobuf.encode_float32('number')}")
        .collect()
        == []
    )


def test_varints_of_every_length_match_protobuf_library(spark):
    row_class = message_class("message Row { optional int64 number = 1; }")
    numbers = sorted(
        {
            sign * (2**bit - offset)
            for bit in range(63)
            for offset in (0, 1)
            for sign in (1, -1)
        }
    )
    numbers_df = spark.createDataFrame(pa.table({"number": numbers}))
    encoded_rows = collect_sorted_rows(
        numbers_df.selectExpr("number", protobuf.message([("number", "int64")]))
    )
    assert encoded_rows == [
        (number, row_class(number=number).SerializeToString()) for number in numbers
    ]


def test_stock_payloads_match_protobuf_library_for_stored_schema(
    spark, data_dir, tmp_path
):
    changes_df = read_dataset(spark, data_dir, "stock_changes")
    table = export.export_protobuf(flag_deletes(changes_df.limit(0)), str(tmp_path))
    row_class = message_class(table.definition.properties["wire_schema"])
    expected = set()
    for seq, pos, *values in collect_sorted_rows(changes_df):
        fields = dict(zip(changes_df.columns[2:], map(on_the_wire, values)))
        payload = row_class(
            **fields,
            _CHANGE_TYPE="DELETE" if fields["iuuc_operation"] == "D" else "UPSERT",
        )
        expected.add((seq, pos, payload.SerializeToString(), payload.ByteSize()))
    assert collect_sorted_rows(export.export_stock_protobuf(spark, data_dir)) == sorted(
        expected
    )


def test_batches_are_filled_greedily(spark):
    rng = random.Random(0)
    fixed_cases = {(6, 6, 6): (0, 1, 2), (4, 6, 1): (0, 0, 1), (11, 1): (0, 1), (): ()}
    random_cases = [
        tuple(rng.choices(range(13), k=length))
        for length in [1, 63, 64, 65, 128, 129, 5000, *range(2, 40)]
    ]
    expected = fixed_cases | {
        sizes: assign_batches_greedily(sizes, 10) for sizes in random_cases
    }
    messages_df = spark.createDataFrame(pa.table({"sizes": list(expected)}))
    assert (
        dict(
            collect_sorted_rows(
                messages_df.selectExpr(
                    "sizes", packing.assign_batch_numbers("sizes", 10)
                )
            )
        )
        == expected
    )


def test_requests_preserve_row_order_and_only_first_includes_schema(spark, tmp_path):
    long_value = "x" * 60
    msg = message(
        1,
        f"1,{long_value},I\n2,b,U\nshort\n3,,D\n4,d,\n",
        [KEYED_FIELDS[0], Field("V", "g"), OPERATION_FIELD],
    )
    source = FileStreamSource(tmp_path / "in").deliver(
        msg, msg, msg | {"msg_seq": 2, "body": ""}
    )
    for _ in range(2):
        requests_df = export.write_requests(
            spark, source, str(tmp_path / "out"), max_bytes=40
        ).read()
    requests = requests_df.orderBy("request_no").collect()
    assert [
        (r.request_no, r.first_row_pos, r.row_count, bool(r.wire_schema))
        for r in requests
    ] == [
        (0, 0, 1, True),
        (1, 1, 2, False),
        (2, 4, 1, False),
    ]
    assert [r.byte_count for r in requests] == [
        sum(map(len, r.payloads)) for r in requests
    ]
    decoded_rows = [
        message_class(requests[0].wire_schema).FromString(bytes(payload))
        for r in requests
        for payload in r.payloads
    ]
    assert [(row.K, row.V, row._CHANGE_TYPE) for row in decoded_rows] == [
        ("1", long_value, "UPSERT"),
        ("2", "b", "UPSERT"),
        ("3", "", "DELETE"),
        ("4", "d", "UPSERT"),
    ]
    assert collect_sorted_rows(
        get_quarantine_table(spark, str(tmp_path / "out")).read().select("record")
    ) == [("short",)]


@pytest.mark.parametrize("exact, arrives", [(False, 1234567.875), (True, "1234567.89")])
def test_decimals_are_encoded_as_floats_unless_exact_decimals_is_set(
    spark, tmp_path, exact, arrives
):
    source = FileStreamSource(tmp_path / "in").deliver(
        message(1, "1234567.89", [Field("/NS/AMOUNT", "P", 15, 2)])
    )
    request = (
        export.write_requests(
            spark, source, str(tmp_path / "out"), exact_decimals=exact
        )
        .read()
        .first()
    )
    row = message_class(request.wire_schema).FromString(bytes(request.payloads[0]))
    assert row._NS_AMOUNT == arrives
    assert not row.HasField("_CHANGE_TYPE")
