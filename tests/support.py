"""Helpers for building small test inputs and comparing results. All data is synthetic."""

import json
import os
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rowferry.sources.datasets import MESSAGES_SCHEMA, SCHEMAS, Source

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(31,14)": pa.decimal128(31, 14),
    "decimal(15,2)": pa.decimal128(15, 2),
}


class Field(NamedTuple):
    name: str
    kind: str = "C"
    length: int = 10
    decimals: int = 0
    key: bool = False
    domain: str = ""
    abap_type: str = "CHAR"
    has_entry: bool = True


TABLE_NAME = Field("TABLE_NAME", length=30, has_entry=False)
OPERATION_FIELD = Field("IUUC_OPERATION", length=1, has_entry=False)
KEYED_FIELDS = [Field("K", key=True), Field("V"), OPERATION_FIELD]
KEYLESS_FIELDS = [Field("K"), Field("V")]


def attributes(fields, index=None, kind="Table", respelled=False):
    """Build a message's attributes JSON. `respelled` changes whitespace, key order and number format, but not values."""
    number_type = float if respelled else int
    abap_fields = [
        {
            "Name": f.name,
            "Type": "",
            "Kind": f.kind,
            "Length": number_type(f.length),
            "Decimals": number_type(f.decimals),
        }
        for f in fields
    ]
    metadata_entries = [
        {
            "COLUMNNAME": f.name,
            "KEY": "X" if f.key else "",
            "ABAPTYPE": f.abap_type,
            "ABAPLEN": f"{f.length:06}",
            "OUTPUTLEN": f"{f.length:06}",
            "MD_DOMNAME": f.domain,
        }
        for f in [
            Field(".INCLUDE"),
            *reversed(fields),
            *(f._replace(key=not f.key) for f in fields[:1]),
        ]
        if f.has_entry
    ]
    content = {} if index is None else {"message.batchIndex": index}
    content |= {
        "ABAP": {"Kind": kind, "Fields": abap_fields},
        "metadata": [{"Field": entry} for entry in metadata_entries],
    }
    return (
        json.dumps(content, sort_keys=True, indent=1)
        if respelled
        else json.dumps(content, separators=(",", ":"))
    )


def message(seq, body, fields=KEYED_FIELDS, index=None, kind="Table", **overrides):
    row = {
        "msg_seq": seq,
        "feed_id": 1,
        "run_id": 1,
        "received_at": START_TIME,
        "body": body,
    }
    return row | {"attributes": attributes(fields, index, kind)} | overrides


def make_feed_setting(feed_id, table=None, mode="Optimize", listed=None, **overrides):
    return {
        "feed_id": feed_id,
        "target_dataset": "erp",
        "target_table": table or f"t{feed_id}",
        "optimize_mode": mode,
        "alpha_conversion": True,
        "alpha_conversion_fields": listed,
        "insert_timestamp": False,
    } | overrides


def stock(seq, material, value=None, operation="U", **overrides):
    row = {
        "msg_seq": seq,
        "row_pos": 0,
        "warehouse": "W1",
        "material": material,
        "uom": "KG",
        "insert_ts": START_TIME,
    }
    return (
        row
        | {
            "stock_value": None if value is None else Decimal(value),
            "iuuc_operation": operation,
        }
        | overrides
    )


def make_arrow_table(rows, schema):
    columns = (column.split(" ") for column in schema.split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns]),
    )


def write_datasets(data_dir, **datasets):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(datasets.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


class FileStreamSource:
    """A streaming source directory where each `deliver` call writes one file, read as one micro-batch."""

    def __init__(self, source_dir, schema=MESSAGES_SCHEMA):
        self.folder = Path(source_dir)
        self.folder.mkdir(parents=True)
        self.source = Source(str(source_dir), schema, files_per_portion=1)

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(list(rows), self.source.schema), staging_path)
        os.utime(staging_path, (START_TIME.timestamp() + file_index,) * 2)
        staging_path.rename(self.folder / f"{file_index}.parquet")
        return self.source


def plain(value):
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list):
        return tuple(map(plain, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in to_arrow(result).columns
    ]
    return sorted(
        zip(*(map(plain, column.to_pylist()) for column in columns)), key=_nulls_first
    )


def _nulls_first(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_nulls_first, value)))
    return (0,) if value is None else (1, value)


def query(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(actual, expected):
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_counts = Counter(collect_sorted_rows(actual))
    expected_counts = Counter(collect_sorted_rows(expected))
    assert (
        list(actual_counts - expected_counts),
        list(expected_counts - actual_counts),
    ) == ([], [])


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
