"""Jobs that export changes as CSV messages, protobuf rows or write requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.packing import MAX_REQUEST_BYTES
from rowferry.operators import envelope, records, wire
from rowferry.operators.changes import (
    DELETED_COL,
    POSITION_COLS,
    deduplicate_changes,
    flag_deletes,
)
from rowferry.operators.layout import Layout
from rowferry.options import Options
from rowferry.plans.units import UNIT_OPTIONS
from rowferry.sinks.definition import TableDefinition
from rowferry.sinks.quarantine import REJECT_COLUMN_NAMES, deliver, get_quarantine_table
from rowferry.sinks.replica import save_layout, load_or_infer_layout
from rowferry.sinks.table import Table
from rowferry.sources.datasets import Source, get_dataset_source, read_dataset
from rowferry.workspace import make_unique_path

_REQUEST_COLUMNS = (
    ("msg_seq", "bigint"),
    ("request_no", "int"),
    ("first_row_pos", "int"),
    ("row_count", "int"),
    ("byte_count", "bigint"),
    ("payloads", "array<binary>"),
    ("wire_schema", "string"),
)


@dataclass(frozen=True)
class RequestWriter:
    """Cleanses, tags, encodes and batches a feed's records into requests for a streaming write API.

    Each request stores its protobuf rows in `payloads`. The first request per message also includes `wire_schema`.
    Decimals are encoded as 32-bit floats (about seven significant digits), or as strings if `exact_decimals` is set.
    """

    layout: Layout
    table: Table
    quarantine: Table
    max_bytes: int
    exact_decimals: bool

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        source: Source,
        target_path: str,
        options: Options = Options(),
        max_bytes: int = MAX_REQUEST_BYTES,
        exact_decimals: bool = False,
    ) -> RequestWriter:
        """Return a writer, creating the request table if needed. Its layout and wire schema are fixed at creation."""
        layout = load_or_infer_layout(spark, source, target_path, options)
        table = Table.create(
            spark,
            target_path,
            TableDefinition(
                _REQUEST_COLUMNS, properties={"exact_decimals": exact_decimals}
            ),
        )
        save_layout(table, layout, options)
        return cls(
            layout,
            table,
            get_quarantine_table(spark, target_path),
            max_bytes,
            exact_decimals,
        )

    def write(self, messages: DataFrame) -> None:
        """Write requests for the messages that are not already in the request table."""
        layout = self.layout
        fields = wire.fields_of_layout(layout, self.exact_decimals)
        # The receiver treats a row without a change type as an append.
        is_delete = layout.is_delete(layout.texts(), without_operation="boolean(NULL)")
        validated_df = records.with_reject_struct(
            records.judge(messages, layout, distinct=False), REJECT_COLUMN_NAMES
        )
        requests_df = wire.pack_requests(
            wire.encode(
                validated_df, fields, is_delete, [records.REJECT_STRUCT_COLUMN]
            ),
            self.max_bytes,
        )
        requests_df = requests_df.withColumn(
            "wire_schema", F.when(F.col("request_no") == 0, wire.wire_schema(fields))
        )
        deliver(self.table.unseen(requests_df, messages), self.table, self.quarantine)
        self.table.tidy()
        self.quarantine.tidy()


def write_requests(
    spark: SparkSession, source: Source, target_path: str, *args: Any, **kwargs: Any
) -> Table:
    """Write requests for all messages in a source. Extra arguments are forwarded to `RequestWriter.prepare`."""
    writer = RequestWriter.prepare(spark, source, target_path, *args, **kwargs)
    writer.write(source.read(spark))
    return writer.table


def get_request_sizes(request_table: Table) -> DataFrame:
    """Return each request's metadata, without its payloads or wire schema."""
    return (
        request_table.read()
        .withColumn("has_schema", F.isnotnull("wire_schema"))
        .drop("payloads", "wire_schema")
    )


def export_protobuf(
    changes_df: DataFrame, target_path: str, exact_decimals: bool = False
) -> Table:
    """Write deduplicated typed changes as protobuf rows, storing their schema in the `wire_schema` table property."""
    fields = wire.fields_of_columns(
        changes_df, changes_df.drop(*POSITION_COLS, DELETED_COL).columns, exact_decimals
    )
    schema = (
        changes_df.sparkSession.sql("VALUES (0)")
        .select(wire.wire_schema(fields))
        .first()[0]
    )
    encoded_df = wire.encode(deduplicate_changes(changes_df), fields)
    return Table.save(
        encoded_df.selectExpr("*", "octet_length(payload) AS payload_bytes"),
        target_path,
        wire_schema=schema,
    )


def write_append_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw transport-unit messages into write requests of at most 9 MiB and return their metadata."""
    source = get_dataset_source(data_dir, "unit_messages")
    return get_request_sizes(
        write_requests(spark, source, make_unique_path(spark, "requests"), UNIT_OPTIONS)
    )


def pack_batches(
    spark: SparkSession,
    data_dir: str,
    byte_limits: Sequence[int] = (MAX_REQUEST_BYTES, 1024),
) -> DataFrame:
    """Split each message's raw records into batches for each byte limit, preserving record order."""
    return wire.pack_records(
        envelope.data_messages(read_dataset(spark, data_dir, "unit_messages")),
        byte_limits,
    )


def export_stock_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the typed stock changes as headerless CSV messages and write them to a directory."""
    changes_df = read_dataset(spark, data_dir, "stock_changes")
    bodies_df = wire.csv_bodies(changes_df, changes_df.drop(*POSITION_COLS).columns)
    return Table.save(bodies_df, make_unique_path(spark, "stock_csv")).read()


def export_stock_protobuf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed stock changes to a directory as protobuf rows, each tagged as an upsert or delete."""
    changes_df = flag_deletes(read_dataset(spark, data_dir, "stock_changes"))
    return export_protobuf(changes_df, make_unique_path(spark, "stock_protobuf")).read()
