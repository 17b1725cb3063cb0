"""Replicate streaming feeds into tables.

The replica itself serves as the state. The cost of a micro-batch depends on its changes, not on the
table size. Changes are ordered by log position, so they can be applied out of order or more than once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowferry.operators import envelope, records
from rowferry.operators.changes import flag_deletes
from rowferry.operators.records import lowercase_column_names
from rowferry.options import Options
from rowferry.plans.export import RequestWriter, get_request_sizes
from rowferry.plans.orders import ORDER_OPTIONS
from rowferry.plans.scans import SCAN_OPTIONS
from rowferry.plans.stock import initialize_table
from rowferry.plans.transform import described, outgoing_table, transform
from rowferry.plans.units import UNIT_OPTIONS
from rowferry.sinks.quarantine import deliver
from rowferry.sinks.replica import Replica
from rowferry.sinks.table import Table
from rowferry.sinks.warehouse import Warehouse
from rowferry.sources.datasets import STOCK_KEY, Source, read_dataset
from rowferry.sources.replay import replay_dataset
from rowferry.streaming import portions
from rowferry.streaming.portions import MICRO_BATCH_COLUMN
from rowferry.workspace import make_unique_path


def replicate_stream(
    spark: SparkSession,
    source: Source,
    target: str,
    options: Options = Options(),
    every: str | None = None,
    processed_at: datetime | None = None,
    strict: bool = False,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Replicate a feed as its files arrive. On the first run, the source must contain at least one data message.

    `after_write` is called with the micro-batch ID after the write to the target and before the checkpoint
    commit, for example to notify consumers.
    """
    replica = Replica.prepare(spark, source, target, options)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        replica.apply(batch_df, processed_at, strict)
        replica.tidy()
        if after_write:
            after_write(batch_id)

    return portions.start(source.stream(spark), target, process_batch, every)


def append_stream(
    spark: SparkSession,
    source: Source,
    target: str,
    options: Options = Options(),
    every: str | None = None,
) -> StreamingQuery:
    """Append a keyless feed exactly once, even if the extractor resends batches at new log positions.

    Spark's state store deduplicates extractor batches by run, index and body hash. Rows are stored
    with their micro-batch ID, so a micro-batch replayed after a crash is not appended again.
    """
    metadata_types = {
        "_run_id": "bigint",
        "_batch_index": "bigint",
        MICRO_BATCH_COLUMN: "bigint",
    }
    replica = Replica.prepare(
        spark, source, target, options, list(metadata_types.items())
    )
    layout = replica.layout
    if layout.merges:
        raise ValueError(
            "A feed with a key and an operation is merged; use replicate_stream"
        )
    dedup_key_expr = f"""IF(
        {envelope.IS_DATA} AND batch_index IS NOT NULL,
        concat_ws(':', run_id, batch_index, layout_id, sha2(body, 256)),
        string(msg_seq)) AS batch"""
    identified_df = layout.identify(source.stream(spark))
    keyed_df = identified_df.selectExpr(
        "*", dedup_key_expr, "run_id AS _run_id", "batch_index AS _batch_index"
    )

    last_batch_id = (
        None
        if replica.table.is_new()
        else replica.table.stored().agg(F.max(MICRO_BATCH_COLUMN)).first()[0]
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == last_batch_id:
            # A replayed micro-batch must still be consumed so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        validated_df = records.validate_records(
            records.decode_identified(batch_df, layout), layout
        )
        outcomes = replica.outcomes(
            validated_df,
            carry=["_run_id", "_batch_index", f"{batch_id}L AS {MICRO_BATCH_COLUMN}"],
        )
        deliver(outcomes, replica.table, replica.quarantine)
        replica.tidy()

    return portions.start(
        keyed_df.dropDuplicates(["batch"]), target, append_batch, every
    )


def replicate_feeds_stream(
    warehouse: Warehouse, source: Source, every: str | None = None
) -> StreamingQuery:
    """Route a multi-feed stream into one table per feed, creating each table when its first data arrives."""
    return portions.start(
        source.stream(warehouse.spark),
        warehouse.root,
        lambda batch_df, _: warehouse.apply(batch_df),
        every,
    )


def transform_stream(
    source: Source, settings_df: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Run the cleansing stage on a stream, emitting each message exactly once across micro-batches."""
    outgoing_table(settings_df.sparkSession, target)
    stream_df = source.stream(settings_df.sparkSession)
    return portions.start(
        stream_df,
        target,
        lambda batch_df, _: transform(batch_df, settings_df, target),
        every,
    )


def write_requests_stream(
    writer: RequestWriter, source: Source, every: str | None = None
) -> StreamingQuery:
    """Convert a streaming feed to write requests, exactly once per message across micro-batches."""
    table = writer.table
    stream_df = source.stream(table.spark)
    return portions.start(
        stream_df, table.folder.path, lambda batch_df, _: writer.write(batch_df), every
    )


def merge_stream(
    changes_df: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of typed changes into a table."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df)
        table.tidy()

    return portions.start(changes_df, table.folder.path, merge_batch, every)


def replicate_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the order stream and return the table's rows once all available data is processed."""
    target = make_unique_path(spark, "orders")
    replicate_stream(
        spark, replay_dataset(spark, data_dir, "order_messages"), target, ORDER_OPTIONS
    ).awaitTermination()
    return lowercase_column_names(Table.open(spark, target).read())


def resume_unit_replication(
    spark: SparkSession,
    data_dir: str,
    fail_at_batch_id: int = 1,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Exercise crash recovery: inject a failure into a replication stream, restart it and return the table.

    The failure occurs after micro-batch `fail_at_batch_id` is written to the target and before the checkpoint
    commit, so the restarted query replays that micro-batch.
    """
    source, target = replay_dataset(spark, data_dir, "unit_messages"), make_unique_path(
        spark, "units"
    )
    options = replace(UNIT_OPTIONS, insert_timestamp=True)
    start_query = partial(
        replicate_stream, spark, source, target, options, processed_at=processed_at
    )
    failure_injected = False

    def inject_failure(batch_id: int) -> None:
        nonlocal failure_injected
        if batch_id == fail_at_batch_id:
            failure_injected = True
            raise RuntimeError("Planned stop of a recovery drill")

    try:
        start_query(after_write=inject_failure).awaitTermination()
    except StreamingQueryException:
        if not failure_injected:
            raise
    start_query().awaitTermination()
    return lowercase_column_names(Table.open(spark, target).read())


def append_scans_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the gate scans into their table, deduplicating resent batches no matter how late they arrive."""
    target = make_unique_path(spark, "scans")
    append_stream(
        spark, replay_dataset(spark, data_dir, "scan_messages"), target, SCAN_OPTIONS
    ).awaitTermination()
    scans_df = lowercase_column_names(Table.open(spark, target).read())
    fields_expr = (
        f"* EXCEPT (_run_id, _batch_index, {MICRO_BATCH_COLUMN}, msg_seq, row_pos)"
    )
    return scans_df.selectExpr(
        "_run_id AS run_id", "_batch_index AS batch_index", "row_pos", fields_expr
    )


def replicate_all_feeds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the multi-feed stream into one typed table per feed and return an inventory of their final rows."""
    source = replay_dataset(spark, data_dir, "feed_messages")
    settings_df = read_dataset(spark, data_dir, "feed_settings")
    warehouse = Warehouse(
        source.read(spark), settings_df, make_unique_path(spark, "warehouse")
    )
    replicate_feeds_stream(warehouse, source).awaitTermination()
    return warehouse.inventory()


def transform_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse and emit each message of the multi-feed stream exactly once, and return all output messages."""
    source = replay_dataset(spark, data_dir, "feed_messages")
    target = make_unique_path(spark, "cleansed_messages")
    transform_stream(
        source, read_dataset(spark, data_dir, "feed_settings"), target
    ).awaitTermination()
    return described(Table.open(spark, target))


def write_append_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transport-unit message to write requests exactly once, and return the request sizes."""
    source = replay_dataset(spark, data_dir, "unit_messages")
    writer = RequestWriter.prepare(
        spark, source, make_unique_path(spark, "requests"), UNIT_OPTIONS
    )
    write_requests_stream(writer, source).awaitTermination()
    return get_request_sizes(writer.table)


def merge_stock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streaming stock changes into the stored table, handling key skew, late rows and replays."""
    table = initialize_table(
        read_dataset(spark, data_dir, "stock_replica"),
        STOCK_KEY,
        make_unique_path(spark, "stock"),
    )
    merge_stream(
        flag_deletes(replay_dataset(spark, data_dir, "stock_changes").stream(spark)),
        table,
    ).awaitTermination()
    return table.read()
