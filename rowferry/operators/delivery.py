"""Ordering and completeness checks for a message log, and the status of its writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions import csv, times
from rowferry.operators import envelope
from rowferry.operators.ordered import HotKeySpans
from rowferry.operators.skew import is_broadcastable, skew_aware_join
from rowferry.workspace import StagedDataFrame, stage

IS_SUCCESSFUL = "finished_at IS NOT NULL AND error_code IS NULL"


def with_load_end(
    messages: DataFrame, markers: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Add `load_end`: the `msg_seq` and `received_at` of the run's last marker, if it has one."""
    load_ends = markers.groupBy(*run_keys).agg(
        F.max(F.struct("msg_seq", "received_at")).alias("load_end")
    )
    return skew_aware_join(messages, stage(load_ends), run_keys, ["msg_seq"])


def find_batch_index_issues(messages: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Return each run's `missing` batch index ranges and `resent` batch indexes."""
    index_counts = stage(
        messages.groupBy(*run_keys, "batch_index").agg(
            F.countDistinct("msg_seq").alias("copies")
        )
    ).rows
    spans = HotKeySpans.measure(index_counts, run_keys, "batch_index")
    with_previous = spans.with_neighbour(
        spans.assign(index_counts), ["batch_index"], "batch_index", "previous"
    )
    findings_expr = """stack(2, expected, batch_index - 1, 'missing', 0L, batch_index, batch_index, 'resent', copies)
        AS (first_index, last_index, finding, messages)"""
    candidates = with_previous.withColumn(
        "expected", F.expr("greatest(previous + 1, 0L)")
    ).selectExpr(*run_keys, findings_expr)
    return candidates.filter("first_index <= last_index AND messages != 1")


def find_out_of_order_messages(
    messages: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return messages that arrived after one with a higher `msg_seq`, with the earliest such arrival as `first_ahead`."""
    timestamped = messages.filter("received_at IS NOT NULL").select(
        "msg_seq", *group_cols, "received_at"
    )
    spans = HotKeySpans.measure(timestamped, group_cols, "msg_seq")
    arrivals = envelope.deduplicate_messages(timestamped).withColumn(
        "arrival", F.struct("received_at", "msg_seq")
    )
    with_first_ahead = spans.with_running(
        spans.assign(arrivals), F.min, "arrival", "first_ahead", following=True
    )
    return with_first_ahead.filter("first_ahead.received_at < received_at").select(
        *timestamped.columns, "first_ahead"
    )


def select_messages_by_seq(
    messages: DataFrame, selection: StagedDataFrame
) -> DataFrame:
    """Return the deduplicated messages whose `msg_seq` is in `selection`, with its columns added.

    A small selection is broadcast to filter the scan, so only matching bodies are shuffled. A large
    one is joined after deduplication.
    """
    if is_broadcastable(selection):
        return envelope.deduplicate_messages(
            messages.join(F.broadcast(selection.rows), "msg_seq")
        )
    return envelope.deduplicate_messages(messages).join(selection.rows, "msg_seq")


def filter_writable_messages(messages: DataFrame) -> DataFrame:
    """Return the messages the writer can send: data messages with at least one record."""
    return envelope.data_messages(messages.filter(csv.has_records("body")))


def with_write_lag(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Deduplicate timestamped messages and add the `lag` in microseconds until their first successful write.

    The lag is null for an unwritten message, and clamped to 0 if the writer's clock ran behind.
    """
    timestamped = messages.filter("received_at IS NOT NULL").select(
        "msg_seq", "feed_id", "received_at"
    )
    first_writes = (
        responses.filter(IS_SUCCESSFUL)
        .groupBy("msg_seq")
        .agg(F.min("finished_at").alias("written_at"))
    )
    lag_expr = f"IF(written_at IS NULL, NULL, greatest({times.micros_between('received_at', 'written_at')}, 0L)) AS lag"
    return (
        envelope.deduplicate_messages(timestamped)
        .join(first_writes, "msg_seq", "left")
        .selectExpr(*timestamped.columns, lag_expr)
    )
