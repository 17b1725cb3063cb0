"""Row count, byte count and throughput metrics for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rowferry.functions import csv, times
from rowferry.functions.numbers import mul_div_half_even

KILOBYTE = 1024


def body_row_count_expr(messages: DataFrame) -> str:
    """Return SQL for a body's row count: CSV records for a string, elements for an array, otherwise one."""
    match messages.schema["body"].dataType:
        case StringType():
            return csv.record_count("body")
        case ArrayType():
            return "bigint(coalesce(array_size(body), 0))"
    return "IF(body IS NULL, 0L, 1L)"


def body_bytes(messages: DataFrame) -> str:
    """Return SQL for a body's size in bytes. Nested types are measured as JSON."""
    match messages.schema["body"].dataType:
        case ArrayType() | MapType() | StructType():
            return csv.byte_count("to_json(body)")
        case BinaryType():
            return csv.byte_count("body")
    return csv.byte_count("string(body)")


def totals(messages: DataFrame) -> list[Column]:
    """Return the aggregate columns `messages`, `total_rows` and `total_bytes`."""
    return [
        F.count("*").alias("messages"),
        F.expr(f"coalesce(sum({body_row_count_expr(messages)}), 0L) AS total_rows"),
        F.expr(f"coalesce(sum({body_bytes(messages)}), 0L) AS total_bytes"),
    ]


def throughput(messages: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row and kilobyte totals per group, with rates per second and hour from first to last arrival.

    Row metrics are integers and kilobytes have two decimals. Rates are null if no time elapsed.
    """
    duration = F.expr(
        times.micros_between("min(received_at)", "max(received_at)")
    ).alias("micros")

    def kilobytes_expr(multiplier: int, divisor: str) -> str:
        return f"{mul_div_half_even('total_bytes', 100 * multiplier, f'{KILOBYTE}BD * {divisor}')} / 100D"

    return (
        messages.groupBy(*group_cols)
        .agg(*totals(messages), duration)
        .selectExpr(
            *group_cols,
            "messages",
            "total_rows",
            f"{kilobytes_expr(1, '1')} AS total_kb",
            f"micros / {times.SECOND}D AS seconds",
            f"{mul_div_half_even('total_rows', times.SECOND, 'micros')} AS rows_per_second",
            f"{mul_div_half_even('total_rows', times.HOUR, 'micros')} AS rows_per_hour",
            f"{kilobytes_expr(times.SECOND, 'micros')} AS kb_per_second",
            f"{kilobytes_expr(times.HOUR, 'micros')} AS kb_per_hour",
        )
    )


def tap(messages: DataFrame, observation: Observation | str) -> DataFrame:
    """Attach `totals` as observed metrics, collected by whichever job consumes the messages.

    Pass an `Observation` for a batch query. For a streaming query, pass the name under which the
    metrics appear in its progress reports.
    """
    return messages.observe(observation, *totals(messages))
