"""Jobs for the append-only gate scan feed, which has no primary key or operation column."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions import forms, times
from rowferry.functions.forms import ValueFormat
from rowferry.operators import records
from rowferry.operators.changes import POSITION_COLS
from rowferry.operators.layout import infer_base_layout
from rowferry.options import Mode, Options
from rowferry.plans import replication
from rowferry.sources.datasets import get_dataset_source, read_dataset
from rowferry.workspace import make_unique_path

SCAN_OPTIONS = Options(Mode.OPTIMIZE)


def append_scans(
    spark: SparkSession, data_dir: str, processed_at: datetime | None = None
) -> DataFrame:
    """Append every valid scan to a typed table, adding a processing timestamp."""
    source = get_dataset_source(data_dir, "scan_messages")
    options = Options(Mode.OPTIMIZE, insert_timestamp=True)
    replica = replication.replicate(
        spark, source, make_unique_path(spark, "scans"), options, processed_at
    )
    return records.lowercase_column_names(replica.table.read())


def precise_scan_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scan timestamps with the fractional seconds that cleansing truncates, and compute arrival latency."""
    messages_df = read_dataset(spark, data_dir, "scan_messages")
    layout = infer_base_layout(messages_df, SCAN_OPTIONS)
    raw_expr = f"get(values, {layout.place('SCANNED')})"
    scan_time_expr = f"IF({raw_expr} = '' OR {forms.is_placeholder(ValueFormat.ISO_TIMESTAMP, raw_expr)}, NULL, {raw_expr})"
    return (
        records.judge(messages_df, layout)
        .filter(records.IS_VALID)
        .selectExpr(
            *POSITION_COLS,
            f"{times.parse_iso_timestamp(scan_time_expr)} AS scanned",
            f"{times.iso_micros(scan_time_expr)} AS scanned_precise",
            f"{times.micros_between(times.iso_micros(scan_time_expr), 'received_at')} AS delay_micros",
        )
    )
