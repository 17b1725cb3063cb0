"""Jobs for the transport-unit item feed, whose layout covers every field type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions import csv
from rowferry.operators import envelope, records
from rowferry.operators.changes import DELETED_COL, drop_deletes
from rowferry.operators.layout import infer_base_layout
from rowferry.operators.records import lowercase_column_names
from rowferry.operators.skew import skew_aware_join
from rowferry.options import Mode, Options
from rowferry.plans import replication
from rowferry.plans.orders import ORDER_KEY, get_latest_order_changes
from rowferry.sinks.replica import get_quarantine_table
from rowferry.sources.datasets import get_dataset_source, read_dataset
from rowferry.workspace import make_unique_path, run_concurrently, stage

UNIT_OPTIONS = Options(Mode.OPTIMIZE, alpha_fields=("ORDER_ID",))
UNIT_KEY = ("mandt", "tu_num", "item")


def replicate_units(
    spark: SparkSession, data_dir: str, options: Options = UNIT_OPTIONS
) -> DataFrame:
    """Replicate the transport units in mode Optimize, in which all three timestamps become real ones."""
    source = get_dataset_source(data_dir, "unit_messages")
    target_path = make_unique_path(spark, "units")
    return lowercase_column_names(
        replication.replicate(spark, source, target_path, options).table.read()
    )


def replicate_units_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the transport units with the default options, which keep packed timestamps as numbers."""
    return replicate_units(spark, data_dir, Options())


def replicate_units_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the transport units, parsing null tokens as NULL and digit strings as numbers."""
    return replicate_units(
        spark, data_dir, Options(Mode.OPTIMIZE_WITH_NULLS, alpha_fields=("ORDER_ID",))
    )


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode data message bodies into numbered raw records and count the values in each."""
    data_messages = envelope.data_messages(
        read_dataset(spark, data_dir, "unit_messages")
    )
    raw_records = records.explode_records(
        envelope.deduplicate_messages(data_messages.select("msg_seq", "body"))
    )
    return raw_records.selectExpr("*", f"size({csv.values('record')}) AS value_count")


def decode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode records into named string columns without cleansing, for use as a raw layer."""
    messages = read_dataset(spark, data_dir, "unit_messages")
    layout = infer_base_layout(messages, Options(cleanse=False))
    return lowercase_column_names(
        records.to_text_columns(records.decode(messages, layout), layout)
    )


def decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode records into integer, float and string columns, listing the fields that fail numeric parsing."""
    messages = read_dataset(spark, data_dir, "unit_messages")
    layout = infer_base_layout(messages, Options(Mode.OPTIMIZE_WITH_NULLS))
    return lowercase_column_names(
        records.to_numeric_columns(records.decode(messages, layout), layout)
    )


def quarantine_unit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid records to a change log, quarantine the rest and return the quarantined rows.

    The `reason` is `broken` for a whole message, and `layout`, `field_count` or `value` for a record.
    """
    target_path = make_unique_path(spark, "unit_log")
    replication.append_change_log(
        spark, get_dataset_source(data_dir, "unit_messages"), target_path, UNIT_OPTIONS
    )
    return get_quarantine_table(spark, target_path).read().drop("message")


def orphan_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active items whose order was `deleted` or `never_seen`, a sign that one feed has lost changes."""

    def stage_active_items() -> DataFrame:
        messages = read_dataset(spark, data_dir, "unit_messages")
        items = drop_deletes(
            replication.get_latest_changes(
                messages, UNIT_OPTIONS, "order_id", "_ns_amount"
            )
        )
        return stage(
            items.filter("order_id IS NOT NULL").select(
                *UNIT_KEY, "order_id", "_ns_amount"
            )
        ).rows

    items, orders = run_concurrently(
        spark,
        [stage_active_items, lambda: stage(get_latest_order_changes(spark, data_dir))],
    )
    return (
        skew_aware_join(items, orders, ORDER_KEY, spread_by=UNIT_KEY)
        .filter(f"{DELETED_COL} IS NOT FALSE")
        .selectExpr(
            *items.columns,
            f"IF({DELETED_COL}, 'deleted', 'never_seen') AS cause",
            "msg_seq AS deleted_seq",
        )
    )
