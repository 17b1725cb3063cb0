"""Jobs for the order feed, which contains an initial load of sales orders followed by their changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.chains import resolve_parent_chains
from rowferry.operators.changes import (
    DELETED_COL,
    POSITION_COLS,
    group_by_key,
    differing_columns,
    drop_deletes,
)
from rowferry.operators.layout import infer_base_layout
from rowferry.operators.records import lowercase_column_names
from rowferry.options import Mode, Options
from rowferry.plans import replication
from rowferry.sources.datasets import get_dataset_source, read_dataset
from rowferry.workspace import make_unique_path

ORDER_OPTIONS = Options(
    Mode.OPTIMIZE, alpha_fields=("ORDER_ID", "CUSTOMER", "REF_ORDER")
)
ORDER_KEY = ("mandt", "order_id")
ORDER_VALUES = ("customer", "ref_order", "status", "_ns_amount", "ordered_on")

# (pattern, replacement) pairs that fix two source system formats: trailing minus signs and zero dates.
ORDER_REPAIRS = {
    "/NS/AMOUNT": (r"^([\d.]+)-\z", "-$1"),
    "ORDERED_ON": (r"^0000-00-00\z", ""),
}


def get_latest_order_changes(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the selected columns of the latest change per order, including deletes."""
    return replication.get_latest_changes(
        read_dataset(spark, data_dir, "order_messages"), ORDER_OPTIONS, *columns
    )


def replicate_orders(
    spark: SparkSession, data_dir: str, options: Options = ORDER_OPTIONS
) -> DataFrame:
    """Replicate the order feed into a typed, keyed table and return that table's rows."""
    source = get_dataset_source(data_dir, "order_messages")
    target = make_unique_path(spark, "orders")
    return lowercase_column_names(
        replication.replicate(spark, source, target, options).table.read()
    )


def replicate_orders_uncleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the order feed without cleansing, so that identifiers stay exactly as sent."""
    return replicate_orders(spark, data_dir, Options(cleanse=False))


def load_initial_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the order table from the initial load only, excluding all later changes."""
    source = get_dataset_source(data_dir, "order_messages")
    target = make_unique_path(spark, "orders")
    return lowercase_column_names(
        replication.load_initial(spark, source, target, ORDER_OPTIONS).table.read()
    )


def type_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every order change, typed and tagged as upsert or delete, to a change-log table."""
    source = get_dataset_source(data_dir, "order_messages")
    target = make_unique_path(spark, "order_log")
    return lowercase_column_names(
        replication.append_change_log(spark, source, target, ORDER_OPTIONS).read()
    )


def resync_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order table from a full reload and the changes sent since the reload started."""
    source = get_dataset_source(data_dir, "order_messages")
    reload_source = get_dataset_source(data_dir, "order_reload_messages")
    resynced_df = replication.resync(
        spark, source, reload_source, make_unique_path(spark, "orders"), ORDER_OPTIONS
    )
    return lowercase_column_names(resynced_df).withColumnRenamed("_origin", "origin")


def replay_repaired_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the orders, then repair trailing minus signs and zero dates and replay those records."""
    source = get_dataset_source(data_dir, "order_messages")
    replica = replication.replicate(
        spark, source, make_unique_path(spark, "orders"), ORDER_OPTIONS
    )
    return lowercase_column_names(replication.replay_repaired(replica, ORDER_REPAIRS))


def order_value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current orders and sum their amounts by status."""
    orders_df = drop_deletes(
        get_latest_order_changes(spark, data_dir, "status", "_ns_amount", "ordered_on")
    )
    return orders_df.groupBy("status").agg(
        F.count("*").alias("order_count"),
        F.sum("_ns_amount").alias("total_amount"),
        F.count_if(F.isnull("ordered_on")).alias("undated_orders"),
    )


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a full reload with the replica as of the start of that reload.

    Each mismatch is reported as `missing` (source only), `surplus` (replica only) or `different`. A single
    aggregation deduplicates both sides, which avoids building and joining two tables.
    """
    messages_df = read_dataset(spark, data_dir, "order_messages")
    reload_df = read_dataset(spark, data_dir, "order_reload_messages")
    layout = infer_base_layout(reload_df, ORDER_OPTIONS)
    pre_reload_df = messages_df.filter(
        F.col("msg_seq") < replication.get_load_start_seq(reload_df)
    )
    combined_df = pre_reload_df.withColumn("side", F.lit("replica")).unionByName(
        reload_df.withColumn("side", F.lit("source"))
    )

    def get_latest_row_image(side: str) -> Column:
        row_image = F.when(~F.col(DELETED_COL), F.struct(*ORDER_VALUES))
        return F.max_by(
            row_image, F.when(F.col("side") == side, F.struct(*POSITION_COLS))
        ).alias(side)

    mismatch_type_expr = "CASE WHEN replica IS NULL THEN 'missing' WHEN source IS NULL THEN 'surplus' ELSE 'different' END"
    return (
        group_by_key(
            lowercase_column_names(
                replication.decode_changes(combined_df, layout, "side")
            ),
            ORDER_KEY,
        )
        .agg(get_latest_row_image("replica"), get_latest_row_image("source"))
        .filter("NOT replica <=> source")
        .select(
            *ORDER_KEY,
            F.expr(mismatch_type_expr).alias("finding"),
            differing_columns("replica", "source", ORDER_VALUES).alias(
                "differing_columns"
            ),
            F.col("replica._ns_amount").alias("replica_amount"),
            F.col("source._ns_amount").alias("source_amount"),
        )
    )


def order_reference_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order's reference chain to its root, flagging dangling references and cycles."""
    orders_df = drop_deletes(
        get_latest_order_changes(spark, data_dir, "ref_order")
    ).filter("order_id IS NOT NULL")
    chains_df = resolve_parent_chains(orders_df, ["mandt"], "order_id", "ref_order")
    return chains_df.selectExpr(
        *ORDER_KEY, "outcome", "last AS root_order", "int(depth) AS depth"
    )
