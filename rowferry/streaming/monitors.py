"""Streaming metrics for a message log, each maintained in a table that can be queried at any time.

Message bodies and attributes are reduced to a few numeric values before any shuffle or stateful operation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowferry.functions import times
from rowferry.operators import catalog, delivery, envelope, metering
from rowferry.operators.skew import skew_aware_join
from rowferry.plans.transport import RUN_KEY
from rowferry.sinks.definition import MAX_STALENESS_MINUTES, TableDefinition
from rowferry.sinks.table import Table
from rowferry.sources.replay import replay_dataset
from rowferry.streaming import portions
from rowferry.workspace import make_unique_path, run_concurrently, stage

FRESHNESS_BOUND = MAX_STALENESS_MINUTES * times.MINUTE


def watch_throughput(
    messages_df: DataFrame, target_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track each feed's cumulative totals and rates since its first message."""
    return portions.publish(
        metering.throughput(messages_df, ["feed_id"]),
        ["feed_id"],
        target_path,
        trigger_interval,
    )


def watch_windows(
    messages_df: DataFrame,
    target_path: str,
    trigger_interval: str | None = None,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamingQuery:
    """Track message, row and byte counts per feed and sliding window. Late messages update their windows."""
    sizes_df = messages_df.selectExpr(
        "feed_id",
        "received_at",
        f"{metering.body_row_count_expr(messages_df)} AS rows",
        f"{metering.body_bytes(messages_df)} AS bytes",
    )
    windows_df = (
        sizes_df.groupBy(
            "feed_id", F.window("received_at", window_duration, slide_duration)
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum("rows").alias("total_rows"),
            F.sum("bytes").alias("total_bytes"),
        )
        .selectExpr(
            "feed_id",
            "window.start AS window_start",
            "messages",
            "total_rows",
            "total_bytes",
        )
    )
    return portions.publish(
        windows_df, ["feed_id", "window_start"], target_path, trigger_interval
    )


def watch_layouts(
    messages_df: DataFrame, target_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a registry of each feed's layouts, with their fields and dictionaries.

    A late message can renumber a feed's layouts, so each micro-batch overwrites the registry, which is small.
    """
    spark = messages_df.sparkSession
    layout_columns = (
        "feed_id",
        "layout_id",
        "first_seq",
        "last_seq",
        "fields",
        "dictionary",
    )

    def build_registry_rows(layouts_df: DataFrame) -> DataFrame:
        return catalog.with_columns(catalog.with_layout_no(layouts_df)).selectExpr(
            *layout_columns,
            "layout_no",
            "size(fields) AS field_count",
            "size(key_columns) AS key_count",
            "usable",
        )

    registry = Table.create(
        spark,
        target_path,
        TableDefinition(
            build_registry_rows(catalog.get_distinct_layouts(messages_df)).dtypes
        ),
    )

    def update_registry(batch_df: DataFrame, _: int) -> None:
        variants_df = (
            catalog.get_layout_variants(batch_df)
            .select(*layout_columns)
            .union(registry.read().select(*layout_columns))
        )
        registry.replace(build_registry_rows(catalog.merge_layouts(variants_df)))

    return portions.start(messages_df, target_path, update_registry, trigger_interval)


def watch_loads(
    messages_df: DataFrame, target_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track the batch indexes received for each run in 64-bit bitmaps.

    An end marker can arrive before its data, so a count would not show which batches precede it. Bitmaps do,
    and they also ignore duplicates and distribute a long run across tasks. Read them with `read_load_states`.
    """
    bitmaps_df = (
        envelope.classify(messages_df)
        .filter("batch_index IS NOT NULL")
        .groupBy(*RUN_KEY, F.expr("batch_index & -64L AS block"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(batch_index & 63))) AS seen"),
            F.expr(f"max(IF({envelope.IS_MARKER}, batch_index, NULL)) AS marker_index"),
        )
    )
    return portions.publish(
        bitmaps_df, [*RUN_KEY, "block"], target_path, trigger_interval
    )


def read_load_states(spark: SparkSession, target_path: str) -> DataFrame:
    """Return the current state of each run's initial load: `complete`, `incomplete` or `no_marker`."""
    bitmaps_df = Table.open(spark, target_path).read()
    end_markers_df = bitmaps_df.groupBy(*RUN_KEY).agg(
        F.max("marker_index").alias("end_index")
    )
    masked_bitmap_expr = """CASE
        WHEN end_index <= block THEN 0L
        WHEN end_index - block < 64 THEN seen & ~shiftleft(-1L, int(end_index - block))
        ELSE seen END"""
    return (
        skew_aware_join(bitmaps_df, stage(end_markers_df), RUN_KEY, ["block"])
        .groupBy(*RUN_KEY, "end_index")
        .agg(F.expr(f"sum(bit_count({masked_bitmap_expr})) AS batches_seen"))
        .selectExpr(
            "*",
            "end_index - batches_seen AS batches_missing",
            """CASE WHEN end_index IS NULL THEN 'no_marker' WHEN batches_seen < end_index THEN 'incomplete'
                ELSE 'complete' END AS load_state""",
        )
    )


def watch_confirmations(
    messages_df: DataFrame,
    responses_df: DataFrame,
    target_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Flag each message as `overdue` until it is confirmed by a write that succeeded within `FRESHNESS_BOUND`.

    A stream-stream outer join would require watermarks and drop late rows. A union aggregated by message
    needs no watermark and works regardless of which side arrives first.
    """
    sent_df = delivery.filter_writable_messages(
        messages_df.filter("received_at IS NOT NULL")
    ).select("msg_seq", "feed_id", "received_at")
    successful_writes_df = responses_df.filter(delivery.IS_SUCCESSFUL).select(
        "msg_seq", "finished_at"
    )
    on_time_predicate = (
        f"{times.micros_between('received_at', 'finished_at')} <= {FRESHNESS_BOUND}L"
    )
    confirmations_df = (
        sent_df.unionByName(successful_writes_df, allowMissingColumns=True)
        .groupBy("msg_seq")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("feed_id", "received_at", "finished_at")
            )
        )
        .filter("received_at IS NOT NULL")
        .selectExpr(
            *sent_df.columns,
            f"IF({on_time_predicate}, finished_at, NULL) AS confirmed_at",
        )
        .withColumn("overdue", F.isnull("confirmed_at"))
    )
    return portions.publish(
        confirmations_df, ["msg_seq"], target_path, trigger_interval
    )


def watch_activity(
    messages_df: DataFrame, target_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track each feed's first and last arrival time per tumbling window (`slot`) of length `FRESHNESS_BOUND`.

    An inactivity gap of that length cannot fit inside one slot, so `read_active_periods` can merge whole slots
    into sessions. A session window would cause skew by sending all of a busy feed's messages to one task.
    """
    timestamped_df = messages_df.filter("received_at IS NOT NULL").select(
        "msg_seq", "feed_id", "received_at"
    )
    grouped_by_slot = envelope.deduplicate_messages(timestamped_df).groupBy(
        "feed_id",
        F.expr(times.period_index("received_at", FRESHNESS_BOUND)).alias("slot"),
    )
    arrivals_df = grouped_by_slot.agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("messages"),
    )
    return portions.publish(
        arrivals_df, ["feed_id", "slot"], target_path, trigger_interval
    )


def read_active_periods(spark: SparkSession, target_path: str) -> DataFrame:
    """Return each feed's activity sessions so far, with the inactivity gap before each."""
    feed_window = Window.partitionBy("feed_id").orderBy("slot")
    return (
        Table.open(spark, target_path)
        .read()
        .withColumn(
            "silence",
            F.unix_micros("first_at")
            - F.unix_micros(F.lag("last_at").over(feed_window)),
        )
        .withColumn(
            "period", F.count_if(F.col("silence") > FRESHNESS_BOUND).over(feed_window)
        )
        .groupBy("feed_id", "period")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
            (F.min_by("silence", "slot") / times.SECOND).alias("silence_seconds"),
        )
        .drop("period")
    )


def _stream_dataset(
    spark: SparkSession, data_dir: str, name: str = "feed_messages"
) -> DataFrame:
    return replay_dataset(spark, data_dir, name).stream(spark)


def meter_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's running row and byte throughput, and return the final metrics."""
    target_path = make_unique_path(spark, "throughput")
    watch_throughput(_stream_dataset(spark, data_dir), target_path).awaitTermination()
    return Table.open(spark, target_path).read()


def throughput_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's rows and bytes over a one-hour sliding window to show bursts and slowdowns."""
    target_path = make_unique_path(spark, "throughput_windows")
    watch_windows(_stream_dataset(spark, data_dir), target_path).awaitTermination()
    return Table.open(spark, target_path).read()


def layout_registry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register layouts as they first appear, so that source schema drift is detected immediately."""
    target_path = make_unique_path(spark, "layout_registry")
    watch_layouts(_stream_dataset(spark, data_dir), target_path).awaitTermination()
    registry_df = Table.open(spark, target_path).read()
    return registry_df.select(
        "feed_id",
        "layout_no",
        "first_seq",
        "last_seq",
        "field_count",
        "key_count",
        "usable",
    )


def load_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each run's initial load is complete, even if its end marker arrives out of order."""
    target_path = make_unique_path(spark, "load_progress")
    watch_loads(_stream_dataset(spark, data_dir), target_path).awaitTermination()
    return read_load_states(spark, target_path)


def write_confirmation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed messages to the target's responses and flag those not confirmed within 15 minutes."""
    target_path = make_unique_path(spark, "confirmations")
    stream_factories = [
        partial(_stream_dataset, spark, data_dir, name)
        for name in ("feed_messages", "append_responses")
    ]
    watch_confirmations(
        *run_concurrently(spark, stream_factories), target_path
    ).awaitTermination()
    return Table.open(spark, target_path).read()


def feed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's messages to reveal inactivity gaps longer than 15 minutes."""
    target_path = make_unique_path(spark, "feed_activity")
    watch_activity(_stream_dataset(spark, data_dir), target_path).awaitTermination()
    return read_active_periods(spark, target_path)
