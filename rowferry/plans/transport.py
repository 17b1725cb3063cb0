"""Message transport jobs: ingestion, ordering and verification of delivery to the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import csv, times
from rowferry.operators import delivery, envelope
from rowferry.operators.envelope import BROKEN, IS_DATA, IS_MARKER
from rowferry.sinks.definition import MAX_STALENESS_MINUTES
from rowferry.sources.datasets import (
    FEED_MESSAGES_SCHEMA,
    Source,
    read_log_and_responses,
    read_dataset,
)
from rowferry.workspace import make_unique_path, stage

RUN_KEY = ("feed_id", "run_id")


def split_by_class(messages: DataFrame, output_dir: str) -> DataFrame:
    """Write messages unchanged to a new directory partitioned by `message_class`, and read them back."""
    classified = envelope.classify(messages).select(*messages.columns, "message_class")
    classified.write.partitionBy("message_class").parquet(output_dir)
    return messages.sparkSession.read.schema(classified.schema).parquet(output_dir)


def export_unwritten_messages(
    messages: DataFrame, responses: DataFrame, replay_source: Source
) -> DataFrame:
    """Export messages with no successful write for replay, and return the reason for each.

    Only sequence numbers are joined to the write attempts, so bodies are shuffled and parsed only
    for the few unwritten messages.
    """
    attempts = responses.groupBy("msg_seq").agg(
        F.count("*").alias("attempts"),
        F.expr(f"bool_or({delivery.IS_SUCCESSFUL}) AS written"),
        F.max_by("error_code", F.struct("started_at", "response_id")).alias(
            "last_error"
        ),
    )
    pending = (
        messages.select("msg_seq")
        .distinct()
        .join(attempts, "msg_seq", "left")
        .filter("written IS NOT TRUE")
    )
    unwritten = stage(
        delivery.filter_writable_messages(
            delivery.select_messages_by_seq(messages, stage(pending))
        )
    ).rows
    replay_source.land(unwritten.select(*messages.columns))
    outcome_expr = "IF(attempts IS NULL, 'never_tried', IF(last_error IS NULL, 'unanswered', 'failed'))"
    return unwritten.selectExpr(
        "msg_seq",
        "feed_id",
        f"{csv.record_count('body')} AS record_count",
        "coalesce(attempts, 0) AS attempts",
        f"{outcome_expr} AS outcome",
        "last_error",
    )


def read_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the multi-feed log to a landing directory as JSON Lines, ingest it and parse each message's metadata."""
    landing = Source(make_unique_path(spark, "landing"), FEED_MESSAGES_SCHEMA, "json")
    landing.land(read_dataset(spark, data_dir, "feed_messages"))
    metadata_cols = ("message_class", "batch_index", "field_count", "entry_count")
    return envelope.classify(landing.read(spark)).select(
        "msg_seq", *RUN_KEY, "received_at", *metadata_cols, "body"
    )


def split_end_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate marker, data and malformed messages, and report where each run's initial load ended."""
    classified = split_by_class(
        read_dataset(spark, data_dir, "feed_messages"),
        make_unique_path(spark, "by_class"),
    )
    record_counts = classified.selectExpr(
        "msg_seq",
        *RUN_KEY,
        "message_class",
        f"IF({IS_DATA}, {csv.record_count('body')}, 0) AS records",
    )
    counts_with_load_end = delivery.with_load_end(
        record_counts.distinct(), classified.filter(IS_MARKER), RUN_KEY
    )
    return counts_with_load_end.groupBy(*RUN_KEY).agg(
        F.expr(f"count_if({IS_DATA}) AS data_messages"),
        F.expr(f"count_if({IS_MARKER}) AS markers"),
        F.expr(f"count_if(message_class = '{BROKEN}') AS broken_messages"),
        F.expr("max(load_end.msg_seq) AS load_end_seq"),
        F.expr("max(load_end.received_at) AS load_ended_at"),
        F.expr("sum(IF(msg_seq < load_end.msg_seq, records, 0)) AS load_records"),
        F.expr("sum(IF(msg_seq < load_end.msg_seq, 0, records)) AS other_records"),
    )


def batch_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate batches in each extractor run."""
    classified = envelope.classify(read_dataset(spark, data_dir, "feed_messages"))
    return delivery.find_batch_index_issues(
        classified.filter("batch_index IS NOT NULL"), RUN_KEY
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order messages, which a writer relying on arrival order would apply incorrectly."""
    return delivery.find_out_of_order_messages(
        read_dataset(spark, data_dir, "feed_messages"), ["feed_id"]
    ).selectExpr(
        "msg_seq",
        "feed_id",
        "received_at",
        "first_ahead.received_at AS overtaken_at",
        "first_ahead.msg_seq AS overtaken_by",
        f"{times.micros_between('first_ahead.received_at', 'received_at')} AS late_micros",
    )


def unwritten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the messages whose rows never reached the target: `never_tried`, `failed` or `unanswered`."""
    return export_unwritten_messages(
        *read_log_and_responses(spark, data_dir),
        Source(make_unique_path(spark, "resend"), FEED_MESSAGES_SCHEMA),
    )


def staleness_breaches(
    spark: SparkSession, data_dir: str, max_lag_minutes: int = MAX_STALENESS_MINUTES
) -> DataFrame:
    """Count messages written within the staleness limit, written late or never written, per feed and day."""
    messages, responses = read_log_and_responses(spark, data_dir)
    max_lag_micros = max_lag_minutes * times.MINUTE
    return (
        delivery.with_write_lag(delivery.filter_writable_messages(messages), responses)
        .groupBy("feed_id", F.expr(times.utc_day("received_at")).alias("received_day"))
        .agg(
            F.count("*").alias("messages"),
            F.expr(f"count_if(lag <= {max_lag_micros}L) AS on_time"),
            F.expr(f"count_if(lag > {max_lag_micros}L) AS breached"),
            F.expr("count_if(lag IS NULL) AS unwritten"),
            F.expr(f"max(lag) / {times.SECOND}D AS max_lag_seconds"),
        )
    )


def duplicate_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that were written more than once and count the resulting duplicate rows.

    This happens when a write is retried after a lost response. An append-only target then contains duplicates,
    and a target that applies changes in arrival order may lose newer changes made between the first and last write.
    """
    messages, responses = read_log_and_responses(spark, data_dir)
    successes = responses.filter(delivery.IS_SUCCESSFUL).groupBy("msg_seq")
    write_stats = successes.agg(
        F.count("*").alias("writes"),
        F.min("finished_at").alias("first_at"),
        F.max("finished_at").alias("last_at"),
    )
    duplicates = delivery.select_messages_by_seq(
        messages, stage(write_stats.filter("writes > 1"))
    )
    surplus_expr = f"(writes - 1) * {csv.record_count('body')} AS surplus_rows"
    return delivery.filter_writable_messages(duplicates).selectExpr(
        "msg_seq", "feed_id", "writes", surplus_expr, "first_at", "last_at"
    )


def write_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected messages per feed and error code, and how many of them were still written successfully.

    This distinguishes transient errors that a retry resolves from errors that cause data loss.
    """
    messages, responses = read_log_and_responses(spark, data_dir)
    failures = (
        responses.filter("error_code IS NOT NULL")
        .groupBy("msg_seq", "error_code")
        .count()
    )
    written = (
        responses.filter(delivery.IS_SUCCESSFUL)
        .select("msg_seq", F.lit(True).alias("written"))
        .distinct()
    )
    return (
        failures.join(messages.select("msg_seq", "feed_id").distinct(), "msg_seq")
        .join(written, "msg_seq", "left")
        .groupBy("feed_id", "error_code")
        .agg(
            F.sum("count").alias("attempts"),
            F.count("*").alias("messages"),
            F.count("written").alias("recovered"),
            F.count_if(F.isnull("written")).alias("lost"),
        )
    )
