"""Throughput jobs for a message log. Metrics are collected before any processing and cover every message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import csv
from rowferry.operators import metering
from rowferry.sources.datasets import Source, read_dataset
from rowferry.workspace import make_unique_path


def meter_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput for each extractor run: rows and kilobytes in total, per second and per hour."""
    return metering.throughput(
        read_dataset(spark, data_dir, "feed_messages"), ["feed_id", "run_id"]
    )


def message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, byte sizes and delivery count of each message."""
    size_exprs = {
        "record_count": csv.record_count("body"),
        "body_bytes": csv.byte_count("body"),
        "attribute_bytes": csv.byte_count("attributes"),
    }
    return (
        read_dataset(spark, data_dir, "feed_messages")
        .groupBy("msg_seq", "feed_id")
        .agg(
            F.count("*").alias("deliveries"),
            *(F.expr(f"max({expr}) AS {name}") for name, expr in size_exprs.items()),
        )
    )


def throughput_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward order messages unchanged and return the observed metrics alongside the output totals."""
    observation = Observation()
    output = Source(make_unique_path(spark, "forwarded"))
    output.land(
        metering.tap(read_dataset(spark, data_dir, "order_messages"), observation)
    )
    return output.read(spark).selectExpr(
        *(
            f"{observation.get[name]}L AS {name}"
            for name in ("messages", "total_rows", "total_bytes")
        ),
        "count(*) AS forwarded_messages",
        f"coalesce(sum({csv.byte_count('body')}), 0L) AS forwarded_bytes",
    )
