"""Sizing estimates from sketches, which use a single pass and fixed memory regardless of key cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import times
from rowferry.operators import delivery, routing
from rowferry.operators.catalog import MAX_CLUSTER_COLUMNS
from rowferry.operators.routing import IS_COMPLETE, LayoutRouter
from rowferry.operators.skew import find_frequent_items, key_hash
from rowferry.sources.datasets import STOCK_KEY, read_log_and_responses, read_dataset

# 2^14 registers give a standard error of 0.8 percent.
HLL_BITS = 14
HOT_KEY_SHARE = 0.0015
QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
QUANTILE_ACCURACY = 10_000


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stock keys changed per warehouse, daily and overall, for sizing merges.

    The overall row has a null `change_day` and merges the daily sketches to avoid rescanning the log.
    """
    daily_df = (
        read_dataset(spark, data_dir, "stock_changes")
        .select(
            "warehouse",
            F.expr(times.utc_day("insert_ts")).alias("day"),
            key_hash(STOCK_KEY).alias("key"),
        )
        .groupBy("warehouse", "day")
        .agg(
            F.count("*").alias("changes"),
            F.hll_sketch_agg("key", HLL_BITS).alias("keys"),
        )
    )
    return (
        daily_df.selectExpr("*", "explode(array(day, NULL)) AS change_day")
        .groupBy("warehouse", "change_day")
        .agg(
            F.sum("changes").alias("change_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find stock keys that account for an estimated `min_share` or more of all changes and would skew a merge.

    The frequent-items sketch is sized to keep each key's frequency error within a fifth of `min_share`.
    """
    keys_df = read_dataset(spark, data_dir, "stock_changes").select(*STOCK_KEY)
    top_k = int(2 / min_share)
    return (
        find_frequent_items(keys_df, F.to_json(F.struct(*STOCK_KEY)), top_k, 10 * top_k)
        .filter(F.col("count") >= F.col("total") * min_share)
        .withColumn("key", F.from_json("item", keys_df.schema))
        .selectExpr("key.*", "count AS approx_changes", "total AS total_changes")
    )


def approx_write_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's median and tail latency from message arrival to first successful write."""
    lags_df = delivery.with_write_lag(*read_log_and_responses(spark, data_dir)).filter(
        "lag IS NOT NULL"
    )
    quantiles = F.percentile_approx("lag", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return lags_df.groupBy("feed_id").agg(
        F.count("*").alias("messages"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("lag").alias("max_micros"),
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each feed's key prefixes of one to four columns.

    Low-cardinality leading columns provide little benefit for clustering.
    """
    messages_df = read_dataset(spark, data_dir, "feed_messages")
    router = LayoutRouter.as_sent(messages_df)
    prefix_hashes = (
        "transform(key, (value, place) -> xxhash64(slice(key, 1, place + 1)))"
    )
    estimates_df = (
        router.decode(messages_df)
        .filter(IS_COMPLETE)
        .selectExpr(
            "feed_id",
            f"slice({routing.key_values('values')}, 1, {MAX_CLUSTER_COLUMNS}) AS key",
        )
        .selectExpr("feed_id", f"posexplode({prefix_hashes}) AS (place, combination)")
        .groupBy("feed_id", "place")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_estimate(F.hll_sketch_agg("combination", HLL_BITS)).alias(
                "approx_values"
            ),
        )
    )
    key_columns_expr = f"posexplode(slice(key_columns.target, 1, {MAX_CLUSTER_COLUMNS})) AS (place, last_column)"
    return (
        router.layouts.filter("accepted")
        .selectExpr("feed_id", key_columns_expr)
        .join(estimates_df, ["feed_id", "place"], "left")
        .selectExpr(
            "feed_id",
            "place + 1 AS prefix_length",
            "last_column",
            "records",
            "approx_values",
        )
        .fillna(0, ["records", "approx_values"])
    )
