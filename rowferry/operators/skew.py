"""Skew-aware joins for data in which a single key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from rowferry.functions import sql
from rowferry.workspace import StagedDataFrame

BROADCAST_BYTES = 32 * 1024 * 1024
MAX_SLICES = 4096
SKETCH_GROUPS = 512

_SALT_COLUMN = "_salt"


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns."""
    return F.expr(sql.key_hash(keys))


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a hot key: four per shuffle partition, capped at `MAX_SLICES`."""
    return min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SLICES)


def group_by_input_partition(df: DataFrame) -> GroupedData:
    """Group rows by input partition for two-level sketch aggregation.

    Each scan task builds its own sketch, but the final merge receives at most `SKETCH_GROUPS` sketches.
    """
    return df.withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS).groupBy(
        "_group"
    )


def find_frequent_items(
    df: DataFrame, item: Column, most: int, max_items_tracked: int
) -> DataFrame:
    """Return the approximate top `most` values of an expression as `item` and `count`, with the `total` row count."""
    sketch = F.call_function("approx_top_k_accumulate", item, F.lit(max_items_tracked))
    sketches_df = group_by_input_partition(df).agg(
        sketch.alias("sketch"), F.count("*").alias("rows")
    )
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("total"),
    )
    return merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {most}))", "total"
    )


def find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> list[int]:
    """Return the hashes of up to `num_buckets` keys whose estimated row count exceeds the average bucket size."""
    frequent_df = find_frequent_items(df, key_hash(keys), num_buckets, 4 * num_buckets)
    return [
        row.item
        for row in frequent_df.filter(
            f"count > greatest(total / {num_buckets}, 1)"
        ).collect()
    ]


def is_hot_key(keys: Sequence[str], hot_key_hashes: Sequence[int]) -> Column:
    """Return a predicate that matches the keys found by `find_hot_key_hashes`."""
    return key_hash(keys).isin(list(hot_key_hashes)) if hot_key_hashes else F.lit(False)


def is_broadcastable(staged: StagedDataFrame) -> bool:
    """Return whether a staged DataFrame's measured size is within the broadcast threshold."""
    return staged.size <= BROADCAST_BYTES


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from `df`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{sql.identifier(key)} <=> {sql.identifier(alias)}"
        for key, alias in key_aliases.items()
    )
    return df.join(other.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def skew_aware_join(
    df: DataFrame,
    lookup: StagedDataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise, rows with hot keys are
    salted using the `spread_by` columns, and only the lookup rows for those keys are replicated per salt value.
    """
    if is_broadcastable(lookup):
        return null_safe_join(df, F.broadcast(lookup.rows), keys, how)
    num_buckets = get_slice_count(df.sparkSession)
    is_hot = is_hot_key(keys, find_hot_key_hashes(df, keys, num_buckets))
    salt = F.when(is_hot, F.pmod(F.hash(*spread_by), F.lit(num_buckets))).otherwise(0)
    exploded_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    )
    salted_df = df.withColumn(_SALT_COLUMN, salt)
    return null_safe_join(
        salted_df,
        lookup.rows.withColumn(_SALT_COLUMN, exploded_salt),
        [*keys, _SALT_COLUMN],
        how,
    ).drop(_SALT_COLUMN)
