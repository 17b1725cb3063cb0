"""Reduce change logs to the current state of each row.

A change is a full row image with its source position, `(msg_seq, row_pos)`, and a `_deleted` flag.
The change with the highest position is kept for each key, using null-safe key equality. Arrival order
and duplicates therefore do not affect the result, and replaying any part of a log is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from rowferry.functions import cleansing, sql
from rowferry.operators.skew import key_hash

POSITION_COLS = ("msg_seq", "row_pos")
DELETED_COL = "_deleted"
STORED_COL = "_stored"
CHANGE_TYPE_COL = "_change_type"
KEY_HASH_COL = "_key_hash"
WRITE_COL = "_write"


def group_by_key(df: DataFrame, keys: Sequence[str], *extra_cols: str) -> GroupedData:
    """Group by the key columns, with their hash as the leading grouping column.

    Whole-row aggregations are sort-based, and keys often start with a near-constant client
    number. Leading with the hash, which the sort compares as an integer, halves the runtime.
    """
    return df.groupBy(key_hash(keys).alias(KEY_HASH_COL), *keys, *extra_cols)


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column] = POSITION_COLS,
) -> DataFrame:
    """Return the latest record for each key.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    latest_df = group_by_key(_pack_rows(df, keys, order_cols), keys).agg(
        F.max_by("_row", "_order").alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def get_latest_records_with_count(
    changes_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return each key's latest record and distinct change count. Counting shuffles only keys and positions."""
    counts_df = (
        changes_df.select(*POSITION_COLS, *keys)
        .distinct()
        .select(*keys, F.lit(1).alias("_count"))
    )
    combined_df = _pack_rows(changes_df, keys, POSITION_COLS).unionByName(
        counts_df, allowMissingColumns=True
    )
    latest_df = group_by_key(combined_df, keys).agg(
        F.max_by("_row", "_order").alias("_row"), F.sum("_count").alias(count_col)
    )
    return latest_df.select(*keys, "_row.*", count_col).select(
        *changes_df.columns, count_col
    )


def build_merge_on_read_query(
    base_table: str,
    log_table: str,
    columns: Iterable[str],
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> str:
    """Build a query for the latest change per key from a base table with unique keys and a log of later writes.

    The only equi-join key is `_key_hash`, so a table bucketed by it is never shuffled. Keys are compared with `<=`
    and `>=` because Spark would add an equality to the partitioning keys. On ties, the earlier write is kept.
    """

    def format_columns(names: Iterable[str], prefix: str = "") -> str:
        return ", ".join(prefix + sql.identifier(name) for name in names)

    def build_comparison(names: Sequence[str], operator: str) -> str:
        return f"struct({format_columns(names, 'old.')}) {operator} struct({format_columns(names, 'new.')})"

    key_condition = f"old.{KEY_HASH_COL} = new.{KEY_HASH_COL} AND {build_comparison(keys, '<=')} AND {build_comparison(keys, '>=')}"
    return f"""
        WITH new AS (
            SELECT {KEY_HASH_COL}, last.* FROM (
                SELECT {KEY_HASH_COL}, max_by(struct({format_columns(columns)}), struct({format_columns(order_cols)}, -{WRITE_COL})) AS last
                FROM {log_table} GROUP BY {KEY_HASH_COL}, {format_columns(keys)}))
        SELECT {format_columns(columns)} FROM {base_table} old ANTI JOIN new ON {key_condition} AND {build_comparison(order_cols, "<")}
        UNION ALL
        SELECT {format_columns(columns)} FROM new ANTI JOIN {base_table} old ON {key_condition} AND {build_comparison(order_cols, ">=")}"""


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate changes by source position. Drop unneeded columns first, since every column is shuffled."""
    packed_df = changes_df.select(
        *POSITION_COLS, _non_key_struct(changes_df, POSITION_COLS)
    )
    return (
        packed_df.dropDuplicates(list(POSITION_COLS))
        .select(*POSITION_COLS, "_row.*")
        .select(*changes_df.columns)
    )


def _pack_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    return df.select(
        *keys, _non_key_struct(df, keys), F.struct(*order_cols).alias("_order")
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    """Pack non-key columns into a struct, which an aggregate copies as one block instead of column by column."""
    return F.expr(
        f"struct({', '.join(sql.identifier(name) for name in df.columns if name not in keys)}) AS _row"
    )


def flag_deletes(df: DataFrame, operation_col: str = "iuuc_operation") -> DataFrame:
    """Convert typed row images to changes by deriving the delete flag from the operation code."""
    return df.withColumn(DELETED_COL, F.expr(cleansing.is_delete(operation_col)))


def as_upserts(df: DataFrame) -> DataFrame:
    """Mark every row as an upsert, regardless of its operation code."""
    return df.withColumn(DELETED_COL, F.lit(False))


def tag_change_type(changes_df: DataFrame) -> DataFrame:
    """Replace the delete flag with the change type that consumers expect, `UPSERT` or `DELETE`."""
    return changes_df.withColumn(
        CHANGE_TYPE_COL, F.expr(cleansing.change_type(DELETED_COL))
    ).drop(DELETED_COL)


def drop_deletes(changes_df: DataFrame) -> DataFrame:
    """Filter out deletes and drop the delete flag column."""
    return changes_df.filter(~F.col(DELETED_COL)).drop(DELETED_COL)


def union_with_stored(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Union a table's rows and its changes into one log, flagging the existing rows with `_stored`."""
    stored_upserts_df = as_upserts(stored_df).withColumn(STORED_COL, F.lit(True))
    return stored_upserts_df.unionByName(
        changes_df.withColumn(STORED_COL, F.lit(False))
    )


def apply_changes(
    stored_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to a table's rows. When positions are equal, the stored row is kept."""
    return drop_deletes(
        get_latest_records(
            union_with_stored(stored_df, changes_df), keys, [*POSITION_COLS, STORED_COL]
        )
    ).drop(STORED_COL)


def compact_log(
    log_df: DataFrame, keys: Sequence[str], is_expired: Column
) -> DataFrame:
    """Keep all distinct unexpired changes and only the latest expired change for each key.

    That change is retained even if it is a delete: without the tombstone, an older stored row would reappear.
    """
    return get_latest_records(log_df.filter(is_expired), keys).unionByName(
        deduplicate_changes(log_df.filter(~is_expired))
    )


def differing_columns(left: str, right: str, field_names: Sequence[str]) -> Column:
    """Return the names of the fields that differ between two structs, or an empty array if either struct is null."""
    diff_exprs = ", ".join(
        f"IF({left}.{name} <=> {right}.{name}, NULL, '{name}')" for name in field_names
    )
    return F.expr(
        f"IF({left} IS NULL OR {right} IS NULL, array(), array_compact(array({diff_exprs})))"
    )
