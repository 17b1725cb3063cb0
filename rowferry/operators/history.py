"""Reconstruct a table's history from its stored rows and its change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions import times
from rowferry.operators.changes import (
    DELETED_COL,
    KEY_HASH_COL,
    POSITION_COLS,
    STORED_COL,
    group_by_key,
    differing_columns,
    deduplicate_changes,
    get_latest_records,
    union_with_stored,
)
from rowferry.operators.ordered import HotKeySpans


def build_version_history(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], applied_at_col: str
) -> DataFrame:
    """Return every version of every row, with the position, time and type of the change that superseded it."""
    change_log = union_with_stored(stored, changes)
    spans = HotKeySpans.measure(change_log, keys, "msg_seq")
    deduplicated = get_latest_records(
        change_log, [*POSITION_COLS, *keys], [STORED_COL]
    ).withColumn("_this", F.struct(*POSITION_COLS, applied_at_col, DELETED_COL))
    with_next = spans.with_neighbour(
        spans.assign(deduplicated), POSITION_COLS, "_this", "_next", following=True
    )
    return with_next.filter(~F.col(DELETED_COL)).selectExpr(
        *stored.columns,
        "_next.msg_seq AS next_seq",
        "_next.row_pos AS next_pos",
        f"_next.{applied_at_col} AS replaced_at",
        f"CASE _next.{DELETED_COL} WHEN true THEN 'delete' WHEN false THEN 'update' END AS ended_by",
    )


def classify_change_effects(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return each distinct change with its `effect` and the `before` and `after` images of `value_cols`.

    A change at or below its key's stored position is `stale`. The others are an `insert`, `update`,
    `unchanged`, `delete` or `delete_absent`.
    """
    columns = [*POSITION_COLS, *keys, *value_cols]
    spans = HotKeySpans.measure(changes, keys, "msg_seq")
    change_log = union_with_stored(
        spans.copy_to_all(get_latest_records(stored.select(*columns), keys)),
        spans.assign(deduplicate_changes(changes.select(*columns, DELETED_COL))),
    ).withColumn("after", F.when(~F.col(DELETED_COL), F.struct(*value_cols)))
    stored_position = F.max(F.when(F.col(STORED_COL), F.struct(*POSITION_COLS))).over(
        spans.window()
    )
    return (
        spans.with_neighbour(
            change_log, [*POSITION_COLS, STORED_COL], "after", "before"
        )
        .withColumn("stale", F.struct(*POSITION_COLS) <= stored_position)
        .filter(~F.col(STORED_COL))
        .selectExpr(
            *POSITION_COLS,
            *keys,
            """CASE
                WHEN stale THEN 'stale'
                WHEN after IS NULL THEN IF(before IS NULL, 'delete_absent', 'delete')
                WHEN before IS NULL THEN 'insert'
                ELSE IF(before = after, 'unchanged', 'update') END AS effect""",
            "IF(stale, NULL, before) AS before",
            "IF(stale, NULL, after) AS after",
        )
    )


def compute_net_changes(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    applied_at_col: str,
    time_range: tuple[datetime, datetime],
) -> DataFrame:
    """Return the keys whose `value_cols` differ between two times, with `before` and `after` images.

    Both images come from a single aggregation, which avoids building and joining two snapshots.
    """
    start, end = time_range
    change_log = union_with_stored(stored, changes.filter(F.col(applied_at_col) < end))
    row_image = F.when(~F.col(DELETED_COL), F.struct(*value_cols))
    sort_key = F.struct(*POSITION_COLS, STORED_COL)
    is_before_start = F.col(STORED_COL) | (F.col(applied_at_col) < start)
    net_change_expr = "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END"
    return (
        group_by_key(change_log, keys)
        .agg(
            F.max_by(row_image, F.when(is_before_start, sort_key)).alias("before"),
            F.max_by(row_image, sort_key).alias("after"),
        )
        .filter("NOT before <=> after")
        .select(
            *keys,
            F.expr(net_change_expr).alias("net_change"),
            differing_columns("before", "after", value_cols).alias("changed_columns"),
            "before",
            "after",
        )
    )


def compute_period_transitions(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    applied_at_col: str,
    period_micros: int,
) -> DataFrame:
    """Return the change count and the `before` and `after` images for each key and `period` with changes.

    Both images hold the position and `value_cols`, and are null while the key is absent. Stored rows
    form an initial period with a null index. Changes are aggregated per period before the window, so
    even the hottest key contributes only one row per calendar period.
    """
    change_log = union_with_stored(stored, changes).withColumn(
        "period",
        F.expr(
            f"IF({STORED_COL}, NULL, {times.period_index(applied_at_col, period_micros)})"
        ),
    )
    per_period = group_by_key(change_log, keys, "period").agg(
        F.count("*").alias("changes"),
        F.max(F.struct(*POSITION_COLS, STORED_COL, DELETED_COL, *value_cols)).alias(
            "last"
        ),
    )
    preceding_window = (
        Window.partitionBy(KEY_HASH_COL, *keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_period.withColumn("old", F.max("last").over(preceding_window))
        .withColumn("new", F.greatest("old", "last"))
        .selectExpr(
            *keys,
            "period",
            "changes",
            f"IF(old.{DELETED_COL}, NULL, old) AS before",
            f"IF(new.{DELETED_COL}, NULL, new) AS after",
        )
    )
