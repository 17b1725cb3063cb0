"""Batch jobs for a single feed of any layout: replication, initial load, resync and repair."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import sql
from rowferry.operators import envelope, records
from rowferry.operators.changes import (
    DELETED_COL,
    POSITION_COLS,
    get_latest_records,
    drop_deletes,
    tag_change_type,
)
from rowferry.operators.delivery import with_load_end
from rowferry.operators.layout import Layout, infer_base_layout
from rowferry.operators.skew import skew_aware_join
from rowferry.options import Options
from rowferry.sinks.definition import TableDefinition
from rowferry.sinks.quarantine import (
    REJECT_COLUMN_NAMES,
    deliver,
    get_quarantine_table,
    quarantine_rejects,
)
from rowferry.sinks.replica import (
    IS_CHANGE_COLUMN,
    Replica,
    save_layout,
    load_or_infer_layout,
)
from rowferry.sinks.table import Table
from rowferry.sources.datasets import Source
from rowferry.workspace import run_concurrently, stage


def replicate(
    spark: SparkSession,
    source: Source,
    target: str,
    options: Options = Options(),
    processed_at: datetime | None = None,
    strict: bool = False,
) -> Replica:
    """Replicate a feed into a typed table, creating the table from the feed's layout if it does not exist.

    Feeds with a primary key and an operation column are merged; all others are appended. Invalid records go
    to the target's quarantine table, or fail the job if `strict` is set. Messages may arrive out of order,
    across multiple runs, and more than once.
    """
    replica = Replica.prepare(spark, source, target, options)
    replica.apply(source.read(spark), processed_at, strict)
    replica.tidy()
    return replica


def load_initial(
    spark: SparkSession, source: Source, target: str, options: Options = Options()
) -> Replica:
    """Replicate only the messages before each run's last end marker, clustering the rows by key."""
    messages_df = source.read(spark)
    replica = Replica.prepare(spark, source, target, options)
    markers_df = replica.layout.identify(messages_df).filter(envelope.IS_MARKER)
    initial_load_df = with_load_end(messages_df, markers_df, ["run_id"]).filter(
        "msg_seq < load_end.msg_seq"
    )
    replica.apply(initial_load_df.drop("load_end"))
    replica.tidy()
    return replica


def append_change_log(
    spark: SparkSession, source: Source, target: str, options: Options = Options()
) -> Table:
    """Append a feed's changes, typed and tagged but not merged, to a change-log table."""
    messages_df = source.read(spark)
    layout = load_or_infer_layout(spark, source, target, options)
    validated_df = records.with_reject_struct(
        records.judge(messages_df, layout), REJECT_COLUMN_NAMES
    )
    tagged_df = tag_change_type(
        records.to_typed_changes(
            validated_df, layout, carry=[records.REJECT_STRUCT_COLUMN]
        )
    )
    change_log = Table.create(
        spark,
        target,
        TableDefinition(tagged_df.drop(records.REJECT_STRUCT_COLUMN).dtypes),
    )
    save_layout(change_log, layout, options)
    deliver(
        change_log.unseen(tagged_df, messages_df),
        change_log,
        get_quarantine_table(spark, target),
    )
    return change_log


def decode_changes(
    messages_df: DataFrame, layout: Layout, *passthrough_cols: str
) -> DataFrame:
    """Decode messages into typed changes, keeping duplicates for the caller to deduplicate by key."""
    return records.select_valid_changes(
        records.judge(messages_df, layout, distinct=False),
        layout,
        carry=passthrough_cols,
    )


def get_latest_changes(
    messages_df: DataFrame, options: Options, *columns: str
) -> DataFrame:
    """Return the key, position and selected columns of the latest change per key, without writing a table."""
    layout = infer_base_layout(messages_df, options)
    key_cols = [name.lower() for name in layout.merge_key]
    changes_df = records.lowercase_column_names(decode_changes(messages_df, layout))
    return get_latest_records(
        changes_df.select(*key_cols, *POSITION_COLS, *columns, DELETED_COL), key_cols
    )


def get_load_start_seq(reload_df: DataFrame) -> int | None:
    """Return the first `msg_seq` of a full load."""
    return reload_df.agg(F.min("msg_seq")).first()[0]


def resync(
    spark: SparkSession,
    source: Source,
    reload_source: Source,
    target: str,
    options: Options = Options(),
) -> DataFrame:
    """Atomically replace a drifted replica with a full reload plus the changes since the reload started.

    A change takes precedence over a reloaded row even at a lower position, because the reload may have read
    the row before the change and sent it after. The table stores the reload's start position and ignores older
    changes from then on, so replication can resume from the same source. Returns its rows with their `_origin`.
    """
    reload_df = reload_source.read(spark)
    start_seq = get_load_start_seq(reload_df)
    replica = Replica.prepare(spark, reload_source, target, options)
    layout, table = replica.layout, replica.table
    incremental_df = source.read(spark).filter(F.col("msg_seq") >= start_seq)

    def validate_and_stage(messages_df: DataFrame, quarantine: Table) -> DataFrame:
        staged_df = stage(
            replica.net_outcomes(records.judge(messages_df, layout, distinct=False))
        ).rows
        quarantine_rejects(
            staged_df.filter(f"{records.REJECT_STRUCT_COLUMN} IS NOT NULL").select(
                f"{records.REJECT_STRUCT_COLUMN}.*"
            ),
            quarantine,
        )
        return staged_df.filter(f"{records.REJECT_STRUCT_COLUMN} IS NULL")

    inputs = [
        (reload_df, get_quarantine_table(spark, f"{target}/_reload")),
        (incremental_df, replica.quarantine),
    ]
    snapshot_df, changes_df = run_concurrently(
        spark, [partial(validate_and_stage, *args) for args in inputs]
    )
    combined_df = snapshot_df.withColumn(IS_CHANGE_COLUMN, F.lit(False)).union(
        changes_df
    )
    table.replace(
        get_latest_records(combined_df, layout.merge_key, table.definition.order),
        since=start_seq,
    )
    columns = (sql.identifier(name) for name, _ in table.definition.columns)
    return drop_deletes(table.folded()).selectExpr(
        *columns, f"IF({IS_CHANGE_COLUMN}, 'change', 'reload') AS _origin"
    )


def replay_repaired(
    replica: Replica, repairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Repair quarantined records and merge those that now pass validation, at their original positions.

    `repairs` maps a source field name to a regex pattern and its replacement. A repaired record never
    overwrites a newer one, and is removed from quarantine only after it is merged into the table. Returns the
    repaired changes, with `takes_effect` set on those that are now the latest for their key.
    """
    layout = replica.layout
    table = replica.table
    quarantine = replica.quarantine
    quarantined_df = quarantine.read().filter("reason = 'value'")
    candidates_df = quarantined_df.select(
        *POSITION_COLS, "record", F.lit(envelope.DATA).alias("message_class")
    )
    when_clauses = " ".join(
        f"WHEN {layout.place(name)} THEN regexp_replace(value, {sql.text(pattern)}, {sql.text(replacement)})"
        for name, (pattern, replacement) in repairs.items()
    )
    repaired_values = F.expr(
        f"transform({layout.values()}, (value, place) -> CASE place {when_clauses} ELSE value END)"
    )
    repaired_df = envelope.with_pushdown_barrier(
        candidates_df, "values", repaired_values
    )
    staged_changes = stage(
        records.select_valid_changes(
            records.validate_records(repaired_df, layout),
            layout,
            [f"true AS {IS_CHANGE_COLUMN}"],
        )
    )
    if staged_changes.size:
        table.merge(staged_changes.rows)
        replayed_df = skew_aware_join(
            quarantined_df,
            staged_changes.select(*POSITION_COLS),
            POSITION_COLS,
            POSITION_COLS,
            "left_semi",
        )
        quarantine.append(replayed_df.withColumn(DELETED_COL, F.lit(True)))
    staged_keys = stage(staged_changes.rows.select(*layout.merge_key).distinct())
    latest_positions_df = table.state_of(staged_keys).select(
        *POSITION_COLS, F.lit(True).alias("takes_effect")
    )
    changes_df = staged_changes.rows.select(
        *POSITION_COLS, *(name for name, _ in layout.columns)
    )
    return changes_df.join(latest_positions_df, list(POSITION_COLS), "left").fillna(
        {"takes_effect": False}
    )
