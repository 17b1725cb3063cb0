"""Jobs that audit how changes affected the stock table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.functions import times
from rowferry.operators import history
from rowferry.operators.changes import (
    DELETED_COL,
    POSITION_COLS,
    STORED_COL,
    group_by_key,
    union_with_stored,
)
from rowferry.plans.stock import read_stock_and_changes
from rowferry.sinks.definition import MAX_STALENESS_MINUTES
from rowferry.sinks.table import Table
from rowferry.sources.datasets import STOCK_KEY, STOCK_VALUES
from rowferry.workspace import make_unique_path

COMPARISON_TIMES = (
    datetime(2024, 3, 11, tzinfo=UTC),
    datetime(2024, 3, 18, tzinfo=UTC),
)

_BEFORE_AFTER_COLUMNS = (
    "before.stock_value AS value_before",
    "after.stock_value AS value_after",
)


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each stock row to a history table, with the change that superseded it."""
    versions_df = history.build_version_history(
        *read_stock_and_changes(spark, data_dir), STOCK_KEY, "insert_ts"
    )
    return Table.save(versions_df, make_unique_path(spark, "stock_history")).read()


def stock_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each change by its actual effect on the table, with the stock value before and after."""
    effects_df = history.classify_change_effects(
        *read_stock_and_changes(spark, data_dir), STOCK_KEY, STOCK_VALUES
    )
    return effects_df.selectExpr(
        *POSITION_COLS, *STOCK_KEY, "effect", *_BEFORE_AFTER_COLUMNS
    )


def stock_net_changes(
    spark: SparkSession,
    data_dir: str,
    time_range: tuple[datetime, datetime] = COMPARISON_TIMES,
) -> DataFrame:
    """Return the net changes to the stock table between two timestamps, omitting intermediate versions."""
    net_df = history.compute_net_changes(
        *read_stock_and_changes(spark, data_dir),
        STOCK_KEY,
        STOCK_VALUES,
        "insert_ts",
        time_range,
    )
    return net_df.selectExpr(
        *STOCK_KEY, "net_change", "changed_columns", *_BEFORE_AFTER_COLUMNS
    )


def stock_apply_cycles(
    spark: SparkSession, data_dir: str, cycle_minutes: int = MAX_STALENESS_MINUTES
) -> DataFrame:
    """Count the rows inserted, replaced and deleted in each merge cycle, and the live rows after it."""
    stored_df, changes_df = read_stock_and_changes(spark, data_dir)
    columns = [*POSITION_COLS, *STOCK_KEY, "insert_ts"]
    cycle_duration = cycle_minutes * times.MINUTE
    deduplicated_df = changes_df.select(*columns, DELETED_COL).distinct()
    cycles_df = (
        history.compute_period_transitions(
            stored_df.select(*columns),
            deduplicated_df,
            STOCK_KEY,
            [],
            "insert_ts",
            cycle_duration,
        )
        .groupBy("period")
        .agg(
            F.sum("changes").alias("changes"),
            F.count("*").alias("keys_touched"),
            F.expr("count_if(before IS NULL AND after IS NOT NULL) AS inserted"),
            F.expr("count_if(before != after) AS replaced"),
            F.expr("count_if(before IS NOT NULL AND after IS NULL) AS deleted"),
        )
    )
    # An unpartitioned window is safe here: one row per cycle, about 35,000 per year regardless of log size.
    cumulative_window = Window.orderBy("period").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        cycles_df.withColumn(
            "live_rows", F.expr("sum(inserted - deleted)").over(cumulative_window)
        )
        .filter("period IS NOT NULL")
        .selectExpr(
            f"{times.period_start('period', cycle_duration)} AS cycle_start",
            "* EXCEPT (period)",
        )
    )


def stock_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each warehouse's end-of-day stock balance for every day with changes.

    Balances are running totals of daily deltas, which avoids materializing a snapshot per day.
    """
    stored_df, changes_df = read_stock_and_changes(spark, data_dir)
    metric_templates = {
        "live_rows": "int({row} IS NOT NULL)",
        "total_value": "coalesce({row}.stock_value, 0)",
        "negative_rows": "int(({row}.quantity < 0) IS TRUE)",
    }
    delta_exprs = (
        F.expr(
            f"sum({template.format(row='after')} - {template.format(row='before')}) AS {name}"
        )
        for name, template in metric_templates.items()
    )
    transitions_df = history.compute_period_transitions(
        stored_df,
        changes_df,
        STOCK_KEY,
        ["quantity", "stock_value"],
        "insert_ts",
        times.DAY,
    )
    warehouse_window = Window.partitionBy("warehouse").orderBy("period")
    change_days = changes_df.selectExpr(
        f"collect_set({times.period_index('insert_ts', times.DAY)})"
    ).scalar()
    forward_fill_days = (
        "filter(days, day -> (day < period OR day >= next_period) IS NOT TRUE)"
    )
    return (
        transitions_df.groupBy("warehouse", "period")
        .agg(*delta_exprs)
        .withColumns(
            {name: F.sum(name).over(warehouse_window) for name in metric_templates}
        )
        .withColumns(
            {
                "next_period": F.lead("period").over(warehouse_window),
                "days": change_days,
            }
        )
        .withColumn("day", F.explode(F.expr(forward_fill_days)))
        .filter("live_rows > 0")
        .selectExpr(
            "date_from_unix_date(int(day)) AS balance_day",
            "warehouse",
            "live_rows",
            "CAST(total_value AS decimal(25, 2)) AS total_value",
            "negative_rows",
        )
    )


def arrival_order_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stock keys that end up incorrect when a writer applies changes in arrival order.

    When an older change arrives last, the target may be missing the row (`lost`), contain a deleted row
    (`restored`) or have stale values (`outdated`). Repair these rows when migrating from such a writer.
    """
    after_image = F.when(~F.col(DELETED_COL), F.struct(*STOCK_VALUES))
    arrival_order = F.struct(
        ~F.col(STORED_COL),
        F.when(~F.col(STORED_COL), F.col("insert_ts")),
        *POSITION_COLS,
    )
    error_expr = "CASE WHEN held IS NULL THEN 'lost' WHEN due IS NULL THEN 'restored' ELSE 'outdated' END AS error"
    return (
        group_by_key(
            union_with_stored(*read_stock_and_changes(spark, data_dir)), STOCK_KEY
        )
        .agg(
            F.max_by(after_image, F.struct(*POSITION_COLS, STORED_COL)).alias("due"),
            F.max_by(after_image, arrival_order).alias("held"),
        )
        .filter("NOT due <=> held")
        .selectExpr(
            *STOCK_KEY,
            error_expr,
            "due.stock_value AS due_value",
            "held.stock_value AS held_value",
        )
    )
