"""Materialized views over replicas, maintained incrementally by recomputing only what a micro-batch affects.

Spark's built-in streaming aggregations and joins do not support retractions, which updates and deletes require.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowferry.operators.changes import (
    DELETED_COL,
    POSITION_COLS,
    STORED_COL,
    group_by_key,
    flag_deletes,
    get_latest_records,
    drop_deletes,
)
from rowferry.operators.records import judge, lowercase_column_names
from rowferry.operators.skew import null_safe_join
from rowferry.plans.orders import ORDER_KEY, ORDER_OPTIONS
from rowferry.plans.stock import initialize_table
from rowferry.plans.units import UNIT_KEY, UNIT_OPTIONS
from rowferry.sinks.definition import TableDefinition
from rowferry.sinks.quarantine import delivering
from rowferry.sinks.replica import Replica
from rowferry.sinks.table import Table
from rowferry.sources.datasets import STOCK_KEY, Source, read_dataset
from rowferry.sources.replay import replay_dataset
from rowferry.streaming import portions
from rowferry.workspace import (
    StagedDataFrame,
    measure,
    make_unique_path,
    run_concurrently,
    staged_briefly,
)

_INITIAL_BATCH_ID = -1
_ITEM_COLUMNS = (*ORDER_KEY, "tu_num", "item", "_ns_amount")


@dataclass(frozen=True)
class TotalsSpec:
    """A row count (`live_rows`) and column `sums`, grouped by `by`, over a table with primary key `keys`."""

    keys: Sequence[str]
    by: Sequence[str]
    sums: Mapping[str, str]

    @property
    def values(self) -> list[str]:
        """The columns to store, in addition to key and position, so that a row can be retracted later."""
        return [
            name
            for name in dict.fromkeys([*self.by, *self.sums.values()])
            if name not in self.keys
        ]

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the totals from a DataFrame of non-deleted rows."""
        return self._summed(
            df.selectExpr("struct(*) AS row").selectExpr(
                f"inline(array({self._share('row', '+')}))"
            )
        )

    def updated(
        self, totals_df: DataFrame, stored_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Return new totals for the groups affected by `changes_df`, given each key's latest row in `stored_df`."""
        combined_df = stored_df.select(
            *changes_df.columns, F.lit(True).alias(STORED_COL)
        ).union(changes_df.select("*", F.lit(False)))
        value_columns = ", ".join(dict.fromkeys([*self.by, *self.sums.values()]))
        row_expr = (
            f"struct(msg_seq, row_pos, {STORED_COL}, {DELETED_COL}, {value_columns})"
        )
        deltas_expr = f"""inline(array_compact(array(
            IF(NOT old.{DELETED_COL}, {self._share("old", "-")}, NULL),
            IF(NOT new.{DELETED_COL}, {self._share("new", "+")}, NULL))))"""
        deltas_df = (
            group_by_key(combined_df, self.keys)
            .agg(
                F.expr(f"max(IF({STORED_COL}, {row_expr}, NULL)) AS old"),
                F.expr(f"max({row_expr}) AS new"),
            )
            .filter(f"NOT new.{STORED_COL}")
            .selectExpr(deltas_expr, "1L AS touched")
        )
        updated_df = self._summed(
            deltas_df.unionByName(totals_df, allowMissingColumns=True), "touched"
        ).filter("touched > 0")
        return updated_df.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in totals_df.dtypes)
        )

    def _share(self, struct_column: str, sign: str) -> str:
        group_fields = ", ".join(f"{struct_column}.{name}" for name in self.by)
        signed_amounts = ", ".join(
            f"{sign}coalesce({struct_column}.{column}, 0) AS {name}"
            for name, column in self.sums.items()
        )
        return f"struct({group_fields}, {sign}1L AS live_rows, {signed_amounts})"

    def _summed(self, deltas_df: DataFrame, *extra_columns: str) -> DataFrame:
        sum_columns = ["live_rows", *self.sums, *extra_columns]
        return deltas_df.groupBy(*self.by).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )


STOCK_TOTALS = TotalsSpec(
    STOCK_KEY,
    ("warehouse", "uom"),
    {"total_quantity": "quantity", "total_value": "stock_value"},
)


def maintain_totals(
    snapshot_df: DataFrame,
    changes_df: DataFrame,
    spec: TotalsSpec,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table's totals incrementally by retracting each changed key's old row and adding its new one.

    The totals are written before their source rows. After a crash between the two writes, the replayed
    micro-batch's totals are ignored because they have the same batch ID as those of the first attempt.
    """
    columns = [*POSITION_COLS, *spec.keys, *spec.values]
    state_table = initialize_table(
        snapshot_df.select(*columns), spec.keys, f"{target}/_rows"
    )
    initial_totals_df = spec.of(state_table.read())
    totals_table = portions.create_metrics_table(initial_totals_df, spec.by, target)
    if totals_table.is_new():
        portions.upsert_metrics(totals_table, initial_totals_df, _INITIAL_BATCH_ID)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged_briefly(
            get_latest_records(batch_df.select(*columns, DELETED_COL), spec.keys)
        ) as staged:
            stored_df = state_table.state_of(staged.select(*spec.keys), *spec.values)
            portions.upsert_metrics(
                totals_table,
                spec.updated(totals_table.read(), stored_df, staged.rows),
                batch_id,
                "live_rows = 0",
            )
            state_table.append(staged.rows)
        state_table.tidy()

    return portions.start(changes_df, target, process_batch, every)


def maintain_order_view(
    spark: SparkSession,
    order_source: Source,
    unit_source: Source,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a view over both feeds with one row per order and aggregates of its transport-unit items.

    A single query replicates both feeds under the target, so they share a checkpoint. A third table indexes
    the items by order. In all three tables, a micro-batch reads only the buckets of the affected keys.

    The units table is written last because it is used to look up a changed item's previous order. This way,
    a micro-batch replayed after a crash repeats the same steps.
    """
    prepare_tasks = [
        partial(
            Replica.prepare, spark, order_source, f"{target}/_orders", ORDER_OPTIONS
        ),
        partial(Replica.prepare, spark, unit_source, f"{target}/_units", UNIT_OPTIONS),
    ]
    orders, units = run_concurrently(spark, prepare_tasks)
    empty_items_df = (
        lowercase_column_names(units.table.pending())
        .select(*_ITEM_COLUMNS, *POSITION_COLS)
        .limit(0)
    )
    definition = TableDefinition(
        empty_items_df.dtypes, merge_key=_ITEM_COLUMNS[:-1], lookup_key=ORDER_KEY
    )
    items = Table.create(spark, f"{target}/_items", definition)
    empty_view_df = _build_view_rows(
        orders.table, items, StagedDataFrame(empty_items_df, 0).select(*ORDER_KEY)
    )
    view = portions.create_metrics_table(empty_view_df.drop("gone"), ORDER_KEY, target)

    def stage_changes(
        replica: Replica, messages_df: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        outcomes = replica.net_outcomes(
            judge(messages_df, replica.layout, distinct=False)
        )
        return delivering(outcomes, replica.table, replica.quarantine)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            unit_changes_df = stack.enter_context(
                stage_changes(units, batch_df.filter("NOT is_order"))
            )
            item_changes_df = stack.enter_context(
                staged_briefly(
                    _build_item_membership_changes(
                        units.table, lowercase_column_names(unit_changes_df)
                    )
                )
            ).rows
            items.append(item_changes_df)
            with stage_changes(orders, batch_df.filter("is_order")) as order_changes_df:
                keys_df = (
                    lowercase_column_names(order_changes_df)
                    .select(*ORDER_KEY)
                    .union(item_changes_df.select(*ORDER_KEY))
                )
                affected_keys = stack.enter_context(staged_briefly(keys_df.distinct()))
            portions.upsert_metrics(
                view,
                _build_view_rows(orders.table, items, affected_keys),
                batch_id,
                gone="gone",
            )
        for table in (orders, units, items):
            table.tidy()

    order_messages_df = order_source.stream(spark).withColumn("is_order", F.lit(True))
    unit_messages_df = unit_source.stream(spark).withColumn("is_order", F.lit(False))
    return portions.start(
        order_messages_df.union(unit_messages_df), target, process_batch, every
    )


def _build_item_membership_changes(units: Table, changes_df: DataFrame) -> DataFrame:
    """Return each change newer than the stored item, plus a tombstone under its previous order if the item moved."""
    stored_df = lowercase_column_names(
        units.state_of(measure(changes_df.select(*UNIT_KEY)), "ORDER_ID")
    )
    previous_df = stored_df.selectExpr(
        *UNIT_KEY,
        "order_id AS former_order",
        "struct(msg_seq, row_pos) AS former_position",
    )
    newer_df = null_safe_join(changes_df, previous_df, UNIT_KEY, "left").filter(
        "former_position IS NULL OR former_position < struct(msg_seq, row_pos)"
    )
    membership_expr = f"""inline(array(
        struct(order_id, {DELETED_COL}),
        struct(nullif(former_order, order_id) AS order_id, true AS {DELETED_COL})))"""
    return newer_df.selectExpr(
        *UNIT_KEY, "_ns_amount", *POSITION_COLS, membership_expr
    ).filter("order_id IS NOT NULL")


def _build_view_rows(
    orders: Table, items: Table, affected_keys: StagedDataFrame
) -> DataFrame:
    """Build the view row for each affected order, flagging deleted orders in the `gone` column."""
    headers_df = lowercase_column_names(
        orders.state_of(affected_keys, "STATUS", "_NS_AMOUNT")
    ).selectExpr(*ORDER_KEY, f"struct({DELETED_COL}, status, _ns_amount) AS head")
    unit_totals_df = (
        drop_deletes(items.state_of(affected_keys, "_ns_amount"))
        .groupBy(*ORDER_KEY, "tu_num")
        .agg(F.count("*").alias("items"), F.sum("_ns_amount").alias("amount"))
    )
    return (
        group_by_key(
            headers_df.unionByName(unit_totals_df, allowMissingColumns=True), ORDER_KEY
        )
        .agg(
            F.max("head").alias("head"),
            F.expr("coalesce(sum(items), 0) AS item_count"),
            F.count("tu_num").alias("unit_count"),
            F.expr("CAST(coalesce(sum(amount), 0) AS decimal(25, 2)) AS item_amount"),
        )
        .filter("head IS NOT NULL")
        .selectExpr(
            *ORDER_KEY,
            "head.status",
            "head._ns_amount AS order_amount",
            "item_count",
            "unit_count",
            "item_amount",
            f"head.{DELETED_COL} AS gone",
        )
    )


def stock_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain stock totals per warehouse and unit of measure, retracting old values on updates and deletes."""
    target = make_unique_path(spark, "stock_totals")
    snapshot_df = read_dataset(spark, data_dir, "stock_replica")
    changes_df = flag_deletes(
        replay_dataset(spark, data_dir, "stock_changes").stream(spark)
    )
    maintain_totals(snapshot_df, changes_df, STOCK_TOTALS, target).awaitTermination()
    return Table.open(spark, target).read()


def order_unit_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a joined view of orders and their transport units from the two streaming feeds."""
    target = make_unique_path(spark, "order_view")
    replay_tasks = [
        partial(replay_dataset, spark, data_dir, name)
        for name in ("order_messages", "unit_messages")
    ]
    maintain_order_view(
        spark, *run_concurrently(spark, replay_tasks), target
    ).awaitTermination()
    return Table.open(spark, target).read()
