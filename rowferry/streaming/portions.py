"""Write a stream in micro-batches to a target directory that also holds its checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowferry.operators.changes import DELETED_COL
from rowferry.sinks.definition import TableDefinition
from rowferry.sinks.table import Table
from rowferry.workspace import configured

MICRO_BATCH_COLUMN = "_portion"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

MicroBatchHandler = Callable[[DataFrame, int], None]


def start(
    stream_df: DataFrame,
    target: str,
    handler: MicroBatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its ID, resuming from the target's checkpoint.

    A micro-batch is committed after the handler returns, so the last one is replayed after a crash.
    `every` is a trigger interval such as "1 minute". If omitted, the query processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _configure_state_store(stream_df.sparkSession):
        return writer.option("checkpointLocation", f"{target}/_progress").start()


def _configure_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to the RocksDB state store on a cluster, since late data is never dropped and state keeps growing."""
    if spark.conf.get(
        _STATE_STORE_PROVIDER_KEY, None
    ) or spark.sparkContext.master.startswith("local["):
        return nullcontext()
    return configured(spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)


def create_metrics_table(df: DataFrame, keys: Sequence[str], target: str) -> Table:
    """Create a table with the schema of `df` that keeps each key's row from the latest micro-batch."""
    definition = TableDefinition(
        df.dtypes,
        keys,
        keys,
        order=[MICRO_BATCH_COLUMN],
        hidden=[(MICRO_BATCH_COLUMN, "bigint")],
    )
    return Table.create(df.sparkSession, target, definition)


def upsert_metrics(
    table: Table, df: DataFrame, batch_id: int, gone: str = "false"
) -> None:
    """Upsert a micro-batch with one row per key, deleting rows that match `gone`. Replayed batches are ignored."""
    table.append(
        df.selectExpr(
            "*", f"{batch_id}L AS {MICRO_BATCH_COLUMN}", f"{gone} AS {DELETED_COL}"
        )
    )
    table.tidy()


def publish(
    agg_df: DataFrame, keys: Sequence[str], target: str, every: str | None = None
) -> StreamingQuery:
    """Materialize a streaming aggregate as a table, writing only the groups that each micro-batch changed."""
    table = create_metrics_table(agg_df, keys, target)
    return start(
        agg_df,
        target,
        lambda batch_df, batch_id: upsert_metrics(table, batch_df, batch_id),
        every,
        "update",
    )
