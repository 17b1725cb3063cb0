"""Jobs that maintain the typed stock table: change log merges, bounded-staleness reads and clustering."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.files import Folder
from rowferry.functions.numbers import cents_after_float32
from rowferry.operators import changes as change_log
from rowferry.operators.changes import (
    POSITION_COLS,
    as_upserts,
    flag_deletes,
    get_latest_records,
    drop_deletes,
)
from rowferry.sinks.definition import MAX_STALENESS_MINUTES, TableDefinition
from rowferry.sinks.table import Table
from rowferry.sources.datasets import (
    STOCK_KEY,
    STOCK_VALUES,
    get_dataset_source,
    read_dataset,
)
from rowferry.workspace import configured, make_unique_path

MAX_STALENESS = timedelta(minutes=MAX_STALENESS_MINUTES)
RETENTION_CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)
TARGET_FILE_BYTES = 128 * 1024 * 1024
MIN_FILES = 8


def read_stock_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stock snapshot and the log of subsequent changes, with deletes flagged."""
    return read_dataset(spark, data_dir, "stock_replica"), flag_deletes(
        read_dataset(spark, data_dir, "stock_changes")
    )


def initialize_table(
    snapshot: DataFrame, keys: Sequence[str], target_path: str
) -> Table:
    """Return a merge target table, loading the snapshot into it if the table is new."""
    table = Table.create(
        snapshot.sparkSession, target_path, TableDefinition(snapshot.dtypes, keys, keys)
    )
    if table.is_new():
        table.replace(get_latest_records(as_upserts(snapshot), keys))
    return table


def read_at(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    applied_at: datetime,
    now: datetime,
    max_staleness: timedelta = MAX_STALENESS,
) -> DataFrame:
    """Return the rows visible at `now` in a table whose changes were last applied at `applied_at`.

    Within `max_staleness`, the snapshot is served without reading the change log. Otherwise, changes
    received by `now` are merged on read. The `served_from` column records which path was taken.
    """
    if now - applied_at <= max_staleness:
        df = get_latest_records(snapshot, keys)
        served_from = "stored"
    else:
        received_changes = changes.filter(F.col("insert_ts") <= now)
        df = change_log.apply_changes(snapshot, received_changes, keys)
        served_from = "merged"
    return df.select(
        F.lit(now).alias("read_at"), F.lit(served_from).alias("served_from"), "*"
    )


def write_clustered(
    df: DataFrame, keys: Sequence[str], target_path: str, num_partitions: int
) -> DataFrame:
    """Write files range-partitioned by the clustering columns and read them back with a `file_no` column.

    Range boundaries are sampled, so a heavily skewed key can be the only boundary. If that key is also the
    maximum, all rows would end up in one partition, so the maximum key is always written to a separate file.
    """
    spark = df.sparkSession
    table = Table.create(
        spark, target_path, TableDefinition(df.dtypes, primary_key=keys)
    )
    cluster_cols = table.definition.cluster_columns
    min_key, max_key = df.agg(
        F.min(F.struct(*cluster_cols)), F.max(F.struct(*cluster_cols))
    ).first()
    if min_key == max_key:
        partitioned = df.repartition(1)
    else:
        is_max_key = reduce(
            and_, (F.col(name).eqNullSafe(max_key[name]) for name in cluster_cols)
        )
        non_max_rows = df.filter(~is_max_key).repartitionByRange(
            num_partitions, *cluster_cols
        )
        partitioned = non_max_rows.union(df.filter(is_max_key).repartition(1))
    with configured(spark, "spark.sql.files.maxRecordsPerFile", "0"):
        table.replace(table.clustered(partitioned))
    written = table.folded()
    part_no = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    # Only the last range partition can be empty. Cap the file number to close the gap this leaves.
    return written.withColumn(
        "file_no", F.least(part_no, F.lit(len(written.inputFiles()) - 1))
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each stock key, with its change type and the key's change count."""
    changes = read_dataset(spark, data_dir, "stock_changes")
    latest = change_log.tag_change_type(
        flag_deletes(
            change_log.get_latest_records_with_count(changes, STOCK_KEY, "change_count")
        )
    )
    return latest.select(*changes.columns, change_log.CHANGE_TYPE_COL, "change_count")


def apply_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge upserts and deletes from the change log into a table initialized from the stock snapshot."""
    snapshot, changes = read_stock_and_changes(spark, data_dir)
    table = initialize_table(snapshot, STOCK_KEY, make_unique_path(spark, "stock"))
    table.merge(changes)
    return table.read()


def read_within_staleness(
    spark: SparkSession,
    data_dir: str,
    delays: Sequence[timedelta] = (timedelta(minutes=15), timedelta(hours=24)),
    max_staleness: timedelta = MAX_STALENESS,
) -> DataFrame:
    """Read the stock table at each delay after its last merge, enforcing `max_staleness`."""
    snapshot, changes = read_stock_and_changes(spark, data_dir)
    applied_at_micros = snapshot.agg(F.unix_micros(F.max("insert_ts"))).first()[0]
    applied_at = datetime.fromtimestamp(0, UTC) + timedelta(
        microseconds=applied_at_micros or 0
    )
    reads = (
        read_at(
            snapshot, changes, STOCK_KEY, applied_at, applied_at + delay, max_staleness
        )
        for delay in delays
    )
    return reduce(lambda acc, df: acc.union(df), reads)


def write_clustered_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stock snapshot by its first four key columns so that a key lookup reads only one file."""
    source = get_dataset_source(data_dir, "stock_replica")
    num_partitions = max(
        MIN_FILES, math.ceil(Folder(spark, source.path).size() / TARGET_FILE_BYTES)
    )
    return write_clustered(
        source.read(spark), STOCK_KEY, make_unique_path(spark, "stock"), num_partitions
    )


def compact_stock_log(
    spark: SparkSession, data_dir: str, retention_cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Compact the stock change log, dropping superseded changes older than the retention cutoff.

    The source log is not modified, and the compacted log is written atomically.
    """
    changes = read_dataset(spark, data_dir, "stock_changes")
    compacted = change_log.compact_log(
        changes, STOCK_KEY, F.col("insert_ts") < retention_cutoff
    )
    return Table.save(compacted, make_unique_path(spark, "stock_log")).read()


def replica_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the stock table, which does not enforce uniqueness."""
    snapshot = read_dataset(spark, data_dir, "stock_replica")
    versions = snapshot.groupBy(
        *POSITION_COLS, *STOCK_KEY, F.struct(*STOCK_VALUES).alias("values")
    ).count()
    return (
        change_log.group_by_key(versions, STOCK_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.max("msg_seq").alias("keep_seq"),
            F.max_by("row_pos", F.struct(*POSITION_COLS)).alias("keep_pos"),
            (F.min("values") != F.max("values")).alias("conflicting"),
        )
        .filter("row_count > 1")
        .drop(change_log.KEY_HASH_COL)
    )


def wire_float_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision loss per warehouse from serializing stock values as 32-bit floats."""
    upserts = drop_deletes(
        flag_deletes(read_dataset(spark, data_dir, "stock_changes"))
    ).filter("stock_value IS NOT NULL")
    stock_values = upserts.select(*POSITION_COLS, "warehouse", "stock_value").distinct()
    error_cents = f"{cents_after_float32('stock_value')} - bigint(stock_value * 100)"
    return (
        stock_values.selectExpr(
            "warehouse", f"CAST(({error_cents}) * 0.01 AS decimal(17, 2)) AS error"
        )
        .groupBy("warehouse")
        .agg(
            F.count("*").alias("value_count"),
            F.expr("count_if(error != 0) AS altered_count"),
            F.max(F.abs("error")).alias("max_abs_error"),
            F.sum("error").alias("net_error"),
        )
    )
