"""Merge-on-read target tables, stored as a Parquet snapshot plus a log of subsequent writes.

    orders/_definition.json
    orders/snapshot-2/             one row per key, bucketed by Spark
    orders/log-2/_write=1/         one partition per subsequent write

Plain Parquet has no `MERGE`, so writes append to the log and reads join the log to the snapshot. Once the table's
maximum staleness is exceeded, the two are compacted into the next snapshot. Deletes are kept as tombstones so
that an older, late-arriving upsert cannot restore a deleted key. Only one job may write to a table at a time.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, replace
from datetime import UTC, datetime
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.files import Folder
from rowferry.functions import sql
from rowferry.operators.changes import (
    DELETED_COL,
    KEY_HASH_COL,
    POSITION_COLS,
    WRITE_COL,
    get_latest_records,
    drop_deletes,
    build_merge_on_read_query,
)
from rowferry.operators.skew import key_hash, skew_aware_join
from rowferry.sinks import external
from rowferry.sinks.definition import TableDefinition, Snapshot
from rowferry.workspace import StagedDataFrame

BUCKET_BYTES, MIN_BUCKETS = 128 * 1024 * 1024, 4
# Skip compacting a large snapshot while the log is below both this fraction of its size and this number of writes.
MINOR_SHARE, MAX_WRITES = 0.1, 256

_DEFINITION = "_definition.json"
_SNAPSHOT = "_snapshot.json"
_NAME = "_published_as"


class IncompatibleTableError(ValueError):
    """Raised when an existing table does not match what a job expects. Tables are never migrated automatically."""


class Table:
    """A table with atomic merges and appends, so readers never see a partial write."""

    def __init__(
        self, spark: SparkSession, folder: Folder, definition: TableDefinition
    ):
        self.spark = spark
        self.folder = folder
        self.definition = definition
        self._seen = Snapshot()
        self._numbering = Lock()

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Table | None:
        """Return the table at `path`, or None if it does not exist."""
        folder = Folder(spark, path)
        if not folder.has(_DEFINITION):
            return None
        return cls(
            spark, folder, TableDefinition.from_json(folder.read_text(_DEFINITION))
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Return the table at `path`, or raise `FileNotFoundError` if it does not exist."""
        if table := cls.find(spark, path):
            return table
        raise FileNotFoundError(f"There is no table at {path}")

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, definition: TableDefinition
    ) -> Table:
        """Atomically create an empty table with its keys, or return the existing one if its definition matches."""
        if table := cls.find(spark, path):
            actual = json.loads(table.definition.to_json())
            expected = json.loads(definition.to_json())
            if mismatched_fields := [
                name for name in expected if actual[name] != expected[name]
            ]:
                name = mismatched_fields[0]
                raise IncompatibleTableError(
                    f"{path} has the {name} {actual[name]}, not {expected[name]}"
                )
            return table
        folder = Folder(spark, path)
        if any(not name.startswith(("_", ".")) for name in folder.names()):
            raise IncompatibleTableError(f"{path} holds files that belong to no table")
        folder.create_text(_DEFINITION, definition.to_json())
        return cls(spark, folder, definition)

    @classmethod
    def save(cls, df: DataFrame, path: str, **properties: Any) -> Table:
        """Overwrite a keyless table with `df`, creating the table if needed."""
        table = cls.create(
            df.sparkSession, path, TableDefinition(df.dtypes, properties=properties)
        )
        table.replace(df)
        return table

    @property
    def snapshot(self) -> Snapshot:
        """The latest snapshot. The directory is listed only if none is cached or the cached one no longer exists."""
        version = self._seen.number
        if not version or not self.folder.has(f"snapshot-{version}"):
            version = max(
                (
                    int(name.removeprefix("snapshot-"))
                    for name in self.folder.names("snapshot-*")
                ),
                default=0,
            )
        while version and self.folder.has(f"snapshot-{version + 1}"):
            version += 1
        if version != self._seen.number:
            self._seen = Snapshot(
                **json.loads(self.folder.read_text(f"snapshot-{version}/{_SNAPSHOT}"))
            )
        return self._seen

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self.snapshot.number and not self._writes(self.snapshot)

    def is_due(self, now: datetime) -> bool:
        """Return whether the snapshot is missing or exceeds the maximum staleness."""
        merged_at = self.snapshot.merged_at
        return (
            merged_at is None
            or now.timestamp() - merged_at > 60 * self.definition.max_staleness_minutes
        )

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the current rows. The result is isolated from later writes.

        Passing `now` allows a stale read: a snapshot within the maximum staleness is read without merging the log.
        """
        df = self.state() if now is None or self.is_due(now) else self.folded()
        return (drop_deletes(df) if self.definition.merge_key else df).selectExpr(
            *self._visible
        )

    def folded(self) -> DataFrame:
        """Return the snapshot rows, including hidden columns and tombstones."""
        return self._scan_snapshot(self.snapshot).drop(WRITE_COL)

    def pending(self) -> DataFrame:
        """Return the log rows, including superseded ones."""
        return self._scan_log(self.snapshot).drop(WRITE_COL)

    def stored(self) -> DataFrame:
        """Return the union of snapshot and log rows with their `_write` number, which is 0 for the snapshot."""
        snapshot = self.snapshot
        log_df = self._scan_log(snapshot)
        return (
            self._scan_snapshot(snapshot).union(log_df) if snapshot.number else log_df
        )

    def state(self) -> DataFrame:
        """Return the latest change per key, including tombstones. Only the log is shuffled."""
        snapshot = self.snapshot
        definition = self.definition
        if not self._writes(snapshot):
            return self._scan_snapshot(snapshot).drop(WRITE_COL)
        if not definition.merge_key:
            return self.stored().drop(WRITE_COL)
        if not snapshot.number:
            return self._reduced(self._scan_log(snapshot))
        sources = {
            "snapshot": self._snapshot_files(snapshot).read(),
            "log": self._scan_log(snapshot),
        }
        return self.spark.sql(self._merge_query(snapshot), **sources)

    def state_of(self, lookup_keys: StagedDataFrame, *columns: str) -> DataFrame:
        """Look up `columns` in the latest changes for `lookup_keys`, scanning only the matching snapshot buckets."""
        snapshot = self.snapshot
        definition = self.definition
        bucket_key = definition.bucket_key
        lookup_keys = StagedDataFrame(
            lookup_keys.rows.toDF(*bucket_key), lookup_keys.size
        )
        file_pattern = "*"
        if snapshot.buckets > 1:
            file_pattern = external.bucket_file_pattern(
                lookup_keys.rows.select(key_hash(bucket_key)), snapshot.buckets
            )
        df = self._scan_snapshot(snapshot, file_pattern).union(self._scan_log(snapshot))
        projected_df = df.select(
            *dict.fromkeys(
                [
                    *definition.merge_key,
                    *definition.order,
                    *columns,
                    DELETED_COL,
                    WRITE_COL,
                ]
            )
        )
        return self._reduced(
            skew_aware_join(
                projected_df, lookup_keys, bucket_key, definition.merge_key, "left_semi"
            )
        )

    def unseen(self, df: DataFrame, messages_df: DataFrame) -> DataFrame:
        """Filter out rows whose source message is already in the table.

        `df` must be derived from `messages_df`. Only the `msg_seq` range of those messages is read from the table.
        """
        if self.is_new():
            return df
        min_seq, max_seq = messages_df.selectExpr(
            "min(msg_seq)", "max(msg_seq)"
        ).first()
        existing_df = (
            self.stored()
            .filter(F.col("msg_seq").between(min_seq, max_seq))
            .select("msg_seq")
            .distinct()
        )
        return df.join(existing_df, "msg_seq", "left_anti")

    def merge(self, changes_df: DataFrame) -> None:
        """Apply upserts and deletes. The cost depends only on the changes, not on the table size."""
        self.append(
            get_latest_records(
                changes_df, self.definition.merge_key, self.definition.order
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append rows or change records to the log without deduplicating them."""
        with self.folder.temporary_child() as staging_path:
            self.clustered(self.checked(df)).write.parquet(f"{staging_path}/rows")
            self.adopt(f"{staging_path}/rows")

    def adopt(self, staging_path: str) -> None:
        """Atomically move a staged directory into the log. Its rows must have been validated by `checked`."""
        with self._numbering:
            snapshot = self.snapshot
            self._commit(
                staging_path,
                f"log-{snapshot.number}/{WRITE_COL}={self._writes(snapshot) + 1}",
            )

    def replace(
        self,
        df: DataFrame,
        now: datetime | None = None,
        since: int | None = None,
        buckets: int = 0,
    ) -> None:
        """Atomically overwrite the table with `df`. If the table has a merge key, `df` must have one change per key."""
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        merged_at = (now or datetime.now(UTC)).timestamp()
        snapshot = Snapshot(
            self.snapshot.number + 1,
            merged_at,
            min(buckets, external.MAX_BUCKETS),
            since,
        )
        with self.folder.temporary_child() as staging_path:
            snapshot_dir, df = replace(
                self._snapshot_files(snapshot), path=f"{staging_path}/rows"
            ), self.checked(df)
            if bucket_key := self.definition.bucket_key:
                df = df.withColumn(KEY_HASH_COL, key_hash(bucket_key))
            snapshot_dir.write(df, self.definition.cluster_columns)
            Folder(self.spark, snapshot_dir.path).create_text(
                _SNAPSHOT, json.dumps(asdict(snapshot))
            )
            self._commit(snapshot_dir.path, f"snapshot-{snapshot.number}")

    def compact(self, now: datetime | None = None) -> None:
        """Compact the current snapshot and log into a new snapshot."""
        snapshot = self.snapshot
        buckets = max(
            compute_bucket_count(sum(self._sizes(snapshot))), snapshot.buckets
        )
        df = self.state()
        if not self.definition.merge_key:
            range_columns = self.definition.cluster_columns or [
                name for name in POSITION_COLS if name in df.columns
            ]
            df = self.clustered(
                df.repartitionByRange(buckets, *range_columns)
                if range_columns
                else df.repartition(buckets)
            )
        self.replace(df, now, snapshot.since, buckets)

    def tidy(self, now: datetime | None = None) -> None:
        """Run `compact` if the time since the last snapshot, or since table creation, exceeds the maximum staleness.

        Compaction is skipped for a large snapshot with a comparatively small log.
        """
        snapshot = self.snapshot
        now = now or datetime.now(UTC)
        age_seconds = now.timestamp() - (
            snapshot.merged_at or self.folder.modified_at(_DEFINITION)
        )
        if age_seconds > 60 * self.definition.max_staleness_minutes and (
            write_count := self._writes(snapshot)
        ):
            snapshot_bytes, log_bytes = self._sizes(snapshot)
            if (
                snapshot_bytes <= BUCKET_BYTES
                or log_bytes >= MINOR_SHARE * snapshot_bytes
                or write_count >= MAX_WRITES
            ):
                self.compact(now)

    def publish(self, view_name: str) -> None:
        """Expose the current rows to SQL as `database.view`. Later writes keep the view up to date.

        Raises `IncompatibleTableError` if the name is taken by anything other than a published table.
        """
        if not external.is_view_name_available(self.spark, view_name):
            raise IncompatibleTableError(
                f"The name {view_name} belongs to someone else's table"
            )
        if not self.folder.has(_NAME):
            self.folder.create_text(_NAME, view_name)
        elif self.published_as != view_name:
            raise IncompatibleTableError(
                f"{self.folder.path} is published as {self.published_as}"
            )
        snapshot = self.snapshot
        definition = self.definition
        log_dir = external.ParquetFolder(
            self.spark, self.folder.child(f"log-{snapshot.number}"), self._log_columns
        )
        sources = {"snapshot": self._snapshot_files(snapshot), "log": log_dir}
        select_list = ", ".join(self._visible)
        if definition.merge_key:
            query = f"SELECT {select_list} FROM ({self._merge_query(snapshot)}) WHERE NOT {DELETED_COL}"
        else:
            query = f"SELECT {select_list} FROM {{snapshot}} UNION ALL SELECT {select_list} FROM {{log}}"
        external.create_view(
            view_name, query, sources, self.folder.path, definition.published_properties
        )

    @property
    def published_as(self) -> str | None:
        """The published view name, or None if the table has not been published."""
        return self.folder.read_text(_NAME) if self.folder.has(_NAME) else None

    def obsolete_folders(self) -> list[str]:
        """List superseded snapshot and log directories, oldest first, for a retention policy to remove."""
        versioned_dirs = sorted(
            (int(name.split("-")[1]), name)
            for name in self.folder.names("{snapshot,log}-*")
        )
        return [
            self.folder.child(name)
            for version, name in versioned_dirs
            if version < self.snapshot.number
        ]

    def checked(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the stored columns and any `extra_columns`, validating the stored ones against the table schema."""
        stored_columns = self.definition.stored_columns
        df = df.selectExpr(*map(sql.identifier, stored_columns), *extra_columns)
        if df.dtypes[: len(stored_columns)] != list(stored_columns.items()):
            raise IncompatibleTableError(
                f"{self.folder.path} cannot take rows with the columns {df.dtypes}"
            )
        return df

    def clustered(self, df: DataFrame, *leading_columns: str) -> DataFrame:
        """Sort within partitions by `leading_columns`, then by the table's clustering columns."""
        sort_columns = [*leading_columns, *self.definition.cluster_columns]
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    @property
    def _visible(self) -> list[str]:
        return [sql.identifier(name) for name, _ in self.definition.columns]

    @property
    def _log_columns(self) -> dict[str, str]:
        return self.definition.stored_columns | {WRITE_COL: "int"}

    def _writes(self, snapshot: Snapshot) -> int:
        return self.folder.count(f"log-{snapshot.number}")

    def _sizes(self, snapshot: Snapshot) -> list[int]:
        return [
            self.folder.size(f"{prefix}-{snapshot.number}")
            for prefix in ("snapshot", "log")
        ]

    def _snapshot_files(self, snapshot: Snapshot) -> external.ParquetFolder:
        path = self.folder.child(f"snapshot-{snapshot.number}")
        columns = self.definition.stored_columns
        if not self.definition.merge_key:
            return external.ParquetFolder(self.spark, path, columns)
        return external.ParquetFolder(
            self.spark, path, columns | {KEY_HASH_COL: "bigint"}, snapshot.buckets
        )

    def _scan_snapshot(self, snapshot: Snapshot, file_pattern: str = "*") -> DataFrame:
        paths = (
            [self.folder.child(f"snapshot-{snapshot.number}")]
            if snapshot.number
            else []
        )
        reader = self.spark.read.schema(sql.schema(self.definition.stored_columns))
        return reader.parquet(*paths, pathGlobFilter=file_pattern).withColumn(
            WRITE_COL, F.lit(0)
        )

    def _scan_log(self, snapshot: Snapshot) -> DataFrame:
        """Read the log using explicit partition paths.

        Spark treats two scans of the same directory as identical, even if files were added in between.
        """
        log_path = self.folder.child(f"log-{snapshot.number}")
        paths = [
            f"{log_path}/{WRITE_COL}={i + 1}" for i in range(self._writes(snapshot))
        ]
        reader = self.spark.read.schema(sql.schema(self._log_columns))
        df = (reader.option("basePath", log_path) if paths else reader).parquet(*paths)
        return (
            df
            if snapshot.since is None
            else df.filter(_recent_changes_predicate(snapshot))
        )

    def _merge_query(self, snapshot: Snapshot) -> str:
        definition = self.definition
        key_hash_expr = f"{sql.key_hash(definition.bucket_key)} AS {KEY_HASH_COL}"
        log_subquery = f"(SELECT *, {key_hash_expr} FROM {{log}} WHERE {_recent_changes_predicate(snapshot)})"
        return build_merge_on_read_query(
            "{snapshot}",
            log_subquery,
            definition.stored_columns,
            definition.merge_key,
            definition.order,
        )

    def _reduced(self, df: DataFrame) -> DataFrame:
        """Keep the latest change per key, breaking ties by earliest write so that replays are idempotent."""
        return get_latest_records(
            df, self.definition.merge_key, [*self.definition.order, -F.col(WRITE_COL)]
        ).drop(WRITE_COL)

    def _commit(self, staging_path: str, relative_path: str) -> None:
        self.folder.move_in(staging_path, relative_path)
        if (view_name := self.published_as) and external.is_view_of_location(
            self.spark, view_name, self.folder.path
        ):
            self.publish(view_name)


def compute_bucket_count(snapshot_bytes: int) -> int:
    """Return the number of buckets for a snapshot of the given size."""
    return max(math.ceil(snapshot_bytes / BUCKET_BYTES), MIN_BUCKETS)


def _recent_changes_predicate(snapshot: Snapshot) -> str:
    return "true" if snapshot.since is None else f"msg_seq >= {snapshot.since}L"
