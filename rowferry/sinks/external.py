"""Register Parquet directories as external tables and views in the Spark catalog. Dropping them deletes no files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.files import Folder
from rowferry.functions import sql
from rowferry.operators.changes import KEY_HASH_COL, WRITE_COL

MAX_BUCKETS = 100_000

_LOCATION = "replica_location"
_SOURCES = "replica_sources"
_FORMER_SOURCES = "replica_former_sources"


@dataclass(frozen=True)
class ParquetFolder:
    """A Parquet directory, optionally bucketed by `_key_hash` or partitioned by `_write`."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    buckets: int = 0

    def write(self, df: DataFrame, order: Sequence[str]) -> None:
        """Write `df` to a new directory, with one file per bucket sorted by `order`. Unbucketed data is written as is."""
        if not self.buckets:
            df.write.parquet(self.path)
            return
        writer = df.repartition(self.buckets, KEY_HASH_COL).write.bucketBy(
            self.buckets, KEY_HASH_COL
        )
        with self._passing_name() as temp_table:
            (writer.sortBy(*order) if order else writer).saveAsTable(
                temp_table, "parquet", path=self._location
            )

    def read(self) -> DataFrame:
        """Read through a temporary table, since Spark only gets bucketing metadata from the catalog."""
        with self._passing_name() as temp_table:
            self.register(temp_table)
            return self.spark.table(temp_table)

    def register(self, table_name: str) -> None:
        """Create the external table if it does not exist and add any missing partitions."""
        layout_clause = (
            f"CLUSTERED BY ({KEY_HASH_COL}) INTO {self.buckets} BUCKETS"
            if self.buckets
            else ""
        )
        layout_clause += (
            f" PARTITIONED BY ({WRITE_COL})" if WRITE_COL in self.columns else ""
        )
        schema_ddl = sql.schema(self.columns)
        location = sql.text(self._location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet {layout_clause} LOCATION {location}"
        )
        if WRITE_COL in self.columns and (
            write_count := Folder(self.spark, self.path).count()
        ):
            partition_specs = " ".join(
                f"PARTITION ({WRITE_COL} = {i + 1})" for i in range(write_count)
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )

    @property
    def _location(self) -> str:
        return Folder(self.spark, self.path).qualified

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        temp_table = f"rowferry_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def bucket_file_pattern(hashes_df: DataFrame, buckets: int) -> str:
    """Return a glob pattern matching the bucket files for the given `_key_hash` values."""
    bucket_ids = (
        hashes_df.select(F.pmod(F.hash(hashes_df[0]), F.lit(buckets)))
        .distinct()
        .collect()
    )
    return (
        "*"
        if len(bucket_ids) == buckets
        else f"*_{{{','.join(f'{bucket_id:05}' for (bucket_id,) in bucket_ids)}}}.*"
    )


def get_view_properties(spark: SparkSession, view_name: str) -> dict[str, str]:
    """Return the view's `TBLPROPERTIES`, or an empty dict if it does not exist."""
    return (
        dict(spark.sql(f"SHOW TBLPROPERTIES {view_name}").collect())
        if spark.catalog.tableExists(view_name)
        else {}
    )


def is_view_name_available(spark: SparkSession, view_name: str) -> bool:
    """Return whether the name is unused or belongs to a view created by `create_view`."""
    return not spark.catalog.tableExists(view_name) or _LOCATION in get_view_properties(
        spark, view_name
    )


def is_view_of_location(spark: SparkSession, view_name: str, location: str) -> bool:
    """Return whether `view_name` is registered as a view of the table at `location`."""
    return get_view_properties(spark, view_name).get(_LOCATION) == location


def create_view(
    view_name: str,
    query: str,
    sources: Mapping[str, ParquetFolder],
    location: str,
    properties: Mapping[str, str],
) -> None:
    """Create or replace `database.view` from a query with one placeholder per source.

    Source table names are derived from their paths, so the view switches directories atomically and no session
    reuses a stale cached file listing. The previous sources are kept until the next switch so that running
    queries can finish.
    """
    spark = next(iter(sources.values())).spark
    database, view = view_name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    source_tables = {}
    for alias, source in sources.items():
        source_tables[alias] = (
            f"{database}.`_{view.strip('`')}_{alias}_{uuid.uuid5(uuid.NAMESPACE_URL, source.path).hex[:12]}`"
        )
        source.register(source_tables[alias])
    old_properties = get_view_properties(spark, view_name)
    new_sources = " ".join(source_tables.values())
    if old_properties.get(_SOURCES) == new_sources:
        return
    new_properties = {
        **properties,
        _LOCATION: location,
        _SOURCES: new_sources,
        _FORMER_SOURCES: old_properties.get(_SOURCES, ""),
    }
    properties_sql = ", ".join(
        f"{sql.text(key)} = {sql.text(value)}" for key, value in new_properties.items()
    )
    if old_properties:
        spark.sql(f"ALTER VIEW {view_name} AS {query.format(**source_tables)}")
        spark.sql(f"ALTER VIEW {view_name} SET TBLPROPERTIES ({properties_sql})")
    else:
        spark.sql(
            f"CREATE VIEW {view_name} TBLPROPERTIES ({properties_sql}) AS {query.format(**source_tables)}"
        )
    for stale_table in set(old_properties.get(_FORMER_SOURCES, "").split()) - set(
        source_tables.values()
    ):
        spark.sql(f"DROP TABLE IF EXISTS {stale_table}")
