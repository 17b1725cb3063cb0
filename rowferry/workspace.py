"""Stage intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowferry.files import Folder
from rowferry.functions import sql

MAX_CONCURRENT_WRITES = 8
ROW_OVERHEAD_BYTES = 64


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="rowferry-")).as_uri())
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{_get_workspace_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_workspace_root(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/rowferry"


@dataclass(frozen=True)
class StagedDataFrame:
    """A file-backed DataFrame that is cheap to re-read, with its estimated size.

    Attributes:
        rows: The staged data.
        size: Estimated in-memory size in bytes, which is many times the file size.
        metrics: Additional aggregates requested by the caller.
    """

    rows: DataFrame
    size: int
    metrics: dict[str, Any] = field(default_factory=dict)

    def select(self, *columns: str) -> StagedDataFrame:
        """Select a subset of columns, keeping the original size as an upper bound."""
        return StagedDataFrame(self.rows.selectExpr(*columns), self.size)


def measure(rows: DataFrame, **metrics: Column) -> StagedDataFrame:
    """Compute the size and metrics of a DataFrame that is read directly from files."""
    metric_values = rows.agg(*_add_size_metric(rows, metrics)).first().asDict()
    return StagedDataFrame(rows, metric_values["size"], metric_values)


def stage(rows: DataFrame, **metrics: Column) -> StagedDataFrame:
    """Materialize a DataFrame, truncate its lineage and collect metrics in one write to the shared directory."""
    return _write_with_metrics(
        rows, make_unique_path(rows.sparkSession, "staged"), metrics
    )


def temporary_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary directory in shared storage, deleted on exit so that streams do not leak directories."""
    return Folder(spark, _get_workspace_root(spark)).temporary_child()


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[StagedDataFrame]:
    """Stage a DataFrame like `stage`, but in a `temporary_dir` that is deleted on exit."""
    with temporary_dir(rows.sparkSession) as temp_dir:
        yield _write_with_metrics(rows, f"{temp_dir}/rows", {})


def _write_with_metrics(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> StagedDataFrame:
    observation = Observation()
    rows.observe(observation, *_add_size_metric(rows, metrics)).write.parquet(path)
    metric_values = observation.get
    return StagedDataFrame(
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        metric_values["size"],
        metric_values,
    )


def _add_size_metric(rows: DataFrame, metrics: dict[str, Column]) -> list[Column]:
    """Prepend a size estimate to the metrics: string length, or 8 bytes per element for often-long integer arrays."""
    int_array_columns = [
        sql.identifier(name)
        for name, dtype in rows.dtypes
        if dtype in ("array<int>", "array<bigint>")
    ]
    other_columns = (
        f"* EXCEPT ({', '.join(int_array_columns)})" if int_array_columns else "*"
    )
    size_exprs = [f"octet_length(CAST(struct({other_columns}) AS string))"]
    size_exprs += [
        f"8L * coalesce(array_size({name}), 0)" for name in int_array_columns
    ]
    size_metric = F.expr(
        f"coalesce(sum({' + '.join(size_exprs)} + {ROW_OVERHEAD_BYTES}), 0) AS size"
    )
    return [size_metric, *(metric.alias(name) for name, metric in metrics.items())]


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since a linear chain would re-analyze the whole plan at every step."""
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:])) if middle else dfs[0]


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently, waiting for all of them before raising any failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
