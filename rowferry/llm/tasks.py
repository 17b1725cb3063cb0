"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.files import Folder
from rowferry.llm.arrays import run_starts
from rowferry.workspace import configured, make_unique_path

SLICE_BYTES = 8 * 1024 * 1024

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHORTLIST_FACTOR = 256
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already shipped or submitted as an archive."""
    sc = spark.sparkContext
    if sc in _shipped_to or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, make_unique_path(spark, "library"))
    folder.create("rowferry-library.zip", buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/rowferry-library.zip")
    _shipped_to.add(sc)


def map_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply `func` to slices of a string or array column in an Arrow UDF, replacing nulls with empty values first."""
    _configure_session(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(_fill_nulls, batches):
            for start, length in _iter_slice_bounds(batch):
                yield func(batch.slice(start, length))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, return_type)(column)


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map slices of documents to any number of output rows, replacing null texts with empty strings first."""
    _configure_session(docs.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in _iter_slice_bounds(batch["text"]):
                yield func(batch.slice(start, length))
        pa.default_memory_pool().release_unused()

    return docs.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(
        apply, schema
    )


def spread(df: DataFrame, n_groups: int, *keys: str) -> DataFrame:
    """Repartition by `keys` so that Spark does not coalesce small but compute-heavy groups into a single task."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(1, min(n_groups, shuffle_partitions)), *keys)


def collect_top_k(counts_df: DataFrame, total: int, k: int) -> pa.Table:
    """Collect up to `k` rows of a key and its count `n`, in descending count order.

    A single task ranks the rows, so they are first filtered to counts above a fraction of `total`. This bounds
    the number of candidates regardless of corpus size.
    """
    candidates_df = counts_df.filter(F.col("n") > total / (_SHORTLIST_FACTOR * k + 1))
    return candidates_df.orderBy(F.desc("n"), counts_df.columns[0]).limit(k).toArrow()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files when each query ends, instead of waiting for garbage collection."""
    return configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _configure_session(spark: SparkSession) -> None:
    """Ship the library and default the Arrow batch limit to `SLICE_BYTES`, so Spark buffers one slice at a time."""
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)


def _fill_nulls(values: pa.Array) -> pa.Array:
    return (
        values.fill_null([] if _is_list_array(values) else "")
        if values.null_count
        else values
    )


def _iter_slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (start, length) for each slice. A slice may exceed `SLICE_BYTES` by less than its last value's size."""
    if _is_list_array(values):
        sizes = (
            pc.list_value_length(values).to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    starts = run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES)
    return zip(starts.tolist(), np.diff(starts, append=len(values)).tolist())


def _is_list_array(values: pa.Array) -> bool:
    return pa.types.is_list(values.type)
