"""Replay a stored log through a streaming job, as in a backfill."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import SparkSession

from rowferry.files import Folder
from rowferry.sources import datasets
from rowferry.sources.datasets import Source, get_dataset_source
from rowferry.workspace import make_unique_path

DEFAULT_MICRO_BATCHES = 3
_SMALL_FILE_BYTES = 256 * 1024
_LARGE_FILE_BYTES = 128 * 1024 * 1024


def split_into_micro_batches(
    spark: SparkSession, source: Source, num_batches: int = DEFAULT_MICRO_BATCHES
) -> Source:
    """Return a source that streams all rows in roughly `num_batches` or more micro-batches, in no guaranteed order.

    Micro-batches are capped at about `PORTION_BYTES`. The log is streamed in place unless it has too few files
    to split, in which case a repartitioned copy is used.
    """
    batch_bytes = Folder(spark, source.path).size() / num_batches
    if batch_bytes >= datasets.PORTION_BYTES:
        return replace(source, files_per_portion=None)
    df = source.read(spark)
    file_count = len(df.inputFiles())
    if file_count >= max(num_batches, 2):
        return replace(source, files_per_portion=math.ceil(file_count / num_batches))
    files_for_parallelism = min(
        spark.sparkContext.defaultParallelism, batch_bytes // _SMALL_FILE_BYTES
    )
    files_per_batch = int(
        max(1, files_for_parallelism, batch_bytes // _LARGE_FILE_BYTES)
    )
    replay_source = Source(
        make_unique_path(spark, "replay"),
        source.schema,
        files_per_portion=files_per_batch,
    )
    replay_source.land(df.repartition(num_batches * files_per_batch))
    return replay_source


def replay_dataset(spark: SparkSession, data_dir: str, name: str) -> Source:
    """Return a source that replays the named dataset from `data_dir` in micro-batches."""
    return split_into_micro_batches(spark, get_dataset_source(data_dir, name))
