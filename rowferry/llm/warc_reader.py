"""Read WARC archives of any size in parallel, even when a payload looks exactly like a record.

A task cannot determine record boundaries from its own byte range, so it lists every candidate record along with
the offset of its successor. A candidate is a real record only if it is reachable from the start of the file.
Successor chains are resolved by pointer jumping, which doubles the distance covered in each iteration. Tasks do
this within a range, and joins do it across ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm import storage
from rowferry.llm.arrays import lookup_sorted
from rowferry.llm.tasks import ship_library, spread
from rowferry.llm.warc_records import BufferedRange
from rowferry.workspace import stage

RECORD_SCHEMA = "file string, offset bigint, fields map<string, string>, http_header binary, payload binary"

_RECORD_ARROW_TYPE = pa.struct(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)
_CANDIDATE_SCHEMA = "file string, start bigint, offsets array<bigint>, successors array<bigint>, exits array<bigint>"


class CorruptArchiveError(ValueError):
    """Raised when the record chain from the start of a file does not reach the end of the file."""


def read_archives(
    spark: SparkSession, input_dir: str, range_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files as `RECORD_SCHEMA` rows, in ranges of `range_bytes`.

    Raises `CorruptArchiveError` if a file is truncated or corrupt, rather than dropping its remaining records.
    """
    ship_library(spark)
    listing_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    files = listing_df.selectExpr("_metadata.file_path AS file", "length").filter(
        "length > 0"
    )
    files = stage(
        files,
        ranges=F.sum(F.ceil(F.col("length") / range_bytes)),
        longest=F.max("length"),
    )
    num_ranges, max_file_bytes = (
        files.metrics[name] or 1 for name in ("ranges", "longest")
    )
    ranges_df = files.rows.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    )
    ranges_df = ranges_df.selectExpr(
        "file", "start", f"least(start + {range_bytes}L, length) AS end"
    )
    candidates_df = stage(
        spread(ranges_df, num_ranges, "file", "start").mapInArrow(
            _find_candidates, _CANDIDATE_SCHEMA
        )
    ).rows
    reachable_df = _find_entry_offsets(
        candidates_df, files.rows, math.ceil(max_file_bytes / range_bytes)
    )
    max_offsets_df = (
        reachable_df.groupBy("file")
        .agg(F.max("offset").alias("offset"))
        .join(files.rows, "file")
    )
    if corrupt_file := max_offsets_df.filter("offset != length").first():
        raise CorruptArchiveError(
            f"{corrupt_file['file']} has no whole record at offset {corrupt_file['offset']}"
        )
    entries_df = reachable_df.selectExpr(
        "file", "offset AS entry", f"offset - offset % {range_bytes}L AS start"
    )
    reachable_ranges_df = candidates_df.join(entries_df, ["file", "start"])
    return spread(reachable_ranges_df, num_ranges, "file", "start").mapInArrow(
        _read_chains, RECORD_SCHEMA
    )


def _find_candidates(ranges: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each range's candidate offsets, their successors, and the offsets where their chains exit it or break."""
    for batch in ranges:
        for row in batch.to_pylist():
            with storage.open_input_file(row["file"]) as file:
                candidates = list(
                    BufferedRange.of(
                        file, row["file"].endswith(".gz"), row["start"], row["end"]
                    ).candidates()
                )
            offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
            *_, tail_indexes = _iter_jump_tables(offsets, successors)
            arrays = {
                "offsets": offsets,
                "successors": successors,
                "exits": successors[tail_indexes],
            }
            columns = {
                name: pa.array([values], pa.list_(pa.int64()))
                for name, values in arrays.items()
            }
            yield pa.record_batch(
                {"file": [row["file"]], "start": [row["start"]], **columns}
            )


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tables mapping each candidate to the one 1, 2, 4, ... hops ahead, capped at its chain's tail in the range."""
    successor_indexes = lookup_sorted(offsets, successors)
    jump_table = np.where(
        successor_indexes < 0, np.arange(len(offsets)), successor_indexes
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _find_entry_offsets(
    candidates_df: DataFrame, files_df: DataFrame, max_ranges_per_file: int
) -> DataFrame:
    """Return each `offset` where the chain from the start of a `file` enters a range, plus the offset where it ends."""
    jumps_df = candidates_df.selectExpr(
        "file", "inline(arrays_zip(offsets, exits))"
    ).toDF("file", "offset", "target")
    reachable_df = files_df.selectExpr("file", "0L AS offset")
    possible_entries_df = reachable_df.union(
        jumps_df.select("file", "target")
    ).distinct()
    jumps_df = stage(
        jumps_df.join(possible_entries_df, ["file", "offset"], "left_semi")
    ).rows
    for remaining_iterations in reversed(range(max_ranges_per_file.bit_length())):
        targets_df = reachable_df.join(jumps_df, ["file", "offset"]).select(
            "file", "target"
        )
        reachable_df = stage(reachable_df.union(targets_df)).rows
        if remaining_iterations:
            doubled_jumps_df = jumps_df.join(
                jumps_df.toDF("file", "target", "beyond"), ["file", "target"]
            )
            jumps_df = stage(
                doubled_jumps_df.selectExpr("file", "offset", "beyond AS target")
            ).rows
    return reachable_df


def _read_chains(ranges: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the records reachable from each range's entry offset."""
    for batch in ranges:
        for uri, entry, offsets, successors in zip(
            *batch.select(["file", "entry", "offsets", "successors"]).columns
        ):
            uri = uri.as_py()
            offsets = offsets.values.to_numpy()
            successors = successors.values.to_numpy()
            is_reachable = offsets == entry.as_py()
            for jump_table in _iter_jump_tables(offsets, successors):
                is_reachable[jump_table[is_reachable]] = True
            if is_reachable.any():
                yield _read_record_batch(
                    uri,
                    offsets[is_reachable].tolist(),
                    successors[is_reachable].tolist(),
                )


def _read_record_batch(
    uri: str, offsets: list[int], successors: list[int]
) -> pa.RecordBatch:
    with storage.open_input_file(uri) as file:
        buffered_range = BufferedRange.of(
            file, uri.endswith(".gz"), offsets[0], successors[-1]
        )
        records = pa.array(
            list(map(buffered_range.record, offsets, successors)), _RECORD_ARROW_TYPE
        )
    return pa.record_batch(
        [[uri] * len(offsets), offsets, *records.flatten()],
        ["file", "offset", *_RECORD_ARROW_TYPE.names],
    )
