"""Pack integer records for Spark shuffles. Each packet is one row of array columns for a single shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from rowferry.llm.arrays import to_list_array, run_starts

RECORDS_PER_CHUNK = 500_000


def schema(*names: str) -> str:
    """Return the DDL schema for packets with the given record fields."""
    return ", ".join(["shard int", *(f"{name} array<bigint>" for name in names)])


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return the indexes that stably sort records by shard, matching their order in packets."""
    if shards.max(initial=0) < 2**16:
        # NumPy uses radix sort for integers of up to 16 bits.
        return np.argsort(shards.astype(np.uint16), kind="stable")
    return np.sort(shards.astype(np.int64) << 32 | np.arange(len(shards))) & 0xFFFFFFFF


def pack(
    shards: np.ndarray, columns: list[np.ndarray], order: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack records into one row per shard with one array per column, preserving order within each shard.

    Pass `order` to reuse a precomputed `argsort_by_shard(shards)`.
    """
    order = argsort_by_shard(shards) if order is None else order
    starts = run_starts(shards[order])
    arrays = [
        to_list_array(
            column[order].astype(np.int64, copy=False), np.append(starts, len(order))
        )
        for column in columns
    ]
    return pa.record_batch(
        [shards[order[starts]].astype(np.int32), *arrays],
        ["shard", *map(str, range(len(arrays)))],
    )


def unpack(
    batches: Iterable[pa.RecordBatch],
    n_columns: int,
    chunk_size: int = RECORDS_PER_CHUNK,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (shard, records) chunks of about `chunk_size` records from packets sorted by shard.

    Each chunk has one column per record. Any array except the first may be null and is then filled with zeros.
    """
    current_shard, buffer, count = None, [], 0
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            if buffer and (shard != current_shard or count >= chunk_size):
                yield current_shard, _drain_buffer(buffer)
                count = 0
            arrays = [batch[1 + column][row].values for column in range(n_columns)]
            zeros = np.zeros(len(arrays[0]), np.int64)
            buffer.append(
                np.array(
                    [zeros if array is None else array.to_numpy() for array in arrays]
                )
            )
            current_shard = shard
            count = count + buffer[-1].shape[1]
    if buffer:
        yield current_shard, _drain_buffer(buffer)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group packets into (key value, batch slices) pairs. The input must be sorted by the `key` column."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [*run_starts(batch[key].to_numpy()).tolist(), len(batch)]
            ):
                yield batch[start:end]

    return groupby(iter_runs(), lambda run: run[key][0].as_py())


def _drain_buffer(buffer: list[np.ndarray]) -> np.ndarray:
    records = np.hstack(buffer)
    buffer.clear()
    return records
