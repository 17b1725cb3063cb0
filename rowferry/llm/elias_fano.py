"""Compressed integer sequences that support vectorized lookups without decompression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from rowferry.llm.arrays import lengths_to_offsets, ranges, factorize_keys

# Each value must fit in one unaligned 8-byte read, at a bit offset of up to 7.
_MAX_WIDTH = 56
# Scanning this many bytes of a bit vector costs about as much as one binary search for a set bit.
_BYTES_PER_SEARCH = 4
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BIT_POSITIONS = (
    np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8).ravel()
)


@dataclass(frozen=True)
class PackedInts:
    """Frame-of-reference bit-packed integers. Stores the bit width, the minimum, and each value's delta from it."""

    content: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> PackedInts:
        """Bit-pack values whose range (max - min) fits in 56 bits."""
        base = int(values.min()) if len(values) else 0
        deltas = (values - base).astype("<u8")
        width = int(deltas.max(initial=0)).bit_length()
        bits = np.unpackbits(
            deltas.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        packed = np.packbits(bits.ravel(), bitorder="little")
        return cls(
            np.concatenate([_as_bytes(width, base), packed, np.zeros(8, np.uint8)])
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        width, base = self.content[:16].view("<i8").tolist()
        if not width:
            return np.full(len(indices), base)
        windows = np.ndarray(
            len(self.content) - 23, "<i8", self.content, offset=16, strides=(1,)
        )
        bit_offsets = indices * width
        values = windows[bit_offsets >> 3]
        bit_offsets &= 7
        values >>= bit_offsets
        values &= (1 << width) - 1
        values += base
        return values


@dataclass(frozen=True)
class EliasFano:
    """Elias-Fano encoding of a non-decreasing sequence, using about `2 + log2(max_value / count)` bits per value.

    The low bits of each value are bit-packed. The high part h of value i is stored by setting bit `h + i` of a
    bit vector, so values with the same high part lie between two consecutive zeros.
    """

    content: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode sorted, non-negative integers."""
        max_value = int(values.max(initial=0))
        width = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), _MAX_WIDTH
        )
        bits = np.zeros((max_value >> width) + len(values) + 2, bool)
        bits[(values >> width) + np.arange(len(values))] = True
        high = np.packbits(bits, bitorder="little")
        low = PackedInts.of(values & ((1 << width) - 1))
        return cls(
            np.concatenate(
                [_as_bytes(len(values), width, len(high)), high, low.content]
            )
        )

    def __len__(self) -> int:
        return self._header[0]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.select(indices) - indices) << self._header[1] | self._low[
            indices
        ]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each query value, and whether it is an exact match.

        Only elements that share their high bits with a query value are decoded, once each.
        """
        width = self._header[1]
        highs, bucket_ids = factorize_keys(
            np.minimum(values >> width, self._zeros.count - 1)
        )
        starts = np.where(
            highs > 0, self._zeros.select(np.maximum(highs - 1, 0)) - highs + 1, 0
        )
        sizes = self._zeros.select(highs) - highs - starts
        elements = np.repeat(highs << width, sizes) | self._low[ranges(starts, sizes)]
        indices = np.searchsorted(elements, values)
        return (
            indices + (starts - lengths_to_offsets(sizes)[:-1])[bucket_ids],
            np.append(elements, -1)[indices] == values,
        )

    @cached_property
    def _header(self) -> list[int]:
        return self.content[:24].view("<i8").tolist()

    @cached_property
    def _low(self) -> PackedInts:
        return PackedInts(self.content[24 + self._header[2] :])

    @cached_property
    def _ones(self) -> _SelectIndex:
        return _SelectIndex(self.content[24 : 24 + self._header[2]])

    @cached_property
    def _zeros(self) -> _SelectIndex:
        return _SelectIndex(~self.content[24 : 24 + self._header[2]])


class _SelectIndex:
    """Finds the n-th set bit of a bit vector using prefix sums of per-byte popcounts."""

    def __init__(self, content: np.ndarray):
        self._content = content
        self._before = lengths_to_offsets(np.bitwise_count(content))
        self.count = int(self._before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        if len(ranks) * _BYTES_PER_SEARCH > len(self._content):
            return np.flatnonzero(
                np.unpackbits(self._content, bitorder="little").view(bool)
            )[ranks]
        byte_idx = np.searchsorted(self._before, ranks, side="right") - 1
        return (
            8 * byte_idx
            + _SET_BIT_POSITIONS[
                8 * self._content[byte_idx].astype(np.int64)
                + ranks
                - self._before[byte_idx]
            ]
        )


def _as_bytes(*values: int) -> np.ndarray:
    return np.array(values, "<i8").view(np.uint8)
