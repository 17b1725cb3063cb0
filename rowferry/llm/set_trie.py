"""A trie of sorted sets for Jaccard similarity joins."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from rowferry.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_sorted,
)


class SetTrie:
    """A path-compressed trie. Sets are stored in lexicographic order, so a node is an index range and a depth."""

    def __init__(self, sets: pa.ListArray):
        arrays = [row.values.to_numpy() for row in sets]
        self._order = sorted(
            range(len(arrays)), key=lambda index: arrays[index].astype(">i8").tobytes()
        )
        self._sets = [arrays[index] for index in self._order]
        self._sizes = np.array([len(elements) for elements in self._sets])
        self._shared = np.array(
            [_common_prefix_length(*pair) for pair in zip(self._sets, self._sets[1:])],
            np.int64,
        )

    def join(
        self, sets: pa.ListArray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe set indices) for matches with Jaccard similarity of at least `threshold`.

        All probe sets in `sets` traverse the trie together, so their overlap with an edge is computed once per
        subtree. A probe is pruned when its best possible overlap, bounded by its own remaining elements and those
        of the subtree's longest set, is less than the subtree's shortest set would require.
        """
        probes = _BitmapIndex(sets)
        probe_ids = np.arange(len(probes.sizes))
        stack = (
            [(0, len(self._sets), 0, probe_ids, np.zeros(len(probe_ids), np.int64))]
            if self._sets
            else []
        )
        while stack:
            start, end, depth, candidates, overlaps = stack.pop()
            sizes = self._sizes[start:end]
            path = self._sets[start]
            branch_depth = self._shared[start : end - 1].min(initial=len(path))
            edge_overlaps, remaining = probes.follow(
                path[depth:branch_depth], candidates
            )
            overlaps = overlaps + edge_overlaps
            bound = overlaps + np.minimum(remaining, sizes.max() - branch_depth)
            viable = threshold.denominator * bound >= threshold.numerator * (
                probes.sizes[candidates] + sizes.min() - bound
            )
            candidates, overlaps = candidates[viable], overlaps[viable]
            if len(candidates) and end - start == 1:
                yield self._order[start], candidates
            elif len(candidates):
                splits = [
                    start,
                    *(
                        start
                        + 1
                        + np.flatnonzero(self._shared[start : end - 1] == branch_depth)
                    ),
                    end,
                ]
                stack += [
                    (lo, hi, branch_depth, candidates, overlaps)
                    for lo, hi in zip(splits, splits[1:])
                ]


class _BitmapIndex:
    """A bitmap index from each element to the sets that contain it."""

    def __init__(self, sets: pa.ListArray):
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._ends = lengths_to_offsets(self.sizes)[1:]
        self._elements, rows = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        set_ids = lengths_to_segment_ids(self.sizes)
        self._keys = set_ids.astype(np.int64) << 32 | rows
        self._holders = np.zeros((len(self._elements), (len(sets) + 7) // 8), np.uint8)
        bits = (128 >> set_ids % 8).astype(np.uint8)
        np.add.at(
            self._holders.ravel(), rows * self._holders.shape[1] + set_ids // 8, bits
        )

    def follow(
        self, edge: np.ndarray, set_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each given set's overlap with `edge` and the number of its elements that sort after the edge."""
        if not len(edge):
            return np.zeros(len(set_ids), np.int64), self.sizes[set_ids]
        rows = lookup_sorted(self._elements, edge)
        overlaps = np.unpackbits(self._holders[rows[rows >= 0]], axis=1).sum(
            axis=0, dtype=np.int32
        )[set_ids]
        next_row = np.searchsorted(self._elements, edge[-1], side="right")
        return overlaps, self._ends[set_ids] - np.searchsorted(
            self._keys, set_ids << 32 | next_row
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
