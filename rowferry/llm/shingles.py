"""Encode texts as sets of integer word shingles, sorted in a consistent order across the corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_sorted,
    ranges,
)
from rowferry.llm.words import EncodedWords, hash_strings, rolling_hashes

_HASH_BITS = 56
_HASH_MASK = (1 << _HASH_BITS) - 1
_LENGTH_RANKS = 64


@dataclass(frozen=True)
class Shingler:
    """Builds shingle sets ordered rarest first, so that few sets share a prefix by chance.

    A shingle is encoded with its rank in the high bits and its hash in the low bits. Known frequent shingles sort
    last, by count. The rest sort by descending length, since long words are rare. The ordering affects only
    performance, not which pairs match.

    Attributes:
        width: The number of words per shingle. A shorter text yields one shingle containing all its words.
        frequent: The sorted hashes of frequent shingles.
        counts: The approximate document frequency of each frequent shingle.
    """

    width: int
    frequent: np.ndarray | tuple = ()
    counts: np.ndarray | tuple = ()

    def sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingles after ASCII lowercasing. A text without words yields an empty set."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        lengths = pc.binary_length(words.distinct).to_numpy()[words.indexes]
        hashes = hash_strings(words.distinct)[words.indexes]
        pad_counts = np.where(
            words.counts > 0, np.maximum(self.width - words.counts, 0), 0
        )
        pad_positions = np.repeat(lengths_to_offsets(words.counts)[1:], pad_counts)
        hashes = np.insert(hashes, pad_positions, 0)
        offsets = lengths_to_offsets(np.insert(lengths, pad_positions, 0))
        sizes = np.maximum(words.counts + pad_counts - self.width + 1, 0)
        starts = ranges(lengths_to_offsets(words.counts + pad_counts)[:-1], sizes)
        shingles = rolling_hashes(hashes, self.width)[starts] & _HASH_MASK
        ranks = np.maximum(
            _LENGTH_RANKS - 1 - (offsets[starts + self.width] - offsets[starts]), 0
        )
        positions, frequent_indices = self._find_frequent(shingles)
        ranks[positions] = _LENGTH_RANKS + np.log2(
            np.asarray(self.counts)[frequent_indices]
        ).astype(np.int64)
        return _deduplicate_lists(ranks << _HASH_BITS | shingles, sizes)

    def repeated(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and document frequencies of shingles that occur in more than one distinct text."""
        hashes, counts = np.unique(
            self.sets(texts.unique()).values.to_numpy() & _HASH_MASK, return_counts=True
        )
        return hashes[counts > 1], counts[counts > 1]

    def least(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash, which near-duplicates usually share. Texts without words share a sentinel."""
        sets = self.sets(texts)
        min_hashes = np.full(len(sets), _HASH_MASK)
        np.minimum.at(
            min_hashes,
            lengths_to_segment_ids(sets.value_lengths().to_numpy()),
            sets.values.to_numpy() & _HASH_MASK,
        )
        return pa.array(min_hashes)

    def _find_frequent(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of frequent shingles in `shingles` and their indices in `self.frequent`.

        A prefilter on the high hash bits lets most shingles skip the binary search.
        """
        frequent = np.asarray(self.frequent, np.int64)
        shift = _HASH_BITS - 24
        prefilter = np.zeros(1 << 24, bool)
        prefilter[frequent >> shift] = True
        candidates = np.flatnonzero(prefilter[shingles >> shift])
        indices = lookup_sorted(frequent, shingles[candidates])
        return candidates[indices >= 0], indices[indices >= 0]


def _deduplicate_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    for segment in np.split(values, lengths_to_offsets(sizes)[1:-1]):
        segment.sort()
    segment_ids = lengths_to_segment_ids(sizes)
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (segment_ids[1:] != segment_ids[:-1])
    return to_list_array(
        values[is_first],
        lengths_to_offsets(np.bincount(segment_ids[is_first], minlength=len(sizes))),
    )
