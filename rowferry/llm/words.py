"""Vectorized word tokenization for batches of texts. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowferry.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class EncodedWords:
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed only once.

    Attributes:
        distinct: The dictionary of distinct words.
        indexes: The dictionary index of each word, concatenated across all texts.
        counts: The number of words in each text.
    """

    distinct: pa.Array
    indexes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on whitespace and encode the words."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> EncodedWords:
        """Encode pre-tokenized texts, ignoring empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        indexes = encoded.indices.to_numpy()
        counts = word_lists.value_lengths().to_numpy().astype(np.int64)
        is_empty = indexes == encoded.dictionary.index("").as_py()
        if is_empty.any():
            counts -= np.bincount(
                lengths_to_segment_ids(counts)[is_empty], minlength=len(counts)
            )
            indexes = indexes[~is_empty]
        return cls(encoded.dictionary, indexes, counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, word_values, len(self.counts))

    def tally(self, distinct_word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum integer or boolean values, given per distinct word, over the words of each text."""
        return self.total(np.asarray(distinct_word_values)[self.indexes]).astype(
            np.int64
        )

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start position of every window of `window_size` words that fits within a single text."""
        return ranges(
            lengths_to_offsets(self.counts)[:-1],
            np.maximum(self.counts - window_size + 1, 0),
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    ).view(np.int64)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash of the `window_size` hashes starting at each position."""
    combined = hashes.copy()
    for step in range(1, window_size):
        combined *= _HASH_MULTIPLIER
        combined[:-step] += hashes[step:]
    return mix64(combined)
