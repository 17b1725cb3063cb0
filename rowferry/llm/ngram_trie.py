"""One shard of a trigram model: an Elias-Fano trie of interpolated Kneser-Ney probabilities.

A trigram `u v w` is stored at path v, u, w, and the bigram `v w` at path v, w. On the last level, w is
stored as its rank among the words that follow v, which is much smaller than its id. Probabilities are
stored as quantized log ratios to the unigram probability P(w), so queries do not need the count of w.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

import numpy as np

from rowferry.llm import storage
from rowferry.llm.arrays import (
    lengths_to_offsets,
    factorize,
    factorize_keys,
    run_starts,
)
from rowferry.llm.elias_fano import EliasFano, PackedInts

DISCOUNT = 0.9
LOG10_QUANTIZATION_SCALE = 64

_NUM_SEQUENCES = 15
_ID_TABLE_SIZE = 2**20


@dataclass(frozen=True)
class LabelEncoder:
    """Maps sorted word ids to dense labels. Small ids are stored separately from hashes, which need 10x the bits."""

    small: EliasFano
    large: EliasFano

    @classmethod
    def of(cls, ids: np.ndarray) -> LabelEncoder:
        """Build an encoder from sorted ids."""
        return cls(*map(EliasFano.of, _split_ids_and_hashes(ids)))

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Return the label of each id, or -1 if it is unknown. `ids` must be sorted."""
        small, large = _split_ids_and_hashes(ids)
        (small_idx, small_found), (large_idx, large_found) = self.small.successor(
            small
        ), self.large.successor(large)
        return np.where(
            np.append(small_found, large_found),
            np.append(small_idx, len(self.small) + large_idx),
            -1,
        )


@dataclass(frozen=True)
class TrieLevel:
    """One trie level, holding the children of all nodes in the previous level.

    Attributes:
        pointers: Start offset of each parent's children.
        labels: Child labels, each offset by the last value before its sibling group to keep the sequence monotonic.
        values: Quantized log value of each child.
    """

    pointers: EliasFano
    labels: EliasFano
    values: PackedInts

    @classmethod
    def of(
        cls, n_parents: int, parents: np.ndarray, labels: np.ndarray, values: np.ndarray
    ) -> TrieLevel:
        """Build a level from children sorted by parent and label."""
        pointers = lengths_to_offsets(np.bincount(parents, minlength=n_parents))
        max_labels = np.where(
            np.diff(pointers), np.append(0, labels + 1)[pointers[1:]], 0
        )
        shifted_labels = np.append(
            0, lengths_to_offsets(max_labels)[parents] + labels + 1
        )
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(shifted_labels),
            _quantize_log10(values),
        )

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child index and sibling rank of each (parent, label). -1 means missing in inputs and outputs."""
        valid_idx = np.flatnonzero((parents >= 0) & (labels >= 0))
        inverse, distinct_parents, distinct_labels = factorize_pairs(
            parents[valid_idx], labels[valid_idx]
        )
        starts = run_starts(distinct_parents)
        nodes = distinct_parents[starts].astype(np.int64)
        fan_out = np.diff(starts, append=len(distinct_parents))
        child_starts = self.pointers[nodes]
        child_ends = self.pointers[nodes + 1]
        positions, found = self.labels.successor(
            np.repeat(self.labels[child_starts], fan_out) + distinct_labels + 1
        )
        found &= positions <= np.repeat(child_ends, fan_out)
        children, ranks = np.full((2, len(parents)), -1)
        children[valid_idx] = np.where(found, positions - 1, -1)[inverse]
        ranks[valid_idx] = np.where(
            found, positions - 1 - np.repeat(child_starts, fan_out), -1
        )[inverse]
        return children, ranks


@dataclass(frozen=True)
class NgramTrie:
    """A trie of the n-grams in one shard, keyed by middle word.

    Attributes:
        labels: Label of each word in the shard.
        middles: Each v with its backoff weight.
        bigrams: Under v, each w with P(w | v) / P(w).
        contexts: Under v, each u with the backoff weight of `u v`.
        trigrams: Under a context, each w with P(w | u v) / P(w).
        counts: Occurrence count of each v.
    """

    labels: LabelEncoder
    middles: TrieLevel
    bigrams: TrieLevel
    contexts: TrieLevel
    trigrams: TrieLevel
    counts: PackedInts

    @classmethod
    def estimate(
        cls,
        trigrams: np.ndarray,
        counts: np.ndarray,
        unigram: Callable[[np.ndarray], np.ndarray],
        global_stats: np.ndarray,
    ) -> NgramTrie:
        """Build a smoothed trie from trigram counts. `trigrams` has rows u, v and w; `unigram` maps ids to P(w).

        `global_stats` covers bigrams whose v also has trigrams in other shards. Its rows are v, w and three corpus-wide
        counts: distinct words preceding `v w`, distinct trigrams with middle word v, and distinct words following v.
        """
        words, (u, v, w) = _factorize_ids(
            np.hstack([trigrams, global_stats[[0, 0, 1]]])
        )
        middles, v = _factorize_ids(v)
        bigram_ids, bigram_v, bigram_w = factorize_pairs(v, w)
        (u, _), (v, global_v), (bigram_ids, global_bigram) = (
            np.split(ids, [len(counts)]) for ids in (u, v, bigram_ids)
        )
        context_ids, context_v, context_u = factorize_pairs(v, u)
        trigram_ids, trigram_context, trigram_bigram = factorize_pairs(
            context_ids, bigram_ids
        )
        unigram_probs = unigram(words)[bigram_w]
        # A bigram's continuation count is the number of distinct words that precede it.
        continuations = np.bincount(trigram_bigram, minlength=len(bigram_v))
        word_totals = _context_totals(continuations, bigram_v)
        continuations[global_bigram], word_totals[:, global_v] = (
            global_stats[2],
            global_stats[3:],
        )
        bigram_probs, word_backoffs = _interpolate_probabilities(
            continuations, bigram_v, word_totals, unigram_probs
        )
        occurrences = np.bincount(trigram_ids, counts)
        trigram_probs, context_backoffs = _interpolate_probabilities(
            occurrences,
            trigram_context,
            _context_totals(occurrences, trigram_context),
            bigram_probs[trigram_bigram],
        )
        trigram_ratios = trigram_probs / unigram_probs[trigram_bigram]
        rank = (
            np.arange(len(bigram_v))
            - lengths_to_offsets(np.bincount(bigram_v))[bigram_v]
        )
        return cls(
            labels=LabelEncoder.of(words),
            middles=TrieLevel.of(1, np.zeros_like(middles), middles, word_backoffs),
            bigrams=TrieLevel.of(
                len(middles), bigram_v, bigram_w, bigram_probs / unigram_probs
            ),
            contexts=TrieLevel.of(len(middles), context_v, context_u, context_backoffs),
            trigrams=TrieLevel.of(
                len(context_v), trigram_context, rank[trigram_bigram], trigram_ratios
            ),
            counts=PackedInts.of(np.bincount(v, counts, len(middles)).astype(np.int64)),
        )

    def query(self, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return log10(P(w | u v) / P(w)) * `LOG10_QUANTIZATION_SCALE` and the count of v, given id rows u, v and w.

        Also returns a mask of bigrams `v w` missing from this shard. If another shard has one, add its `bigram_gain`.
        """
        ids, indexes = _factorize_ids(trigrams)
        labels = self.labels.find(ids)
        u, w = labels[indexes[0]], labels[indexes[2]]
        v = self.middles.find(np.zeros_like(labels), labels)[0][indexes[1]]
        bigram, rank = self.bigrams.find(v, w)
        context, _ = self.contexts.find(v, u)
        trigram, _ = self.trigrams.find(context, rank)
        use_backoff = trigram < 0
        scores = _gather_or_zero(self.trigrams.values, trigram) + _gather_or_zero(
            self.contexts.values, context, use_backoff
        )
        scores += _gather_or_zero(
            self.bigrams.values, bigram, use_backoff
        ) + _gather_or_zero(self.middles.values, v, bigram < 0)
        return scores, _gather_or_zero(self.counts, v), bigram < 0

    def bigram_gain(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the quantized log ratio of P(w | v) to its backoff-only estimate, given id rows v and w."""
        ids, indexes = _factorize_ids(bigrams)
        labels = self.labels.find(ids)
        v = self.middles.find(np.zeros_like(labels), labels)[0][indexes[0]]
        bigram, _ = self.bigrams.find(v, labels[indexes[1]])
        return _gather_or_zero(self.bigrams.values, bigram) - _gather_or_zero(
            self.middles.values, v, bigram >= 0
        )

    def save(self, uri: str) -> None:
        """Write the shard as a header of offsets followed by the concatenated sequences."""
        sequences = [self.labels.small, self.labels.large, self.counts]
        for level in (self.middles, self.bigrams, self.contexts, self.trigrams):
            sequences += [level.pointers, level.labels, level.values]
        with storage.writing(uri) as file:
            file.write(
                lengths_to_offsets([len(sequence.content) for sequence in sequences])
                .astype("<i8")
                .tobytes()
            )
            for sequence in sequences:
                file.write(sequence.content)

    @classmethod
    def open(cls, uri: str) -> NgramTrie:
        """Memory-map a saved shard."""
        with storage.open_input_file(uri) as file:
            offsets = np.frombuffer(file.read(8 * (_NUM_SEQUENCES + 1)), "<i8")
            small, large, counts, *level_buffers = np.split(
                np.frombuffer(file.read_buffer(), np.uint8), offsets[1:-1]
            )
        levels = (
            TrieLevel(*map(EliasFano, level[:2]), PackedInts(level[2]))
            for level in batched(level_buffers, 3)
        )
        return cls(
            LabelEncoder(EliasFano(small), EliasFano(large)),
            *levels,
            PackedInts(counts),
        )


def _split_ids_and_hashes(ids: np.ndarray) -> list[np.ndarray]:
    return np.split(ids, [np.searchsorted(ids, 2**32)])


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative ids like `factorize`. Most are small, and for those a lookup table is faster than hashing."""
    slots = np.minimum(ids, _ID_TABLE_SIZE)
    is_large = ids >= _ID_TABLE_SIZE
    present = np.zeros(_ID_TABLE_SIZE + 1, bool)
    lookup = np.zeros(_ID_TABLE_SIZE + 1, np.int32)
    present[slots] = True
    small_ids = np.flatnonzero(present[:-1])
    lookup[small_ids] = np.arange(len(small_ids))
    codes, (large_ids, large_codes) = lookup.take(slots), factorize(ids[is_large])
    codes[is_large] = len(small_ids) + large_codes
    return np.append(small_ids, large_ids), codes


def factorize_pairs(
    parents: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode distinct pairs in sorted order. Returns each pair's code, and the parent and label of each code."""
    label_bits = int(labels.max(initial=0)).bit_length()
    keys, codes = factorize_keys(parents.astype(np.int64) << label_bits | labels)
    return (
        codes,
        (keys >> label_bits).astype(np.int32),
        (keys & ((1 << label_bits) - 1)).astype(np.int32),
    )


def _context_totals(counts: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return two rows: the total n-gram count and the number of distinct n-grams for each context."""
    return np.array([np.bincount(contexts, counts), np.bincount(contexts)])


def _interpolate_probabilities(
    counts: np.ndarray,
    contexts: np.ndarray,
    context_totals: np.ndarray,
    lower_order_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interpolated probability of each n-gram and the backoff weight of each context."""
    totals, distinct_counts = context_totals
    backoffs = np.where(
        totals > 0, DISCOUNT * distinct_counts / np.maximum(totals, 1), 1
    )
    return (counts - DISCOUNT) / totals[contexts] + backoffs[
        contexts
    ] * lower_order_probs, backoffs


def _quantize_log10(values: np.ndarray) -> PackedInts:
    return PackedInts.of(
        np.rint(np.log10(values) * LOG10_QUANTIZATION_SCALE).astype(np.int64)
    )


def _gather_or_zero(
    values: PackedInts, nodes: np.ndarray, mask: np.ndarray | bool = True
) -> np.ndarray:
    """Return the value of each node, or 0 where the node is missing or `mask` is false."""
    result = np.zeros(len(nodes), np.int64)
    valid_idx = np.flatnonzero((nodes >= 0) & mask)
    result[valid_idx] = values[nodes[valid_idx]]
    return result
