"""Byte-pair encoding (BPE) and decoding that matches the output of the `tokenizers` library.

Each task splits a batch of texts into words, deduplicates them, and concatenates their symbols into a flat
array. Each iteration then merges the lowest-ranked pair in every word in one vectorized step.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    to_list_array,
    flatten_string_bytes,
    concat_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_sorted,
    run_starts,
)
from rowferry.llm.pretokens import (
    BYTE_ALPHABET,
    PreTokenizer,
    split_into_chunks,
    token_to_bytes,
)
from rowferry.llm.tasks import map_column

_NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer: Tokenizer, output_col: str = "ids") -> DataFrame:
    """Add a column of token IDs for each text, without truncation. Null or empty text yields an empty array."""
    bc_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ids = map_column(
        docs.sparkSession,
        lambda texts: bc_tokenizer.value.encode(texts),
        F.col("text"),
        "array<int>",
    )
    return docs.withColumn(output_col, ids)


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from token IDs. Null yields an empty string, and unknown IDs are skipped."""
    bc_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    texts = map_column(
        df.sparkSession,
        lambda ids: bc_tokenizer.value.decode(ids),
        F.col(ids_col),
        "string",
    )
    return df.withColumn(output_col, texts)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules, sorted by the packed pair key `left << 32 | right`.

    Attributes:
        keys: Packed keys of the mergeable pairs.
        ranks: Merge rank of each key, followed by a sentinel rank for pairs with no merge rule.
        products: Merged token ID for each rank.
    """

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, pairs: list[list[str]], vocabulary: dict[str, int]) -> MergeTable:
        """Build a merge table from pairs listed in the order they were learned."""
        table = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        left_ids, right_ids, merged_ids = np.array(table, np.int64).reshape(-1, 3).T
        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[merged_ids] = np.arange(len(merged_ids))
        if (
            np.maximum(rank_by_token[left_ids], rank_by_token[right_ids])
            >= np.arange(len(merged_ids))
        ).any():
            raise ValueError("A merge uses a token that a later merge makes")
        keys = left_ids << 32 | right_ids
        order = np.argsort(keys)
        return cls(
            keys[order],
            np.append(order, _NO_MERGE).astype(np.int32),
            merged_ids.astype(np.int32),
        )

    def apply(self, symbols: np.ndarray, word_lengths: np.ndarray) -> pa.ListArray:
        """Apply merges within each word until no mergeable pairs remain. Later iterations skip finished words."""
        word_ids = lengths_to_segment_ids(word_lengths)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            done_symbols.append(symbols[~is_active])
            done_word_ids.append(word_ids[~is_active])
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_starts] = self.products[ranks[pair_starts]]
            ranks[pair_starts] = -1
            is_active[pair_starts + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, np.maximum(merged - 1, 0)])
            ranks[changed] = self._ranks_at(changed, symbols, word_ids)
        word_ids = np.concatenate(done_word_ids)
        ordered = np.concatenate(done_symbols)[np.argsort(word_ids, kind="stable")]
        return to_list_array(
            ordered,
            lengths_to_offsets(np.bincount(word_ids, minlength=len(word_lengths))),
        )

    def _ranks_at(
        self, indices: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        key_indices = lookup_sorted(
            self.keys, symbols[indices].astype(np.int64) << 32 | symbols[next_indices]
        )
        key_indices[
            (next_indices == indices) | (word_ids[next_indices] != word_ids[indices])
        ] = -1
        return self.ranks[key_indices]


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in `aaaa`, by keeping every other pair starting from the left."""
    run_offsets = run_starts(pair_starts - np.arange(len(pair_starts)))
    first_in_run = np.repeat(
        pair_starts[run_offsets], np.diff(run_offsets, append=len(pair_starts))
    )
    return pair_starts[(pair_starts - first_in_run) % 2 == 0]


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. Its size is bounded by the tokenizer file, so it is safe to broadcast.

    Attributes:
        merges: BPE merge table.
        byte_ids: Token ID of each byte, in non-final and word-final position.
        spellings: Decode table mapping token IDs to bytes.
        special_ids: IDs of special tokens, which encode as a single token wherever they appear.
        splitter: Pre-tokenizer that splits text into words. Merges never cross word boundaries.
    """

    merges: MergeTable
    byte_ids: np.ndarray
    spellings: pa.Array
    special_ids: dict[str, int]
    splitter: PreTokenizer

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Tokenizer:
        """Load a `tokenizers` JSON file from `directory`, defaulting to the `TOKENIZER_DIR` environment variable."""
        spec = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        model = spec["model"]
        unsupported = [
            key
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(key)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(f"{name} is no plain byte-level BPE")
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            merges=MergeTable.of(pairs, vocabulary),
            byte_ids=np.array(
                [
                    [vocabulary[char + end] for char in BYTE_ALPHABET]
                    for end in ("", word_suffix)
                ],
                np.int32,
            ),
            spellings=_build_decode_table(vocabulary, special_ids, word_suffix),
            special_ids=special_ids,
            splitter=PreTokenizer.of(spec),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        chunks, chunk_offsets = split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        return concat_lists(
            self._encode_chunks(dict_encoded.dictionary).take(dict_encoded.indices),
            chunk_offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs. Invalid UTF-8 becomes U+FFFD, and end-of-word suffixes become spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        token_bytes = self.spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        raw = pc.binary_join(
            to_list_array(
                token_bytes, lengths_to_offsets(ids.value_lengths().to_numpy())
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = self.splitter.split(chunks)
        dict_encoded = words.values.dictionary_encode()
        word_bytes, offsets = flatten_string_bytes(dict_encoded.dictionary)
        symbols = self.byte_ids[0][word_bytes]
        symbols[offsets[1:] - 1] = self.byte_ids[1][word_bytes[offsets[1:] - 1]]
        ordinary = self.merges.apply(symbols, np.diff(offsets))
        special = pa.array(
            [[token_id] for token_id in self.special_ids.values()], ordinary.type
        )
        special_idx = (
            pc.index_in(
                dict_encoded.dictionary, pa.array(self.special_ids, pa.string())
            )
            .fill_null(-1)
            .to_numpy()
        )
        row_indices = np.where(
            special_idx < 0, np.arange(len(ordinary)), len(ordinary) + special_idx
        )
        ids = pa.concat_arrays([ordinary, special]).take(
            row_indices[dict_encoded.indices.to_numpy()]
        )
        return concat_lists(ids, words.offsets.to_numpy())


def _build_decode_table(
    vocabulary: dict[str, int], special_ids: dict[str, int], word_suffix: str
) -> pa.Array:
    """Build a lookup table from token ID to bytes, with a trailing empty entry for unknown IDs."""
    token_bytes = [b""] * (max([*vocabulary.values(), *special_ids.values()]) + 2)
    for token, token_id in vocabulary.items():
        token_text = (
            token.removesuffix(word_suffix) + " "
            if word_suffix and token.endswith(word_suffix)
            else token
        )
        token_bytes[token_id] = token_to_bytes(token_text)
    for token, token_id in special_ids.items():
        token_bytes[token_id] = token.encode()
    return pa.array(token_bytes, pa.binary())
