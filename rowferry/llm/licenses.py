"""Detect licenses in documents by comparing word bigrams to license templates with the Dice coefficient.

A license statement is usually a small part of a document, so each template is compared against spans as well as
the full text. Bigrams are treated as multisets: Dice is `2 * overlap / (span_size + template_size)`. To reach
a threshold t, the smaller multiset must be at least `t / (2 - t)` times the size of the larger one. This length
filter prunes most templates for a document, and most spans for a template, before scoring.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    concat_lists,
    lengths_to_offsets,
    lookup_sorted,
    run_starts,
)
from rowferry.llm.license_templates import standard_templates
from rowferry.llm.tasks import map_column
from rowferry.llm.words import EncodedWords

# Whole-word patterns for spelling variants in license texts, mapped to their canonical form.
SPELLING_VARIANTS = {
    "licence(d|s)?": r"license\1",
    "https": "http",
    "v|ver": "version",
    r"v(\d+)": r"version \1",
}

_MATCHES_SCHEMA = (
    "array<struct<license: string, dice: double, start_word: int, end_word: int>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start_word": pa.int32(),
        "end_word": pa.int32(),
    }
)
_EPSILON = 1e-9


class LicenseMatch(NamedTuple):
    """A span that matches a license template. Offsets count normalized words, and `end_word` is exclusive."""

    license: str
    dice: float
    start_word: int
    end_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.85,
    output: str = "licenses",
) -> DataFrame:
    """Add a column listing every `LicenseMatch` in the full text, by position. Null or empty texts have no matches.

    `templates` holds (license name, text) pairs and defaults to `standard_templates()`. Among overlapping
    spans, the highest score (shared minus differing bigrams) is kept, with ties broken by template order.
    """
    spark = docs.sparkSession
    index_bc = spark.sparkContext.broadcast(
        Templates.of(templates or standard_templates(), threshold)
    )
    return docs.withColumn(
        output,
        map_column(
            spark,
            lambda texts: index_bc.value.scan(texts),
            F.col("text"),
            _MATCHES_SCHEMA,
        ),
    )


def normalize_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase alphanumeric tokens and canonicalize `SPELLING_VARIANTS`."""
    raw_words = EncodedWords.of(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_words.distinct, "NFKC"))
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pN]+", " ")
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = pc.replace_substring_regex(
            normalized, rf"\b(?:{variant})\b", canonical
        )
    tokens = EncodedWords.of(normalized)
    encoded = pa.DictionaryArray.from_arrays(tokens.indexes, tokens.distinct)
    tokens_per_word = pa.ListArray.from_arrays(
        lengths_to_offsets(tokens.counts), encoded
    )
    return concat_lists(
        tokens_per_word.take(raw_words.indexes), lengths_to_offsets(raw_words.counts)
    )


@dataclass(frozen=True)
class Templates:
    """A bigram count index of license templates. Its size is independent of the corpus.

    Attributes:
        licenses: License name of each template.
        words: Vocabulary of all templates.
        bigrams: Sorted keys of all template bigrams.
        counts: Count of each bigram (row) in each template (column).
        threshold: Minimum Dice coefficient for a match.
    """

    licenses: list[str]
    words: pa.Array
    bigrams: np.ndarray
    counts: np.ndarray
    threshold: float

    @classmethod
    def of(cls, templates: Sequence[tuple[str, str]], threshold: float) -> Templates:
        """Build the index from (license name, text) pairs. Each text must have at least two words."""
        tokens = normalize_words(pa.array([text for _, text in templates], pa.string()))
        vocab = tokens.values.dictionary
        template_ids, _, keys = _extract_bigrams(tokens, vocab)
        bigrams, bigram_ids = np.unique(keys, return_inverse=True)
        counts = np.zeros((len(bigrams), len(templates)), np.int32)
        np.add.at(counts, (bigram_ids, template_ids), 1)
        if not counts.any(axis=0).all() or not 0 < threshold <= 1:
            raise ValueError(
                "Templates need two words or more, and the threshold must be above 0 and at most 1"
            )
        return cls([name for name, _ in templates], vocab, bigrams, counts, threshold)

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the non-overlapping license matches in each text."""
        text_ids, positions, keys = _extract_bigrams(normalize_words(texts), self.words)
        bigram_ids = lookup_sorted(self.bigrams, keys)
        text_ids, positions, bigram_ids = (
            text_ids[bigram_ids >= 0],
            positions[bigram_ids >= 0],
            bigram_ids[bigram_ids >= 0],
        )
        sizes = self.counts.sum(axis=0)
        min_overlap = sizes * self.threshold / (2 - self.threshold) - _EPSILON
        matches = [[] for _ in range(len(texts))]
        starts = run_starts(text_ids)
        for start, end in zip(starts, [*starts[1:], len(text_ids)]):
            candidates = np.flatnonzero(min_overlap <= end - start)
            text_bigrams, text_counts = np.unique(
                bigram_ids[start:end], return_counts=True
            )
            overlap = np.minimum(
                self.counts[np.ix_(text_bigrams, candidates)], text_counts[:, None]
            ).sum(axis=0)
            scored_matches = [
                scored_match
                for template in candidates[overlap >= min_overlap[candidates]]
                for scored_match in self._passages(
                    template,
                    sizes[template],
                    positions[start:end],
                    bigram_ids[start:end],
                )
            ]
            matches[text_ids[start]] = _drop_overlapping_matches(scored_matches)
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _passages(
        self, template: int, size: int, positions: np.ndarray, bigram_ids: np.ndarray
    ) -> Iterator[tuple[int, LicenseMatch]]:
        """Yield the best (score, match) for each matching start position. The score is shared minus differing bigrams."""
        max_counts = self.counts[bigram_ids, template]
        positions = positions[max_counts > 0]
        bigram_ids = bigram_ids[max_counts > 0]
        max_counts = max_counts[max_counts > 0]
        excess_starts = _last_excess_starts(bigram_ids, max_counts)
        max_length = size * (2 - self.threshold) / self.threshold + _EPSILON
        ends = np.searchsorted(positions, positions + int(max_length))
        for start in np.flatnonzero(
            (ends - np.arange(len(ends))) * max_length >= size * size
        ):
            overlap = np.cumsum(excess_starts[start : ends[start]] < start)
            total = size + positions[start : ends[start]] - positions[start] + 1
            candidates = np.flatnonzero(2 * overlap / total >= self.threshold)
            if len(candidates):
                scores = 3 * overlap - total
                best = candidates[scores[candidates].argmax()]
                span = int(positions[start]), int(positions[start + best]) + 2
                yield int(scores[best]), LicenseMatch(
                    self.licenses[template], 2 * overlap[best] / total[best], *span
                )


def _extract_bigrams(
    tokens: pa.ListArray, vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word position and key of every bigram with both words in `vocab`."""
    word_ids = (
        pc.index_in(tokens.values.dictionary, vocab)
        .fill_null(-1)
        .to_numpy()[tokens.values.indices.to_numpy()]
    )
    offsets = tokens.offsets.to_numpy()
    starts = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
    text_ids = np.searchsorted(offsets, starts, side="right") - 1
    in_same_text = starts + 1 < offsets[text_ids + 1]
    starts = starts[in_same_text]
    text_ids = text_ids[in_same_text]
    return (
        text_ids,
        starts - offsets[text_ids],
        word_ids[starts].astype(np.int64) << 32 | word_ids[starts + 1],
    )


def _last_excess_starts(bigram_ids: np.ndarray, max_counts: np.ndarray) -> np.ndarray:
    """Return the last span start for which each bigram occurrence exceeds its maximum count, or -1 if none."""
    order = np.argsort(bigram_ids, kind="stable")
    lookback = np.arange(len(bigram_ids)) - max_counts[order]
    earlier = order[np.maximum(lookback, 0)]
    excess_starts = np.empty(len(bigram_ids), np.int64)
    excess_starts[order] = np.where(
        (lookback >= 0) & (bigram_ids[earlier] == bigram_ids[order]), earlier, -1
    )
    return excess_starts


def _drop_overlapping_matches(
    scored_matches: list[tuple[int, LicenseMatch]],
) -> list[LicenseMatch]:
    covered, selected = set(), []
    for _, match in sorted(scored_matches, key=lambda scored_match: -scored_match[0]):
        if covered.isdisjoint(positions := range(match.start_word, match.end_word)):
            covered.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.start_word)
