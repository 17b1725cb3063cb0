"""Document-level counts used to distinguish prose from low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from rowferry.llm.arrays import mix64, lengths_to_segment_ids, run_starts
from rowferry.llm.tasks import map_column
from rowferry.llm.words import EncodedWords, rolling_hashes

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it was for as with be by are this at from on
    der die das und den von zu mit ist sich des auf für nicht ein eine
    de la le et les du un une en que est pour qui dans par sur au
    el y los del se las por con una para es al
""".split()

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among `SYMBOLS`",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of `REPEAT_WINDOW` words that occur twice or more, the first included",
    "n_letter_words": "words with a letter",
    "n_clean_words": "words of letters and digits, with no more than ordinary punctuation around them",
    "n_upper_words": "words of several characters, in capitals",
    "n_loud_words": "words with an exclamation mark",
    "n_stop_words": "words among `STOP_WORDS`",
    "n_stutters": "words that equal the one before",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
}


def signals(spark: SparkSession, text_col: Column) -> Column:
    """Compute the `SIGNALS` of a text column as a struct. All fields are 0 for null or empty text."""
    return map_column(
        spark,
        _compute_signals,
        text_col,
        f"struct<{', '.join(f'{name}: bigint' for name in SIGNALS)}>",
    )


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = EncodedWords.of(texts)
    counts = (
        _word_shape_signals(words) | _repetition_signals(words) | _line_signals(texts)
    )
    return pa.StructArray.from_arrays(
        [pa.array(counts[name].astype(np.int64)) for name in SIGNALS], list(SIGNALS)
    )


def _word_shape_signals(words: EncodedWords) -> dict[str, np.ndarray]:
    vocab = words.distinct
    lengths = pc.utf8_length(words.distinct)
    clean_pattern = r"""^["'(\p{Pi}¿¡]?[\pL\pM\pN]+(?:['’.,/-][\pL\pM\pN]+)*["')\p{Pf}]?[.,;:!?]?["')\p{Pf}]?$"""
    return {
        "n_words": words.counts,
        "word_chars": words.tally(lengths),
        "n_symbols": words.tally(pc.count_substring_regex(vocab, SYMBOL_PATTERN)),
        "n_letter_words": words.tally(pc.match_substring_regex(vocab, r"\pL")),
        "n_clean_words": words.tally(pc.match_substring_regex(vocab, clean_pattern)),
        "n_upper_words": words.tally(
            pc.and_(pc.utf8_is_upper(vocab), pc.greater(lengths, 1))
        ),
        "n_loud_words": words.tally(pc.match_substring(vocab, "!")),
        "n_stop_words": words.tally(
            pc.is_in(pc.utf8_lower(vocab), pa.array(STOP_WORDS))
        ),
    }


def _repetition_signals(words: EncodedWords) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    keys = words.owners.astype(np.int64) << 32 | words.indexes
    sorted_keys = np.sort(keys)
    group_starts = run_starts(sorted_keys)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        top_word_counts,
        sorted_keys[group_starts] >> 32,
        np.diff(group_starts, append=len(keys)),
    )
    return {
        "n_repeat_words": words.total(
            _in_repeated_window(keys, words.window_starts(REPEAT_WINDOW))
        ),
        "n_stutters": words.counts
        - np.bincount(words.owners[run_starts(keys)], minlength=n_texts),
        "n_distinct_words": np.bincount(
            sorted_keys[group_starts] >> 32, minlength=n_texts
        ),
        "n_top_word": top_word_counts,
    }


def _in_repeated_window(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    window_hashes = rolling_hashes(mix64(keys), REPEAT_WINDOW)[starts]
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    duplicate_starts = starts[
        np.asarray(pc.is_in(pa.array(window_hashes), duplicate_hashes))
    ]
    covered = np.zeros(len(keys), bool)
    for offset in range(REPEAT_WINDOW):
        covered[duplicate_starts + offset] = True
    return covered


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = EncodedWords.of_lists(pc.split_pattern(texts, "\n"))
    non_blank = ~np.asarray(pc.ascii_is_space(lines.distinct))[lines.indexes]
    keys = np.sort(
        (lengths_to_segment_ids(lines.counts).astype(np.int64) << 32 | lines.indexes)[
            non_blank
        ]
    )
    n_lines = np.bincount(keys >> 32, minlength=len(texts))
    n_distinct = np.bincount(keys[run_starts(keys)] >> 32, minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
