"""Normalise and pre-tokenize text according to a tokenizer file, before BPE merges are applied."""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from rowferry.llm.arrays import to_list_array, flatten_string_bytes

# Split patterns used by byte-level tokenizers: one keeps each word's leading space, the other drops all whitespace.
LEADING_SPACE_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BARE_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Byte-to-character mapping for vocabularies: visible bytes map to themselves, the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_ALPHABET = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]

_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
_LATIN_PATTERN = r"^[\t-\r -\x{17f}]*$"
_IS_BLANK = np.isin(np.arange(256), list(b" \n"))
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def token_to_bytes(token: str) -> bytes:
    """Decode a token written in `BYTE_ALPHABET` to its raw bytes."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the start of whitespace runs, keeping words intact. Return the chunks and per-text offsets."""
    data, text_offsets = flatten_string_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    blank_positions = np.flatnonzero(_IS_BLANK[data])
    is_boundary[
        blank_positions[~_IS_WHITESPACE_LAST_BYTE[data[blank_positions - 1]]]
    ] = True
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


@dataclass(frozen=True)
class PreTokenizer:
    """Splits chunks of text into words and special tokens.

    Letter categories and combining mark order vary between Unicode versions. Latin text is unaffected, so it is
    split with a local regex. Other text is delegated to the `tokenizers` library, which defines the file format.

    Attributes:
        latin_word: The compiled word pattern for Latin text.
        lower_case: Whether text is lowercased before splitting.
        special_tokens: Tokens that are never split, longest first.
        general: Fallback tokenizer with the file's normaliser and pre-tokenizer but no vocabulary.
    """

    latin_word: re.Pattern
    lower_case: bool
    special_tokens: tuple[str, ...]
    general: tokenizers.Tokenizer

    @classmethod
    def of(cls, spec: dict) -> PreTokenizer:
        """Build a pre-tokenizer from a parsed tokenizer file. Raise `ValueError` for unsupported steps."""
        pattern = _resolve_word_pattern(
            _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        normalizers = _get_component_steps(spec["normalizer"], "normalizers")
        supported = [{"type": "NFC"}, {"type": "Lowercase"}]
        if pattern == BARE_WORD_PATTERN:
            supported.append(
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
            )
        if unsupported := [step for step in normalizers if step not in supported]:
            raise ValueError(f"Unsupported normalizers: {unsupported}")
        for category in "LN":
            category_chars = (
                char
                for char in map(chr, range(0x180))
                if unicodedata.category(char)[0] == category
            )
            pattern = pattern.replace(rf"\p{{{category}}}", "".join(category_chars))
        spec_without_vocab = spec | {
            "model": spec["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        return cls(
            latin_word=re.compile(pattern),
            lower_case={"type": "Lowercase"} in normalizers,
            special_tokens=tuple(
                sorted(
                    (token["content"] for token in spec["added_tokens"]),
                    key=len,
                    reverse=True,
                )
            ),
            general=tokenizers.Tokenizer.from_str(json.dumps(spec_without_vocab)),
        )

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into a list of words."""
        latin_mask = pc.match_substring_regex(chunks, _LATIN_PATTERN)
        for token in self.special_tokens:
            latin_mask = pc.and_not(latin_mask, pc.match_substring(chunks, token))
        words = []
        offsets = [0]
        find_words = self.latin_word.findall
        for chunk, is_latin in zip(
            np.asarray(chunks).tolist(), np.asarray(latin_mask).tolist()
        ):
            if is_latin:
                words += find_words(chunk.lower() if self.lower_case else chunk)
            else:
                words += self._split_any(chunk)
            offsets.append(len(words))
        return to_list_array(pa.array(words, pa.string()), np.array(offsets))

    def _split_any(self, chunk: str) -> list[str]:
        special_pattern = "|".join(map(re.escape, self.special_tokens)) or "(?!)"
        words = []
        for index, part in enumerate(re.split(f"({special_pattern})", chunk)):
            if index % 2:
                words.append(part)
            elif part:
                normalized = (
                    self.general.normalizer.normalize_str(part)
                    if self.general.normalizer
                    else part
                )
                pretokens = self.general.pre_tokenizer.pre_tokenize_str(normalized)
                words += [token_to_bytes(word).decode() for word, _ in pretokens]
        return words


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _resolve_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return LEADING_SPACE_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if (
            pattern == BARE_WORD_PATTERN
        ):
            return BARE_WORD_PATTERN
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
