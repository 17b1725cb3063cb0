"""Deobfuscate identifiers in text while tracking offsets back to the source text."""

from __future__ import annotations

import html
import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from urllib.parse import unquote

# Maps each ASCII character to the Cyrillic and Greek letters or punctuation marks that resemble it.
HOMOGLYPHS = {
    "a": "аα",
    "c": "сϲ",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "l": "ӏ",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "v": "ν",
    "w": "ԝ",
    "x": "х",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "-": "‐‑‒–−",
    ".": "。·",
}
# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Common words that are treated as digits only in a sequence with an unambiguous digit name.
AMBIGUOUS_NAMES = {"oh", "un", "null", "uno"}
# Spelled-out email address symbols in the same languages.
AT_NAMES = "at|ät|arobase|arroba"
DOT_NAMES = "dot|punkt|point|punto"

_DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}


@dataclass
class Alignment:
    """The spans replaced by a rewrite, as `(start, end)` offsets in the result and in the source."""

    results: list[tuple[int, int]] = field(default_factory=list)
    sources: list[tuple[int, int]] = field(default_factory=list)

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the result back to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        span_index = bisect_right(self.results, offset, key=lambda span: span[0]) - 1
        if span_index >= 0:
            if offset < self.results[span_index][1]:
                return self.sources[span_index]
            offset += self.sources[span_index][1] - self.results[span_index][1]
        return offset, offset + 1


@dataclass(frozen=True)
class Transducer:
    """A regex rewrite rule. If `needs_any` is set, text containing none of its characters is skipped."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]
    needs_any: str = ""

    def rewrite(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment with the input."""
        if self.needs_any and not any(char in text for char in self.needs_any):
            return text, Alignment()
        parts = []
        alignment = Alignment()
        source_end = 0
        result_end = 0
        for match in self.pattern.finditer(text):
            replacement = self.replace(match)
            if replacement != match[0]:
                parts += [text[source_end : match.start()], replacement]
                result_start = result_end + match.start() - source_end
                source_end = match.end()
                result_end = result_start + len(replacement)
                alignment.results.append((result_start, result_end))
                alignment.sources.append(match.span())
        return "".join([*parts, text[source_end:]]), alignment


def deobfuscate(text: str) -> tuple[str, list[Alignment]]:
    """Return the deobfuscated text and its alignments, in the order needed to map spans back to the source."""
    alignments = []
    for transducer in _build_cascade():
        text, alignment = transducer.rewrite(text)
        if alignment.results:
            alignments.insert(0, alignment)
    return text, alignments


@cache
def _build_cascade() -> tuple[Transducer, ...]:
    return (
        _escape_transducer(),
        _homoglyph_transducer(),
        _spelled_digit_transducer(),
        _bracketed_symbol_transducer(),
        _delimited_symbol_transducer(),
        _spaced_symbol_transducer(),
    )


def _escape_transducer() -> Transducer:
    """Decode numeric HTML references such as `&#64;`, and named entities or URL escapes for `@`, `.` and `+`."""
    pattern = (
        r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus);|%(?:40|2[bBeE])"
    )
    return Transducer(
        re.compile(pattern), lambda match: html.unescape(unquote(match[0])), "&%"
    )


def _homoglyph_transducer() -> Transducer:
    """Normalize homoglyphs, full-width and styled forms and Unicode digits to ASCII; strip invisible characters."""
    ascii_map = {}
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        category = unicodedata.category(char)
        if category == "Nd":
            ascii_map[char] = str(unicodedata.digit(char))
        elif category == "Cf":
            ascii_map[char] = ""
        elif (
            category != "Cn"
            and len(normalized := unicodedata.normalize("NFKC", char)) == 1
            and normalized.isascii()
        ):
            ascii_map[char] = normalized
    ascii_map |= {
        char: normalized for normalized, chars in HOMOGLYPHS.items() for char in chars
    }
    unchanged = "".join(
        char for char in map(chr, range(0x250)) if char not in ascii_map
    )
    return Transducer(
        re.compile(f"[^{re.escape(unchanged)}]"),
        lambda match: ascii_map.get(match[0], match[0]),
    )


def _spelled_digit_transducer() -> Transducer:
    """Convert spelled-out digits to numerals, e.g. `plus four four two` to `+442`."""
    # The regex engine can skip a branch early only if its first letter is matched case-sensitively.
    suffixes_by_initial = {
        initial: "|".join(word[1:] for word in _DIGITS if word[0] == initial)
        for initial, *_ in _DIGITS
    }
    branches = "|".join(
        f"[{initial}{initial.upper()}](?i:{suffixes})"
        for initial, suffixes in suffixes_by_initial.items()
    )
    name_pattern = rf"(?:{branches})\b"
    initials = "p" + "".join(suffixes_by_initial)

    def replace(match: re.Match) -> str:
        words = re.findall(r"\w+", match["names"].lower())
        if AMBIGUOUS_NAMES.issuperset(words) or not _DIGITS.keys() >= set(words):
            return match[0]
        return "+" * bool(match["plus"]) + "".join(_DIGITS[word] for word in words)

    pattern = rf"\b(?=[{initials}{initials.upper()}])(?P<plus>[pP](?i:lus) |)(?P<names>{name_pattern}(?:(?:,? |-){name_pattern})*+)"
    return Transducer(re.compile(pattern), replace)


def _bracketed_symbol_transducer() -> Transducer:
    """Replace bracketed forms such as `[at]` and `(dot)`, including surrounding spaces, with their symbols."""
    pattern = rf" ?[\[({{<] ?(?:(?P<at>{AT_NAMES}|@)|{DOT_NAMES}|\.) ?[\])}}>] ?"
    return Transducer(re.compile(pattern, re.IGNORECASE), _match_to_symbol, "[({<")


def _delimited_symbol_transducer() -> Transducer:
    """Replace `_dot_` and `-dot-` with `.`, and `_at_` and `-at-` with `@` if the domain spells a dot the same way."""
    pattern = (
        r"([_-])(?:(?P<at>(?i:at)\1(?=[A-Za-z0-9.-]{1,63}?\1(?i:dot)\1))|(?i:dot)\1)"
    )
    return Transducer(re.compile(pattern), _match_to_symbol, "_-")


def _spaced_symbol_transducer() -> Transducer:
    """Replace ` dot ` and ` @ ` with their symbols. ` at ` is common in prose, so it requires more context.

    It must be uppercase, precede a domain with a spelled-out dot, or follow what looks like an email local part.
    """
    domain = r"[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){0,8}+"
    after_local_part = "|".join(
        rf"(?<=[a-z][._][a-z]{{{length}}} at )" for length in range(1, 16)
    )
    contextual_at = rf"at (?:(?={domain} (?i:dot) )|(?<=[a-z.][0-9] at )|(?<=[a-z.][0-9]{{2}} at )|{after_local_part})"
    pattern = rf" (?<=[A-Za-z0-9] )(?:(?P<at>@ |AT |{contextual_at})|(?i:dot) )(?=[A-Za-z0-9])"
    return Transducer(re.compile(pattern), _match_to_symbol)


def _match_to_symbol(match: re.Match) -> str:
    return "@" if match["at"] else "."
