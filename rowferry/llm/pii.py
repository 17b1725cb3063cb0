"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detectors run on the original text, and again after `transducers` has deobfuscated it. Matches found
only in the second pass are mapped back to character offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.tasks import map_column
from rowferry.llm.transducers import deobfuscate

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A detected PII span. Offsets count code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii(docs: DataFrame, output: str = "spans") -> DataFrame:
    """Add a column listing every PII `Span` in the full text, sorted by kind in `DETECTORS` order, then by position.

    Null or empty texts have no spans. Spans may overlap, except for unobfuscated spans of the same kind.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text) for text in texts.to_pylist()],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return docs.withColumn(
        output,
        map_column(docs.sparkSession, detect_batch, F.col("text"), _SPANS_SCHEMA),
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share one placeholder. Null texts stay null.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array([_mask_text(text) for text in texts.to_pylist()], pa.string())

    masked = map_column(docs.sparkSession, mask_batch, F.col("text"), "string")
    return docs.withColumn("text", F.coalesce(masked, "text"))


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(char) for char in reversed(found) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


class Detector(NamedTuple):
    """A PII detector: prefilter characters (at least one must be present), a regex and a match validator."""

    needs_any: str
    pattern: regex.Pattern
    accepts: Callable[[str], bool]


# The lookbehinds do not affect results. They avoid retrying at every position in a long run of letters or digits.
DETECTORS = {
    "email": Detector(
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": Detector(
        "0123456789", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip
    ),
    "card": Detector("0123456789", regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": Detector("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in a text. Deobfuscation can add spans but never removes those found in the original."""
    plain_spans = {(kind, *match.span()) for kind, match in _iter_matches(text)}
    spans = {Span(*plain_span, disguised=False) for plain_span in plain_spans}
    deobfuscated, alignments = deobfuscate(text)
    for kind, match in _iter_matches(deobfuscated) if alignments else ():
        start, end = match.span()
        for alignment in alignments:
            start, end = alignment.to_source(start, end)
        # Text such as "3 @ 4.50" looks like an email after deobfuscation, so require an alphabetic top-level domain.
        is_plausible = kind != "email" or match[0].rpartition(".")[2].isalpha()
        if is_plausible and (kind, start, end) not in plain_spans:
            spans.add(Span(kind, start, end, disguised=True))
    kinds = list(DETECTORS)
    return sorted(
        spans, key=lambda span: (kinds.index(span.kind), span.start, span.end)
    )


def _iter_matches(text: str) -> Iterator[tuple[str, regex.Match]]:
    for kind, detector in DETECTORS.items():
        if any(char in text for char in detector.needs_any):
            yield from (
                (kind, match)
                for match in detector.pattern.finditer(text)
                if detector.accepts(match[0])
            )


def _mask_text(text: str) -> str | None:
    """Return the text with PII masked, or None if no PII is found."""
    parts, cursor = [], 0
    for span in sorted(find_pii_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if parts else None
