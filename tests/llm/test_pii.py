"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowferry.llm import pii
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_prose

PIECES = [*"a@.-+ ()10_é", "b.c", "25", "256", "4111", "1111", "1.2.3", "1111 1111"]


def find_reference_spans(text):
    """Find unobfuscated PII spans using naive regexes with no backtracking guards."""

    def extract_digits(candidate):
        return [int(char) for char in candidate if char in "0123456789"]

    def is_luhn_valid(candidate):
        weighted_digits = (
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(candidate),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference(text):
    assert [
        span[:3] for span in pii.find_pii_spans(text) if not span.disguised
    ] == find_reference_spans(text)


def test_detects_adjacent_email_addresses():
    assert [span[:3] for span in pii.find_pii_spans("a@b.c_d@e.f")] == [
        ("email", 0, 5),
        ("email", 5, 11),
    ]


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane(AT)example{.}org"),
        ("email", "jane dot roe at mail dot example dot org"),
        ("email", "jane.roe at example.org"),
        ("email", "jane @ example.org"),
        ("email", "jаnе＠ехаmрlе．оrg"),
        ("email", "jane​@​example.org"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four one one one 1111 1111 1111"),
        ("phone", "plus one five five five oh one zero one two three four"),
        ("phone", "+49 drei null eins zwei drei vier fünf sechs"),
        ("phone", "+٤٤ ٢٠ ٧٩٤٦ ٠٠٠٠"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguise):
    text = f"😀 ﬁve two​ [dot] then {disguise}, and so on"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in pii.find_pii_spans(text)
    ] == [(kind, disguise, True)]


def test_reports_both_plain_span_and_enclosing_homoglyph_span():
    assert pii.find_pii_spans("jоhn@example.org") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon. One or two may come.",
        "Visit us at example.org",
        "3 @ 4.50 each",
        generate_prose(1, 5000),
    ],
)
def test_no_false_positives_on_prose(text):
    assert pii.find_pii_spans(text) == []


def test_long_character_runs_are_scanned_in_linear_time():
    for text in (
        "a" * 500_000 + "@",
        "1" * 500_000,
        "+1" + " " * 500_000,
        "0" * 9000 + "1.2.3.4" + "9" * 9000,
    ):
        assert pii.find_pii_spans(text) == []


def test_detect_pii_overwrites_spans_and_preserves_edge_case_and_duplicate_rows(spark):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a@b.org"), (None, "a@b.org")]
    ).withColumn("spans", F.lit(1))
    rows = pii.detect_pii(docs).collect()
    assert sorted(len(row.spans) for row in rows) == [0] * len(EDGE_CASE_TEXTS) + [1, 1]


def test_redact_masks_overlapping_spans_once_and_preserves_other_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "é jоhn@example.org or +1 (555) 010-1234, 192 dot 0 dot 2 dot 1.",
    ]
    actual = index_by_doc_id(pii.redact(documents(spark, texts)))
    assert [actual[doc_id].text for doc_id in range(len(texts))] == [
        *EDGE_CASE_TEXTS,
        "é [EMAIL] or [PHONE], [IP].",
    ]


# The identifiers are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "".join(f"&#{ord(char)};" for char in "jane@example.org")),
        ("email", "jane&commat;example&period;org"),
        ("email", "jane&#xFF20;example.or&#x67;"),
        ("email", "jane%40example%2Eorg"),
        ("email", "jane_dot_doe_AT_example_DOT_org"),
        ("email", "jane-at-my-example-dot-org"),
        ("ip", "192-dot-0-dot-2-dot-1"),
        ("phone", "%2B1 202 555 0100"),
    ],
)
def test_escaped_and_delimited_pii_maps_to_source_offsets(kind, written):
    prefix = "caf&#233; &#0;&#1;&#xD800;&#9999999; ?to="
    assert pii.find_pii_spans(f"{prefix}{written} &#33;") == [
        (kind, len(prefix), len(prefix + written), True)
    ]


@pytest.mark.parametrize(
    "text",
    ["stay-at-home.org", "created_at_utc.day", "a polka-dot-print", "up 5%40 times"],
)
def test_no_false_positives_on_compound_words_or_stray_escapes(text):
    assert pii.find_pii_spans(text) == []
