from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowferry.llm import licenses
from rowferry.llm.license_templates import LICENSE_TEXTS, standard_templates
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_prose

WORDS = st.sampled_from("abcd")


def dice(left, right):
    shared_bigrams = Counter(pairwise(left)) & Counter(pairwise(right))
    return 2 * shared_bigrams.total() / (len(left) + len(right) - 2)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(WORDS, min_size=2, max_size=8),
    st.lists(WORDS, max_size=25),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_pruned_scan_matches_brute_force(template, words, threshold):
    templates = licenses.Templates.of([("made-up", " ".join(template))], threshold)
    matches = templates.scan(pa.array(["a", " ".join(words), "b"])).to_pylist()[1]
    passages = [
        words[start:end]
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
    ]
    assert bool(matches) == any(
        dice(passage, template) >= threshold for passage in passages
    )
    for match in matches:
        assert (
            threshold
            <= match["dice"]
            == dice(words[match["start_word"] : match["end_word"]], template)
        )


def test_template_embedded_in_prose_matches_only_its_own_license():
    templates = standard_templates()
    texts = pa.array(
        [
            f"{generate_prose(1, 40)} {template_text}\n{generate_prose(2, 40)}"
            for _, template_text in templates
        ]
    )
    actual = licenses.Templates.of(templates, 0.85).scan(texts).to_pylist()
    for (name, _), matches in zip(templates, actual):
        assert [(match["license"], match["dice"]) for match in matches] == [(name, 1)]


def test_detects_reworded_commented_and_repeated_notices_without_false_positives(spark):
    commented_license = "\n".join(
        f" * {line}"
        for line in LICENSE_TEXTS["MIT"].replace("AUTHORS", "CONTRIBUTORS").splitlines()
    )
    expected_by_text = {
        commented_license: ["MIT"],
        generate_prose(1, 30_000)
        + " LICENCED UNDER the Apache Licence v2.0": ["Apache-2.0"],
        "Licensed under CC BY-NC 4.0. Foo. All rights reserved": [
            "CC-BY-NC-4.0",
            "LicenseRef-AllRightsReserved",
        ],
        "Released under the MIT License. " * 500: ["MIT"] * 500,
    }
    texts = [
        *expected_by_text,
        *EDGE_CASE_TEXTS,
        generate_prose(3, 2000),
        "He lost his license under the bridge.",
    ]
    actual = index_by_doc_id(
        licenses.scan_licenses(documents(spark, texts).withColumn("licenses", F.lit(1)))
    )
    for doc_id, text in enumerate(texts):
        assert [
            match.license for match in actual[doc_id].licenses
        ] == expected_by_text.get(text, [])
    assert 0.95 < actual[0].licenses[0].dice < 1


def test_ties_resolve_to_first_template():
    templates = licenses.Templates.of([("first", "a b c"), ("second", "a b c")], 0.9)
    assert [
        match["license"] for match in templates.scan(pa.array(["a b c"])).to_pylist()[0]
    ] == ["first"]


def test_rejects_template_without_bigrams():
    with pytest.raises(ValueError, match="two words"):
        licenses.Templates.of([("made-up", "word")], 0.9)
