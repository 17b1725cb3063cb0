import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowferry.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_prose,
    split_words,
)


def compute_basic_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def junk(seed):
    """Generate low-quality text by corrupting prose in one of three ways, selected by the seed."""
    words = split_words(generate_prose(seed, 120))
    return [
        " | ".join(words),
        " ".join(f"{word}$$$" for word in words),
        "!! ".join(words).upper(),
    ][seed % 3]


def test_basic_counts_match_python_reference(spark):
    passage = generate_prose(2, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        f"{passage} # {passage}",
        passage,
        passage,
        generate_prose(3, 20_000) * 2,
        junk(1),
    ]
    rows_by_id = index_by_doc_id(
        quality.with_signals(documents(spark, texts, partitions=1))
    )
    for doc_id, text in enumerate(texts):
        assert (
            compute_basic_counts(text).items()
            <= rows_by_id[doc_id].signals.asDict().items()
        )


def test_label_model_estimates_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.9, 0.7, 0.95, 0.85])
    specificity = np.array([0.9, 0.6, 0.8, 0.3, 0.95])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = quality.LabelModel.estimate(
        quality.RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.sensitivity == pytest.approx(sensitivity, abs=0.03)
    assert model.specificity == pytest.approx(specificity, abs=0.1)


def test_drops_low_quality_documents_and_tolerates_single_rule_failure(spark):
    without_stop_words = " ".join(
        word for word in split_words(generate_prose(7, 200)) if len(word) > 4
    )
    good_texts = [
        *(generate_prose(seed, 30 + 10 * seed) for seed in range(80)),
        without_stop_words,
    ]
    texts = [*good_texts, *map(junk, range(15)), *EDGE_CASE_TEXTS]
    rows_by_id = index_by_doc_id(
        quality.judge(quality.with_signals(documents(spark, texts)))
    )
    assert rows_by_id[80].signals.n_stop_words == 0
    assert [doc_id for doc_id in sorted(rows_by_id) if rows_by_id[doc_id].kept] == list(
        range(len(good_texts))
    )
    assert not any(
        rows_by_id[doc_id].base_failed for doc_id in range(len(good_texts) + 15)
    )


def test_basic_checks_fail_only_beyond_thresholds(spark):
    cases = [(19, 0, True), (20, 0, False), (100, 30, False), (100, 31, True)]
    df = spark.createDataFrame(
        cases, "n_words long, n_repeat_words long, expected boolean"
    )
    assert df.filter(
        quality.fails_basic_checks(F.struct("n_words", "n_repeat_words"))
        != F.col("expected")
    ).isEmpty()


def test_filter_preserves_clean_corpus_with_duplicates_and_conflicting_columns(spark):
    docs_df = documents(
        spark,
        [(seed % 20 or None, generate_prose(seed % 20, 200)) for seed in range(40)],
    )
    docs_df = docs_df.withColumns({"signals": F.lit(1), "kept": F.lit(False)})
    assert Counter(quality.filter_by_quality(docs_df).collect()) == Counter(
        docs_df.collect()
    )
