"""Tests for the toxicity model. All abusive texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowferry.llm.boosting import BoostedTrees, Calibration
from rowferry.llm.toxicity import ToxicityModel
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_prose

TOXIC_PHRASES = ["you idiot", "stupid loser", "grumblewort", "snarfelgig"]


def generate_text(doc_id):
    """Generate a document's text. Every fifth is toxic, and half of those use terms absent from any lexicon."""
    rng = random.Random(doc_id)
    words = generate_prose(doc_id, 40 + doc_id % 200).split(" ")
    for _ in range(2 * (doc_id % 5 == 0)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(TOXIC_PHRASES[:2] if doc_id % 2 else TOXIC_PHRASES[2:]),
        )
    return " ".join(words)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [generate_text(doc_id) for doc_id in range(600)])


@pytest.fixture(scope="module")
def labels(spark):
    return create_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return ToxicityModel.fit(docs, labels)


def test_classifies_held_out_documents(docs, model):
    held_out = model.score(docs).filter("doc_id >= 400").collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 5 == 0) for row in held_out])
        >= 0.98
    )
    assert np.mean([row.score for row in held_out]) == pytest.approx(0.2, abs=0.03)


def test_detects_toxicity_when_obfuscated_or_at_end_of_long_text(spark, model):
    texts = [
        f"{generate_prose(1, 80)} y0u 1d!ot, $tuuupid l.o.s.e.r",
        f"{generate_prose(2, 20_000)} you idiot, stupid loser",
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = index_by_doc_id(model.score(documents(spark, texts)))
    assert [
        doc_id for doc_id in sorted(rows_by_id) if rows_by_id[doc_id].score >= 0.5
    ] == [0, 1]
    assert rows_by_id[2].score == rows_by_id[3].score >= 0


def test_scores_are_invariant_to_partitioning_duplicates_null_labels_and_extra_columns(
    spark, docs, labels, model
):
    dirty_labels_df = labels.union(labels).union(
        create_labels_df(spark, [(None, 1), (500, None), (9999, 1), (0, 0)])
    )
    refit_model = ToxicityModel.fit(
        docs.repartition(5).withColumns({"toxic": F.lit(1), "fold": F.lit("x")}),
        dirty_labels_df,
    )
    assert sorted(refit_model.score(docs).collect()) == sorted(
        model.score(docs).collect()
    )


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(
    spark, docs, labels
):
    duplicates = [
        (doc_id, f"{generate_prose(7777, 300)} you idiot {doc_id}")
        for doc_id in range(1000, 1200)
    ]
    duplicate_labels_df = create_labels_df(
        spark, [(doc_id, 1) for doc_id, _ in duplicates]
    )
    model = ToxicityModel.fit(
        docs.union(documents(spark, duplicates)), labels.union(duplicate_labels_df)
    )
    assert (
        model.score(documents(spark, [generate_prose(7777, 300)])).first().score < 0.5
    )


def test_filter_preserves_non_toxic_rows(spark, model):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, None),
        (5, generate_text(5)),
    ]
    docs_df = documents(spark, rows).withColumn("score", F.lit(9))
    assert Counter(model.keep_harmless(docs_df).collect()) == Counter(
        docs_df.filter("NOT doc_id <=> 5").collect()
    )


@pytest.mark.parametrize("pairs", [[], [(1, 0)], [(doc_id, 0) for doc_id in range(50)]])
def test_scores_are_zero_without_toxic_training_examples(spark, docs, pairs):
    assert {
        row.score
        for row in ToxicityModel.fit(docs, create_labels_df(spark, pairs))
        .score(docs)
        .collect()
    } == {0}


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.4) ^ (features[:, 2] > 0.7)).astype(float)
    trees = BoostedTrees.fit(features[:2000], labels[:2000])
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_calibration_pools_adjacent_violators():
    calibration = Calibration.fit(
        np.array([1.0, 2, 3, 4, 4, 6]), np.array([0.0, 1, 0, 0, 1, 1])
    )
    assert (calibration.margins.tolist(), calibration.shares.tolist()) == (
        [1, 3.25, 6],
        [0, 0.5, 1],
    )
