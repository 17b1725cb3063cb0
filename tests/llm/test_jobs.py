"""End-to-end tests of the jobs and pipeline against Python and SQL reference implementations."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowferry.llm import jobs, jobs_sql
from rowferry.workspace import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_prose
from tests.llm.test_bpe import both
from tests.llm.test_language_model import KneserNey
from tests.llm.test_packing import get_expected_chunks, group_and_validate_sequences
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_quality import compute_basic_counts, junk

TABLES = ("documents", "labels", "pages")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def labels(sample_dir):
    return pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()


def test_bpe_round_trip_digests_match_reference(spark, sample_dir, texts):
    actual = index_by_doc_id(jobs.bpe_round_trip(spark, sample_dir))
    reference = both(jobs.LOSSLESS_TOKENIZER)[1]
    for doc_id, text in texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        assert actual[doc_id] == (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )


def test_pii_spans_match_reference(spark, sample_dir, texts):
    actual = index_by_doc_id(jobs.personal_data(spark, sample_dir))
    for doc_id, text in texts.items():
        spans = find_reference_spans(text)
        serialized, kind_counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(kind for kind, _, _ in spans)
        counts = (kind_counts[kind] for kind in ("email", "ip", "card", "phone"))
        assert actual[doc_id] == (doc_id, *counts, sha256(serialized), serialized, 0)


def test_quality_verdicts_agree_with_unseen_labels(spark, sample_dir, texts, labels):
    actual = index_by_doc_id(jobs.quality_verdicts(spark, sample_dir))
    assert all(
        compute_basic_counts(text).items() <= actual[doc_id].asDict().items()
        for doc_id, text in texts.items()
    )
    eval_labels = [label for label in labels if not actual[label["doc_id"]].base_failed]
    assert sum(
        actual[label["doc_id"]].kept == label["quality"] for label in eval_labels
    ) > 0.98 * len(eval_labels)


def test_packed_sequences_are_nearly_full(spark, sample_dir, texts):
    rows = jobs.packed_sequences(spark, sample_dir).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        get_expected_chunks(texts.items(), 2048)
    )
    assert (
        len(group_and_validate_sequences(rows, 2048))
        < sum(row.length for row in rows) / 2048 + 2
    )


def test_detects_documents_that_mention_a_license(spark, sample_dir, texts):
    actual = {
        row.doc_id
        for row in jobs.stated_licenses(spark, sample_dir).collect()
        if row.license
    }
    assert actual == {
        doc_id
        for doc_id, text in texts.items()
        if "license" in text.lower() or "rights" in text.lower()
    }


def test_toxicity_is_predicted_for_held_out_documents(spark, sample_dir, labels):
    actual = index_by_doc_id(jobs.toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    labeled_rows = [(label["toxic"], actual[label["doc_id"]]) for label in labels]
    confusion_matrix = Counter(
        (toxic, row.predicted) for toxic, row in labeled_rows if row.held_out
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]


def test_language_model_scores_match_reference(spark, sample_dir, texts):
    actual = index_by_doc_id(jobs.language_model_scores(spark, sample_dir))
    reference = KneserNey(
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    )
    for doc_id, text in texts.items():
        reference.assert_scored(actual[doc_id], text)
    assert {row.train_tokens for row in actual.values()} == {reference.totals[()]}
    assert (
        sum(row.score - row.base_score for row in actual.values() if row.held_out) > 0
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.archived_pages, jobs_sql.ARCHIVED_PAGES),
    ],
    ids=["near_duplicates", "archived_pages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert Counter(job(spark, sample_dir).collect()) == Counter(
            conn.sql(statement).fetchall()
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.bpe_round_trip,
        jobs.personal_data,
        jobs.quality_verdicts,
        jobs.stated_licenses,
        jobs.language_model_scores,
        jobs.archived_pages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, job):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert job(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_affects_only_its_target_rows(
    spark, sample_dir, texts, labels
):
    clean = [
        texts[label["doc_id"]]
        for label in labels
        if label["quality"] and not label["toxic"]
    ]
    clean = [
        text for text in clean if len(text) > 900 and not find_reference_spans(text)
    ]
    clean = [text for text in clean if not compute_basic_counts(text)["n_repeat_words"]]
    clean = dict(
        enumerate(list({text[-200:-180]: text for text in clean[:20]}.values()))
    )
    # The toxic text and email address are synthetic test data.
    injected = {
        100: junk(0),
        101: f"{clean[0]} You stupid idiot, worthless loser.",
        102: f"{clean[1]} again",
        103: f"{generate_prose(1, 200)} jane [at] example [dot] org",
    }
    docs = documents(
        spark,
        [
            *clean.items(),
            (2, clean[2]),
            *injected.items(),
            *enumerate(EDGE_CASE_TEXTS, 200),
        ],
    )
    docs = docs.withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "n_chars": F.lit(0).cast("long"),
            "score": F.lit("x"),
        }
    )
    schema, extra_ids_by_stage = docs.dtypes, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, sample_dir)).rows
        assert docs.dtypes == schema
        extra_ids_by_stage.append(
            sorted(
                (
                    Counter(row.doc_id for row in docs.collect()) - Counter(list(clean))
                ).elements()
            )
        )
    assert extra_ids_by_stage == [[2, 101, 102, 103], [2, 102, 103], [103], [103]]
    expected = clean | {103: f"{generate_prose(1, 200)} [EMAIL]"}
    assert {
        row.doc_id: row.text for row in docs.filter("n_chars = length(text)").collect()
    } == expected
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).collect()
    assert Counter(row[:5] for row in chunks) == Counter(
        get_expected_chunks(expected.items(), 2048)
    )
