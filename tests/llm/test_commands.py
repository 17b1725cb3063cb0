from collections import Counter

import pytest

import corpus_pipeline
from rowferry.llm import jobs
from rowferry.llm.__main__ import main
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_prose
from tests.llm.test_bpe import both

# The email address is synthetic test data.
TEXTS = [
    generate_prose(1, 3000),
    generate_prose(2, 40),
    "write to jane@example.org",
    *EDGE_CASE_TEXTS[:4],
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS).write.parquet(f"{directory}/documents.parquet")
    return str(directory)


def test_cli_writes_job_output(spark, corpus_dir, tmp_path):
    main(["document_sketches", corpus_dir, "--output", f"{tmp_path}/sketches"], spark)
    actual = index_by_doc_id(spark.read.parquet(f"{tmp_path}/sketches"))
    assert [bool(actual[doc_id].sketch) for doc_id in range(len(TEXTS))] == [
        True
    ] * 3 + [False] * 3 + [True]


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, corpus_dir):
        return docs.filter("IF(doc_id = 2, raise_error('interrupted'), true)")

    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage), ("packing", None)],
        )
        return corpus_pipeline.prepare(spark, corpus_dir, str(tmp_path))

    with pytest.raises(Exception, match="interrupted"):
        run_pipeline(corpus_pipeline.mask_personal_data, failing_stage)
    sequences = run_pipeline(failing_stage, lambda spark, docs, corpus_dir: docs)[
        "sequences"
    ].collect()

    reference = both(jobs.TRAINING_TOKENIZER)[1]
    masked = [(text or "").replace("jane@example.org", "[EMAIL]") for text in TEXTS]
    expected = Counter(
        token
        for text in masked
        for token in [*reference.encode(text, add_special_tokens=False).ids, 0]
    )
    assert Counter(token for row in sequences for token in row.ids) == expected
    assert max(len(row.ids) for row in sequences) == jobs.SEQUENCE_TOKENS


@pytest.mark.parametrize("name", ["_corpus", "toxicity"])
def test_output_dir_with_unrelated_content_is_rejected_and_unmodified(
    spark, corpus_dir, tmp_path, name
):
    (tmp_path / name).write_text("something else")
    with pytest.raises(ValueError, match="not made from"):
        corpus_pipeline.prepare(spark, corpus_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == [name]
