import pytest
from pyspark.sql import functions as F

from rowferry.llm import fingerprints
from rowferry.llm.fingerprints import SketchConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_prose,
    get_shingles,
)


def compare_sketches(spark, text_a, text_b, config=SketchConfig()):
    pair_df = spark.createDataFrame([(text_a, text_b)], "a string, b string")
    a, b = F.col("a"), F.col("b")
    sketches_df = pair_df.select(
        config.sketch(a).alias("a"), config.sketch(b).alias("b")
    )
    metrics = {
        "resemblance": fingerprints.resemblance(a, b),
        "containment": config.containment(a, b),
    }
    return sketches_df.withColumns(metrics | {"merged": config.merge(a, b)}).first()


def test_estimates_are_exact_without_downsampling(spark):
    text_a = generate_prose(1, 300) + " " + generate_prose(2, 100)
    text_b = generate_prose(1, 300) + " " + generate_prose(3, 500)
    a = get_shingles(text_a, 5)
    b = get_shingles(text_b, 5)
    actual = compare_sketches(spark, text_a, text_b, SketchConfig(scale=1))
    assert (actual.resemblance, actual.containment) == (
        len(a & b) / len(a | b),
        len(a & b) / len(a),
    )


def test_sketch_contains_all_hashes_below_threshold(spark):
    docs = documents(spark, [generate_prose(1, 5000)])
    all_hashes, sampled_hashes = (
        fingerprints.with_sketch(docs, SketchConfig(scale)).first().sketch
        for scale in (1, 8)
    )
    assert sampled_hashes == [value for value in all_hashes if value < 2**60]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.15)


def test_containment_detects_short_text_in_much_longer_text(spark):
    actual = compare_sketches(
        spark,
        generate_prose(1, 400),
        f"{generate_prose(2, 20_000)} {generate_prose(1, 400).upper()}  {generate_prose(3, 20_000)}",
    )
    assert actual.containment == 1 and actual.resemblance < 0.02
    assert actual.merged == actual.b


def test_merged_sketch_estimates_containment_in_corpus(spark):
    config = SketchConfig()
    corpus_df = documents(spark, [generate_prose(seed % 4, 2000) for seed in range(9)])
    corpus_sketch = config.merge_all(fingerprints.with_sketch(corpus_df))
    texts = [
        generate_prose(1, 2000),
        f"{generate_prose(2, 2000)} {generate_prose(50, 2000)}",
        generate_prose(51, 2000),
        None,
    ]
    actual = index_by_doc_id(
        config.containment_in(
            fingerprints.with_sketch(documents(spark, texts)), corpus_sketch
        )
    )
    assert [actual[doc_id].containment for doc_id in range(4)] == [
        1,
        pytest.approx(0.5, abs=0.08),
        0,
        None,
    ]


def test_only_texts_without_words_have_empty_sketches(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]).withColumn(
        "sketch", F.lit(1)
    )
    sketches_df = fingerprints.with_sketch(docs)
    rows = sketches_df.select(
        "text", fingerprints.sketch_to_hex(F.col("sketch")).alias("printed")
    ).collect()
    assert {row.text for row in rows if not row.printed} == set(EDGE_CASE_TEXTS[:3])
    assert len({row.printed for row in rows}) == len(EDGE_CASE_TEXTS) - 2
    assert compare_sketches(spark, None, " ")[2:] == (1.0, None, [])
    assert fingerprints.with_sketch(documents(spark, [])).collect() == []
    assert "Python" not in sketches_df._jdf.queryExecution().executedPlan().toString()
