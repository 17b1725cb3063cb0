import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowferry.llm.components import EDGE_SCHEMA, connected_components
from rowferry.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from rowferry.llm.set_trie import SetTrie
from rowferry.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    get_shingles,
    split_words,
)

SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def cluster_by_brute_force(texts, config):
    shingle_sets, labels = [
        get_shingles(text, config.shingle_words) for text in texts
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and is_similar(
            shingle_sets[a], shingle_sets[b], config.ratio
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, rng, n_edits):
    words = split_words(text)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@settings(max_examples=300, deadline=None, database=None)
@given(SETS, SETS, st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]))
def test_trie_join_matches_brute_force(build_sets, probe_sets, threshold):
    build_array, probe_array = (
        pa.array([sorted(items) for items in sets]) for sets in (build_sets, probe_sets)
    )
    actual = [
        (a, b)
        for a, matches in SetTrie(build_array).join(probe_array, threshold)
        for b in matches
    ]
    pairs = [(a, b) for a in range(len(build_sets)) for b in range(len(probe_sets))]
    assert sorted(actual) == [
        (a, b) for a, b in pairs if is_similar(build_sets[a], probe_sets[b], threshold)
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"n{i}" for i in range(400)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 5)]
    boundary_texts = [
        " ".join(f"t{i}" for i in range(length)) for length in (22, 20, 17)
    ]
    edited_copies = [
        apply_random_edits(
            generate_prose(seed % 25, 40 + 20 * (seed % 25)), rng, seed % 7
        )
        for seed in range(120)
    ]
    long_text = generate_prose(99, 20_000)
    edited_copies += [long_text, apply_random_edits(long_text, rng, 99)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO  words",
        *chain,
        *boundary_texts,
        *edited_copies,
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(3, 0.9)
    groups_df = find_near_duplicate_groups(documents(spark, texts), config)
    assert sorted(groups_df.collect()) == cluster_by_brute_force(texts, config)


def test_multi_block_groups_match_brute_force_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    rng = random.Random(2)
    variants = [
        apply_random_edits(generate_prose(1, 120), rng, rng.randint(1, 7))
        for _ in range(150)
    ]
    texts = [
        *variants,
        *(apply_random_edits(text, rng, 1) for text in variants),
        *[variants[0]] * 150,
    ]
    config = SimilarityConfig(block_shingles=4000, frequent_shingles=0)
    expected = cluster_by_brute_force(texts, config)
    assert 10 < len({component for _, _, component in expected}) < 140
    assert (
        sorted(find_near_duplicate_groups(documents(spark, texts), config).collect())
        == expected
    )


def test_finds_all_similar_pairs_between_distinct_sets(spark):
    rng = random.Random(4)
    config = SimilarityConfig(2, 0.7, block_shingles=3000)
    texts = [
        apply_random_edits(
            generate_prose(seed % 12, 9 + 5 * (seed % 12) ** 2),
            rng,
            seed % 12 * (seed % 5),
        )
        for seed in range(240)
    ]
    shingle_sets = [get_shingles(text, 2) for text in texts]
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    expected = [(b, a, True) for b, a in enumerate(canonical_ids) if a != b]
    pairs = combinations(sorted(set(canonical_ids)), 2)
    expected += [
        (b, a, False)
        for a, b in pairs
        if is_similar(shingle_sets[a], shingle_sets[b], config.ratio)
    ]
    assert sorted(
        find_similar_pairs(documents(spark, texts), config).collect()
    ) == sorted(expected)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 300)
    other_text = generate_prose(2, 300)
    rows = [
        (7, text),
        *[(3, text + " more")] * 2,
        (9, text.upper()),
        (4, other_text),
        (None, text),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(name) for name in ("row", "stays", "component_id")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        3,
        4,
        5,
        6,
    ]


def test_connected_components_handles_path_and_star_graphs_across_batches(spark):
    path = random.Random(3).sample(range(1, 200), 199)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 700)), (0, 0)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        actual = sorted(
            connected_components(
                spark.createDataFrame(edges, EDGE_SCHEMA)
            ).rows.collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == [
        *((node, 1) for node in range(2, 200)),
        *((node, 500) for node in [*range(501, 700), 999]),
    ]
