import math
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowferry.llm import language_model
from rowferry.llm.elias_fano import EliasFano
from rowferry.llm.language_model import LanguageModel
from rowferry.llm.ngram_trie import DISCOUNT, LOG10_QUANTIZATION_SCALE, NgramTrie
from rowferry.llm.tasks import spread
from rowferry.workspace import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_prose,
    split_words,
)

END = "the end"
NUMBERS = st.integers(0, 50) | st.integers(0, 2**20) | st.integers(2**62, 2**63 - 1)


def get_trigrams(text):
    tokens = [END, END, *split_words(text, lower=True), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class KneserNey:
    """Dictionary-based reference implementation of the model, without sharding or quantization."""

    def __init__(self, texts):
        trigram_counts = Counter(
            trigram for text in texts for trigram in get_trigrams(text)
        )
        self.after = defaultdict(Counter)
        for (u, v, w), count in trigram_counts.items():
            self.after[u, v][w] += count
            self.after[v,][w] += 1
            self.after[()][w] += count
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def probability(self, *ngram):
        context, word = ngram[:-1], ngram[-1]
        counts = self.after[context]
        total = self.totals.get(context, 0)
        if not context:
            return (counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))
        backoff_prob = self.probability(*ngram[1:])
        return (
            (max(counts[word] - DISCOUNT, 0) + DISCOUNT * len(counts) * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    def assert_scored(self, row, text):
        trigrams = get_trigrams(text)
        assert (row.n_tokens, row.n_known) == (
            len(trigrams),
            sum(w in self.after[()] for _, _, w in trigrams),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.probability(w)) for _, _, w in trigrams)
        )
        exact_score = sum(
            math.log10(self.probability(*trigram)) for trigram in trigrams
        )
        assert row.score == pytest.approx(
            exact_score, abs=len(trigrams) / LOG10_QUANTIZATION_SCALE
        )


def generate_markov_text(seed, n_words):
    """Generate Markov chain text with few successors per word and one hot word making up a third of the tokens."""
    rng, words = random.Random(seed), [0]
    while len(words) < n_words:
        words.append(
            0
            if words[-1] and rng.random() < 0.5
            else (7 * words[-1] + rng.randint(1, 4)) % 40
        )
    return " ".join(f"w{word}" for word in words)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(NUMBERS, max_size=60).map(sorted), st.lists(NUMBERS, max_size=20))
def test_elias_fano_returns_values_and_successors(values, extra_queries):
    sequence = EliasFano.of(np.array(values, np.int64))
    queries = values + extra_queries
    assert sequence[np.arange(len(sequence))].tolist() == values
    indices, is_match = sequence.successor(np.array(queries, np.int64))
    assert indices.tolist() == [bisect_left(values, value) for value in queries]
    assert is_match.tolist() == [value in values for value in queries]


def test_elias_fano_handles_small_and_large_query_batches():
    values = np.sort(np.random.default_rng(0).integers(0, 10**6, 10_000))
    sequence = EliasFano.of(values)
    for indices in (np.array([9999, 0, 77]), np.arange(10_000)):
        assert sequence[indices].tolist() == values[indices].tolist()
        assert (
            sequence.successor(100 * indices)[0].tolist()
            == np.searchsorted(values, 100 * indices).tolist()
        )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 64 * 100_000, 100_000))
    assert 8 * len(EliasFano.of(values).content) / len(values) < 8.1


@pytest.mark.parametrize("common_words", [0, 10_000])
def test_scores_match_kneser_ney_reference(spark, common_words):
    train_texts = [
        *EDGE_CASE_TEXTS[:-2],
        *(generate_prose(seed % 30, 200) for seed in range(40)),
    ]
    shard_tokens = 10_000 if common_words else 1000
    model = LanguageModel.fit(
        documents(spark, train_texts),
        shard_tokens=shard_tokens,
        common_words=common_words,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 200).upper(),
        generate_prose(99, 20_000),
        f"{generate_prose(2, 50)} unheard of {generate_prose(3, 50)}",
    ]
    actual = index_by_doc_id(
        model.score(documents(spark, texts).withColumn("score", F.lit("x")))
    )
    reference = KneserNey(train_texts)
    for doc_id, text in enumerate(texts):
        reference.assert_scored(actual[doc_id], text)


@pytest.fixture(scope="module")
def split_model(spark):
    return LanguageModel.fit(
        documents(spark, [generate_markov_text(seed, 300) for seed in range(40)]),
        shard_tokens=1500,
    )


def test_distributions_sum_to_one_when_hot_word_is_sharded(split_model):
    vocabulary = split_model.vocabulary
    hot_word_shards = set()
    all_word_ids = np.append(np.arange(len(vocabulary.counts)), 2**62)
    unigram_probs = vocabulary.probability(np.append(vocabulary.counts, 0))
    for context in [
        *(f"w{word} w0" for word in range(1, 12)),
        "w0 w1",
        "unheard w0",
        "w0 unheard",
    ]:
        u, v, _ = (ids[-1:] for ids in vocabulary.trigrams(pa.array([context]))[0])
        shard = int(vocabulary.shard_of(u, v)[0])
        trigrams = np.array(np.broadcast_arrays(u, v, all_word_ids))
        quantized_gains, _, needs_bigram = NgramTrie.open(
            split_model.shard_uri(shard)
        ).query(trigrams)
        bigram_shards = vocabulary.home_of(*trigrams[1:])
        for bigram_shard in set(bigram_shards[needs_bigram]):
            mask = needs_bigram & (bigram_shards == bigram_shard)
            quantized_gains[mask] += NgramTrie.open(
                split_model.shard_uri(bigram_shard)
            ).bigram_gain(trigrams[1:, mask])
        assert unigram_probs @ 10 ** (
            quantized_gains / LOG10_QUANTIZATION_SCALE
        ) == pytest.approx(1, abs=0.03)
        hot_word_shards |= {shard} if context.endswith("w0") else set()
    assert len(hot_word_shards) > 3


@pytest.mark.parametrize("common_words", [3, 10_000])
def test_scores_are_independent_of_sharding(spark, common_words):
    rng = random.Random(0)
    texts = [
        " ".join(f"hot{rng.randrange(2)} w{rng.randrange(400)}" for _ in range(8))
        for _ in range(300)
    ]
    train_texts = texts[:200]
    texts = [*texts, "unheard hot0 w1 hot1 unheard", "hot0", ""]
    sharded_model, single_shard_model = (
        LanguageModel.fit(
            documents(spark, train_texts),
            shard_tokens=shard_tokens,
            common_words=common_words,
        )
        for shard_tokens in (300, 100_000)
    )
    assert (
        sharded_model.vocabulary.shards > 10
        and single_shard_model.vocabulary.shards == 1
    )
    actual = index_by_doc_id(sharded_model.score(documents(spark, texts)))
    reference = KneserNey(train_texts)
    for doc_id, text in enumerate(texts):
        reference.assert_scored(actual[doc_id], text)
    assert actual == index_by_doc_id(single_shard_model.score(documents(spark, texts)))


@pytest.mark.parametrize("common_words", [1, 10_000])
def test_counts_are_not_replicated_to_every_hot_word_shard(
    spark, monkeypatch, common_words
):
    texts = [f"a{i} hot b{j}" for i in range(30) for j in range(30)]
    shuffle_counts = []

    def spread_spy(df, *args):
        shuffle_counts.append(
            df.select("shard", F.inline(F.arrays_zip("u", "v", "w"))).distinct().count()
        )
        return spread(df, *args)

    monkeypatch.setattr(language_model, "spread", spread_spy)
    model = LanguageModel.fit(
        documents(spark, texts, partitions=1),
        shard_tokens=150,
        common_words=common_words,
    )
    trigrams = {trigram for text in texts for trigram in get_trigrams(text)}
    bigrams = {trigram[1:] for trigram in trigrams}
    assert model.vocabulary.shards == 24
    assert (
        len(trigrams)
        <= max(shuffle_counts)
        <= len(trigrams) + len(bigrams) + model.vocabulary.shards
    )
    eval_texts = [*texts[::31], "b1 hot b2", "a1 hot a2", "hot hot"]
    actual = index_by_doc_id(model.score(documents(spark, eval_texts)))
    reference = KneserNey(texts)
    for doc_id, text in enumerate(eval_texts):
        reference.assert_scored(actual[doc_id], text)


def numbers_in(value):
    """Count the non-null scalars in arbitrarily nested rows and lists."""
    return (
        sum(map(numbers_in, value))
        if isinstance(value, list | tuple)
        else int(value is not None)
    )


@pytest.fixture
def arrow_steps(spark, monkeypatch):
    """Capture the DataFrame returned by each `mapInArrow` call."""
    dataframe_cls, outputs = type(spark.range(0)), []

    def map_in_arrow_spy(df, *args, original=dataframe_cls.mapInArrow):
        outputs.append(original(df, *args))
        return outputs[-1]

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return outputs


def test_scoring_shuffle_volume_scales_linearly_with_corpus_size(spark, arrow_steps):
    def measure_output_sizes(n_texts):
        docs = documents(
            spark, [generate_prose(seed, 300) for seed in range(n_texts)], partitions=1
        )
        model = LanguageModel.fit(docs, shard_tokens=1600)
        assert model.vocabulary.shards >= n_texts // 6
        arrow_steps.clear()
        assert model.score(docs).count() == n_texts
        return np.array([numbers_in(df.collect()) for df in arrow_steps])

    assert max(measure_output_sizes(100) / measure_output_sizes(20)) < 6


def test_task_output_is_independent_of_input_row_order(spark, split_model, arrow_steps):
    def collect_queries(input_rows):
        arrow_steps.clear()
        split_model.score(documents(spark, input_rows, partitions=1))
        return arrow_steps[0].collect()

    rows = [(seed // 2, generate_markov_text(seed, 30)) for seed in range(20)]
    assert collect_queries(rows) == collect_queries(rows[::-1]) != []


def test_scores_are_independent_of_arrow_batch_size(spark, split_model):
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(45)} w0" for _ in range(20)) for _ in range(10)]
    docs = documents(spark, [*enumerate([*texts, "", None]), *[(None, texts[0])] * 9])
    baseline = index_by_doc_id(split_model.score(docs))
    for batch_size in ("1", "3"):
        with configured(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_size
        ):
            assert index_by_doc_id(split_model.score(docs)) == baseline


def test_scoring_handles_arrow_batch_larger_than_block(spark, split_model):
    texts = ["w1 w0", "w2 w0 w3", ""]
    baseline = index_by_doc_id(split_model.score(documents(spark, texts)))
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100000"):
        actual = split_model.score(
            documents(spark, texts * 25_000, partitions=1)
        ).collect()
    assert sorted(actual) == [
        (doc_id, *baseline[doc_id % 3][1:]) for doc_id in range(75_000)
    ]


def test_held_out_text_scores_higher_than_shuffled_text(spark, split_model):
    words = generate_markov_text(99, 500).split()
    actual = index_by_doc_id(
        split_model.score(
            documents(
                spark, [" ".join(words), " ".join(random.Random(0).sample(words, 500))]
            )
        )
    )
    assert actual[0].score > actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[1].score < actual[1].base_score


def test_scores_are_summed_by_doc_id_including_null(spark, split_model):
    actual = index_by_doc_id(
        split_model.score(
            documents(
                spark, [(1, "w1 w0"), (2, "w1 w0"), (2, "w1 w0"), (None, "w1 w0")]
            )
        )
    )
    assert actual[None][1:] == actual[1][1:] and actual[2].score == pytest.approx(
        2 * actual[1].score
    )


def test_model_fit_on_empty_corpus_assigns_probability_one(spark):
    assert LanguageModel.fit(documents(spark, [])).score(
        documents(spark, ["a b"])
    ).collect() == [(0, 3, 0, 0, 0)]
