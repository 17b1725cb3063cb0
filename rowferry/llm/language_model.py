"""Train a trigram language model on a full corpus and use it to score documents.

The model is unpruned, so it grows with the corpus beyond the capacity of a single machine. It is stored in shards
of bounded size, each an Elias-Fano trie. Trigrams are partitioned by their middle word for both training and lookup.
To handle skew, frequent middle words are split across shards, salted by the preceding word. Their bigram counts are
aggregated across those shards, so splitting does not affect scores. Each split bigram is stored in the shards where
it occurs and in one home shard, which serves as the fallback when a lookup misses elsewhere.

A trigram that ends in a split bigram or a rare word needs counts that its shard cannot compute locally (a *scattered*
suffix). These trigrams are first grouped by suffix and enriched with the global counts. Regardless of the number of
shards, training sends them at most one record per training token plus one per distinct bigram.

Texts are scored in blocks of a few megabytes. Each block looks up its distinct n-grams once and aggregates the
responses per text. Documents are never sent to the shards, so adding shards does not multiply the record count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.files import Folder
from rowferry.llm import packets
from rowferry.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lookup_sorted,
    factorize,
    factorize_keys,
    run_starts,
)
from rowferry.llm.ngram_trie import LOG10_QUANTIZATION_SCALE, NgramTrie, factorize_pairs
from rowferry.llm.tasks import map_texts, collect_top_k, eager_shuffle_cleanup, spread
from rowferry.llm.words import EncodedWords, hash_strings
from rowferry.workspace import make_unique_path, stage, temporary_dir, union_all

# Additive smoothing constant, applied to every token including the unknown-word token.
PSEUDO_COUNT = 0.1

# Id of the end-of-text token, also used to pad the context of the first word.
_BOUNDARY_ID = 0
# Sentinels for the first word, marking a split bigram routed to its home shard or an empty placeholder record.
_BIGRAM, _NOTHING = -1, -2
# Sum scores as fixed-point integers so that the result does not depend on summation order.
_LOG10_SCALE = 2**32
_ID_BITS = 21
# Number of scoring passes. Only one pass's shuffled trigrams are on disk at a time.
_PORTIONS = 2
# Number of record batches to pack together, since a single batch has only a few records per shard.
_BATCHES_PER_CHUNK = 16
_COUNTS_SCHEMA = packets.schema("u", "v", "w", "n")
# The trigram, its count, the number of distinct words preceding `v w`, and the count of w if it is rare.
_EXTENDED_COUNT_COLUMNS = ("u", "v", "w", "n", "continuations", "rare_count")
_SCORE_COLUMNS = ("tokens", "unknown", "steps", "base")
# Text indexes within a block must fit in an int16.
_TEXTS_PER_BLOCK = 2**15
# Metadata for mapping responses back to a block's texts. For each request: its occurrence count, the text index of
# each occurrence, and the fallback bigram's position (or -1). Sent as a separate row with a negative shard id.
_LAYOUT_FIELD = "layout struct<doc_ids: array<bigint>, repeats: array<int>, owners: array<smallint>, fallbacks: array<int>>"
_LOOKUP_REQUEST_SCHEMA = (
    f"{packets.schema('u', 'v', 'w')}, block bigint, {_LAYOUT_FIELD}"
)
_LOOKUP_RESPONSE_SCHEMA = f"shard int, steps array<smallint>, counts array<bigint>, lacking array<boolean>, block bigint, {_LAYOUT_FIELD}"


@dataclass(frozen=True)
class Vocabulary:
    """Corpus totals and the most common training words, broadcast to every task.

    Common words get small ids to reduce shuffle size. All other words use their hash as the id and have their
    counts looked up in the shards, so the number of common words does not affect results.

    Attributes:
        hashes: Sorted hashes of the common words.
        ids: The corresponding ids, assigned from 1 in descending order of frequency.
        counts: Training counts indexed by id, starting at 0.
        tokens: Total number of training tokens.
        types: Number of distinct training tokens.
        shard_tokens: Average number of training tokens per shard.
    """

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    shard_tokens: int

    @property
    def shards(self) -> int:
        """The number of shards."""
        return max(1, math.ceil(self.tokens / self.shard_tokens))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct ids, each token's rank among them, and the token count of each text.

        The boundary token has the smallest id, so its rank equals its id.
        """
        words, hashes = _tokenize_and_hash(texts)
        hashes, inverse = np.unique(hashes, return_inverse=True)
        vocab_indexes = lookup_sorted(self.hashes, hashes)
        common_ids, common_ranks = factorize_keys(
            np.append(self.ids[vocab_indexes[vocab_indexes >= 0]], _BOUNDARY_ID)
        )
        hash_ranks = len(common_ids) - 1 + np.cumsum(vocab_indexes < 0, dtype=np.int32)
        hash_ranks[vocab_indexes >= 0] = common_ranks[:-1]
        token_ranks = np.insert(
            hash_ranks[inverse][words.indexes],
            lengths_to_offsets(words.counts)[1:],
            _BOUNDARY_ID,
        )
        return (
            np.append(common_ids, hashes[vocab_indexes < 0]),
            token_ranks,
            words.counts + 1,
        )

    def trigrams(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the ids (u, v, w) of the trigram ending at each token, and the token count of each text."""
        ids, ranks, lengths = self.encode(texts)
        return _build_trigrams(ids[ranks]), lengths

    def shares_of(self, v: np.ndarray) -> np.ndarray:
        """Return the number of splits for each middle word, chosen so that no split exceeds a quarter of a shard."""
        return self._shares.take(v, mode="clip")

    @cached_property
    def _shares(self) -> np.ndarray:
        return np.append(
            np.minimum(1 + 4 * self.counts // self.shard_tokens, self.shards), 1
        )

    def shard_of(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Return the shard id for each context `u v`."""
        return ((mix64(v + 1) >> 1) + mix64(u) % self.shares_of(v)) % self.shards

    def home_of(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return each bigram's home shard, which always stores it if it occurred in training."""
        return self.shard_of(w, v)

    def is_rare(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that are not among the common words."""
        return ids >= len(self.counts)

    def is_scattered(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes `v w` whose counts must be aggregated across shards."""
        return (self.shares_of(v) > 1) | self.is_rare(w)

    def counts_of(self, ids: np.ndarray, rare_counts: np.ndarray) -> np.ndarray:
        """Return the training count of each token, using `rare_counts` for rare tokens."""
        return np.where(
            self.is_rare(ids),
            rare_counts,
            self.counts[np.minimum(ids, len(self.counts) - 1)],
        )

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities for the given training counts."""
        return (counts + PSEUDO_COUNT) / (self.tokens + PSEUDO_COUNT * (self.types + 1))


@dataclass(frozen=True)
class LanguageModel:
    """A sharded trigram model stored in `folder`. Tokens are ASCII-lowercased words plus an end-of-text token."""

    vocabulary: Vocabulary
    folder: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        shard_tokens: int = 1_200_000,
        common_words: int = 2**19,
    ) -> LanguageModel:
        """Train on all texts in full, including duplicates. Null or empty texts contribute only an end-of-text token.

        Args:
            docs: Training documents, scanned three times. If empty, the model gives every text probability 1.
            folder: Output directory for the shards. Defaults to a new directory in the shared workspace.
            shard_tokens: Number of training tokens per shard, which bounds task memory.
            common_words: Number of words to broadcast with their counts. Only these can be split across shards.
        """
        spark = docs.sparkSession
        texts = docs.select("text")
        with eager_shuffle_cleanup(spark):
            word_counts = (
                map_texts(texts, _count_words, "word bigint, n bigint")
                .groupBy("word")
                .agg(F.sum("n").alias("n"))
            )
            num_texts = F.max(F.when(F.col("word") == _BOUNDARY_ID, F.col("n")))
            word_counts = stage(
                word_counts, tokens=F.sum("n"), types=F.count("*"), ends=num_texts
            )
            num_texts, num_tokens, num_types = (
                word_counts.metrics[name] or 0 for name in ("ends", "tokens", "types")
            )
            top_words = collect_top_k(
                word_counts.rows.filter(F.col("word") != _BOUNDARY_ID),
                num_tokens,
                common_words,
            )
            hashes, counts = (column.to_numpy() for column in top_words.columns)
            order = np.argsort(hashes)
            vocabulary = Vocabulary(
                hashes[order],
                order + 1,
                np.append(num_texts, counts),
                num_tokens,
                num_types,
                shard_tokens,
            )
            model = cls(
                vocabulary,
                Folder(spark, folder or make_unique_path(spark, "language-model")).uri,
            )
            model._build(texts)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the token count `n_tokens`, known token count `n_known` and log10 probability for each `doc_id`.

        `score` uses the trigram model and `base_score` uses unigrams only. Rows with the same id, or a null id, are
        scored separately and summed. Other columns are ignored. The input is scanned once per scoring pass, and
        the scores are computed eagerly and staged in the shared workspace.
        """
        bucket = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(_PORTIONS))
        with eager_shuffle_cleanup(docs.sparkSession):
            return union_all(
                [
                    stage(self._scored(docs.filter(bucket == bucket_id))).rows
                    for bucket_id in range(_PORTIONS)
                ]
            )

    def _scored(self, docs: DataFrame) -> DataFrame:
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def build_requests(batch: pa.RecordBatch) -> pa.RecordBatch:
            blocks = (
                batch.slice(start, _TEXTS_PER_BLOCK)
                for start in range(0, len(batch), _TEXTS_PER_BLOCK)
            )
            return (
                pa.concat_tables(map(model_bc.value._questions, blocks))
                .combine_chunks()
                .to_batches()[0]
            )

        def query_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, shard_batches in packets.iter_groups(batches, "shard"):
                trie = (
                    NgramTrie.open(model_bc.value.shard_uri(shard))
                    if shard >= 0
                    else None
                )
                for request_batch in shard_batches:
                    yield model_bc.value._answers(trie, request_batch)

        def aggregate_responses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, block_batches in packets.iter_groups(batches, "block"):
                yield model_bc.value._text_figures(pa.Table.from_batches(block_batches))

        null_sentinel = F.lit(-(2**63))
        texts = docs.select(
            F.coalesce(F.col("doc_id").cast("bigint"), null_sentinel).alias("doc_id"),
            "text",
        )
        # Responses are matched by position, so a retried task must produce the same blocks.
        texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
            "row", F.monotonically_increasing_id()
        )
        # Packets are processed independently, so Spark can split a skewed shard's requests across tasks.
        requests = map_texts(texts, build_requests, _LOOKUP_REQUEST_SCHEMA).hint(
            "rebalance", "shard"
        )
        responses = (
            requests.sortWithinPartitions("shard")
            .mapInArrow(query_shards, _LOOKUP_RESPONSE_SCHEMA)
            .repartition("block")
        )
        scores = responses.sortWithinPartitions("block", "shard").mapInArrow(
            aggregate_responses, _bigint_schema("doc_id", *_SCORE_COLUMNS)
        )
        return scores.groupBy(F.nullif("doc_id", null_sentinel).alias("doc_id")).agg(
            F.sum("tokens").alias("n_tokens"),
            (F.sum("tokens") - F.sum("unknown")).alias("n_known"),
            (F.sum("base") / _LOG10_SCALE).alias("base_score"),
            (
                F.sum("base") / _LOG10_SCALE + F.sum("steps") / LOG10_QUANTIZATION_SCALE
            ).alias("score"),
        )

    def shard_uri(self, shard: int) -> str:
        """Return the URI of a shard's trie file."""
        return f"{self.folder}/{shard // 1000}/{shard}.trie"

    def _ngrams(
        self, word_ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the ids (u, v, w) of the distinct trigrams and split bigrams.

        Also return the index of each token's trigram, and the index of each n-gram's split bigram (or -1).
        """
        u, v, w = _build_trigrams(ranks)
        token_to_bigram, v, w = factorize_pairs(v, w)
        token_to_trigram, bigrams, u = factorize_pairs(token_to_bigram, u)
        split_bigrams = np.flatnonzero((self.vocabulary.shares_of(word_ids) > 1)[v])
        fallbacks = np.full(len(v), -1, np.int32)
        fallbacks[split_bigrams] = len(u) + np.arange(len(split_bigrams))
        u = np.append(word_ids[u], np.full_like(split_bigrams, _BIGRAM))
        bigrams = np.append(bigrams, split_bigrams)
        return (
            [u, word_ids[v][bigrams], word_ids[w][bigrams]],
            token_to_trigram,
            fallbacks[bigrams],
        )

    def _questions(self, block: pa.RecordBatch) -> pa.Table:
        """Build a block's lookup requests: one packet of n-grams per target shard, plus a layout row."""
        word_ids, ranks, lengths = self.vocabulary.encode(block["text"])
        (u, v, w), token_to_trigram, fallbacks = self._ngrams(word_ids, ranks)
        shards = self.vocabulary.shard_of(np.where(u == _BIGRAM, w, u), v)
        order = packets.argsort_by_shard(shards)
        positions = np.full(len(shards) + 1, -1, np.int32)
        positions[order] = np.arange(len(order))
        request_indexes = positions[token_to_trigram]
        fields = {
            "doc_ids": block["doc_id"],
            "repeats": np.bincount(request_indexes, minlength=len(order)).astype(
                np.int32
            ),
            "owners": (
                np.sort(
                    request_indexes * np.int64(_TEXTS_PER_BLOCK)
                    + lengths_to_segment_ids(lengths)
                )
                % _TEXTS_PER_BLOCK
            ).astype(np.int16),
            "fallbacks": positions[fallbacks[order]],
        }
        layout = pa.StructArray.from_arrays(
            [to_list_array(field, [0, len(field)]) for field in fields.values()],
            [*fields],
        )
        block_id = block["row"].to_numpy()[:1]
        layout_shard = (-1 - mix64(block_id) % 2**31).astype(np.int32)
        tables = pa.table(packets.pack(shards, [u, v, w], order)), pa.table(
            {"shard": layout_shard, "layout": layout}
        )
        requests = pa.concat_tables(tables, promote_options="default")
        return requests.add_column(4, "block", [block_id.repeat(len(requests))])

    def _answers(
        self, trie: NgramTrie | None, requests: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Look up each n-gram's gain over the unigram score, the count of v, and whether `v w` is missing from the shard.

        Layout rows have no trie and are passed through.
        """
        u, v, _ = ngrams = np.array(
            [requests[name].flatten().to_numpy() for name in "uvw"]
        )
        gains, counts, is_missing = (
            np.zeros(len(u), dtype) for dtype in (np.int16, np.int64, bool)
        )
        if trie:
            trigrams = np.flatnonzero(u != _BIGRAM)
            bigrams = np.flatnonzero(u == _BIGRAM)
            gains[trigrams], counts[trigrams], is_missing[trigrams] = trie.query(
                ngrams.take(trigrams, axis=1)
            )
            gains[bigrams] = trie.bigram_gain(ngrams[1:, bigrams])
        offsets = lengths_to_offsets(
            requests["u"].value_lengths().fill_null(0).to_numpy()
        )
        responses = (
            to_list_array(values, offsets)
            for values in (gains, self.vocabulary.counts_of(v, counts), is_missing)
        )
        return pa.record_batch(
            [requests["shard"], *responses, requests["block"], requests["layout"]],
            ["shard", "steps", "counts", "lacking", "block", "layout"],
        )

    def _text_figures(self, block: pa.Table) -> pa.RecordBatch:
        """Aggregate a block's responses into each text's token count, unknown token count, gain and base score.

        The input is the layout row and its responses, sorted by shard. Each token is the middle word of exactly one
        trigram, so that trigram's shard supplies its unigram count.
        """
        doc_ids, repeats, text_indexes, fallbacks = (
            field.values.to_numpy() for field in block["layout"][0].values()
        )
        gains, counts, is_missing = (
            pc.list_flatten(block[name]).to_numpy()
            for name in ("steps", "counts", "lacking")
        )
        gains = gains + np.where(is_missing & (fallbacks >= 0), gains[fallbacks], 0)
        base_scores = np.rint(
            np.log10(self.vocabulary.probability(counts)) * _LOG10_SCALE
        ).astype(np.int64)
        totals = np.zeros((4, len(doc_ids)), np.int64)
        text_indexes = text_indexes.astype(np.int64)
        request_indexes = lengths_to_segment_ids(repeats)
        for total, metric in zip(
            totals, (np.ones_like(base_scores), counts == 0, gains, base_scores)
        ):
            np.add.at(
                total,
                text_indexes,
                metric.astype(np.int64, copy=False)[request_indexes],
            )
        return pa.record_batch([doc_ids, *totals], ["doc_id", *_SCORE_COLUMNS])

    def _trigram_packets(
        self, model_bc: Broadcast, texts: DataFrame, scattered: bool
    ) -> DataFrame:
        """Count and pack either the trigrams with scattered suffixes, keyed by suffix, or the rest, keyed by context."""

        def count_trigrams(batch: pa.RecordBatch) -> pa.RecordBatch:
            vocabulary = model_bc.value.vocabulary
            (u, v, w), _ = vocabulary.trigrams(batch["text"])
            selected = np.flatnonzero(vocabulary.is_scattered(v, w) == scattered)
            u, v, w, n = _count_trigram_ids(u[selected], v[selected], w[selected])
            if scattered:
                # Co-locate all trigrams that end in the same rare word, regardless of their middle word.
                return packets.pack(
                    vocabulary.home_of(np.where(vocabulary.is_rare(w), w, v), w),
                    [u, v, w, n],
                )
            return packets.pack(vocabulary.shard_of(u, v), [u, v, w, n])

        return map_texts(texts, count_trigrams, _COUNTS_SCHEMA)

    def _scattered_ngrams(self, model_bc: Broadcast, texts: DataFrame) -> DataFrame:
        """Return one row of global counts per distinct trigram with a scattered suffix, and per split bigram."""

        def aggregate_counts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, chunks in groupby(
                packets.unpack(batches, 4), lambda chunk: chunk[0]
            ):
                trigrams = _summed(
                    list(model_bc.value._collected(records for _, records in chunks))
                )
                yield pa.record_batch(
                    list(model_bc.value._with_endings(*trigrams)),
                    names=_EXTENDED_COUNT_COLUMNS,
                )

        partitioned = spread(
            self._trigram_packets(model_bc, texts, scattered=True),
            4 * self.vocabulary.shards,
            "shard",
        )
        return partitioned.sortWithinPartitions("shard").mapInArrow(
            aggregate_counts, _bigint_schema(*_EXTENDED_COUNT_COLUMNS)
        )

    def _with_endings(
        self, u: np.ndarray, v: np.ndarray, w: np.ndarray, n: np.ndarray
    ) -> np.ndarray:
        """Add continuation and rare-word counts to the trigrams, and append a record for each split bigram.

        The input must contain all distinct trigrams for each suffix it covers.
        """
        word_ids, word_indexes = factorize(w)
        rare_counts = np.where(
            self.vocabulary.is_rare(word_ids), np.bincount(word_indexes, n), 0
        ).astype(np.int64)
        bigram_keys = factorize(v)[1].astype(np.int64) * len(word_ids) + word_indexes
        order = np.argsort(bigram_keys)
        starts = run_starts(bigram_keys[order])
        sizes = np.diff(starts, append=len(order))
        trigrams = np.array(
            [
                u[order],
                v[order],
                w[order],
                n[order],
                np.repeat(sizes, sizes),
                rare_counts[word_indexes[order]],
            ]
        )
        bigrams = trigrams[
            :, starts[self.vocabulary.shares_of(trigrams[1, starts]) > 1]
        ]
        bigrams[0], bigrams[3] = _BIGRAM, 0
        return np.hstack([trigrams, bigrams])

    def _build(self, texts: DataFrame) -> None:
        """Build the shards, staging the scattered n-gram counts in a temporary directory until they are written."""
        spark = texts.sparkSession
        model_bc = spark.sparkContext.broadcast(self)
        scattered = self._scattered_ngrams(model_bc, texts)
        with temporary_dir(spark) as temp_dir:
            scattered.write.parquet(f"{temp_dir}/rows")
            self._write_shards(
                model_bc,
                texts,
                spark.read.schema(scattered.schema).parquet(f"{temp_dir}/rows"),
            )

    def _write_shards(
        self, model_bc: Broadcast, texts: DataFrame, scattered: DataFrame
    ) -> None:
        """Shuffle trigrams to their shards and split bigrams to their home shards, then write each shard's trie."""
        spark = texts.sparkSession
        num_shards = self.vocabulary.shards
        # The totals are safe to collect: there is one row per split word, and only common words are split.
        bigrams = scattered.filter(F.col("u") == _BIGRAM)
        totals = (
            bigrams.groupBy("v")
            .agg(F.sum("continuations"), F.count("*"))
            .toArrow()
            .sort_by("v")
        )
        word_totals_bc = spark.sparkContext.broadcast(
            np.array([column.to_numpy() for column in totals.columns])
        )

        def pack_by_shard(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = model_bc.value.vocabulary
            for chunk in batched(batches, _BATCHES_PER_CHUNK):
                u, v, w, *counts = (
                    column.to_numpy() for column in pa.Table.from_batches(chunk).columns
                )
                shard = np.where(
                    u == _BIGRAM, vocabulary.home_of(v, w), vocabulary.shard_of(u, v)
                )
                yield packets.pack(shard, [u, v, w, *counts])

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, chunks in groupby(
                packets.unpack(batches, len(_EXTENDED_COUNT_COLUMNS)),
                lambda chunk: chunk[0],
            ):
                model_bc.value._write_shard(
                    shard, (records for _, records in chunks), word_totals_bc.value
                )
                yield pa.record_batch({"shard": [shard]})

        placeholders = spark.range(0, num_shards, 1, 1 + num_shards // 10_000)
        placeholders = placeholders.select(
            F.col("id").cast("int").alias("shard"), F.array(F.lit(_NOTHING)).alias("u")
        )
        shard_packets = scattered.mapInArrow(
            pack_by_shard, packets.schema(*_EXTENDED_COUNT_COLUMNS)
        )
        for df in (
            self._trigram_packets(model_bc, texts, scattered=False),
            placeholders,
        ):
            shard_packets = shard_packets.unionByName(df, allowMissingColumns=True)
        spread(shard_packets, 4 * num_shards, "shard").sortWithinPartitions(
            "shard"
        ).mapInArrow(write_partition, "shard bigint").count()

    def _collected(self, chunks: Iterator[np.ndarray]) -> np.ndarray:
        records = next(chunks)
        limit = 2 * self.vocabulary.shard_tokens
        for chunk in chunks:
            records = np.hstack([records, chunk])
            # Aggregate early to limit memory: every task emits the same trigrams for a very frequent word pair.
            if records.shape[1] > limit:
                records = np.array(_summed(list(records)))
                limit = max(limit, 2 * records.shape[1])
        return records

    def _write_shard(
        self, shard: int, chunks: Iterator[np.ndarray], word_totals: np.ndarray
    ) -> None:
        records = self._collected(chunks)
        bigrams = records[
            :, (records[4] > 0) & (self.vocabulary.shares_of(records[1]) > 1)
        ][[1, 2, 4]]
        bigram_stats = np.vstack(
            [bigrams, word_totals[1:, lookup_sorted(word_totals[0], bigrams[0])]]
        )
        rare_ids, rare_counts = records[:, records[5] > 0][[2, 5]]
        order = np.argsort(rare_ids)
        records = records[:, records[0] >= 0]

        def get_unigram_probability(ids: np.ndarray) -> np.ndarray:
            matched_counts = np.append(rare_counts[order], 0)[
                lookup_sorted(rare_ids[order], ids)
            ]
            return self.vocabulary.probability(
                self.vocabulary.counts_of(ids, matched_counts)
            )

        NgramTrie.estimate(
            records[:3], records[3], get_unigram_probability, bigram_stats
        ).save(self.shard_uri(shard))


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _tokenize_and_hash(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Tokenize texts and hash each distinct word into a range above all common-word ids."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    return words, hash_strings(words.distinct) & (2**62 - 1) | 2**62


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, hashes = _tokenize_and_hash(batch["text"])
    counts = np.bincount(words.indexes, minlength=len(hashes))
    return pa.record_batch(
        {
            "word": np.append(hashes[counts > 0], _BOUNDARY_ID),
            "n": np.append(counts[counts > 0], len(batch)),
        }
    )


def _build_trigrams(w: np.ndarray) -> list[np.ndarray]:
    """Build trigram columns u, v and w from the concatenated tokens of complete texts."""
    v = np.roll(w, 1)
    return [np.where(v == _BOUNDARY_ID, _BOUNDARY_ID, np.roll(v, 1)), v, w]


def _count_trigram_ids(u: np.ndarray, v: np.ndarray, w: np.ndarray) -> list[np.ndarray]:
    """Pre-aggregate trigrams into columns u, v, w and count.

    Only trigrams of common words can be frequent, so only those are aggregated, using a packed integer sort key.
    """
    is_common = (u | v | w) >> _ID_BITS == 0
    mask = (1 << _ID_BITS) - 1
    keys, counts = np.unique(
        (v << 2 * _ID_BITS | u << _ID_BITS | w)[is_common], return_counts=True
    )
    rare_indexes = np.flatnonzero(~is_common)
    columns = keys >> _ID_BITS & mask, keys >> 2 * _ID_BITS, keys & mask, counts
    return list(
        map(
            np.append,
            columns,
            (
                u[rare_indexes],
                v[rare_indexes],
                w[rare_indexes],
                np.ones_like(rare_indexes),
            ),
        )
    )


def _summed(records: list[np.ndarray]) -> list[np.ndarray]:
    """Group by (u, v, w) and sum the counts. Records with suffix counts are already unique, so summing is safe."""
    key_cols = list(_EXTENDED_COUNT_COLUMNS[:3])
    count_cols = _EXTENDED_COUNT_COLUMNS[3 : len(records)]
    grouped = pa.table(records, [*key_cols, *count_cols]).group_by(
        key_cols, use_threads=False
    )
    table = grouped.aggregate([(name, "sum") for name in count_cols])
    return [
        table[name].to_numpy()
        for name in (*key_cols, *(f"{name}_sum" for name in count_cols))
    ]
