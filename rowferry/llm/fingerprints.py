"""FracMinHash (scaled MinHash) document sketches, using only built-in Spark expressions.

A sketch is a sorted array of the shingle hashes in the lowest `1 / scale` of the hash range, so shingles are
sampled consistently regardless of document length. Unlike fixed-size sketches, these can be merged by set
union and can estimate the containment of a short text in a longer text or an entire corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.operators.skew import skew_aware_join
from rowferry.workspace import stage

_HASH_RANGE = 2**63


@dataclass(frozen=True)
class SketchConfig:
    """Sketch parameters. Sketches are only comparable if built with the same configuration.

    Attributes:
        scale: Inverse sampling rate. About one in `scale` shingles is retained.
        shingle_words: Number of words per shingle. Shorter texts form a single shingle.
    """

    scale: int = 8
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text, normalizing case and whitespace. Null or blank text yields an empty sketch.

        If no hash is within the sampling threshold, the minimum hash is kept so short texts remain distinguishable.
        """
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        return _evaluate_once(
            _evaluate_once(words, self._shingle_hashes), self._retained
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into a sketch of the union of their shingles."""
        return _evaluate_once(F.concat(left, right), self._retained)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query` shingles found in `reference`. Null if `query` has no sampled hashes."""
        sampled = F.filter(query, self._is_sampled)
        return F.try_divide(
            F.size(F.array_intersect(sampled, reference)), F.size(sampled)
        )

    def merge_all(self, sketches: DataFrame, *group_cols: str) -> DataFrame:
        """Merge the `sketch` values in each group. Return one row per `hash`, since the result grows with the group."""
        return sketches.select(
            *group_cols, self._sampled_hashes().alias("hash")
        ).distinct()

    def containment_in(
        self, sketches: DataFrame, corpus_hashes: DataFrame
    ) -> DataFrame:
        """Estimate the `containment` of each `doc_id` in a corpus. `corpus_hashes` is the output of `merge_all`."""
        corpus = stage(
            corpus_hashes.select("hash").distinct().withColumn("found", F.lit(True))
        )
        doc_hashes = sketches.select(
            "doc_id", self._sampled_hashes(F.explode_outer).alias("hash")
        )
        joined = skew_aware_join(stage(doc_hashes).rows, corpus, ["hash"], ["doc_id"])
        return joined.groupBy("doc_id").agg(
            F.try_divide(F.count("found"), F.count("hash")).alias("containment")
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, self.shingle_words)), 1
            )

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))
        )
        return F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
            F.array()
        )

    def _retained(self, hashes: Column) -> Column:
        def deduplicate_or_use_min(sampled: Column) -> Column:
            min_hash = F.slice(F.sort_array(hashes), 1, 1)
            return F.when(
                F.size(sampled) > 0, F.sort_array(F.array_distinct(sampled))
            ).otherwise(min_hash)

        return _evaluate_once(
            F.filter(hashes, self._is_sampled), deduplicate_or_use_min
        )

    def _is_sampled(self, shingle_hash: Column) -> Column:
        return shingle_hash <= _HASH_RANGE // self.scale - 1

    def _sampled_hashes(self, explode=F.explode) -> Column:
        return explode(F.filter("sketch", self._is_sampled))


def with_sketch(docs: DataFrame, config: SketchConfig = SketchConfig()) -> DataFrame:
    """Add a `sketch` column computed from `text`."""
    return docs.withColumn("sketch", config.sketch(F.col("text")))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Two empty sketches score 1.0."""
    num_shared = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(num_shared, F.size(left) + F.size(right) - num_shared), F.lit(1.0)
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal hashes."""
    return F.lower(F.array_join(F.transform(sketch, lambda value: F.hex(value)), ","))


def _evaluate_once(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it in every lambda that uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
