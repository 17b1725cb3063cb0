"""Score texts for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

Three components are learned from the labels: a lexicon aggregated in Spark, the trees, and their calibration.
Fitting each on the same rows as the previous one would leak labels, so examples are split into folds. Features
use an out-of-fold lexicon, and the calibration is fitted only on out-of-fold margins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.arrays import to_list_array, run_starts
from rowferry.llm.boosting import BoostedTrees, Calibration
from rowferry.llm.shingles import Shingler
from rowferry.llm.tasks import map_column, map_texts
from rowferry.llm.toxicity_features import Lexicon, TokenizedTexts
from rowferry.workspace import stage

NUM_FOLDS = 4
# A term's weight is its log relative risk minus CAUTION standard errors, quantised to WEIGHT_STEP so sums are exact.
CAUTION, WEIGHT_STEP = 3.0, 1 / 64


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Scores depend only on the input text."""

    lexicon: Lexicon
    ensembles: list[BoostedTrees]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        max_terms: int = 50_000,
    ) -> ToxicityModel:
        """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1.

        Null labels are ignored and conflicting labels resolve to 1. Exact duplicates and most near-duplicates are
        counted once, so that a heavily duplicated text does not make all its words look toxic. If there are no
        toxic examples, every text scores 0.

        Args:
            docs: Documents with `doc_id` and `text` columns.
            labels: Labels with `doc_id` and `toxic` columns.
            max_examples: The maximum number of labelled ids randomly sampled for training. Bounds the broadcast
                size and the number of feature rows collected to the driver.
            max_terms: The maximum lexicon size. The highest-scoring terms in the sample are kept.
        """
        labels_by_id = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
            "doc_id"
        )
        sample = (
            labels_by_id.agg(F.max("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_examples)
        )
        min_hash = map_column(
            docs.sparkSession, Shingler(5).least, F.col("text"), "bigint"
        )
        dup_groups = (
            _sample_examples(docs, sample)
            .withColumn("likeness", min_hash)
            .groupBy("likeness", "toxic")
        )
        examples = _sample_examples(
            docs,
            stage(
                dup_groups.agg(F.min("doc_id").alias("doc_id")).drop("likeness")
            ).rows,
        )
        terms, counts, totals = _count_terms(examples, max_terms)
        oof_lexicons = [
            _build_lexicon(terms, counts, totals, np.arange(NUM_FOLDS) != fold)
            for fold in range(NUM_FOLDS)
        ]
        features, targets, folds = _collect_features(examples, oof_lexicons)
        ensembles = [
            BoostedTrees.fit(features[folds != fold], targets[folds != fold])
            for fold in range(NUM_FOLDS)
        ]
        margins = np.zeros(len(targets))
        for fold, trees in enumerate(ensembles):
            margins[folds == fold] = trees.margins(features[folds == fold])
        return cls(
            _build_lexicon(terms, counts, totals, np.ones(NUM_FOLDS, bool)),
            ensembles,
            Calibration.fit(margins, targets),
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with each document's toxicity probability. Null text is scored as an empty string."""
        return docs.withColumn(output_col, self._probability(docs.sparkSession))

    def keep_harmless(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below `threshold`, unchanged."""
        return docs.filter(self._probability(docs.sparkSession) < threshold)

    def _probability(self, spark: SparkSession) -> Column:
        model_bc = spark.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> pa.Array:
            model = model_bc.value
            features = TokenizedTexts.of(texts).features(
                [model.lexicon], np.zeros(len(texts), int)
            )
            margins = np.mean(
                [trees.margins(features) for trees in model.ensembles], axis=0
            )
            return pa.array(model.calibration.probabilities(margins))

        return map_column(spark, predict, F.col("text"), "double")


def _sample_examples(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Broadcast join a bounded sample of labels to the documents and assign each example a fold."""
    labeled_df = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return labeled_df.withColumn("fold", F.pmod(F.hash("text"), F.lit(NUM_FOLDS)))


def _count_terms(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms most associated with toxicity, plus per-term and total example counts by fold and label."""
    count_cols = [f"n{bucket}" for bucket in range(2 * NUM_FOLDS)]

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenized = TokenizedTexts.of(batch["text"])
        buckets = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        # The row with a null term holds the total example counts.
        terms = [pa.nulls(1, pa.int64())]
        counts = [np.bincount(buckets, minlength=len(count_cols))]
        for hashes in tokenized.terms():
            unique_hashes, term_ids = np.unique(hashes, return_inverse=True)
            pairs = np.sort(
                term_ids[tokenized.plain.indexes] << 32 | tokenized.plain.owners
            )
            pairs = pairs[run_starts(pairs)]
            terms.append(pa.array(unique_hashes))
            flat_indices = (pairs >> 32) * len(count_cols) + buckets[pairs & 0xFFFFFFFF]
            counts.append(
                np.bincount(
                    flat_indices, minlength=len(unique_hashes) * len(count_cols)
                )
            )
        columns = np.concatenate(counts).astype(np.int32).reshape(-1, len(count_cols)).T
        return pa.record_batch(
            [pa.concat_arrays(terms), *columns], ["term", *count_cols]
        )

    partial_df = map_texts(
        examples,
        count_batch,
        ", ".join(["term bigint", *(f"{name} int" for name in count_cols)]),
    )
    counts_df = partial_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    n_nontoxic, n_toxic = (sum(map(F.col, count_cols[label::2])) for label in (0, 1))
    is_total = F.col("term").isNull()
    score = F.log((n_toxic + 1) / (n_nontoxic + 1)) - CAUTION / F.sqrt(n_toxic + 1)
    top_terms = (
        counts_df.filter(is_total | (n_toxic > 1))
        .orderBy(~is_total, -score, "term")
        .limit(max_terms + 1)
        .toArrow()
    )
    top_terms = top_terms.sort_by("term")
    counts = np.column_stack(
        [top_terms[name].to_numpy() for name in count_cols]
    ).reshape(-1, NUM_FOLDS, 2)
    return (
        top_terms["term"].drop_null().to_numpy(),
        counts[:-1],
        counts[-1:].sum(axis=0),
    )


def _build_lexicon(
    terms: np.ndarray, counts: np.ndarray, totals: np.ndarray, fold_mask: np.ndarray
) -> Lexicon:
    """Build a lexicon of terms significantly more common in toxic than non-toxic examples of the selected folds."""
    (n_nontoxic, n_toxic), (total_nontoxic, total_toxic) = counts[:, fold_mask].sum(
        axis=1
    ).T, totals[fold_mask].sum(axis=0)
    expected = (n_nontoxic + 1) * (total_toxic + 1) / (total_nontoxic + 1)
    weights = (
        np.round(
            (np.log((n_toxic + 0.1) / expected) - CAUTION / np.sqrt(n_toxic + 0.1))
            / WEIGHT_STEP
        )
        * WEIGHT_STEP
    )
    return Lexicon(terms[weights > 0], weights[weights > 0])


def _collect_features(
    examples: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, labels and folds, with at most one row per sampled id, ordered independently of partitioning."""
    lexicons_bc = examples.sparkSession.sparkContext.broadcast(lexicons)

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        folds = batch["fold"].to_numpy()
        rows = np.column_stack(
            [
                batch["toxic"],
                folds,
                TokenizedTexts.of(batch["text"]).features(lexicons_bc.value, folds),
            ]
        )
        vectors = to_list_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
        return pa.record_batch({"doc_id": batch["doc_id"], "row": vectors})

    hashed_df = examples.withColumn("doc_id", F.xxhash64("doc_id"))
    features_df = map_texts(
        hashed_df, extract_features, "doc_id bigint, row array<double>"
    )
    vectors = (
        features_df.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .toArrow()["row"]
        .combine_chunks()
    )
    rows = (
        np.unique(vectors.flatten().to_numpy().reshape(len(vectors), -1), axis=0)
        if len(vectors)
        else np.zeros((0, 3))
    )
    return rows[:, 2:], rows[:, 0], rows[:, 1]
