"""Score document quality using weak supervision, without labelled data.

Each labelling rule votes positive, votes negative, or abstains. Rule accuracies are estimated by
expectation-maximisation from the agreement between rules across the corpus. A document is kept if it is more
likely good than bad, so a single incorrect vote does not cause it to be dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.quality_signals import signals

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Documents are counted per vote pattern, so at most 3 ** MAX_RULES rows are collected to the driver.
MAX_RULES = 12

# Priors, weighted by a fraction of the corpus plus a fixed pseudo-count.
# They prevent a corpus with no low-quality documents from being forced into two classes.
PRIOR_GOOD = 0.9
PRIOR_SENSITIVITY = 0.99
PRIOR_SPECIFICITY = 0.4
PRIOR_SHARE, PRIOR_DOCUMENTS = 0.02, 20
MAX_ITERATIONS, TOLERANCE = 200, 1e-9


@dataclass(frozen=True)
class LabelingRule:
    """Votes on the ratio of two signals: positive within the `good` range, negative outside `tolerable`."""

    signal: str
    per: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, signals_col: Column) -> Column:
        """Return 1 or -1, or 0 (abstain) if the ratio is tolerable but not good, or the denominator is zero."""
        ratio = F.try_divide(signals_col[self.signal], signals_col[self.per])
        return (
            F.when(ratio.between(*self.good), 1)
            .when(~ratio.between(*self.tolerable), -1)
            .otherwise(0)
        )


RULES = (
    LabelingRule("word_chars", "n_words", good=(3.5, 8), tolerable=(3, 10)),
    LabelingRule("n_symbols", "n_words", good=(0, 0.03), tolerable=(0, 0.1)),
    LabelingRule("n_letter_words", "n_words", good=(0.9, 1), tolerable=(0.8, 1)),
    LabelingRule("n_clean_words", "n_words", good=(0.85, 1), tolerable=(0.7, 1)),
    LabelingRule("n_upper_words", "n_words", good=(0, 0.1), tolerable=(0, 0.3)),
    LabelingRule("n_loud_words", "n_words", good=(0, 0.05), tolerable=(0, 0.2)),
    LabelingRule("n_stop_words", "n_words", good=(0.1, 0.6), tolerable=(0.04, 0.75)),
    LabelingRule("n_dup_lines", "n_lines", good=(0, 0.2), tolerable=(0, 0.5)),
    LabelingRule("n_repeat_words", "n_words", good=(0, 0.1), tolerable=(0, 0.3)),
    LabelingRule("n_stutters", "n_words", good=(0, 0.05), tolerable=(0, 0.15)),
    LabelingRule("n_top_word", "n_words", good=(0, 0.1), tolerable=(0, 0.25)),
    LabelingRule("n_distinct_words", "n_words", good=(0.4, 1), tolerable=(0.25, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """Models each rule's accuracy when it does not abstain. Rule errors are assumed to be independent.

    Attributes:
        rules: The labelling rules.
        good_share: The estimated fraction of good documents.
        sensitivity: Per-rule probability that a vote on a good document is positive.
        specificity: Per-rule probability that a vote on a bad document is negative.
    """

    rules: Sequence[LabelingRule]
    good_share: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, signals_col: Column, rules: Sequence[LabelingRule] = RULES
    ) -> LabelModel:
        """Fit the model to the votes on all rows of `df`, using the signals in `signals_col`."""
        if len(rules) > MAX_RULES:
            raise ValueError(f"At most {MAX_RULES} rules can vote")
        votes_df = df.select(
            F.array(*(rule.vote(signals_col) for rule in rules)).alias("votes")
        )
        pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
        patterns = np.array([row["votes"] for row in pattern_counts]).reshape(
            -1, len(rules)
        )
        return cls.estimate(
            rules, patterns, np.array([row["count"] for row in pattern_counts], float)
        )

    @classmethod
    def estimate(
        cls, rules: Sequence[LabelingRule], patterns: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Run expectation-maximisation on vote patterns weighted by their document counts."""
        positive = patterns > 0
        negative = patterns < 0
        voted = patterns != 0
        prior_weight = PRIOR_DOCUMENTS + PRIOR_SHARE * counts.sum()
        model = cls(
            rules,
            PRIOR_GOOD,
            np.full(len(rules), PRIOR_SENSITIVITY),
            np.full(len(rules), PRIOR_SPECIFICITY),
        )
        posterior = np.zeros(len(counts))
        for _ in range(MAX_ITERATIONS):
            bias, pos_weights, neg_weights = model.log_odds()
            previous = posterior
            posterior = 1 / (
                1 + np.exp(-(bias + positive @ pos_weights + negative @ neg_weights))
            )
            if np.abs(posterior - previous).max(initial=0) < TOLERANCE:
                break
            n_good = counts * posterior
            n_bad = counts * (1 - posterior)
            model = cls(
                rules,
                good_share=(n_good.sum() + prior_weight * PRIOR_GOOD)
                / (counts.sum() + prior_weight),
                sensitivity=(n_good @ positive + prior_weight * PRIOR_SENSITIVITY)
                / (n_good @ voted + prior_weight),
                specificity=(n_bad @ negative + prior_weight * PRIOR_SPECIFICITY)
                / (n_bad @ voted + prior_weight),
            )
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and each rule's weights for positive and negative votes."""
        pos_weights = np.log(self.sensitivity / (1 - self.specificity))
        neg_weights = np.log((1 - self.sensitivity) / self.specificity)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            pos_weights,
            neg_weights,
        )

    def probability(self, signals_col: Column) -> Column:
        """Return the posterior probability that a document is good given its signals."""
        bias, pos_weights, neg_weights = self.log_odds()
        evidence = (
            F.get(
                F.lit([float(neg_weight), 0.0, float(pos_weight)]),
                rule.vote(signals_col) + 1,
            )
            for rule, pos_weight, neg_weight in zip(
                self.rules, pos_weights, neg_weights
            )
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(bias))))

    def keeps(self, signals_col: Column, threshold: float = 0.5) -> Column:
        """Return a predicate for documents that pass the basic checks and score at least `threshold`."""
        return ~fails_basic_checks(signals_col) & (
            self.probability(signals_col) >= threshold
        )


def fails_basic_checks(signals_col: Column) -> Column:
    """Return a predicate for documents that are too short or too repetitive, regardless of rule votes."""
    n_words = signals_col["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals_col["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def with_signals(docs: DataFrame) -> DataFrame:
    """Add a `signals` struct column with each document's quality signals."""
    return docs.withColumn("signals", signals(docs.sparkSession, F.col("text")))


def judge(
    df: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Add `base_failed`, `quality` and `kept` to a DataFrame with a `signals` column. The input is scanned twice.

    All rules abstain on null or empty text, so its `quality` is the estimated fraction of good documents, but
    `kept` is false. The threshold is inclusive.
    """
    signals_col = F.col("signals")
    model = LabelModel.fit(df, signals_col, rules)
    return df.withColumns(
        {
            "base_failed": fails_basic_checks(signals_col),
            "quality": model.probability(signals_col),
            "kept": model.keeps(signals_col, threshold),
        }
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that `judge` would keep, unchanged. Texts are scanned twice and never shuffled."""
    signals_col = signals(docs.sparkSession, F.col("text"))
    return docs.filter(
        LabelModel.fit(docs, signals_col, rules).keeps(signals_col, threshold)
    )
