"""Supervised and unsupervised estimation of match probabilities from scores or agreement patterns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    isnotnull,
    lit,
    regexp_replace,
    when,
)

from twinsift.functions.scores import PAIR_COLUMNS, meets_threshold
from twinsift.functions.similarity import levenshtein_similarity
from twinsift.operators.pairs import get_pair_columns
from twinsift.workspace import materialize

# Clip probabilities away from 0 and 1, where expectation-maximisation would get stuck.
PROBABILITY_BOUNDS = (0.001, 0.999)


def build_score_features(score_types: Sequence[str]) -> dict[str, Column]:
    """Build classifier features from merged scores: each score (0 if null) and a presence indicator."""
    filled_scores = {
        f"{score_type}_or_zero": coalesce(score_type, lit(0.0))
        for score_type in score_types
    }
    return filled_scores | {
        f"has_{score_type}": isnotnull(score_type).cast("double")
        for score_type in score_types
    }


def calibrate(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Estimate the match probability for each distinct ``final_score`` of labelled pairs using isotonic regression.

    Tasks pool adjacent scores within each range partition, and only the pool boundaries are collected. Pools in a
    partition have distinct match rates, so ``n`` labelled pairs yield at most about ``n ** (2 / 3)`` pools,
    regardless of score precision.
    """
    counts = pairs.join(labels, PAIR_COLUMNS).groupBy("final_score")
    counts = materialize(
        counts.agg(
            count("*").alias("labelled_pairs"), count_if("is_same").alias("same_pairs")
        )
    )
    match_rates = counts.withColumn("share", col("same_pairs") / col("labelled_pairs"))
    estimator = IsotonicRegression(
        featuresCol="final_score",
        labelCol="share",
        weightCol="labelled_pairs",
        predictionCol="match_probability",
    )
    return estimator.fit(match_rates).transform(counts)


def build_agreement_pattern(
    text_columns: Sequence[str], digit_columns: Sequence[str], threshold: float
) -> Column:
    """Build a bit string with one digit per compared column: 1 if the paired records agree, otherwise 0.

    Text columns agree if their similarity meets ``threshold``; digit columns if their digits are equal and non-empty.
    """
    agreements = [
        meets_threshold(levenshtein_similarity(*get_pair_columns(column)), threshold)
        for column in text_columns
    ]
    for column in digit_columns:
        left, right = (
            regexp_replace(value, "[^0-9]+", "") for value in get_pair_columns(column)
        )
        agreements.append((left == right) & (left != ""))
    return concat(*[when(agrees, "1").otherwise("0") for agrees in agreements])


@dataclass(frozen=True)
class AgreementModel:
    """A match/non-match mixture model with conditionally independent field agreements (Fellegi and Sunter 1969)."""

    match_share: float
    match_rates: list[float]
    other_rates: list[float]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[str, int], num_fields: int, iterations: int
    ) -> "AgreementModel":
        """Fit the model by expectation-maximisation, using only the pair count for each pattern."""
        model = cls(0.5, [0.9] * num_fields, [0.1] * num_fields)
        if not pattern_counts:
            return model
        agreements = np.array(
            [_parse_agreement_pattern(pattern) for pattern in pattern_counts]
        )
        pair_counts = np.array(list(pattern_counts.values()), float)
        for _ in range(iterations):
            posterior = np.array(
                [model.posterior(pattern) for pattern in pattern_counts]
            )
            estimates = (
                np.average(posterior, weights=pair_counts),
                np.average(agreements, axis=0, weights=pair_counts * posterior),
                np.average(agreements, axis=0, weights=pair_counts * (1 - posterior)),
            )
            model = cls(
                *[
                    np.clip(estimate, *PROBABILITY_BOUNDS).tolist()
                    for estimate in estimates
                ]
            )
        return model

    def posterior(self, pattern: str) -> float:
        """Return the posterior match probability for an agreement pattern."""
        rates = np.array([self.match_rates, self.other_rates])
        likelihoods = np.where(
            _parse_agreement_pattern(pattern), rates, 1 - rates
        ).prod(axis=1)
        joint_match, joint_non_match = likelihoods * (
            self.match_share,
            1 - self.match_share,
        )
        return float(joint_match / (joint_match + joint_non_match))


def estimate_probabilities_unsupervised(
    pairs: DataFrame, num_fields: int, iterations: int = 20
) -> tuple[DataFrame, AgreementModel]:
    """Add ``match_probability`` to pairs with a ``pattern`` and return them with the fitted model.

    At most ``2 ** num_fields`` counts are collected to the driver.
    """
    pattern_counts = dict(sorted(pairs.groupBy("pattern").count().collect()))
    model = AgreementModel.fit(pattern_counts, num_fields, iterations)
    map_args = [
        lit(item)
        for pattern in pattern_counts
        for item in (pattern, model.posterior(pattern))
    ]
    lookup = create_map(*map_args).cast("map<string, double>")
    return pairs.withColumn("match_probability", lookup[col("pattern")]), model


def _parse_agreement_pattern(pattern: str) -> list[bool]:
    return [digit == "1" for digit in pattern]
