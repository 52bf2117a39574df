"""Merge the matchers' scores per pair and combine them into one final score and decision.

Missing scores are excluded from the denominator instead of counting as 0. An exact match
overrides every method.
"""

import logging
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from twinsift.functions.scores import (
    PAIR_COLUMNS,
    meets_threshold,
    weighted_mean_ignore_nulls,
    ordered_pair,
    round_score,
    total,
    nan_to_null,
)
from twinsift.session import create_small_dataframe
from twinsift.settings import ALGORITHMS, EnsembleSettings, resolve_ensemble_method

logger = logging.getLogger(__name__)

FUZZY_SCORES = tuple(f"{algorithm}_score" for algorithm in ALGORITHMS)
SCORE_TYPES = (*FUZZY_SCORES, "graph_score", "exact_score", "ml_score")
GRAPH_AND_ML_WEIGHTS = {"graph_score": 0.3, "ml_score": 0.3}
SETTINGS_PER_PASS = 24


def max_score_aggregates(score_types: Sequence[str] = SCORE_TYPES) -> list[Column]:
    """Build an aggregate for the maximum non-NaN score of each type, aliased to the type name."""
    score = nan_to_null("score")
    score_type = col("score_type")
    return [F.max(when(score_type == name, score)).alias(name) for name in score_types]


def merge_scores(
    scores: DataFrame,
    score_types: Sequence[str] = SCORE_TYPES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Pivot scores to one row per unordered pair and one column per score type, in a single shuffle."""
    return scores.groupBy(*scope, *ordered_pair()).agg(
        *max_score_aggregates(score_types)
    )


def merge_all_scores(
    scores: DataFrame, score_types: Sequence[str] = SCORE_TYPES
) -> DataFrame:
    """Pivot scores like :func:`merge_scores`, also covering unlisted types such as those from plug-ins.

    Adds ``score_types``, the number of types with a score, and ``lowest_other`` and ``highest_other``.
    """
    other_type = when(~col("score_type").isin(*score_types), col("score_type"))
    by_type = scores.groupBy(*ordered_pair(), other_type).agg(
        *max_score_aggregates(score_types),
        F.max(when(other_type.isNotNull(), nan_to_null("score"))).alias("other"),
    )
    return by_type.groupBy(*PAIR_COLUMNS).agg(
        *[F.max(name).alias(name) for name in score_types],
        total(count(name) for name in (*score_types, "other"))
        .cast("int")
        .alias("score_types"),
        F.min("other").alias("lowest_other"),
        F.max("other").alias("highest_other"),
    )


class Ensemble:
    """Column expressions that apply one ensemble configuration to merged scores with the given columns."""

    def __init__(self, settings: EnsembleSettings, columns: Sequence[str]):
        self.settings = settings
        self.columns = columns
        is_exact = self._score("exact_score").eqNullSafe(1.0)
        combined = coalesce(self._combined(), lit(0.0))
        threshold = (
            settings.required_votes
            if settings.method == "majority_vote"
            else settings.threshold
        )
        self.final_score = when(is_exact, 1.0).otherwise(combined)
        self.is_match = is_exact | meets_threshold(combined, threshold)

    def votes(self) -> Column:
        """Count the votes for a match. The mean fuzzy score gets one vote, as does each weighted score type."""
        fuzzy_mean = weighted_mean_ignore_nulls(
            [
                self._score(f"{algorithm}_score")
                for algorithm in self.settings.algorithms
            ]
        )
        scores = [
            fuzzy_mean,
            *[
                self._score(name)
                for name in self.settings.score_weights
                if name != "exact_score"
            ],
        ]
        return total(
            when(meets_threshold(score, self.settings.threshold), 1).otherwise(0)
            for score in scores
        )

    def _combined(self) -> Column:
        if self.settings.method == "majority_vote":
            return self.votes().cast("double")
        if self.settings.method in ("max_score", "min_score"):
            score_cols = [
                name
                for name in self.columns
                if name.endswith(("_score", "_other")) and name != "exact_score"
            ]
            aggregate_fn = (
                array_max if self.settings.method == "max_score" else array_min
            )
            return aggregate_fn(array(*score_cols).cast("array<double>"))
        weights = {
            name: weight
            for name, weight in self.settings.weights().items()
            if name != "exact_score"
        }
        return weighted_mean_ignore_nulls(
            [self._score(name) for name in weights], list(weights.values())
        )

    def _score(self, name: str) -> Column:
        return col(name) if name in self.columns else lit(None).cast("double")


def apply_ensemble(merged: DataFrame, settings: EnsembleSettings) -> DataFrame:
    """Add the unrounded ``final_score`` and ``is_match`` to merged scores, plus ``votes`` for majority voting."""
    ensemble = Ensemble(settings, merged.columns)
    votes = {"votes": ensemble.votes()} if settings.method == "majority_vote" else {}
    return merged.withColumns(
        votes | {"final_score": ensemble.final_score, "is_match": ensemble.is_match}
    )


def final_pairs(
    merged: DataFrame,
    settings: EnsembleSettings,
    score_cols: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the pair output: ids, ``final_score``, ``is_match`` and ``score_cols``, rounding scores to 4 decimals."""
    votes = ["votes"] if settings.method == "majority_vote" else []
    final_score, *scores = [
        round_score(name).alias(name) for name in ("final_score", *score_cols)
    ]
    return apply_ensemble(merged, settings).select(
        *scope, *PAIR_COLUMNS, *votes, final_score, "is_match", *scores
    )


def compare_settings(merged: DataFrame, settings_table: DataFrame) -> DataFrame:
    """Return each setting's ``status``, ``matched_pairs`` and ``mean_final_score``, evaluating a batch per scan."""
    valid_settings, results = {}, []
    for row in settings_table.toLocalIterator():
        try:
            valid_settings[row.setting_id] = _settings_from_row(row)
        except ValueError as error:
            logger.warning("Rejecting ensemble setting %s: %s", row.setting_id, error)
            results.append((row.setting_id, "rejected", None, None))
    for batch in batched(valid_settings.items(), SETTINGS_PER_PASS):
        results += _evaluate_settings(merged, dict(batch))
    schema = "setting_id bigint, status string, matched_pairs bigint, mean_final_score double"
    return create_small_dataframe(merged.sparkSession, sorted(results), schema)


def agreement_between_types(scores: DataFrame, threshold: float) -> DataFrame:
    """Compute pairwise agreement between score types: shared pairs, acceptance counts and mean absolute difference."""
    max_scores = (
        scores.groupBy(*ordered_pair(), "score_type")
        .agg(F.max(nan_to_null("score")).alias("score"))
        .dropna()
    )
    # The list has one entry per matcher, even if a pair was scored repeatedly.
    pair_scores = max_scores.groupBy(*PAIR_COLUMNS).agg(
        collect_list(struct("score_type", "score")).alias("opinions")
    )
    exploded = pair_scores.withColumn("a", explode("opinions")).withColumn(
        "b", explode("opinions")
    )
    a_accepts = col("a.score") >= threshold
    b_accepts = col("b.score") >= threshold
    return (
        exploded.filter("a.score_type < b.score_type")
        .groupBy(col("a.score_type").alias("type1"), col("b.score_type").alias("type2"))
        .agg(
            count("*").alias("shared_pairs"),
            count_if(a_accepts & b_accepts).alias("both_accept"),
            count_if(a_accepts & ~b_accepts).alias("only_first"),
            count_if(~a_accepts & b_accepts).alias("only_second"),
            count_if(~a_accepts & ~b_accepts).alias("neither"),
            avg(F.abs(col("a.score") - col("b.score"))).alias("mean_gap"),
        )
    )


def score_quantiles(
    scores: DataFrame, percentiles: Sequence[int], accuracy: int = 5000
) -> DataFrame:
    """Estimate percentiles per score type. Each is an observed score with rank error at most ``1 / accuracy``."""
    score = nan_to_null("score")
    estimates = percentile_approx(
        score, [percentile / 100 for percentile in percentiles], accuracy
    )
    aggregated = scores.groupBy("score_type").agg(
        count(score).alias("scores"), estimates.alias("estimates")
    )
    exploded = aggregated.select(
        "score_type", "scores", posexplode("estimates").alias("place", "estimate")
    )
    percentile = lit(list(percentiles))[col("place")]
    return exploded.select(
        "score_type", percentile.alias("percentile"), "scores", "estimate"
    )


def _settings_from_row(row: Row) -> EnsembleSettings:
    """Parse a settings row. Only fuzzy scores are weighted, but majority voting includes all matchers."""
    config = {name: value for name, value in row.asDict().items() if value is not None}
    sub_weights = {
        name: config[f"{name}_weight"]
        for name in ALGORITHMS
        if f"{name}_weight" in config
    }
    method = resolve_ensemble_method(row.use_advanced, row.aggregation_method)
    return EnsembleSettings(
        method=method,
        threshold=config.get("ensemble_threshold", EnsembleSettings.threshold),
        fuzzy_weight=config.get("fuzzy_weight", 0.0),
        sub_weights=sub_weights,
        score_weights=GRAPH_AND_ML_WEIGHTS if method == "majority_vote" else {},
        required_votes=config.get("required_votes", EnsembleSettings.required_votes),
    )


def _evaluate_settings(
    merged: DataFrame, settings: Mapping[int, EnsembleSettings]
) -> list[tuple]:
    ensembles = [Ensemble(setting, merged.columns) for setting in settings.values()]
    metrics_row = merged.agg(
        *[struct(count_if(e.is_match), avg(e.final_score)) for e in ensembles]
    ).first()
    return [
        (setting_id, "ok", *metrics)
        for setting_id, metrics in zip(settings, metrics_row)
    ]
