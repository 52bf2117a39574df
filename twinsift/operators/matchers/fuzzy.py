"""Fuzzy matcher that applies a threshold to the weighted mean of string similarities for each algorithm."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from twinsift.functions.evaluation import with_columns_once
from twinsift.functions.scores import meets_threshold, round_score
from twinsift.functions.similarity import Comparison, SimilarityMeasure, lookup_measures
from twinsift.operators.blocking import similar_candidates
from twinsift.operators.cleaning import normalize_match_columns
from twinsift.operators.joins.similar_records import similar_pairs
from twinsift.operators.pairs import SimilarityRegistry, compared_values, unpivot_scores
from twinsift.settings import MatchSettings


def fuzzy_comparison(settings: MatchSettings) -> Comparison:
    """Build a weighted comparison of the fuzzy fields. Its threshold is the unweighted mean of the field thresholds.

    The thresholds are summed left to right in double precision. Three thresholds of 0.8 average to
    0.8000000000000002, so a mean similarity of exactly 0.8 does not pass with the default settings.
    """
    fields = settings.fields_for("fuzzy")
    if not any(field.weight for field in fields):
        raise ValueError("At least one fuzzy field needs a positive weight.")
    return Comparison(
        fields=tuple(field.name for field in fields),
        weights=tuple(field.weight for field in fields),
        cut=reduce(add, _field_thresholds(settings)) / len(fields),
    )


def fuzzy_measures(settings: MatchSettings) -> list[SimilarityMeasure]:
    """Return the measures for the enabled algorithms, skipping unknown ones. Raises ``ValueError`` if none remain."""
    measures = lookup_measures(settings.algorithms)
    if not measures:
        raise ValueError("No known fuzzy algorithm is enabled.")
    return measures


def fuzzy_pairs(
    records: DataFrame, settings: MatchSettings, others: DataFrame | None = None
) -> DataFrame:
    """Return one row per passing pair and algorithm, with ``score_type`` and a ``score`` rounded to 4 decimals.

    Records are matched against ``others`` if given, or otherwise against each other. The search is
    exhaustive unless the settings define blocking rules.
    """
    return filter_passing_pairs(
        search_pairs(records, fuzzy_comparison(settings), settings, others), settings
    )


def search_pairs(
    records: DataFrame,
    comparison: Comparison,
    settings: MatchSettings,
    others: DataFrame | None = None,
) -> DataFrame:
    """Find the pairs that pass ``comparison`` for each enabled algorithm, with their per-field ``similarities``."""
    measures = fuzzy_measures(settings)
    records = normalize_match_columns(records, comparison.fields)
    if others is not None:
        others = normalize_match_columns(others, comparison.fields)
    if settings.blocking_rules:
        return similar_candidates(
            records,
            settings.blocking_rules,
            comparison,
            measures,
            others,
            settings.scope,
        )
    return similar_pairs(records, comparison, measures, others, settings.scope)


def filter_passing_pairs(pairs_df: DataFrame, settings: MatchSettings) -> DataFrame:
    """Keep the pairs that meet the fuzzy thresholds, replacing ``similarities`` with the rounded ``score``."""
    scored_df = with_columns_once(
        pairs_df, {"score": _score(col("similarities"), settings)}
    )
    return scored_df.filter("score IS NOT NULL").drop("similarities")


def score_fuzzy(pairs_df: DataFrame, settings: MatchSettings) -> DataFrame:
    """Score the given pairs of cleaned records as in :func:`fuzzy_pairs`. Other columns pass through."""
    similarities = SimilarityRegistry()
    return unpivot_scores(pairs_df, fuzzy_scores(settings, similarities), similarities)


def fuzzy_scores(
    settings: MatchSettings, similarities: SimilarityRegistry
) -> dict[str, Column]:
    """Return the :func:`fuzzy_pairs` score expressions for cleaned record pairs, by score type; null below the threshold."""
    value_pairs = [compared_values(field) for field in settings.fields_for("fuzzy")]
    return {
        measure.score_type: _score(
            array(*[similarities.of(measure, *pair) for pair in value_pairs]), settings
        )
        for measure in fuzzy_measures(settings)
    }


def _field_thresholds(settings: MatchSettings) -> list[float]:
    overrides = [field.threshold for field in settings.fields_for("fuzzy")]
    return [
        settings.default_threshold if threshold is None else threshold
        for threshold in overrides
    ]


def _score(similarities: Column, settings: MatchSettings) -> Column:
    comparison = fuzzy_comparison(settings)
    mean = comparison.mean(similarities)
    is_match = meets_threshold(mean, comparison.cut)
    if settings.per_field_thresholds:
        for i, threshold in enumerate(_field_thresholds(settings)):
            is_match &= meets_threshold(similarities[i], threshold)
    return when(is_match, round_score(mean))
