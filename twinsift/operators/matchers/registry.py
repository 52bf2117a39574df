"""Select matchers by name and combine their results into a single score table.

A matcher takes cleaned records and the match settings and returns the settings' scope columns,
``record1_id``, ``record2_id`` and ``score``, plus ``score_type`` if it reports more than one score.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from twinsift.functions.scores import PAIR_COLUMNS
from twinsift.functions.similarity import MEASURES
from twinsift.operators.matchers.equality import (
    exact_pairs,
    normalized_pairs,
    phonetic_pairs,
)
from twinsift.operators.matchers.fuzzy import fuzzy_pairs, fuzzy_scores
from twinsift.operators.matchers.learned import learned_pairs
from twinsift.operators.pairs import SimilarityRegistry, compared_values, unpivot_scores
from twinsift.session import run_concurrently
from twinsift.settings import MatchSettings
from twinsift.workspace import store

logger = logging.getLogger(__name__)

MatchFunction = Callable[[DataFrame, MatchSettings], DataFrame]


@dataclass(frozen=True)
class Matcher:
    """A matcher definition: ``search`` finds pairs, and the optional ``scores`` builds score columns for a paired table.

    A ``per_field`` matcher runs only if at least one field requests it.
    """

    search: MatchFunction
    scores: Callable[[MatchSettings, SimilarityRegistry], dict[str, Column]] | None = (
        None
    )
    per_field: bool = True


@dataclass(frozen=True)
class MatcherRunResult:
    """The ``score_type``, ``score`` and ``source`` of all pairs found, and the error from each failed matcher."""

    scores: DataFrame
    failures: dict[str, str]


def _with_full_score(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("score", lit(1.0))


def _find_exact_pairs(records: DataFrame, settings: MatchSettings) -> DataFrame:
    return _with_full_score(
        exact_pairs(records, settings.columns_for("exact"), settings.scope)
    )


def _exact_scores(
    settings: MatchSettings, similarities: SimilarityRegistry
) -> dict[str, Column]:
    equality_conditions = [
        left == right
        for left, right in map(compared_values, settings.fields_for("exact"))
    ]
    return {"exact_score": when(reduce(and_, equality_conditions), 1.0)}


def _find_normalized_pairs(records: DataFrame, settings: MatchSettings) -> DataFrame:
    return _with_full_score(
        normalized_pairs(records, settings.columns_for("normalized"), settings.scope)
    )


def _find_phonetic_pairs(records: DataFrame, settings: MatchSettings) -> DataFrame:
    columns = settings.columns_for("phonetic")
    return _with_full_score(
        phonetic_pairs(records, columns, [settings.phonetic_algorithm], settings.scope)
    )


MATCHERS = {
    "exact": Matcher(_find_exact_pairs, _exact_scores),
    "normalized": Matcher(_find_normalized_pairs),
    "phonetic": Matcher(_find_phonetic_pairs),
    "fuzzy": Matcher(fuzzy_pairs, fuzzy_scores),
    "ml": Matcher(learned_pairs, per_field=False),
}


def register_matcher(name: str, search: MatchFunction, per_field: bool = True) -> None:
    """Register a custom matcher. Its scores are reported as ``<name>_score``."""
    MATCHERS[name] = Matcher(search, per_field=per_field)


def get_active_matchers(settings: MatchSettings) -> list[str]:
    """Return the names of matchers that are registered, enabled and, if ``per_field``, requested by a field.

    Unknown matchers, and requested matchers that are disabled, are skipped with a warning.
    """
    requested = [
        technique for field in settings.fields for technique in field.techniques
    ]
    active = set()
    for name in dict.fromkeys([*requested, *settings.switched_on]):
        if name not in settings.switched_on:
            logger.warning(
                "Skipping matcher '%s': a field asks for it, but it is switched off",
                name,
            )
        elif name not in MATCHERS:
            logger.warning("Skipping unknown matcher '%s'", name)
        elif name in requested or not MATCHERS[name].per_field:
            active.add(name)
    if not active:
        raise ValueError("No known matcher is both switched on and asked for.")
    return [name for name in MATCHERS if name in active]


def get_reported_score_types(settings: MatchSettings) -> list[str]:
    """Return the score types that the active matchers can report, even if no pair receives them."""
    fuzzy_types = [
        MEASURES[name].score_type
        for name in dict.fromkeys(settings.algorithms)
        if name in MEASURES
    ]
    return [
        score_type
        for name in get_active_matchers(settings)
        for score_type in (fuzzy_types if name == "fuzzy" else [f"{name}_score"])
    ]


def run_matcher(name: str, records: DataFrame, settings: MatchSettings) -> DataFrame:
    """Run one matcher and return its pairs with ``score_type``, ``score`` and ``source``."""
    return _with_matcher_metadata(
        MATCHERS[name].search(records, settings), name, settings
    )


def score_candidates(candidates: DataFrame, settings: MatchSettings) -> DataFrame:
    """Score the given candidate pairs with all active matchers in a single scan."""
    matcher_names = get_active_matchers(settings)
    unsupported = [name for name in matcher_names if MATCHERS[name].scores is None]
    if unsupported:
        raise ValueError(
            f"Matchers {unsupported} search for their own pairs and cannot score given candidates."
        )
    similarities = SimilarityRegistry()
    scores = {}
    source_exprs = []
    for name in matcher_names:
        matcher_scores = MATCHERS[name].scores(settings, similarities)
        scores |= matcher_scores
        source_exprs.append(
            when(col("score_type").isin(*matcher_scores), f"{name}_matcher")
        )
    unpivoted = unpivot_scores(candidates, scores, similarities)
    return unpivoted.select(
        *settings.scope,
        *PAIR_COLUMNS,
        "score_type",
        "score",
        coalesce(*source_exprs).alias("source"),
    )


def _with_matcher_metadata(
    pairs: DataFrame, name: str, settings: MatchSettings
) -> DataFrame:
    score_type = (
        col("score_type")
        if "score_type" in pairs.columns
        else lit(f"{name}_score").alias("score_type")
    )
    return pairs.select(
        *settings.scope,
        *PAIR_COLUMNS,
        score_type,
        "score",
        lit(f"{name}_matcher").alias("source"),
    )
