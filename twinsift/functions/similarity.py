"""Column expressions for string similarity (0 to 1), and a registry to look up measures by name."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, length, levenshtein, lit, when
from pyspark.sql.types import DoubleType

from twinsift.functions.keys import EDIT_JOIN_KEYS, TOKEN_SET_JOIN_KEYS, JoinKeys
from twinsift.functions.scores import total
from twinsift.functions.sketches import (
    EDIT_BOUND,
    JARO_WINKLER_BOUND,
    TOKEN_SET_BOUND,
    SimilarityBound,
)
from twinsift.functions.text_arrays import TextArray
from twinsift.functions.vectorized import (
    JaroWinklerTextArray,
    TokenSetTextArray,
    compare_arrays,
)

logger = logging.getLogger(__name__)


def levenshtein_similarity(left: Column, right: Column) -> Column:
    """Compute ``1 - edit distance / max length`` in code points. Two empty strings score 1."""
    max_length = greatest(length(left), length(right), lit(1))
    return when(left == right, 1.0).otherwise(1 - levenshtein(left, right) / max_length)


@arrow_udf(DoubleType())
def jaro_winkler_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute Jaro-Winkler similarity, which favours strings with a common prefix."""
    return compare_arrays(JaroWinklerTextArray, left, right)


@arrow_udf(DoubleType())
def token_set_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the token-set ratio, which tolerates reordered, repeated and extra words. A blank string scores 0."""
    return compare_arrays(TokenSetTextArray, left, right)


@dataclass(frozen=True)
class SimilarityMeasure:
    """A named, symmetric similarity measure.

    An all-pairs search joins on ``keys`` and prunes candidate pairs with ``bound`` before scoring. Both are
    optional: without keys all slices of the table are cross-joined, and without a bound every candidate is scored.
    ``texts`` is set when ``compare`` runs on Arrow arrays, so that non-matching pairs can be filtered within a tile.
    """

    name: str
    compare: Callable[[Column, Column], Column]
    bound: SimilarityBound | None = None
    keys: JoinKeys | None = None
    texts: type[TextArray] | None = None

    def has_keys(self, *losses: float) -> bool:
        """Check whether the measure has join keys that prune effectively at all the given losses."""
        return self.keys is not None and all(
            loss <= self.keys.max_loss for loss in losses
        )

    @property
    def score_type(self) -> str:
        """The name under which this measure's scores are reported."""
        return f"{self.name}_score"


@dataclass(frozen=True)
class Comparison:
    """A match rule: two records pass if the weighted mean similarity of ``fields`` meets the threshold ``cut``.

    ``floors`` optionally sets a minimum similarity per field. A field below its minimum scores 0.
    """

    fields: tuple[str, ...]
    weights: tuple[float, ...]
    cut: float
    floors: tuple[float, ...] = ()

    @classmethod
    def unweighted(
        cls, fields: Sequence[str], cut: float, floors: Sequence[float] = ()
    ) -> Self:
        """Create a comparison with equal weights for all fields."""
        return cls(tuple(fields), (1.0,) * len(fields), cut, tuple(floors))

    @property
    def allowed_loss(self) -> float:
        """The maximum weighted sum of per-field losses (``1 - similarity``) for a passing pair."""
        return (1 - self.cut) * sum(self.weights)

    def mean(self, similarities: Column) -> Column:
        """Return the weighted mean of an array with one similarity per field."""
        return total(
            similarities[i] * weight for i, weight in enumerate(self.weights)
        ) / sum(self.weights)


LEVENSHTEIN = SimilarityMeasure(
    "levenshtein", levenshtein_similarity, EDIT_BOUND, EDIT_JOIN_KEYS
)
JARO_WINKLER = SimilarityMeasure(
    "jaro_winkler",
    jaro_winkler_similarity,
    JARO_WINKLER_BOUND,
    texts=JaroWinklerTextArray,
)
TOKEN_SET = SimilarityMeasure(
    "token_set_ratio",
    token_set_similarity,
    TOKEN_SET_BOUND,
    TOKEN_SET_JOIN_KEYS,
    TokenSetTextArray,
)

MEASURES = {measure.name: measure for measure in (LEVENSHTEIN, JARO_WINKLER, TOKEN_SET)}


def register_measure(
    name: str,
    similarity_fn: Callable[[Column, Column], Column],
    bound: SimilarityBound | None = None,
    keys: JoinKeys | None = None,
) -> SimilarityMeasure:
    """Register a custom measure. Settings enable it by ``name``, and its scores are reported as ``<name>_score``."""
    MEASURES[name] = SimilarityMeasure(name, similarity_fn, bound, keys)
    return MEASURES[name]


def lookup_measures(names: Iterable[str]) -> list[SimilarityMeasure]:
    """Look up similarity measures by name, skipping unregistered names with a warning."""
    measures = []
    for name in dict.fromkeys(names):
        if name in MEASURES:
            measures.append(MEASURES[name])
        else:
            logger.warning("Skipping unknown similarity algorithm '%s'", name)
    return measures
