"""Arithmetic on scores and record pairs."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    shiftright,
    sign,
    when,
)

from twinsift.functions.evaluation import named

PAIR_COLUMNS = ["record1_id", "record2_id"]

# Compare scores at 12 decimal places so that floating-point summation order never decides a match.
COMPARISON_SCALE = 1e12


def ordered_pair(
    left_id: Column | str = "record1_id", right_id: Column | str = "record2_id"
) -> list[Column]:
    """Return the smaller ID as ``record1_id`` and the larger as ``record2_id``."""
    return [
        least(left_id, right_id).alias("record1_id"),
        greatest(left_id, right_id).alias("record2_id"),
    ]


def nan_to_null(score_col: str) -> Column:
    """Replace NaN with null in a score column. Both mean that the matcher produced no score."""
    return nanvl(score_col, lit(None).cast("double"))


def round_score(column: Column | str) -> Column:
    """Round a score column to 4 decimal places, matching Python and C exactly.

    Spark's ``round`` uses the decimal string representation instead and allocates a BigDecimal for every value.
    This splits the score into high and low parts that scale exactly, then checks which side of the midpoint it is on.
    """
    score = named(column) if isinstance(column, str) else column
    midpoint = floor(score * 1e4) + 0.5
    high_part = score.cast("float").cast("double")
    midpoint_offset = (high_part * 1e4 - midpoint) + (score - high_part) * 1e4
    return rint(midpoint + sign(midpoint_offset) / 2) / 1e4


def round_for_comparison(score: Column) -> Column:
    """Round the score to 12 decimal places."""
    return rint(score * COMPARISON_SCALE) / COMPARISON_SCALE


def min_passing_score(threshold: float) -> float:
    """Return the lowest score that meets the threshold when rounded to 12 decimal places."""
    scaled_threshold = math.floor(threshold * COMPARISON_SCALE)
    if scaled_threshold / COMPARISON_SCALE < threshold:
        scaled_threshold += 1
    return (scaled_threshold - 0.5) / COMPARISON_SCALE


def meets_threshold(score: Column, threshold: float) -> Column:
    """Check whether the score meets the threshold when rounded to 12 decimal places."""
    return score >= min_passing_score(threshold)


def total(terms: Iterable[Column]) -> Column:
    """Sum the expressions from left to right, returning 0 if there are none."""
    terms = list(terms)
    return reduce(add, terms) if terms else lit(0)


def weighted_mean_ignore_nulls(
    scores: Sequence[Column], weights: Sequence[float] | None = None
) -> Column:
    """Return the weighted mean of the non-null scores, or null if their total weight is not positive."""
    weights = [1.0] * len(scores) if weights is None else weights
    zero = lit(0.0)
    weighted_sum = total(
        coalesce(score * weight, zero) for score, weight in zip(scores, weights)
    )
    total_weight = total(
        when(score.isNotNull(), weight).otherwise(zero)
        for score, weight in zip(scores, weights)
    )
    return when(total_weight > 0, weighted_sum / total_weight)


def pair_count_expr(record_count: Column) -> Column:
    """Return an expression for the number of unordered pairs among ``record_count`` records."""
    return shiftright(record_count * (record_count - 1), 1)


def count_possible_pairs(record_count: int) -> int:
    """Return the number of pairs in an all-pairs search of ``record_count`` records."""
    return math.comb(record_count, 2)
