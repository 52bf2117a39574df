"""Shared helpers for building and reshaping pair tables.

A *paired* table has ``record1_id`` and ``record2_id`` with both records' values in the structs
``record1`` and ``record2``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    lower,
    struct,
    when,
)

from twinsift.functions.evaluation import named, with_columns_once
from twinsift.functions.scores import PAIR_COLUMNS, ordered_pair, nan_to_null
from twinsift.functions.similarity import SimilarityMeasure
from twinsift.functions.text import to_comparable_text
from twinsift.operators.joins.blocks import pair_rows, with_join_sides
from twinsift.settings import Field


def get_pair_columns(column: str) -> tuple[Column, Column]:
    """Return the given column from both record structs of a paired table."""
    return col("record1")[column], col("record2")[column]


def compared_values(field: Field) -> tuple[Column, Column]:
    """Return a field's values from both cleaned records, normalizing optional fields because cleaning skips them."""
    left, right = get_pair_columns(field.name)
    return (
        (left, right)
        if field.required
        else (to_comparable_text(left), to_comparable_text(right))
    )


class SimilarityRegistry:
    """Deduplicates the similarity expressions shared by a paired table's scores, so that each is computed once."""

    def __init__(self):
        self._columns: dict[str, Column] = {}
        self._names: dict[tuple[str, ...], str] = {}

    def of(self, measure: SimilarityMeasure, left: Column, right: Column) -> Column:
        """Register a similarity and return a reference to the column that :meth:`computed` will add for it."""
        name = self._names.setdefault(
            (measure.name, str(left), str(right)), f"_similarity{len(self._names)}"
        )
        self._columns[name] = measure.compare(left, right)
        return col(name)

    def computed(self, pairs: DataFrame) -> DataFrame:
        """Add all registered similarity columns to a paired table."""
        return with_columns_once(pairs, self._columns) if self._columns else pairs


def unpivot_scores(
    pairs: DataFrame, scores: Mapping[str, Column], similarities: SimilarityRegistry
) -> DataFrame:
    """Unpivot a paired table's non-null scores into ``score_type`` and ``score`` rows, dropping the record structs."""
    score_structs = [
        struct(lit(score_type).alias("score_type"), score.alias("score"))
        for score_type, score in scores.items()
    ]
    passthrough_columns = map(named, pairs.drop("record1", "record2").columns)
    return (
        similarities.computed(pairs)
        .select(*passthrough_columns, inline(array(*score_structs)))
        .filter("score IS NOT NULL")
    )


def join_pair_records(
    pairs: DataFrame, records: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join both records onto each pair. Both sides shuffle by id, so adaptive query execution handles skewed ids."""
    original_columns = pairs.columns
    for side in ("record1", "record2"):
        lookup = records.select(
            col("record_id").alias(f"{side}_id"),
            struct(*map(named, columns)).alias(side),
        )
        pairs = pairs.join(lookup, f"{side}_id", how)
    return pairs.select(*original_columns, "record1", "record2")


def pair_by_keys(
    records: DataFrame,
    join_keys: Sequence[str],
    columns: Sequence[str] = (),
    others: DataFrame | None = None,
    derived: Sequence[Column] = (),
) -> DataFrame:
    """Pair records that match on ``join_keys``; return the keys, the ids and the paired ``columns``.

    The smaller id comes first, unless ``others`` is given, in which case the id from ``records`` does.
    ``derived`` adds order-independent expressions over ``a.<column>`` and ``b.<column>``.
    """
    joined = pair_rows(
        with_join_sides(records, others).dropna(subset=list(join_keys)),
        join_keys,
        two_tables=others is not None,
    )
    is_ordered = expr("a.record_id < b.record_id") if others is None else lit(True)

    def order_sides(a: Column, b: Column, suffix: str) -> list[Column]:
        first = when(is_ordered, a).otherwise(b)
        second = when(is_ordered, b).otherwise(a)
        return [first.alias(f"record1{suffix}"), second.alias(f"record2{suffix}")]

    id_columns = order_sides(col("a.record_id"), col("b.record_id"), "_id")
    structs = [struct(*[f"{side}.`{column}`" for column in columns]) for side in "ab"]
    return joined.select(
        *join_keys,
        *id_columns,
        *derived,
        *(order_sides(*structs, "") if columns else []),
    )


def cast_pair_ids(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Cast pair ids to the id type of ``records`` so that they sort consistently; drop pairs that fail the cast."""
    id_type = records.schema["record_id"].dataType
    return pairs.withColumns(
        {column: col(column).try_cast(id_type) for column in PAIR_COLUMNS}
    ).dropna(subset=PAIR_COLUMNS)


def filter_pairs_by_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the pairs whose ids both exist in ``records``."""
    filtered = pairs
    for id_column in PAIR_COLUMNS:
        filtered = filtered.join(
            records.select(col("record_id").alias(id_column)), id_column, "left_semi"
        )
    return filtered.select(*pairs.columns)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``record_id`` and ``partner_id``."""
    directions = [
        struct(col(a).alias("record_id"), col(b).alias("partner_id"))
        for a, b in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    ]
    return pairs.select(inline(array(*directions)), "*")


def with_boolean_match(raw_pairs: DataFrame) -> DataFrame:
    """Parse a pair file's ``is_match`` column as a boolean. Only "true" (case-insensitive) counts as a match."""
    return raw_pairs.withColumn(
        "is_match", lower(col("is_match").cast("string")).eqNullSafe("true")
    )


def parse_pair_decisions(raw_pairs: DataFrame) -> DataFrame:
    """Parse a pair file's ``is_match`` column as a boolean and default a missing ``final_score`` to 0."""
    return with_boolean_match(raw_pairs).withColumn(
        "final_score", coalesce(nan_to_null("final_score"), lit(0.0))
    )


def matched_pairs(raw_pairs: DataFrame) -> DataFrame:
    """Return the rows of a pair file that are marked as matches."""
    return parse_pair_decisions(raw_pairs).filter("is_match")


def deduplicate_links(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and deduplicate unordered pairs, keeping the maximum ``final_score`` as ``strength``."""
    ordered_pairs = pairs.filter("record1_id != record2_id").select(
        *ordered_pair(), "final_score"
    )
    return ordered_pairs.groupBy(*PAIR_COLUMNS).agg(
        F.max("final_score").alias("strength")
    )
