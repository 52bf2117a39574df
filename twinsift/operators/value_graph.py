"""Build the record-value graph as node and link DataFrames, and analyze how values and records are connected."""

import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
)

from twinsift.functions.evaluation import with_columns_once
from twinsift.functions.scores import meets_threshold, pair_count_expr
from twinsift.functions.similarity import (
    LEVENSHTEIN,
    Comparison,
    levenshtein_similarity,
)
from twinsift.functions.text import lower, strip_to_null
from twinsift.operators.cleaning import require_columns
from twinsift.operators.joins import near_values
from twinsift.operators.joins.blocks import with_join_sides
from twinsift.operators.joins.similar_records import count_similar_pairs
from twinsift.session import run_concurrently, create_small_dataframe
from twinsift.settings import GraphSettings
from twinsift.workspace import materialize


def to_node_label(column: str) -> str:
    """Convert a column name to PascalCase, e.g. ``vendor_name`` to ``VendorName``."""
    return "".join(part.capitalize() for part in re.findall(r"[^\W_]+", column))


def normalize_node_value(value: Column, column: str, graph: GraphSettings) -> Column:
    """Normalize a value for comparison: trim it, convert blanks to null, and lowercase fuzzy columns only."""
    stripped = strip_to_null(value.cast("string"))
    return lower(stripped) if column in graph.fuzzy_columns else stripped


def with_node_values(records: DataFrame, graph: GraphSettings) -> DataFrame:
    """Apply :func:`normalize_node_value` to each graph column."""
    require_columns(records, graph.columns)
    return with_columns_once(
        records,
        {name: normalize_node_value(col(name), name, graph) for name in graph.columns},
    )


def compute_link_strength(
    left: Column,
    right: Column,
    threshold: float,
    similarity_fn: Callable[..., Column] = levenshtein_similarity,
) -> Column:
    """Return the similarity of two node values if it meets the threshold, otherwise 0."""
    similarity = (
        (left == right).cast("double") if threshold >= 1 else similarity_fn(left, right)
    )
    return coalesce(
        similarity * meets_threshold(similarity, threshold).cast("double"), lit(0.0)
    )


def build_value_links(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Link each record to each of its non-blank values, with ``label``, ``relationship`` and ``node_value``."""
    link_structs = [
        struct(
            lit(to_node_label(column)).alias("label"),
            lit(f"HAS_{to_node_label(column).upper()}").alias("relationship"),
            strip_to_null(col(column).cast("string")).alias("node_value"),
        )
        for column in columns
    ]
    return records.select("record_id", inline(array(*link_structs))).filter(
        isnotnull("node_value")
    )


def build_value_nodes(links: DataFrame) -> DataFrame:
    """Build one node per distinct label and value, with its record count as ``node_degree``."""
    return links.groupBy("label", "node_value").agg(F.count("*").alias("node_degree"))


def similar_values(records: DataFrame, graph: GraphSettings) -> DataFrame:
    """Return pairs of distinct values that meet their column's similarity threshold, with each value's record count."""
    similar_pairs = near_values.find_similar_values(
        _count_node_values(records, graph), LEVENSHTEIN, graph.thresholds
    )
    value_structs = [
        struct(f"{side}._value", f"{side}.records") for side in ("host", "guest")
    ]
    first = least(*value_structs)
    second = greatest(*value_structs)
    return similar_pairs.select(
        col("_field").alias("column_name"),
        first["_value"].alias("value1"),
        second["_value"].alias("value2"),
        "similarity",
        first["records"].alias("records1"),
        second["records"].alias("records2"),
    )


def count_edges(records: DataFrame, graph: GraphSettings) -> DataFrame:
    """Count edges per combination of linking columns, before the global threshold and without enumerating pairs.

    For each column subset, records are grouped by those columns and the sizes of linked groups are
    multiplied. This counts the pairs linked by at least those columns; the inclusion-exclusion principle
    then gives the pairs linked by exactly those columns.
    """
    columns = graph.columns
    subsets = [
        set(combination)
        for size in range(1, len(columns) + 1)
        for combination in combinations(columns, size)
    ]
    records = materialize(with_node_values(records, graph).select(*columns), "values")
    counts_by_column = _count_pairs_by_column(records, graph)
    count_jobs = [
        partial(_count_pairs_linked_by_all, records, graph, subset)
        for subset in subsets[len(columns) :]
    ]
    inclusive_counts = [
        counts_by_column.get(column, 0) for column in columns
    ] + run_concurrently(records.sparkSession, *count_jobs)

    def count_exclusive_pairs(subset: set[str]) -> int:
        superset_counts = [
            (superset, count)
            for superset, count in zip(subsets, inclusive_counts)
            if superset >= subset
        ]
        return sum(
            (-1) ** len(superset - subset) * count
            for superset, count in superset_counts
        )

    rows = [
        (*[column in subset for column in columns], count_exclusive_pairs(subset))
        for subset in subsets
    ]
    schema = ", ".join(
        [f"`{column}_passes` boolean" for column in columns] + ["edges bigint"]
    )
    return create_small_dataframe(records.sparkSession, rows, schema)


def _count_pairs_by_column(records: DataFrame, graph: GraphSettings) -> dict[str, int]:
    """Count the record pairs linked by each column."""
    value_counts = materialize(_count_node_values(records, graph), "counted")
    similar_pairs = near_values.find_similar_values(
        value_counts, LEVENSHTEIN, graph.thresholds
    )
    fuzzy_counts = similar_pairs.selectExpr(
        "_field", "host.records * guest.records AS pairs"
    )
    exact_counts = value_counts.select("_field", pair_count_expr(col("records")))
    return dict(
        fuzzy_counts.union(exact_counts).groupBy("_field").sum("pairs").collect()
    )


def _count_pairs_linked_by_all(
    records: DataFrame, graph: GraphSettings, subset: set[str]
) -> int:
    """Count the record pairs linked by every column in ``subset``.

    Searching the columns together prunes far more candidates than following the links of a single column.
    """
    columns = sorted(subset)
    thresholds = [graph.thresholds[column] for column in columns]
    comparison = Comparison.unweighted(
        columns, sum(thresholds) / len(thresholds) - 1e-11, thresholds
    )
    return count_similar_pairs(
        records.dropna(subset=columns),
        comparison,
        LEVENSHTEIN,
        "array_min(similarities) > 0",
    )


def _count_node_values(records: DataFrame, graph: GraphSettings) -> DataFrame:
    normalized = with_join_sides(with_node_values(records, graph))
    return near_values.count_values(
        near_values.explode_field_values(normalized, graph.columns)
    )
