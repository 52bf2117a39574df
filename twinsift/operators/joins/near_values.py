"""Find similar pairs among a column's distinct values and route their rows to shared blocks."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from twinsift.functions.similarity import Comparison, SimilarityMeasure
from twinsift.operators.joins.blocks import (
    LEFT,
    RIGHT,
    ROWS_PER_SLICE,
    SIDE,
    WITHIN,
    pair_rows,
)
from twinsift.operators.joins.key_join import (
    JoinLanes,
    is_large_search,
    look_up_pairs,
    join_on_keys,
)
from twinsift.operators.joins.scoring import MARGIN, PairScorer
from twinsift.workspace import store, store_with_count

VALUE_KEYS = ["_field", "_value", SIDE]
NEAR_BLOCK_KEYS = ["_field", "_host", "_host_side", "_within"]
# Longer strings can match on hundreds of keys, so they are compared only after pairs are deduplicated.
SHORT_TEXT_LENGTH = 64


def explode_field_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each row into one row per non-null field, adding ``_field`` and ``_value``."""
    field_values = array(
        *[
            struct(lit(field).alias("_field"), col(field).alias("_value"))
            for field in fields
        ]
    )
    return df.select("*", inline(field_values)).filter(col("_value").isNotNull())


def count_values(held: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count ``records`` per scope, field, value and side in the output of :func:`explode_field_values`."""
    return held.groupBy(*scope, *VALUE_KEYS).agg(count("*").alias("records"))


def find_similar_values(
    value_counts: DataFrame,
    measure: SimilarityMeasure,
    thresholds: Mapping[str, float],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Find value pairs with the same scope and field, on opposite sides, that meet the field's threshold.

    The result has the scope, ``_field``, ``similarity`` and two structs of ``records``, ``_value`` and side,
    where ``host`` has at least as many records as ``guest``. Candidates far outnumber matches, so strings
    are compared in the task that joins them. Large inputs are searched one field at a time.
    """
    scorers = {
        threshold: PairScorer(Comparison.unweighted(["_value"], threshold), [measure])
        for threshold in sorted({*thresholds.values()})
    }
    sketch_scorer = scorers[min(scorers)]
    block_keys = [*scope, "_field"]
    entry_cols = {"_entry": monotonically_increasing_id(), "_length": length("_value")}
    stored, num_values = store_with_count(
        sketch_scorer.sketched(value_counts).withColumns(entry_cols), "values"
    )

    def find_matches(threshold: float, fields: Sequence[str]) -> DataFrame:
        entries = sketch_scorer.for_join(
            stored.filter(col("_field").isin(fields))
        ).fillna(0, list(entry_cols))
        scorer = scorers[threshold]
        columns = ["_entry", *value_counts.columns]
        within_bound = measure.bound and measure.bound.within
        bound_filter = (
            within_bound("a._value", "b._value", 1 - threshold + MARGIN)
            if within_bound
            else "true"
        )
        if measure.has_keys(1 - threshold):
            texts = entries.withColumns(
                {"_text": col("_value"), "_lane": xxhash64(*block_keys)}
            )
            joined = join_on_keys(
                [JoinLanes(texts, 1 - threshold)],
                measure.keys,
                [*sketch_scorer.sketches, "_length", "_value"],
                num_values,
            )
            if measure.keys.longer_seeks:
                joined = joined.filter(
                    "a._length > b._length OR a._length = b._length AND a._entry < b._entry"
                )
            pair_exprs = [f"struct({alias}._entry) AS {alias}" for alias in "ab"]
            candidates = _filter_after_join(
                joined.filter(scorer.may_pass()),
                pair_exprs,
                f"a._length > {SHORT_TEXT_LENGTH} OR {bound_filter}",
            )
            pairs = _filter_after_join(
                look_up_pairs([candidates], stored.select(*columns), block_keys),
                ["a", "b"],
                bound_filter,
            )
        else:
            joined = pair_rows(
                entries.withColumn("_row", struct(*columns)),
                block_keys,
                "_entry",
                ROWS_PER_SLICE,
            )
            pairs = _filter_after_join(
                joined.filter(scorer.may_pass()),
                ["a._row AS a", "b._row AS b"],
                bound_filter,
            )
        a, b = [
            struct(f"{alias}.records", f"{alias}._value", f"{alias}.{SIDE}")
            for alias in "ab"
        ]
        return scorer.passing(pairs).select(
            *[col("a")[column].alias(column) for column in block_keys],
            greatest(a, b).alias("host"),
            least(a, b).alias("guest"),
            col("score").alias("similarity"),
        )

    if is_large_search(num_values):
        match_dfs = [
            store(find_matches(threshold, [field]), "near")
            for field, threshold in thresholds.items()
        ]
    else:
        match_dfs = [
            find_matches(
                threshold,
                [field for field in thresholds if thresholds[field] == threshold],
            )
            for threshold in scorers
        ]
    return reduce(DataFrame.union, match_dfs)


def _filter_after_join(
    joined: DataFrame, pair_exprs: Sequence[str], condition: str
) -> DataFrame:
    """Select ``a`` and ``b`` where an expensive condition holds. ``explode`` prevents pushdown into the join."""
    return joined.selectExpr(
        *pair_exprs, f"explode(if({condition}, array(1), NULL))"
    ).select("a", "b")


def route_values_to_blocks(
    value_counts: DataFrame,
    measure: SimilarityMeasure,
    thresholds: Mapping[str, float],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Map values to blocks, keyed by ``NEAR_BLOCK_KEYS``, so that equal or similar values are paired once.

    The more frequent of two similar values is the block's host, so the rows of a hot value are not
    replicated for each of its misspellings. ``_rows`` is the number of rows that a route applies to.
    """

    def build_route(struct_col: str, block_side: int) -> Column:
        row_count = col(f"{struct_col}.records").alias("_rows")
        return struct(
            f"{struct_col}._value",
            f"{struct_col}.{SIDE}",
            lit(block_side).alias("_role"),
            row_count,
        )

    similar_routes = find_similar_values(
        value_counts, measure, thresholds, scope
    ).select(
        *scope,
        "_field",
        col("host._value").alias("_host"),
        col(f"host.{SIDE}").alias("_host_side"),
        inline(array(build_route("host", LEFT), build_route("guest", RIGHT))),
    )
    duplicate_routes = value_counts.filter(
        (col(SIDE) == WITHIN) & (col("records") > 1)
    ).select(
        *scope,
        *VALUE_KEYS,
        col("_value").alias("_host"),
        col(SIDE).alias("_host_side"),
        lit(WITHIN).alias("_role"),
        col("records").alias("_rows"),
    )
    # Stored routes get their own shuffle, which lets adaptive query execution split skewed values.
    return store(similar_routes.unionByName(duplicate_routes).distinct(), "routes")


def follow_routes(
    held: DataFrame, routes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Replicate rows from :func:`explode_field_values` to their values' blocks and set their join side in each."""
    routed = held.join(routes, [*scope, *VALUE_KEYS])
    with_sides = routed.withColumns(
        {SIDE: col("_role"), "_within": col("_role") == WITHIN}
    )
    return with_sides.drop("_role", "_value", "_rows")


def with_partner_counts(routes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``_partners`` to each route: the number of candidate pairs per row in its block."""
    block_keys = [*scope, *NEAR_BLOCK_KEYS]
    flagged = routes.withColumn("_within", col("_role") == WITHIN)
    left_rows, right_rows = [
        f"sum(if(_role = {other_side}, 0D, _rows))" for other_side in (RIGHT, LEFT)
    ]
    block_stats = flagged.groupBy(*block_keys).agg(
        expr(f"{left_rows} * {right_rows} / ({left_rows} + {right_rows}) AS _partners")
    )
    return store(flagged.join(block_stats, block_keys).drop("_within"), "routes")
