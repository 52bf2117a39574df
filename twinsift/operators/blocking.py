"""Generate candidate pairs by key blocking, token blocking or sorted neighbourhood."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    when,
)

from twinsift.functions.evaluation import with_columns_once
from twinsift.functions.scores import PAIR_COLUMNS
from twinsift.functions.similarity import Comparison, SimilarityMeasure
from twinsift.functions.text import distinct_words, first_word, names_where
from twinsift.operators.joins.scoring import PairScorer
from twinsift.operators.joins.similar_records import similar_pairs_in_blocks
from twinsift.operators.joins.skew import salted_lookup
from twinsift.operators.ordering import with_row_number
from twinsift.operators.pairs import pair_by_keys
from twinsift.session import run_concurrently
from twinsift.settings import BlockingRule
from twinsift.workspace import materialize

STEM_LENGTH = 3
BLOCK_KEYS = ["_rule", "_block"]


def blocking_key_value(key: str, record: Column | None = None) -> Column:
    """Return the value of a ``column.form`` blocking key, from the current row or the ``record`` struct."""
    column, _, form = key.rpartition(".")
    value = (col(column) if record is None else record[column]).cast("string")
    if form == "word":
        return first_word(value)
    return substring(value, 1, STEM_LENGTH) if form == "stem" else value


def assign_blocks(records: DataFrame, rules: Sequence[BlockingRule]) -> DataFrame:
    """Return one row per record and rule, with the ``_rule`` index, its ``_block`` key, and all keys in ``_blocks``.

    A rule is skipped for a record if any of its key values is null or empty.
    """
    keys = dict.fromkeys(key for rule in rules for key in rule.keys)
    key_columns = {key: f"_key{index}" for index, key in enumerate(keys)}
    keyed = records.withColumns(
        {name: blocking_key_value(key) for key, name in key_columns.items()}
    )

    # Length-prefix each value so that different values never concatenate to the same block key.
    key_exprs = {
        key: f"nullif(length({name}), 0), ':', {name}"
        for key, name in key_columns.items()
    }
    block_exprs = [
        f"concat({', '.join(key_exprs[key] for key in rule.keys)})" for rule in rules
    ]
    blocked = with_columns_once(
        keyed, {"_blocks": expr(f"array({', '.join(block_exprs)})")}
    ).drop(*key_columns.values())
    return blocked.select("*", posexplode("_blocks").alias(*BLOCK_KEYS)).filter(
        "_block IS NOT NULL"
    )


def candidate_pairs(
    records: DataFrame,
    rules: Sequence[BlockingRule],
    columns: Sequence[str] = (),
    scope: Sequence[str] = (),
    others: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct pairs that share a block, with the matching ``rules`` and both records' ``columns``.

    Records are self-joined, or joined to ``others`` if given. Each pair is emitted only for its first matching
    rule, so deduplication needs no shuffle.
    """
    rule_matches = [
        expr(f"a._blocks[{index}] = b._blocks[{index}]") for index in range(len(rules))
    ]
    first_rule = coalesce(
        *[when(is_match, index) for index, is_match in enumerate(rule_matches)]
    ).alias("_first_rule")
    rule_names = names_where([rule.name for rule in rules], rule_matches).alias("rules")
    blocked_others = None if others is None else assign_blocks(others, rules)
    pairs = pair_by_keys(
        assign_blocks(records, rules),
        [*scope, *BLOCK_KEYS],
        columns,
        blocked_others,
        [rule_names, first_rule],
    )
    return pairs.filter("_rule = _first_rule").drop(*BLOCK_KEYS, "_first_rule")


def similar_candidates(
    records: DataFrame,
    rules: Sequence[BlockingRule],
    comparison: Comparison,
    measures: Sequence[SimilarityMeasure],
    others: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return candidates that pass ``comparison``, in ``similar_pairs`` format, without materializing the rest."""
    scorer = PairScorer(comparison, measures)
    blocked = assign_blocks(scorer.sketched(records), rules)
    if others is not None:
        distinct_blocks = materialize(
            blocked.select(*scope, *BLOCK_KEYS).distinct(), "blocks"
        )
        blocked_others = assign_blocks(others, rules).join(
            distinct_blocks, distinct_blocks.columns, "left_semi"
        )
        others = materialize(scorer.sketched(blocked_others), "partners")
    return similar_pairs_in_blocks(blocked, BLOCK_KEYS, scorer, others, scope)


def token_blocking_pairs(
    records: DataFrame, columns: Sequence[str], max_block_size: int, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs that share tokens, and the oversized blocks whose tokens are too common to be selective.

    Each pair has a ``shared_blocks`` count and a ``weight``, the sum of 1 / block size over those blocks.
    """
    block_keys = ["column_name", "word"]
    unpivoted = records.unpivot("record_id", list(columns), "column_name", "value")
    tokens = materialize(
        unpivoted.withColumn("word", explode(distinct_words("value"))).drop("value"),
        "words",
    )
    block_sizes = materialize(
        tokens.groupBy(*block_keys).agg(count("*").alias("block_size")), "blocks"
    )

    eligible_tokens = salted_lookup(
        tokens,
        block_sizes.filter(col("block_size").between(2, max_block_size)),
        block_keys,
    )
    pairs = (
        eligible_tokens.withColumnRenamed("record_id", "record1_id")
        .join(
            eligible_tokens.withColumnRenamed("record_id", "record2_id"),
            [*block_keys, "block_size"],
        )
        .filter("record1_id < record2_id")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count("*").cast("int").alias("shared_blocks"),
            F.sum(1 / col("block_size")).alias("weight"),
        )
        .filter(col("shared_blocks") >= min_shared)
    )
    return pairs, block_sizes.filter(col("block_size") > max_block_size)


def sorted_neighbourhood_pairs(
    records: DataFrame, sort_orders: Sequence[Sequence[str]], reach: int
) -> DataFrame:
    """Pair records at most ``reach`` rows apart in each global sort order, with their distance as ``gap``.

    Returns one row per pair and sort order, with the sort columns of both records and the earlier record first.
    """
    columns = list(
        dict.fromkeys(column for sort_keys in sort_orders for column in sort_keys)
    )

    def pair_neighbours(sort_keys: Sequence[str]) -> DataFrame:
        ranked = with_row_number(
            records.select("record_id", *columns),
            [*sort_keys, "record_id"],
            "_position",
        )
        left, right = (
            ranked.select(
                "_position",
                col("record_id").alias(f"{side}_id"),
                struct(*columns).alias(side),
            )
            for side in ("record1", "record2")
        )
        return (
            left.withColumn("gap", explode(sequence(lit(1), lit(reach))))
            .withColumn("_position", col("_position") + col("gap"))
            .join(right, "_position")
            .drop("_position")
        )

    pairs_per_order = run_concurrently(
        records.sparkSession,
        *[partial(pair_neighbours, sort_keys) for sort_keys in sort_orders],
    )
    return reduce(DataFrame.unionByName, pairs_per_order)
