"""Link similar records without enumerating all matching pairs, for jobs that only need the clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, lit, when, xxhash64

from twinsift.functions.scores import PAIR_COLUMNS
from twinsift.functions.similarity import Comparison, SimilarityMeasure
from twinsift.operators.blocking import BLOCK_KEYS, assign_blocks
from twinsift.operators.joins.blocks import (
    LEFT,
    RIGHT,
    ROWS_PER_JOINED_SLICE,
    SIDE,
    WITHIN,
    pair_rows,
)
from twinsift.operators.joins.scoring import PairScorer
from twinsift.operators.joins.similar_records import (
    score_and_filter_pairs,
    similar_pairs_in_blocks,
)
from twinsift.operators.ordering import get_top_n_per_group
from twinsift.settings import BlockingRule
from twinsift.workspace import materialize, materialize_with_count

PIVOTS_PER_BLOCK = 16


def find_spanning_links(
    records: DataFrame,
    rules: Sequence[BlockingRule],
    comparison: Comparison,
    measures: Sequence[SimilarityMeasure],
) -> DataFrame:
    """Return links that produce the same clusters as all candidate pairs that match on any of the measures.

    In a large block, each record is first compared with a few pivots and assigned to one that it matches. Records
    with the same pivot are already connected, so they are not scored against each other, and pairs within the largest
    pivot group are never generated. A block where nearly all records match, such as a retail chain's branches in one
    city, takes linear time.
    """
    scorer = PairScorer(comparison, measures)
    blocked = assign_blocks(scorer.sketched(records), rules).select(
        *BLOCK_KEYS, "record_id", *comparison.fields, *scorer.sketches
    )
    block_sizes = blocked.groupBy(*BLOCK_KEYS).count()
    large_blocks, n_large_blocks = materialize_with_count(
        block_sizes.filter(col("count") > ROWS_PER_JOINED_SLICE), "large"
    )
    if not n_large_blocks:
        return (
            similar_pairs_in_blocks(blocked, BLOCK_KEYS, scorer)
            .select(*PAIR_COLUMNS)
            .distinct()
        )

    large_block_records = materialize(
        blocked.join(large_blocks, BLOCK_KEYS, "left_semi"), "crowd"
    )
    pivots = get_top_n_per_group(
        large_block_records,
        BLOCK_KEYS,
        [xxhash64("record_id"), "record_id"],
        PIVOTS_PER_BLOCK,
        "_rank",
    )
    matches = similar_pairs_in_blocks(
        large_block_records, [], scorer, others=pivots, scope=BLOCK_KEYS
    )
    by_record = matches.groupBy(*BLOCK_KEYS, col("record1_id").alias("record_id"))
    assignments = materialize(
        by_record.agg(F.min("record2_id").alias("_leader")), "followers"
    )
    pivot_counts = assignments.groupBy(*BLOCK_KEYS, "_leader").count()
    top_pivots = materialize(
        pivot_counts.groupBy(*BLOCK_KEYS).agg(
            expr("max(struct(count, _leader))._leader AS _chief")
        ),
        "chiefs",
    )

    labelled = blocked.join(assignments, [*BLOCK_KEYS, "record_id"], "left").join(
        top_pivots, BLOCK_KEYS, "left"
    )
    join_sides = (
        when(isnull("_chief"), lit([WITHIN]))
        .when(col("_leader") == col("_chief"), lit([LEFT]))
        .otherwise(lit([RIGHT, WITHIN]))
    )
    join_input = labelled.withColumn(SIDE, explode(join_sides)).withColumn(
        "_within", col(SIDE) == WITHIN
    )
    candidates = pair_rows(
        scorer.for_join(join_input), [*BLOCK_KEYS, "_within"]
    ).filter("(a._leader = b._leader) IS NOT TRUE")
    pivot_links = assignments.filter("record_id != _leader").select(
        "_leader", "record_id"
    )
    return (
        score_and_filter_pairs(candidates, scorer)
        .select(*PAIR_COLUMNS)
        .union(pivot_links)
        .distinct()
    )
