"""Find every record pair whose weighted mean similarity meets a threshold.

Records are deduplicated into value tuples before the search. Spark joins the tuples with the measure's bounds in
the join condition and scores the remaining candidates. Measures that provide join keys use ``keyed_search``.
Jaro-Winkler has no keys: unrelated strings already score about 0.5, and its match window spans half the string.
No measure has keys at a very low threshold. In these cases, all slices of the table are cross-joined in tiles.
If the bound supports it, the tiles of a large table are prefiltered with vectorized operations (``tile_search``).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from twinsift.functions.scores import PAIR_COLUMNS, ordered_pair, pair_count_expr
from twinsift.functions.similarity import Comparison, SimilarityMeasure
from twinsift.operators.joins import tile_search
from twinsift.operators.joins.blocks import (
    ROWS_PER_JOINED_SLICE,
    SIDE,
    WITHIN,
    pair_rows,
    with_join_sides,
)
from twinsift.operators.joins.key_join import (
    is_large_search,
    look_up_pairs,
    look_up_pairs_in_batches,
)
from twinsift.operators.joins.keyed_search import KeyPlan
from twinsift.operators.joins.scoring import PairScorer
from twinsift.session import run_concurrently, get_parallelism
from twinsift.workspace import freeing_shuffles, materialize, store

SCORES = ["score_type", "similarities", "score"]
TILES_PER_TASK = 12
MAX_ROWS_PER_SLICE = 16_384

# Replicates each row once per ``_block`` it belongs to.
BlockingFunction = Callable[[DataFrame], DataFrame]


def similar_pairs(
    records: DataFrame,
    comparison: Comparison,
    measures: Sequence[SimilarityMeasure],
    others: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row per passing pair and measure: ``scope``, both ids, ``score_type``, ``similarities``, ``score``.

    Without ``others``, this is a self-join and ``record1_id < record2_id``. Otherwise,
    ``record1_id`` comes from ``records`` and ``record2_id`` from ``others``. Only records with equal
    ``scope`` columns are paired. ``record_id`` may be of any orderable type, including structs.
    """
    search = _TupleSearch(
        _union_with_sides(records, others, comparison.fields, scope),
        PairScorer(comparison, measures),
        scope,
    )
    measure_jobs = [partial(search.passing, measure) for measure in measures]
    if is_large_search(search.size):
        # Run sequentially to avoid holding every measure's join on disk at once.
        members_df, *match_dfs = [job() for job in (search.members, *measure_jobs)]
    else:
        members_df, *match_dfs = run_concurrently(
            records.sparkSession, search.members, *measure_jobs
        )
    return _order_pairs_by_table(
        _expand_to_record_pairs(reduce(DataFrame.union, match_dfs), members_df), scope
    )


def count_similar_pairs(
    records: DataFrame,
    comparison: Comparison,
    measure: SimilarityMeasure,
    condition: str = "true",
) -> int:
    """Count passing record pairs whose ``similarities`` meet ``condition``, without expanding duplicates into pairs."""
    search = _TupleSearch(
        with_join_sides(records.select(*comparison.fields)),
        PairScorer(comparison, [measure]),
        (),
    )
    within_count = pair_count_expr(col("_copies_a"))
    cross_count = col("_copies_a") * col("_copies_b")
    pair_count = when(col("_entry_a") == col("_entry_b"), within_count).otherwise(
        cross_count
    )
    return (
        search.passing(measure).filter(condition).agg(F.sum(pair_count)).first()[0] or 0
    )


def count_comparisons(
    records: DataFrame, comparison: Comparison, measure: SimilarityMeasure
) -> int:
    """Count the tuple comparisons that an exhaustive search would perform, including repeated ones."""
    search = _TupleSearch(
        _union_with_sides(records, None, comparison.fields, ()),
        PairScorer(comparison, [measure]),
        (),
    )
    joins = search.keyed_joins(KeyPlan.of(comparison, measure, search.variety))
    return sum(join.count() for join in joins) if joins else math.comb(search.size, 2)


def similar_pairs_by_value_blocks(
    records: DataFrame, scorer: PairScorer, blocking_fn: BlockingFunction
) -> DataFrame:
    """Like :func:`similar_pairs`, but limited to exact duplicates and tuples that ``blocking_fn`` puts in the same ``_block``.

    Blocking runs on distinct tuples, so duplicates are paired only once, however many blocks their tuple is in.
    """
    search = _TupleSearch(
        _union_with_sides(records, None, scorer.comparison.fields, ()), scorer, ()
    )
    members_df, matches_df = run_concurrently(
        records.sparkSession,
        search.members,
        partial(search.passing_in_blocks, blocking_fn),
    )
    return _order_pairs_by_table(_expand_to_record_pairs(matches_df, members_df), ())


def similar_pairs_in_blocks(
    sketched_df: DataFrame,
    keys: Sequence[str],
    scorer: PairScorer,
    others: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`similar_pairs`, but limited to rows with equal ``keys``.

    The input must have one row per record and block, including the sketch columns of ``scorer``.
    """
    block_keys = [*scope, *keys]
    combined_df = _union_with_sides(
        sketched_df, others, [*scorer.comparison.fields, *scorer.sketches], block_keys
    )
    return _order_pairs_by_table(
        score_and_filter_pairs(
            pair_rows(scorer.for_join(combined_df), block_keys), scorer, scope
        ),
        scope,
    )


def score_and_filter_pairs(
    joined_df: DataFrame, scorer: PairScorer, scope: Sequence[str] = ()
) -> DataFrame:
    """Score each distinct pair of records ``a`` and ``b`` once and return the ``scope``, ids and scores of those that pass."""
    a, b = [
        struct(
            *[f"{side}.`{name}`" for name in ("record_id", *scorer.comparison.fields)]
        )
        for side in "ab"
    ]
    candidates_df = joined_df.filter(scorer.may_pass()).select(
        *scope, least(a, b).alias("a"), greatest(a, b).alias("b")
    )
    distinct_df = candidates_df.repartition(
        get_parallelism(joined_df.sparkSession), "a", "b"
    ).distinct()
    ids = [
        col(f"{side}.record_id").alias(name) for side, name in zip("ab", PAIR_COLUMNS)
    ]
    return scorer.passing(distinct_df).select(*scope, *ids, *SCORES)


def _union_with_sides(
    records: DataFrame,
    others: DataFrame | None,
    columns: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Union both tables and embed the join side in the id, so ordering a pair by id also orders it by table."""
    columns = [*keys, "record_id", *columns]
    combined_df = with_join_sides(
        records.select(*columns), None if others is None else others.select(*columns)
    )
    keyed_df = combined_df.dropna(subset=list(keys)) if keys else combined_df
    return keyed_df.withColumn("record_id", struct(SIDE, "record_id"))


def _order_pairs_by_table(matches_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    ordered_df = matches_df.select(*scope, *ordered_pair(), *SCORES)
    return ordered_df.withColumns(
        {column: col(f"{column}.record_id") for column in PAIR_COLUMNS}
    )


class _TupleSearch:
    """Searches distinct value tuples, which are materialized with their sketches and shared by all measures."""

    def __init__(self, df: DataFrame, scorer: PairScorer, scope: Sequence[str]):
        self.rows = df
        self.scorer = scorer
        self.scope = scope
        self.tasks = get_parallelism(df.sparkSession)
        fields = scorer.comparison.fields
        observation = Observation()
        self.identity = struct(*scope, SIDE, *fields).alias("_tuple")
        self.values = [*scope, SIDE, *fields, "_entry", "_copies"]

        distinct_df = df.groupBy(self.identity).agg(count("*").alias("_copies"))
        sketched_df = scorer.sketched(
            distinct_df.repartition(self.tasks, F.hash("_tuple")).select(
                "_tuple.*", "_copies"
            )
        )
        # A materialized constant gives the whole table a blocking key that is safe from constant folding.
        indexed_df = sketched_df.withColumns(
            {"_entry": monotonically_increasing_id(), "_table": lit(0)}
        )
        cardinalities = array(*[approx_count_distinct(field, 0.1) for field in fields])
        observed_df = indexed_df.observe(
            observation, count("*").alias("size"), cardinalities.alias("values")
        )
        with freeing_shuffles(df.sparkSession):
            materialized_df = materialize(observed_df, "tuples")
        self.tuples = scorer.for_join(materialized_df).fillna(0, ["_entry"])
        self.carrying = self.tuples.withColumn("_values", struct(*self.values))
        self.size = observation.get["size"]
        self.variety = dict(zip(fields, observation.get["values"]))

    def members(self) -> DataFrame:
        """Materialize the mapping from ``record_id`` to its tuple's ``_entry`` and a ``_slice`` of that tuple's duplicates."""
        entries_df = self.tuples.select(self.identity, "_entry", "_copies")
        members_df = self.rows.select(self.identity, "record_id").join(
            entries_df, "_tuple"
        )
        slice_id = pmod(xxhash64("record_id"), _slice_count("_copies")).alias("_slice")
        with freeing_shuffles(members_df.sparkSession):
            return materialize(
                members_df.select("_entry", slice_id, "record_id"), "members"
            )

    def keyed_joins(self, plan: KeyPlan | None) -> list[DataFrame]:
        """Return the joins of a keyed search, or an empty list if no plan exists for the measure and threshold."""
        return (
            plan.joins(self.carrying, self.size, self.scorer.sketches, self.scope)
            if plan
            else []
        )

    def passing(self, measure: SimilarityMeasure) -> DataFrame:
        """Return the passing tuple pairs with their scope, scores, and each side's ``_entry`` and ``_copies``."""
        values_df = self.tuples.select(*self.values)
        prefilter = self.scorer.may_pass(measure)

        def select_candidates(join: DataFrame) -> DataFrame:
            return join.filter(prefilter).selectExpr("a._values AS a", "b._values AS b")

        plan, batches = KeyPlan.of(self.scorer.comparison, measure, self.variety), []
        if tile_search.should_use_tiles(measure, self.size, min(self.variety.values())):
            tile_args = (
                self.tuples,
                self.size,
                self.scorer,
                measure,
                self.values,
                self.scope,
            )
            if not plan:
                batches = tile_search.close_pairs(
                    *tile_args, min(self.variety, key=self.variety.get)
                )
            elif plan.anchor and not plan.near:
                batches = tile_search.close_pairs(
                    *tile_args, plan.anchor, plan.anchor_loss
                )
                plan = replace(plan, anchor=None)
        joins = self.keyed_joins(plan)
        if batches or (joins and is_large_search(self.size)):
            key_joins = [
                join.filter(prefilter)
                for join in joins
                if "_values" not in join.columns
            ]
            batches += [
                select_candidates(join) for join in joins if "_values" in join.columns
            ]
            batches += look_up_pairs_in_batches(key_joins, values_df, self.scope)
            # Limit disk usage by processing one batch at a time and storing only its passing pairs.
            match_dfs = [
                store(self._scored(batch, measure), "passing") for batch in batches
            ]
            matches_df = reduce(DataFrame.union, match_dfs)
            if joins:
                matches_df = store(matches_df.dropDuplicates(["_pair"]), "passing")
            return matches_df.union(self._scored(self._copies(), measure))
        if joins:
            pairs_df = look_up_pairs(
                [join.filter(prefilter) for join in joins], values_df, self.scope
            )
        else:
            # Use the largest slices that fit in a task while still giving every task several tiles.
            balanced_size = self.size / math.sqrt(2 * TILES_PER_TASK * self.tasks)
            rows_per_slice = math.ceil(
                min(max(balanced_size, ROWS_PER_JOINED_SLICE), MAX_ROWS_PER_SLICE)
            )
            pairs_df = select_candidates(
                pair_rows(
                    self.carrying, [*self.scope, "_table"], "_entry", rows_per_slice
                )
            )
        return self._scored(pairs_df.union(self._copies()), measure)

    def passing_in_blocks(self, blocking_fn: BlockingFunction) -> DataFrame:
        """Like :meth:`passing`, but for all measures and limited to tuples that share a block. Joins only numeric columns.

        Most blocks contain a single tuple and produce no pairs, so they are dropped before the sketches are joined in.
        """
        assignments_df = blocking_fn(
            self.tuples.select("_entry", *self.scorer.comparison.fields)
        ).select("_block", "_entry")
        shared_blocks_df = store(
            assignments_df.groupBy("_block")
            .count()
            .filter("count > 1")
            .select("_block"),
            "shared",
        )
        block_members_df = store(
            assignments_df.join(shared_blocks_df, "_block", "left_semi"), "company"
        )
        sketches_df = block_members_df.join(
            self.tuples.select(SIDE, "_entry", *self.scorer.sketches), "_entry"
        ).fillna(0)
        candidates_df = pair_rows(sketches_df, ["_block"], "_entry").filter(
            self.scorer.may_pass()
        )
        return self._scored(
            look_up_pairs(
                [candidates_df], self.tuples.select(*self.values), self.scope
            ).union(self._copies())
        )

    def _copies(self) -> DataFrame:
        """Return a self-pair for each tuple that has duplicate records."""
        duplicates_df = self.tuples.select(*self.values).filter(
            f"_copies > 1 AND {SIDE} = {WITHIN}"
        )
        return duplicates_df.selectExpr("struct(*) AS a", "struct(*) AS b")

    def _scored(
        self, pairs_df: DataFrame, measure: SimilarityMeasure | None = None
    ) -> DataFrame:
        """Score tuple pairs and keep those that pass. ``_pair`` is an order-independent pair key."""
        return self.scorer.passing(pairs_df, measure).selectExpr(
            "struct(least(a._entry, b._entry), greatest(a._entry, b._entry)) AS _pair",
            *[f"a.`{column}`" for column in self.scope],
            *[
                f"{side}.{column} AS {column}_{side}"
                for side in "ab"
                for column in ("_entry", "_copies")
            ],
            *SCORES,
        )


def _expand_to_record_pairs(
    tuple_pairs_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Expand tuple pairs into record pairs, slicing large duplicate groups to spread the slice pairs across tasks."""
    pairs_df = tuple_pairs_df
    for side in "ab":
        pairs_df = pairs_df.withColumn(
            f"_slice_{side}",
            explode(sequence(lit(0), _slice_count(f"_copies_{side}") - 1)),
        )
    pairs_df = pairs_df.repartition(
        get_parallelism(pairs_df.sparkSession), "_entry_a", "_slice_a"
    )
    for side, name in zip("ab", PAIR_COLUMNS):
        pairs_df = pairs_df.join(
            members_df.toDF(f"_entry_{side}", f"_slice_{side}", name),
            [f"_entry_{side}", f"_slice_{side}"],
        )
    return pairs_df.filter("_entry_a != _entry_b OR record1_id < record2_id")


def _slice_count(copies: str) -> Column:
    return ceil(col(copies) / ROWS_PER_JOINED_SLICE)
