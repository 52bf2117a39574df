"""Equi-join that matches each entry's probe keys against the index keys of other entries.

An *entry* is a row of a materialized table with a numeric ``_entry`` ID and a join side.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from twinsift.functions.keys import JoinKeys, KeyExpressions
from twinsift.operators.joins.blocks import SIDE
from twinsift.operators.joins.scoring import MARGIN
from twinsift.session import get_parallelism
from twinsift.workspace import store_with_count

SEEKERS_PER_SALT = 4096
# Salting only affects load balancing, so it is enough to estimate key counts from a 1-in-N sample of entries.
ENTRIES_PER_COUNTED = 64
# Each entry explodes into dozens of rows, one per key. Up to this many entries, all rows may be on disk at once.
ENTRIES_AT_ONCE = 100_000
# Approximate batch sizes for larger inputs: keys shuffled per join and pairs shuffled per lookup.
KEYS_PER_JOIN = 24_000_000
PAIRS_PER_LOOK_UP = 12_000_000


class JoinLanes(NamedTuple):
    """Entries and the maximum loss allowed for their ``_text``. Only entries with the same ``_lane`` ID are joined."""

    entries: DataFrame
    loss: float


def is_large_search(size: int) -> bool:
    """Return whether a search over ``size`` entries should reduce disk usage at the cost of extra Spark jobs."""
    return size > ENTRIES_AT_ONCE


def join_on_keys(
    lanes: Sequence[JoinLanes], keys: JoinKeys, carried: Sequence[str], size: int
) -> DataFrame:
    """Join each of ``size`` entries (``a``) to every opposite-side entry (``b``) indexed by one of its probe keys.

    Both sides keep ``_entry`` and the ``carried`` columns, and a pair appears once per shared key. Probe-side skew
    is handled by salting; index-side skew is left to adaptive query execution.
    """
    return _merge_join(*_explode_salted_keys(lanes, keys, carried, size))


def meet_in_portions(
    lanes: Sequence[JoinLanes], keys: JoinKeys, carried: Sequence[str], size: int
) -> list[DataFrame]:
    """Return the pairs from :func:`join_on_keys` as batched joins, each shuffling about ``KEYS_PER_JOIN`` rows."""
    probe_df, index_df = _explode_salted_keys(lanes, keys, carried, size)
    stride = ENTRIES_PER_COUNTED if size > SEEKERS_PER_SALT else 1
    estimated_rows = (
        stride * probe_df.union(index_df).filter(f"hash(_entry) % {stride} = 0").count()
        if is_large_search(size)
        else 0
    )
    return [
        _merge_join(probe_df.filter(predicate), index_df.filter(predicate))
        for predicate in partition_predicates("_key", estimated_rows, KEYS_PER_JOIN)
    ]


def partition_predicates(key: str, num_rows: int, batch_size: int) -> list[str]:
    """Return SQL predicates that hash-partition rows into batches by ``key``. Each row matches exactly one."""
    num_batches = -(-num_rows // batch_size)
    return (
        [
            f"pmod(xxhash64({key}), {num_batches}) = {batch_id}"
            for batch_id in range(num_batches)
        ]
        if num_batches > 1
        else ["true"]
    )


def _explode_salted_keys(
    lanes: Sequence[JoinLanes], keys: JoinKeys, carried: Sequence[str], size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and index DataFrames, each with one row per entry and salted ``_key``."""

    def explode_keys(
        build_key_exprs: Callable[[str, float], KeyExpressions], side_expr: str
    ) -> DataFrame:
        lane_dfs = []
        for entries_df, loss in lanes:
            df = entries_df.filter("_text IS NOT NULL")
            for name, expr in build_key_exprs("_text", loss + MARGIN).items():
                df = df.selectExpr("*", f"{expr} AS {name}")
            lane_dfs.append(
                df.selectExpr(
                    f"xxhash64(_lane, {side_expr}, {name}) AS _key", "_entry", *carried
                )
            )
        return reduce(DataFrame.union, lane_dfs)

    probe_df = explode_keys(keys.sought, f"-{SIDE}")
    index_df = explode_keys(keys.held, SIDE)
    if size > SEEKERS_PER_SALT:
        sampled_counts_df = (
            probe_df.filter(f"hash(_entry) % {ENTRIES_PER_COUNTED} = 0")
            .groupBy("_key")
            .count()
        )
        salt_counts_df = sampled_counts_df.selectExpr(
            "_key",
            f"ceil(count * {ENTRIES_PER_COUNTED} / {SEEKERS_PER_SALT}) AS _salts",
        )
        hot_keys_df, num_hot_keys = store_with_count(
            salt_counts_df.filter("_salts > 1"), "hot"
        )
        if num_hot_keys:
            probe_df = _salted(
                probe_df, hot_keys_df, "pmod(xxhash64(_entry), coalesce(_salts, 1))"
            )
            index_df = _salted(
                index_df, hot_keys_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
            )
    return probe_df, index_df


def _merge_join(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Sort-merge join on ``_key``. Probe rows go on the buffered right side, as salting bounds their count per key."""
    return index_df.alias("b").hint("merge").join(probe_df.alias("a"), "_key")


def look_up_pairs(
    joined_dfs: Sequence[DataFrame], entries_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the deduplicated pairs from all joins, excluding self-pairs, as entry row structs ``a`` and ``b``."""
    return _join_entry_rows(
        reduce(DataFrame.union, map(_select_entry_id_pairs, joined_dfs)),
        entries_df,
        scope,
    )


def look_up_pairs_in_batches(
    joined_dfs: Sequence[DataFrame], entries_df: DataFrame, scope: Sequence[str]
) -> list[DataFrame]:
    """Like :func:`look_up_pairs`, but in bounded batches. Joins run sequentially and keep only ID pairs on disk."""
    if not joined_dfs:
        return []
    stored_dfs, row_counts = zip(
        *[
            store_with_count(_select_entry_id_pairs(joined_df), "met")
            for joined_df in joined_dfs
        ]
    )
    pairs_df = reduce(DataFrame.union, stored_dfs)
    return [
        _join_entry_rows(pairs_df.filter(predicate), entries_df, scope)
        for predicate in partition_predicates(
            "_a, _b", sum(row_counts), PAIRS_PER_LOOK_UP
        )
    ]


def _select_entry_id_pairs(met: DataFrame) -> DataFrame:
    id_exprs = ["least(a._entry, b._entry) AS _a", "greatest(a._entry, b._entry) AS _b"]
    return met.filter("a._entry != b._entry").selectExpr(*id_exprs)


def _join_entry_rows(
    pairs_df: DataFrame, entries_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    # Repartition explicitly: ID pairs are so small that adaptive query execution would coalesce scoring into a few tasks.
    pairs_df = pairs_df.repartition(
        get_parallelism(entries_df.sparkSession), "_a", "_b"
    ).distinct()
    for alias in "ab":
        pairs_df = pairs_df.join(
            entries_df.selectExpr(f"_entry AS _{alias}", f"struct(*) AS {alias}"),
            f"_{alias}",
        )
    # Lanes and sides were matched only by hash, so recheck side and scope to guard against collisions.
    pair_conditions = [
        f"a.{SIDE} = -b.{SIDE}",
        *[f"a.`{column}` = b.`{column}`" for column in scope],
    ]
    return pairs_df.selectExpr(
        "a", "b", f"explode(if({' AND '.join(pair_conditions)}, array(1), NULL))"
    ).select("a", "b")


def _salted(df: DataFrame, hot_keys_df: DataFrame, salt_expr: str) -> DataFrame:
    """XOR the salt into ``_key``, keeping a single numeric join key so that Spark can use radix sort."""
    salted_df = df.join(hot_keys_df, "_key", "left").selectExpr(
        "*", f"{salt_expr} AS _salt"
    )
    return salted_df.selectExpr(
        "_key ^ _salt AS _key", "* EXCEPT (_key, _salts, _salt)"
    )
