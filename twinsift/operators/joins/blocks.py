"""Generate pairs of rows that share a blocking key, for blocks of any size.

Every row has a join side. A ``WITHIN`` block is self-joined; in any other block the
``LEFT`` rows pair with the ``RIGHT`` rows. Large blocks are split into slices, and each pair of slices to
compare forms a tile. Every row pair is in exactly one tile, and a block's tiles are distributed across all tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from twinsift.functions.evaluation import with_columns_once
from twinsift.session import get_parallelism, estimate_num_partitions
from twinsift.workspace import store

# A row pairs with rows whose side has the opposite sign.
WITHIN, LEFT, RIGHT = 0, -1, 1
SIDE, TILE = "_side", "_tile"
# Emitting a pair as a row costs far more than prefiltering it, so joins use smaller slices.
ROWS_PER_SLICE, ROWS_PER_JOINED_SLICE = 1024, 256
# Rows are replicated once per slice. Once a joined block has enough slices to keep all tasks busy, increase the
# slice size rather than the slice count, as long as the slices fit in a task.
ENOUGH_SLICES, ROWS_PER_THICK_SLICE = 16, 262_144
# Slicing only affects load balancing, so sampling about this many rows per slice is enough.
COUNTED_PER_SLICE = 16


def with_join_sides(df: DataFrame, right_df: DataFrame | None = None) -> DataFrame:
    """Tag one DataFrame for a self-join, or tag two as the left and right sides and union them."""
    if right_df is None:
        return df.withColumn(SIDE, lit(WITHIN))
    return df.withColumn(SIDE, lit(LEFT)).unionByName(
        right_df.withColumn(SIDE, lit(RIGHT))
    )


def block_sizes(rows: DataFrame, keys: Sequence[str], weight: str = "1") -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` per hashed blocking key; ``weight`` may exceed 1 for expensive rows."""
    return rows.groupBy(xxhash64(*keys).alias("_key")).agg(
        expr(f"sum(if({SIDE} = {RIGHT}, 0, {weight})) AS left_rows"),
        expr(f"sum(if({SIDE} = {LEFT}, 0, {weight})) AS right_rows"),
    )


def split_into_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    slice_hash: Column,
    rows_per_slice: int = ROWS_PER_SLICE,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Replicate each row to its tiles, numbering the tiles of each block from 0.

    ``slice_hash`` assigns a block's rows to slices. If ``sizes`` is omitted, it is computed
    by :func:`block_sizes` in a separate pass.
    """
    sizes = block_sizes(rows, keys) if sizes is None else sizes
    slice_counts = sizes.selectExpr(
        "_key",
        *[
            f"ceil({side}_rows / {rows_per_slice}) AS _{side}"
            for side in ("left", "right")
        ],
    )
    return _replicate_to_tiles(rows, keys, slice_hash, slice_counts)


def _replicate_to_tiles(
    rows: DataFrame, keys: Sequence[str], slice_hash: Column, slice_counts: DataFrame
) -> DataFrame:
    """Replicate rows using the ``_left`` and ``_right`` slice counts per ``_key``; unlisted blocks get one tile."""
    key = xxhash64(*keys).alias("_key")
    # The planner knows the size of a stored table and broadcasts it if it is small.
    large_blocks = store(slice_counts.filter("_left > 1 OR _right > 1"), "large")

    with_counts = rows.select("*", key, slice_hash.alias("_spread")).join(
        large_blocks, "_key", "left"
    )
    replicated = with_counts.selectExpr(
        "*",
        f"pmod(_spread, greatest(if({SIDE} = {RIGHT}, _right, _left), 1)) AS _own",
        f"explode(sequence(0, greatest(if({SIDE} = {LEFT}, _right, _left), 1) - 1)) AS _partner",
    )
    triangular_index = "greatest(_own, _partner) * (greatest(_own, _partner) + 1) DIV 2 + least(_own, _partner)"
    grid_index = f"if({SIDE} = {LEFT}, _own + _partner * greatest(_left, 1), _partner + _own * greatest(_left, 1))"
    tile_cols = {
        TILE: expr(f"if({SIDE} = {WITHIN}, {triangular_index}, {grid_index})"),
        SIDE: expr(f"if({SIDE} = {WITHIN}, int(sign(_own - _partner)), {SIDE})"),
    }
    return replicated.withColumns(tile_cols).drop(
        "_key", "_spread", "_left", "_right", "_own", "_partner"
    )


def repartition_tiles(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each block's tiles to partitions round-robin, which balances load better than hash partitioning."""
    num_partitions = get_parallelism(tiles.sparkSession)
    return tiles.repartitionById(
        num_partitions, pmod(F.hash(*keys) + col(TILE), lit(num_partitions)).cast("int")
    )


def build_join_tiles(
    rows: DataFrame, keys: Sequence[str], identity: str, rows_per_slice: int
) -> tuple[DataFrame, int]:
    """Return the tiled rows for :func:`pair_rows` and the estimated row count after replication."""
    stride = max(rows_per_slice // COUNTED_PER_SLICE, 1)
    observation = Observation()
    target_slices = max(
        ENOUGH_SLICES, math.isqrt(8 * get_parallelism(rows.sparkSession))
    )

    def slice_count_sql(side: str) -> str:
        max_slices, min_slices = [
            f"ceil({side}_rows / {size})"
            for size in (rows_per_slice, ROWS_PER_THICK_SLICE)
        ]
        return f"greatest(least({max_slices}, {target_slices}), {min_slices}, 1) AS _{side}"

    sizes = block_sizes(
        rows.filter(F.hash(lit(stride), identity) % stride == 0), keys, str(stride)
    )
    slice_counts = sizes.selectExpr(
        "*", slice_count_sql("left"), slice_count_sql("right")
    )
    replicated_count = expr(
        "coalesce(sum(greatest(left_rows * _right, right_rows * _left)), 0) AS copies"
    )
    observed = slice_counts.observe(observation, replicated_count).select(
        "_key", "_left", "_right"
    )
    return (
        _replicate_to_tiles(rows, keys, xxhash64(identity), observed),
        observation.get["copies"],
    )


def pair_rows(
    rows: DataFrame,
    keys: Sequence[str],
    identity: str = "record_id",
    rows_per_slice: int = ROWS_PER_JOINED_SLICE,
    two_tables: bool = False,
) -> DataFrame:
    """Join the rows within each block, exposing each pair as ``a.<column>`` and ``b.<column>``.

    ``identity`` uniquely identifies a row within a block. Each ``WITHIN`` pair appears once, in either order.
    Filters on the result become join conditions, so rejected pairs are never shuffled or stored.
    Set ``two_tables`` only if no row is ``WITHIN``; each join input then reads only the rows of its own side.
    """
    join_keys = [*keys, TILE]
    tiles, estimated_rows = build_join_tiles(rows, keys, identity, rows_per_slice)
    num_partitions = estimate_num_partitions(rows.sparkSession, estimated_rows)
    if two_tables:
        a, b = [
            tiles.filter(col(SIDE) == side).repartition(num_partitions, *join_keys)
            for side in (LEFT, RIGHT)
        ]
        return a.alias("a").hint("merge").join(b.alias("b"), join_keys)
    partitioned = tiles.repartition(num_partitions, *join_keys)
    # Both join inputs reuse the same shuffle, as long as their filters are not pushed below it.
    partitioned = with_columns_once(partitioned, {SIDE: coalesce(SIDE, lit(WITHIN))})
    a = partitioned.filter(col(SIDE) != RIGHT).alias("a")
    b = partitioned.filter(col(SIDE) != LEFT).alias("b")
    return (
        a.hint("merge")
        .join(b, join_keys)
        .filter(f"a.{SIDE} = {LEFT} OR a.{identity} < b.{identity}")
    )
