"""Repartition tiles across tasks and apply a function to batches of complete tiles."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from twinsift.operators.joins.blocks import SIDE, TILE, repartition_tiles

# A batch of complete tiles and the starting row index of each tile.
TileBatch = tuple[pa.RecordBatch, np.ndarray]
TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def map_tiles(
    tiles: DataFrame, keys: Sequence[str], func: TileFunction, schema: StructType
) -> DataFrame:
    """Repartition the tiles and apply ``func`` to batches of complete tiles, each sorted by side."""
    tile_keys = [*keys, TILE]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, starts in _filter_pairable_tiles(
            _rebatch_by_tile(batches, tile_keys)
        ):
            yield from func(rows, starts)

    return (
        repartition_tiles(tiles, keys)
        .sortWithinPartitions(*tile_keys, SIDE)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[TileBatch]:
    """Align sorted batches to tile boundaries, so a task holds only one batch or one tile at a time."""

    def find_tile_starts(rows: pa.RecordBatch) -> np.ndarray:
        key_changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        return np.flatnonzero(
            np.concatenate([[True], np.logical_or.reduce(key_changes)])
        )

    pending = None
    for batch in batches:
        if pending is not None:
            starts = find_tile_starts(pending)
            if len(starts) > 1:
                yield pending.slice(0, starts[-1]), starts[:-1]
            batch = pa.concat_batches([pending.slice(starts[-1]), batch])
        pending = batch
    if pending is not None:
        yield pending, find_tile_starts(pending)


def _filter_pairable_tiles(batches: Iterable[TileBatch]) -> Iterator[TileBatch]:
    """Drop tiles with only one row or only one join side before their text is decoded."""
    for rows, starts in batches:
        side = rows[SIDE].to_numpy()
        sizes = np.diff(starts, append=len(rows))
        is_pairable = (sizes > 1) & (side[starts] == -side[starts + sizes - 1])
        if is_pairable.any():
            yield rows.filter(np.repeat(is_pairable, sizes)), np.cumsum(
                sizes[is_pairable]
            ) - sizes[is_pairable]
