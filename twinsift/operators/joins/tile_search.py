"""Compare large sets of tuples that have no selective join key, using a measure with a vectorized bound.

A join filters one pair at a time and emits a row with all text fields for every pair that passes the bound. Here,
Spark partitions the tuples into tiles, co-located by anchor value, and a task receives each string once per tile.
The task compares each pair of anchor values once, so the quadratic table of similar values is never materialized.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

from twinsift.functions.evaluation import named
from twinsift.functions.similarity import Comparison, SimilarityMeasure
from twinsift.functions.sketches import Sketch, Sketches
from twinsift.functions.text_arrays import TextArray, encode, ragged_ranges
from twinsift.operators.joins.blocks import (
    ENOUGH_SLICES,
    LEFT,
    RIGHT,
    SIDE,
    TILE,
    split_into_tiles,
)
from twinsift.operators.joins.scoring import PairScorer
from twinsift.operators.joins.skew import Salter
from twinsift.session import get_parallelism

# Up to this many tuples, a regular join is about as fast as a tile search.
MAX_TUPLES_FOR_JOINS = 50_000
# Scoring two anchor values costs as much as prefiltering dozens of pairs, so each value must cover several tuples.
TUPLES_PER_ANCHOR = 4
MAX_ROWS_PER_SLICE = 131_072
# Each tuple is replicated once per slice. Roughly this many copies are held on disk at once.
COPIES_PER_BATCH = 12_000_000
# Approximate size of a run of co-located tuples with the same anchor value, and number of pairs per vectorized step.
ROWS_PER_RUN, PAIRS_PER_STEP = 256, 32_768
# Extra loss tolerated per unit of weight, because bounds are computed in single precision.
ROUNDING_TOLERANCE = 1e-4


def should_use_tiles(
    measure: SimilarityMeasure, num_tuples: int, num_anchors: int
) -> bool:
    """Return whether a tile search is preferable to a join for this measure, tuple count and anchor cardinality."""
    vectorized_bound = measure.bound and measure.bound.least_losses
    return bool(vectorized_bound) and num_tuples > max(
        MAX_TUPLES_FOR_JOINS, TUPLES_PER_ANCHOR * num_anchors
    )


def close_pairs(
    tuples_df: DataFrame,
    num_tuples: int,
    scorer: PairScorer,
    measure: SimilarityMeasure,
    payload_columns: Sequence[str],
    scope: Sequence[str],
    anchor: str,
    max_anchor_loss: float = 1.0,
) -> list[DataFrame]:
    """Find pairs of sketched tuples that may reach the threshold and whose ``anchor`` loss is at most ``max_anchor_loss``.

    Each pair appears once across the returned batches, as structs ``a`` and ``b`` of the ``payload_columns``, which must
    include the ``scope``, the join side and the compared fields. Store the batches one at a time to limit disk usage.
    """
    comparison = scorer.comparison
    sketches = scorer.sketches_of(measure)
    aliases = {column: f"_carried{i}" for i, column in enumerate(payload_columns)}
    texts = [aliases[field] for field in comparison.fields]
    block_keys = [*map(aliases.get, scope), "_table"]
    sketch_columns = dict.fromkeys(
        column for sketch in sketches for column in sketch.values()
    )
    input_df = tuples_df.select(
        SIDE,
        "_table",
        *sketch_columns,
        *[named(column).alias(name) for column, name in aliases.items()],
    )
    schema = input_df.select(
        *[col(name).alias(side + name) for side in "ab" for name in aliases.values()]
    ).schema
    pair_structs = [
        struct(
            *[col(side + name).alias(column) for column, name in aliases.items()]
        ).alias(side)
        for side in "ab"
    ]
    make_tile = partial(
        _Tile, texts, sketches, comparison, measure.texts, measure.bound.least_losses
    )

    def search_tile(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch = pa.concat_batches(list(record_batches))
        tile = make_tile(batch)
        values = batch.select(list(aliases.values()))
        for a, b in tile.close_pairs(comparison.fields.index(anchor), max_anchor_loss):
            yield pa.record_batch(
                values.take(a).columns + values.take(b).columns, schema.names
            )

    num_slices = max(
        ENOUGH_SLICES,
        math.isqrt(8 * get_parallelism(input_df.sparkSession)),
        math.ceil(num_tuples / MAX_ROWS_PER_SLICE),
    )
    salted_df = Salter(input_df, [aliases[anchor]], ROWS_PER_RUN).deal(input_df)
    tiles_df = split_into_tiles(
        salted_df,
        block_keys,
        F.hash(aliases[anchor]).cast("long") + col("_salt"),
        math.ceil(num_tuples / num_slices),
    )
    num_batches = math.ceil(num_tuples * num_slices / COPIES_PER_BATCH)
    num_tasks = math.ceil(math.comb(num_slices + 1, 2) / num_batches)
    assigned_df = tiles_df.withColumn(
        "_task",
        pmod(F.hash(*block_keys) + col(TILE), lit(num_batches * num_tasks)).cast("int"),
    )
    batch_dfs = [
        assigned_df.filter(f"_task DIV {num_tasks} = {i}").repartitionById(
            num_tasks, "_task"
        )
        for i in range(num_batches)
    ]
    return [
        df.groupBy("_task", *block_keys, TILE)
        .applyInArrow(search_tile, schema)
        .select(*pair_structs)
        for df in batch_dfs
    ]


class _Tile:
    """An in-memory tile. Rows are indexed by the arrays ``a`` and ``b``, and fields by their position in the comparison."""

    def __init__(
        self,
        texts: Sequence[str],
        sketches: Sequence[Sketch],
        comparison: Comparison,
        kind: type[TextArray] | None,
        bound: Callable[[Sketches, Sketches], np.ndarray],
        batch: pa.RecordBatch,
    ):
        def to_numeric_array(column: str) -> np.ndarray:
            return (
                batch[column]
                .to_numpy()
                .astype(
                    np.float32
                    if pa.types.is_floating(batch[column].type)
                    else np.uint64
                )
            )

        self.kind, self.bound = kind, bound
        self.sides = batch[SIDE].to_numpy()
        self.texts = [batch[column] for column in texts]
        self.filled = [
            text.is_valid().to_numpy(zero_copy_only=False) for text in self.texts
        ]
        self.sketches = [
            {part: to_numeric_array(column) for part, column in sketch.items()}
            for sketch in sketches
        ]
        self.weights = comparison.weights
        self.budget = comparison.allowed_loss + ROUNDING_TOLERANCE * sum(
            comparison.weights
        )

    def close_pairs(
        self, anchor: int, max_anchor_loss: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs, replacing each field's bound with its exact loss and pruning pairs over the loss budget.

        If ``kind`` is None, exact losses are unavailable and pairs are filtered by the bounds alone.
        """
        other_fields = [field for field in range(len(self.texts)) if field != anchor]
        candidates = (
            self._screened(*step, other_fields)
            for step in self._near(anchor, max_anchor_loss)
        )
        for a, b, slack in _concat_steps(candidates):
            for field in other_fields if self.kind else ():
                slack = slack - self.weights[field] * (
                    self._loss(field, a, b) - self._least_loss(field, a, b)
                )
                a, b, slack = (array[slack >= 0] for array in (a, b, slack))
                if not len(a):
                    break
            else:
                yield a, b

    def _near(
        self, anchor: int, max_anchor_loss: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield indices for one anchor value (column vector) and similar values (row vector), with the remaining loss budgets."""
        strings, codes = encode(self.texts[anchor])
        values = self.kind and self.kind(strings)
        order = np.argsort(codes, kind="stable")
        left = order[self.sides[order] != RIGHT]
        right = order[self.sides[order] != LEFT]
        right_codes, right_starts, right_counts = np.unique(
            codes[right], return_index=True, return_counts=True
        )
        left_codes, left_starts = np.unique(codes[left], return_index=True)

        def iter_anchor_losses() -> Iterator[np.ndarray]:
            for chunk in np.array_split(
                left[left_starts],
                len(left_codes) * len(right_codes) // PAIRS_PER_STEP + 1,
            ):
                if values:
                    similarity = values.similarity(
                        np.repeat(codes[chunk], len(right_codes)),
                        np.tile(right_codes, len(chunk)),
                    )
                    yield from 1 - similarity.reshape(len(chunk), len(right_codes))
                else:
                    yield from self._least_loss(
                        anchor, chunk[:, None], right[right_starts]
                    )

        for loss, left_rows in zip(
            iter_anchor_losses(), np.split(left, left_starts[1:])
        ):
            slack = (self.budget - self.weights[anchor] * loss).astype(np.float32)
            neighbors = np.flatnonzero(
                (slack >= 0) & (loss <= max_anchor_loss + ROUNDING_TOLERANCE)
            )
            neighbor_indices, positions = ragged_ranges(
                right_starts[neighbors], right_counts[neighbors]
            )
            right_rows = right[positions]
            slack = slack[neighbors][neighbor_indices]
            width = PAIRS_PER_STEP // min(len(left_rows), ROWS_PER_RUN)
            for i, j in product(
                range(0, len(left_rows), ROWS_PER_RUN), range(0, len(right_rows), width)
            ):
                yield left_rows[i : i + ROWS_PER_RUN, None], right_rows[
                    j : j + width
                ], slack[j : j + width]

    def _screened(
        self, a: np.ndarray, b: np.ndarray, slack: np.ndarray, fields: Sequence[int]
    ) -> list[np.ndarray]:
        """Return the pairs that pass the bounds. While many remain, a dense matrix is cheaper than a list of pairs."""
        slack = np.broadcast_to(slack, (len(a), len(b)))
        fields = iter(fields)
        for field in fields:
            slack = slack - self.weights[field] * self._least_loss(field, a, b)
            if 4 * np.count_nonzero(slack >= 0) < slack.size:
                break
        row, column = np.divmod(np.flatnonzero(slack >= 0), len(b))
        a = a[row, 0]
        b = b[column]
        slack = slack[row, column]
        for field in fields:
            slack = slack - self.weights[field] * self._least_loss(field, a, b)
        valid_indices = np.flatnonzero(
            (slack >= 0) & ((self.sides[a] == LEFT) | (a < b))
        )
        return [a[valid_indices], b[valid_indices], slack[valid_indices]]

    def _least_loss(self, field: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sketch = self.sketches[field]
        return self.bound(
            *[{part: sketch[part][indices] for part in sketch} for indices in (a, b)]
        )

    def _loss(self, field: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute the exact loss, encoding only the distinct strings used by these pairs. Null values never match."""
        encoded_rows = pa.array(np.concatenate([a, b])).dictionary_encode()
        strings, codes = encode(self.texts[field].take(encoded_rows.dictionary))
        similarity = self.kind(strings).similarity(
            *np.split(codes[encoded_rows.indices.to_numpy()], 2)
        )
        return 1 - similarity * (self.filled[field][a] & self.filled[field][b])


def _concat_steps(steps: Iterable[Sequence[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Concatenate the arrays of consecutive steps, flushing once ``PAIRS_PER_STEP`` pairs are buffered."""
    buffer, num_pairs = [], 0
    for step in filter(lambda step: len(step[0]), steps):
        buffer.append(step)
        if (num_pairs := num_pairs + len(step[0])) >= PAIRS_PER_STEP:
            yield list(map(np.concatenate, zip(*buffer)))
            buffer, num_pairs = [], 0
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))
