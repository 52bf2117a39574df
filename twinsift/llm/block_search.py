"""Exact top-k inner product search with block-max pruning (Mallia et al. 2024).

The positive and negative parts of each dimension are separate terms. A block is a range of documents that stores
the maximum of every term, so the query's weighted sum of these maxima is an upper bound on the block's scores. Blocks
are scored through their forward index in descending order of upper bound, until one is below the k-th best score.

Bounds are tight only if the documents in a block are similar, so documents are reordered first: Spark
sorts them into segments by their highest-weighted term, and each segment is ordered by recursive bisection. Every
query batch searches every segment, and Spark merges the per-segment top-k results.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    struct,
    transform,
    when,
)

from twinsift.llm.windows import run_starts
from twinsift.operators.ordering import get_top_n_per_group
from twinsift.session import get_parallelism
from twinsift.workspace import store_with_count

VECTORS_PER_SEGMENT = 4096
QUERIES_PER_BATCH = 1024
BISECTION_STEPS = 3
# Doubles represent every integer below this exactly, and multiply much faster than 64-bit integers.
MAX_EXACT_DOUBLE = 2.0**52
# At or above this, a sum may overflow int64, so scoring falls back to much slower Python integers.
MAX_EXACT_LONG = 2.0**62
INT64_INFO = np.iinfo(np.int64)
OVERFLOW_MESSAGE = "The score of query %d and vector %d does not fit 64 bits; quantize with a smaller scale."
HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and integer-valued ``weights``: ``floor(scale * x)`` for each component of ``embedding``.

    The weights are doubles, since they may exceed 64 bits. Rows with a null id, a null vector, or a null or
    non-finite component are filtered out. Duplicate ids are preserved. Other columns are dropped.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < np.inf)
    weights = transform(
        scaled, lambda x: when(F.abs(x) < MAX_EXACT_DOUBLE, floor(x)).otherwise(x)
    )
    valid_embeddings = embeddings.filter(is_finite & col("vec_id").isNotNull())
    return valid_embeddings.select(
        col("vec_id").cast("bigint"), weights.alias("weights")
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    block_size: int = 8,
    queries_per_batch: int = QUERIES_PER_BATCH,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top-scoring vectors per query.

    Both inputs have the schema returned by :func:`quantize`. A query never matches a vector with its own id, and
    ties are broken by ascending id. Shorter or empty vectors are zero-padded. If either input is empty, so is
    the result. Pruning is effective when the vectors are sparse or clustered, regardless of their ids.

    Every row of ``vectors`` is a separate candidate, and queries with the same id share one ranking. Scores
    are exact at any magnitude; the search fails only if a score it would return overflows int64.
    """
    if k < 1 or not 1 <= block_size <= VECTORS_PER_SEGMENT:
        raise ValueError(
            f"k must be positive, and a block must hold 1 to {VECTORS_PER_SEGMENT} vectors."
        )
    n_partitions = get_parallelism(vectors.sparkSession)
    sort_keys = [array_position("weights", array_max("weights")), "vec_id"]
    partitioned_vectors = vectors.select("vec_id", "weights").repartitionByRange(
        n_partitions, *sort_keys
    )
    sorted_vectors = partitioned_vectors.sortWithinPartitions(*sort_keys, "weights")
    schema = "ids array<bigint>, forward array<double>, maxima array<double>"
    segments = sorted_vectors.mapInArrow(
        partial(_index_segments, block_size=block_size), schema
    )

    numbered_queries = queries.select(
        "vec_id", "weights", monotonically_increasing_id().alias("number")
    )
    queries, n_queries = store_with_count(numbered_queries, "queries")
    n_batches = n_queries // queries_per_batch + 1
    batches = queries.groupBy(
        pmod(F.hash("number"), lit(n_batches)).alias("batch")
    ).agg(collect_list(struct("vec_id", "weights")).alias("queries"))

    # The lane column is a hash bucket of segments. A tile pairs one bucket with one query batch.
    bucketed_segments = segments.withColumn(
        "lane", pmod(F.hash(col("ids")[0]), lit(n_partitions))
    )
    replicated_segments = bucketed_segments.withColumn(
        "batch", explode(sequence(lit(0), lit(n_batches - 1)))
    )
    replicated_batches = batches.withColumn(
        "lane", explode(sequence(lit(0), lit(n_partitions - 1)))
    )
    join_keys = ["lane", "batch"]
    tiles = (
        replicated_segments.repartition(n_partitions, *join_keys)
        .hint("merge")
        .join(replicated_batches.repartition(n_partitions, *join_keys), join_keys)
    )
    hits = tiles.mapInArrow(
        partial(_search_tiles, k=k, block_size=block_size), HIT_SCHEMA
    )
    top_hits = get_top_n_per_group(
        hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    score = coalesce(
        "score", raise_error(format_string(OVERFLOW_MESSAGE, "query_id", "vec_id"))
    )
    return top_hits.select("query_id", "rank", "vec_id", score.alias("score"))


class Segment:
    """A forward index of shape (block, document, dimension), with ``ids`` in index order and per-block term maxima."""

    def __init__(
        self, ids: np.ndarray, forward: np.ndarray, maxima: np.ndarray, block_size: int
    ):
        n_blocks = -(-len(ids) // block_size)
        self.ids = ids
        self.forward = forward.reshape(n_blocks, block_size, -1)
        self.maxima = maxima.reshape(n_blocks, -1)
        self.blocks_scored = 0

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> "Segment":
        """Index a matrix. The last block is padded by repeating its last vector, which leaves its maxima unchanged."""
        order = _bisection_order(vectors.astype(np.float64), block_size)
        padded = np.pad(
            vectors[order], ((0, -len(ids) % block_size), (0, 0)), mode="edge"
        )
        forward = padded.reshape(-1, block_size, vectors.shape[1])
        return cls(
            ids[order],
            forward,
            np.hstack([forward.max(axis=1), (-forward).max(axis=1)]),
            block_size,
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top ``k``, best first, excluding self-matches.

        All queries advance in lockstep, each in its own block order. Each iteration covers four times as many
        blocks as the previous one, pruning those whose upper bound is below the query's current k-th best score.
        """
        max_abs_score = float(np.abs(self.maxima).max()) * float(
            np.abs(queries).sum(axis=1).max()
        )
        int_dtype, min_score = (
            (np.int64, INT64_INFO.min)
            if max_abs_score < MAX_EXACT_LONG
            else (object, -np.inf)
        )
        queries = _cast_exact(
            queries, np.float64 if max_abs_score < MAX_EXACT_DOUBLE else int_dtype
        )
        bounds = (
            np.hstack([queries, -queries]).clip(0)
            @ _cast_exact(self.maxima, queries.dtype).T
        ).astype(int_dtype)
        pending_blocks = np.argsort(-bounds, axis=1)
        step = k
        hits = np.empty((3, 0), int_dtype)
        thresholds = np.full(len(queries), min_score, int_dtype)
        while (
            is_candidate := np.take_along_axis(bounds, pending_blocks[:, :step], axis=1)
            >= thresholds[:, None]
        ).any():
            query_mask = np.zeros(bounds.T.shape, bool)
            np.put_along_axis(
                query_mask.T, pending_blocks[:, :step], is_candidate, axis=1
            )
            hits = np.hstack(
                [hits, self._score(query_mask, query_ids, queries, thresholds)]
            )
            hits = hits[:, np.lexsort([hits[1], -hits[2], hits[0]])]
            rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
            thresholds[hits[0, rank == k].astype(np.int64)] = hits[2, rank == k]
            hits = hits[:, rank <= k]
            pending_blocks = pending_blocks[:, step:]
            step = step * 4
        return query_ids[hits[0].astype(np.int64)], hits[1].astype(np.int64), hits[2]

    def _score(
        self,
        query_mask: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Score the selected (block, query) pairs; return query indices, ids and scores that meet the threshold."""
        block_idx, query_idx = np.nonzero(query_mask)
        self.blocks_scored += len(block_idx)
        runs = pairwise([*run_starts(block_idx), len(block_idx)])
        forward = _cast_exact(self.forward, queries.dtype)
        scores = np.vstack(
            [
                queries[query_idx[start:end]] @ forward[block_idx[start]].T
                for start, end in runs
            ]
        )
        pair_idx, offset = np.nonzero(scores >= thresholds[query_idx, None])
        vector_idx = block_idx[pair_idx] * self.forward.shape[1] + offset
        hits = np.array(
            [
                query_idx[pair_idx],
                self.ids.take(vector_idx, mode="clip"),
                scores[pair_idx, offset].astype(thresholds.dtype),
            ]
        )
        return hits[
            :,
            (vector_idx < len(self.ids)) & (hits[1] != query_ids[query_idx[pair_idx]]),
        ]


def _cast_exact(weights: np.ndarray, dtype: type | np.dtype) -> np.ndarray:
    """Cast integer-valued weights to ``dtype``, where ``object`` means Python integers."""
    return (
        np.frompyfunc(int, 1, 1)(weights)
        if np.dtype(dtype).hasobject
        else weights.astype(dtype, copy=False)
    )


def _bisection_order(vectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return a permutation that groups similar vectors, using recursive 2-means splits down to the block size."""
    leaves, pending = [], [np.arange(len(vectors))]
    while pending:
        indices = pending.pop()
        if len(indices) <= block_size:
            leaves.append(indices)
            continue
        centred = vectors[indices] - vectors[indices].mean(axis=0)
        projection = centred @ centred[np.square(centred).sum(axis=1).argmax()]
        for _ in range(BISECTION_STEPS):
            projection = centred @ (np.sign(projection) @ centred)
        # Give each side at least an eighth, so outliers and duplicates cannot cause deep recursion.
        min_size = len(indices) // 8 + 1
        split_idx = np.clip(
            np.count_nonzero(projection < 0), min_size, len(indices) - min_size
        )
        pending += np.split(indices[np.argsort(projection, kind="stable")], [split_idx])
    return np.concatenate(leaves)


def _index_segments(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_SEGMENT):
            ids, weights = batch.slice(start, VECTORS_PER_SEGMENT).columns
            segment = Segment.of(ids.to_numpy(), _to_padded_matrix(weights), block_size)
            columns = {
                "ids": segment.ids,
                "forward": segment.forward,
                "maxima": segment.maxima,
            }
            yield pa.record_batch(
                {name: [values.ravel()] for name, values in columns.items()}
            )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], k: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *segment_fields, queries in zip(
            *batch.select(["ids", "forward", "maxima", "queries"]).columns
        ):
            segment = Segment(
                *[field.values.to_numpy() for field in segment_fields], block_size
            )
            query_ids, weights = queries.values.flatten()
            n_dims = segment.forward.shape[2]
            yield _build_hits_batch(
                *segment.search(
                    query_ids.to_numpy(),
                    _to_padded_matrix(weights, n_dims)[:, :n_dims],
                    k,
                )
            )


def _build_hits_batch(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch of hits with int64 scores.

    A score above the int64 range raises, as it would rank first. One below it becomes null, as hits from
    other segments may outrank it.
    """
    if len(overflow_idx := np.flatnonzero(scores > INT64_INFO.max)):
        raise OverflowError(
            OVERFLOW_MESSAGE % (query_ids[overflow_idx[0]], ids[overflow_idx[0]])
        )
    int64_scores = pa.array(
        scores.clip(INT64_INFO.min).astype(np.int64), mask=scores < INT64_INFO.min
    )
    return pa.record_batch(
        [query_ids, ids, int64_scores], names=["query_id", "vec_id", "score"]
    )


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    value_mask = np.arange(max(lengths.max(), min_width)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix
