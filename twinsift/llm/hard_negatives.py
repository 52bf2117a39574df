"""Mine hard negatives: rows with a different label that score almost as high against an anchor as its positives.

Spark partitions anchors and candidates into tiles of bounded size. Each task computes exact scores in a residue
number system and keeps the top k candidates per anchor, which Spark merges. The first pass finds the positives,
tiling by label. The second searches all rows for negatives within each positive's score window.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from twinsift.llm.residues import SATURATED, ResidueProduct
from twinsift.llm.tiles import TileFunction, map_tiles
from twinsift.llm.vectors import as_matrix, is_finite_vector
from twinsift.operators.joins.blocks import (
    LEFT,
    SIDE,
    TILE,
    split_into_tiles,
    with_join_sides,
)
from twinsift.operators.ordering import get_top_n_per_group
from twinsift.session import get_parallelism
from twinsift.workspace import store

COMPONENTS_PER_SLICE = 1 << 21
SCORES_PER_BATCH = 1 << 18
NO_SCORE = np.iinfo(np.int64).min

POSITIVE_COLUMNS = ["row", "vec_id", "score"]
NEGATIVE_COLUMNS = [*POSITIVE_COLUMNS, "place"]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Return the top ``negatives`` (different ``label``) for each of an anchor's top ``positives`` (same ``label``).

    The score is the inner product of two ``embedding`` vectors quantised as ``floor(scale * x)``. A negative must
    score within ``window``, an inclusive percentage range of the positive's score; anything higher is likely a
    mislabelled positive. The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties are broken by the smaller ``vec_id``.

    Rows with a null id, label or vector, or a null or non-finite component, are excluded. Shorter vectors are
    zero-padded. Rows with duplicate ids count separately but are never paired with each other. Other columns are
    ignored. Anchors without a positive or a negative produce no rows, and empty input gives empty output. Scores
    are exact at any magnitude; the search fails only if a positive that overflows 64 bits may have a negative.
    """
    if min(positives, negatives) < 1 or not 0 <= window[0] <= window[1] <= 100:
        raise ValueError(
            "Both counts must be positive, and the window must be a range within 0 to 100 percent."
        )
    rows, default_rows_per_slice = _prepare_embeddings(embeddings, is_anchor)
    anchors = rows.filter("is_anchor")
    scan = partial(_scan, rows_per_slice=rows_per_slice or default_rows_per_slice)
    score_order = [desc("score"), "vec_id"]

    positive_candidates = scan(
        anchors,
        rows,
        "label",
        partial(_top_positives, count=positives, scale=scale),
        POSITIVE_COLUMNS,
    )
    ranked = get_top_n_per_group(
        positive_candidates, ["row"], score_order, positives, "place"
    )
    top_positives = store(
        ranked.selectExpr(
            "row", "place", "vec_id AS positive_id", "score AS positive_score"
        ),
        "positives",
    )
    sorted_scores = sort_array(collect_list("positive_score"), asc=False).alias(
        "positive_scores"
    )
    queries = anchors.join(top_positives.groupBy("row").agg(sorted_scores), "row")

    corpus = rows.withColumn("positive_scores", lit(None).cast("array<bigint>"))
    negative_candidates = scan(
        queries,
        corpus,
        "table",
        partial(_top_negatives, count=negatives, window=window, scale=scale),
        NEGATIVE_COLUMNS,
    )
    triplets = get_top_n_per_group(
        negative_candidates, ["row", "place"], score_order, negatives, "rank"
    ).join(top_positives, ["row", "place"])
    return triplets.join(
        anchors.selectExpr("row", "vec_id AS anchor_id"), "row"
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column
) -> tuple[DataFrame, int]:
    """Materialise the valid rows with unique row ids, and return them with a slice size suited to one task."""
    valid_rows = embeddings.filter(
        is_finite_vector(col("embedding")) & isnotnull("vec_id") & isnotnull("label")
    )
    indexed_rows = valid_rows.select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("bigint"),
        "label",
        "embedding",
        is_anchor.alias("is_anchor"),
        lit(0).alias("table"),
    )
    stats = Observation()
    rows = store(
        indexed_rows.observe(
            stats, F.count("*").alias("n"), F.max(size("embedding")).alias("width")
        ),
        "rows",
    )
    rows_per_task = stats.get["n"] // get_parallelism(embeddings.sparkSession) + 1
    return rows, min(
        rows_per_task, COMPONENTS_PER_SLICE // (stats.get["width"] or 1) + 1
    )


def _scan(
    anchors: DataFrame,
    rows: DataFrame,
    key: str,
    select: TileFunction,
    names: list[str],
    rows_per_slice: int,
) -> DataFrame:
    """Apply ``select`` to a tiled join of anchors and rows on ``key``. Skewed keys are split across tiles."""
    tiles = split_into_tiles(
        with_join_sides(anchors, rows), [key], xxhash64("row"), rows_per_slice
    )
    schema = StructType.fromDDL(", ".join(f"{name} bigint" for name in names))
    return map_tiles(tiles.select(TILE, SIDE, *rows.columns), [key], select, schema)


class _ScoreBatch(NamedTuple):
    """The ``scores`` of a batch of ``anchors`` against all candidates in their tile, ordered by candidate ``ids``."""

    anchors: pa.RecordBatch
    ids: np.ndarray
    scores: np.ndarray
    same_label: np.ndarray

    def best(
        self, eligible: np.ndarray, count: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the anchor indices and ``POSITIVE_COLUMNS`` arrays of the top ``count`` eligible scores per anchor."""
        remaining_scores = np.where(eligible, self.scores, NO_SCORE)
        hits = []
        for _ in range(count):
            candidate_idx = remaining_scores.argmax(axis=1)
            anchor_idx = np.flatnonzero(
                remaining_scores[np.arange(len(remaining_scores)), candidate_idx]
                != NO_SCORE
            )
            remaining_scores[anchor_idx, candidate_idx[anchor_idx]] = NO_SCORE
            hits.append((anchor_idx, candidate_idx[anchor_idx]))
        anchor_idx, candidate_idx = np.concatenate(hits, axis=1)
        return anchor_idx, [
            self.anchors["row"].to_numpy()[anchor_idx],
            self.ids[candidate_idx],
            self.scores[anchor_idx, candidate_idx],
        ]


def _score_batches(
    batch: pa.RecordBatch, starts: np.ndarray, scale: int
) -> Iterator[_ScoreBatch]:
    """Score each tile in batches of anchors. Candidates with the same id as the anchor get ``NO_SCORE``."""
    for start, end in pairwise([*starts, len(batch)]):
        tile = batch.slice(start, end - start).sort_by(
            [(SIDE, "ascending"), ("vec_id", "ascending")]
        )
        n_anchors = np.count_nonzero(tile[SIDE].to_numpy() == LEFT)
        ids = tile["vec_id"].to_numpy()
        labels = pc.dictionary_encode(tile["label"]).indices.to_numpy()
        product = ResidueProduct(
            *np.split(np.floor(as_matrix(tile["embedding"]) * scale), [n_anchors])
        )
        anchors_per_batch = SCORES_PER_BATCH // (len(tile) - n_anchors) + 1
        for offset in range(0, n_anchors, anchors_per_batch):
            anchor_slice = slice(offset, min(offset + anchors_per_batch, n_anchors))
            scores = np.where(
                ids[anchor_slice, None] == ids[n_anchors:],
                NO_SCORE,
                product.rows(anchor_slice),
            )
            yield _ScoreBatch(
                tile[anchor_slice],
                ids[n_anchors:],
                scores,
                labels[anchor_slice, None] == labels[n_anchors:],
            )


def _top_positives(
    batch: pa.RecordBatch, starts: np.ndarray, count: int, scale: int
) -> Iterator[pa.RecordBatch]:
    for scored in _score_batches(batch, starts, scale):
        yield pa.record_batch(
            scored.best(scored.same_label, count)[1], names=POSITIVE_COLUMNS
        )


def _top_negatives(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    count: int,
    window: tuple[int, int],
    scale: int,
) -> Iterator[pa.RecordBatch]:
    for scored in _score_batches(batch, starts, scale):
        scores_by_anchor = scored.anchors["positive_scores"].to_pylist()
        for rank in range(max(map(len, scores_by_anchor))):
            positive_scores = [
                scores[rank] if rank < len(scores) else None
                for scores in scores_by_anchor
            ]
            low, high = np.array(
                [_score_bounds(score, *window) for score in positive_scores], np.int64
            ).T[:, :, None]
            anchor_idx, columns = scored.best(
                ~scored.same_label & (low <= scored.scores) & (scored.scores <= high),
                count,
            )
            if any(abs(positive_scores[i]) == SATURATED for i in anchor_idx):
                raise OverflowError(
                    "The score of a positive does not fit 64 bits; use a smaller scale."
                )
            yield pa.record_batch(
                [*columns, np.full(len(anchor_idx), rank + 1)], names=NEGATIVE_COLUMNS
            )


def _score_bounds(
    positive_score: int | None, min_pct: int, max_pct: int
) -> tuple[int, int]:
    """Return inclusive integer bounds for a percentage range of ``positive_score``, or an empty range for None."""
    if positive_score is None:
        return 1, 0
    return -(-min_pct * positive_score // 100), (
        positive_score
        if positive_score == SATURATED
        else max_pct * positive_score // 100
    )
