"""Exact Jaccard similarity self-join of documents on word shingles.

Spark groups candidates into blocks and splits those into tiles of bounded size; signature trees find
the similar sets in each tile. Words are split on ASCII whitespace, with A to Z lowercased, and shingles
are compared by their 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from twinsift.functions.scores import PAIR_COLUMNS
from twinsift.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    left_join_as_struct,
    document_key,
    columns_except,
    unique_column_name,
)
from twinsift.llm.shingle_blocks import ShingleBlocks, ShingleConfig, build_blocks
from twinsift.llm.signature_tree import SignatureTreeSearch
from twinsift.llm.tiles import map_tiles
from twinsift.operators.clustering.components import component_labels
from twinsift.operators.joins.blocks import (
    LEFT,
    RIGHT,
    SIDE,
    TILE,
    WITHIN,
    block_sizes,
    split_into_tiles,
)
from twinsift.workspace import store, store_with_count

SETS_PER_SLICE = 512
# When sizing slices, a large set counts as one set per 1,024 shingles.
ROW_WEIGHT_SQL = "ceil(n_shingles / 1024)"


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    sets_per_slice: int = SETS_PER_SLICE,
) -> DataFrame:
    """Add each document's cluster: its connected component over pairs with at least ``threshold`` similarity.

    ``component_id`` is the smallest ``doc_id`` in the cluster and ``component_size`` is its document count.
    ``is_representative`` marks the first document by ``doc_id``, with ties broken by a hash of the text. A text
    with fewer than ``words`` words is one shingle. A null or blank text has ``n_shingles`` 0 and forms a
    singleton cluster. Duplicate rows count as one document, existing columns with these names are replaced,
    and empty input gives empty output.
    """
    struct_name = unique_column_name(docs, "found")
    new_columns = ["n_shingles", "component_id", "component_size", "is_representative"]
    joined = left_join_as_struct(
        docs,
        _compute_clusters(
            docs, ShingleConfig(words, _to_fraction(threshold)), sets_per_slice
        ),
        document_key(),
        struct_name,
    )
    return joined.select(
        *columns_except(docs, new_columns),
        *[f"{struct_name}.{column}" for column in new_columns],
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the representative row of each cluster from :func:`cluster_near_duplicates`, with its columns unchanged.

    Among duplicate rows of a document, keep the one whose other columns sort first as JSON.
    """
    representatives = _compute_clusters(
        docs, ShingleConfig(words, _to_fraction(threshold)), SETS_PER_SLICE
    ).filter("is_representative")
    key_columns = [column.alias(name) for name, column in document_key().items()]
    tiebreaker = to_json(struct(*columns_except(docs, ["text"]))).alias("others")
    rows = docs.select(*key_columns, struct("*").alias("row"), tiebreaker)
    deduplicated = rows.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        min_by("row", "others").alias("row")
    )
    return deduplicated.join(representatives, DOCUMENT_KEY_COLUMNS, "left_semi").select(
        "row.*"
    )


def similar_pairs(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    sets_per_slice: int = SETS_PER_SLICE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their representatives.

    The first DataFrame has ``doc1_id``, ``doc2_id`` (>= ``doc1_id``), ``overlap`` and ``jaccard``, with each set
    represented by its first document. The second maps ``doc_id`` to that ``representative_id`` for each document
    with at least one word. Edge cases are handled as in :func:`cluster_near_duplicates`.
    """
    config = ShingleConfig(words, _to_fraction(threshold))
    blocks = build_blocks(docs, config)
    tiles = _build_tiles(
        _init_block_members(blocks, sets_per_slice), ["block"], sets_per_slice
    )
    edges = store(
        _search_tiles(tiles, ["block"], blocks, config, connecting=False).distinct(),
        "links",
    )
    for id_column in PAIR_COLUMNS:
        set_metadata = blocks.sets.select(
            col("node").alias(id_column), struct("first", "n_shingles").alias("set")
        )
        edges = (
            edges.join(set_metadata, id_column)
            .withColumn(id_column, col("set"))
            .drop("set")
        )
    pairs = edges.selectExpr(
        "least(record1_id, record2_id).first.doc_id AS doc1_id",
        "greatest(record1_id, record2_id).first.doc_id AS doc2_id",
        "overlap",
        "overlap / (record1_id.n_shingles + record2_id.n_shingles - overlap) AS jaccard",
    )
    representatives = blocks.sets.selectExpr(
        "digest", "first.doc_id AS representative_id"
    )
    return pairs, blocks.documents.join(representatives, "digest").select(
        "doc_id", "representative_id"
    )


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _compute_clusters(
    docs: DataFrame, config: ShingleConfig, sets_per_slice: int
) -> DataFrame:
    """Return the key and cluster columns of every document without enumerating all similar pairs.

    Each slice of a block is clustered independently first. Cross-slice comparisons are then needed only for
    sets outside the largest cluster of their block, so a very large near-duplicate cluster takes linear work.
    """
    blocks = build_blocks(docs, config)
    members = _init_block_members(blocks, sets_per_slice)
    slices = members.withColumn(TILE, pmod(xxhash64("node", "block"), "slices"))
    label_mapping = _merge_labels_in_tiles(slices, ["block"], blocks, config)
    sets = _relabel(blocks.sets.withColumn("label", col("node")), label_mapping)

    unresolved, n_unresolved = store_with_count(
        _unresolved_blocks(_relabel(members.filter("slices > 1"), label_mapping)),
        "unsettled",
    )
    if n_unresolved:
        keys = ["block", "within"]
        sets = _relabel(
            sets,
            _merge_labels_in_tiles(
                _build_tiles(unresolved, keys, sets_per_slice), keys, blocks, config
            ),
        )
    return _assign_document_clusters(blocks.documents, sets)


def _init_block_members(blocks: ShingleBlocks, sets_per_slice: int) -> DataFrame:
    """Initialise block members as singleton clusters, with their set size and their block's number of ``slices``."""
    sized_members = store(
        blocks.members.join(blocks.sets.select("node", "n_shingles"), "node"), "sized"
    )
    slice_counts = sized_members.groupBy("block").agg(
        expr(f"ceil(sum({ROW_WEIGHT_SQL}) / {sets_per_slice}) AS slices")
    )
    members = sized_members.join(
        store(slice_counts.filter("slices > 1"), "slices"), "block", "left"
    ).fillna({"slices": 1})
    return members.withColumns({"label": col("node"), SIDE: lit(WITHIN)})


def _unresolved_blocks(members: DataFrame) -> DataFrame:
    """Assign join sides in multi-cluster blocks: sets outside the largest cluster join with it and with each other."""
    cluster_sizes = members.groupBy("block", "label").count()
    largest_label = F.max(struct("count", "label"))["label"].alias("largest")
    multi_cluster_blocks = (
        cluster_sizes.groupBy("block")
        .agg(largest_label, count("*").alias("classes"))
        .filter("classes > 1")
    )
    sides = when(col("label") == col("largest"), lit([LEFT])).otherwise(
        lit([RIGHT, WITHIN])
    )
    members_with_sides = members.join(
        store(multi_cluster_blocks, "mixed"), "block"
    ).withColumn(SIDE, explode(sides))
    return members_with_sides.select(
        "block",
        (col(SIDE) == WITHIN).alias("within"),
        SIDE,
        "node",
        "n_shingles",
        "label",
    )


def _build_tiles(
    members: DataFrame, keys: Sequence[str], sets_per_slice: int
) -> DataFrame:
    return split_into_tiles(
        members,
        keys,
        xxhash64("node"),
        sets_per_slice,
        block_sizes(members, keys, ROW_WEIGHT_SQL),
    )


def _merge_labels_in_tiles(
    tiles: DataFrame, keys: Sequence[str], blocks: ShingleBlocks, config: ShingleConfig
) -> DataFrame:
    """Map each ``label`` that is connected to another within a tile to its ``merged`` component label."""
    edges = _search_tiles(tiles, keys, blocks, config, connecting=True)
    return component_labels(store(edges, "links")).selectExpr(
        "record_id AS label", "label AS merged"
    )


def _relabel(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    return (
        df.join(label_mapping, "label", "left")
        .withColumn("label", coalesce("merged", "label"))
        .drop("merged")
    )


def _search_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    blocks: ShingleBlocks,
    config: ShingleConfig,
    connecting: bool,
) -> DataFrame:
    """Return the labels and ``overlap`` of similar pairs in each tile; if ``connecting``, only a spanning forest."""
    schema = StructType.fromDDL("record1_id bigint, record2_id bigint, overlap bigint")

    def search_batch(
        batch: pa.RecordBatch, starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        all_labels = batch["label"].to_numpy()
        sides = batch[SIDE].to_numpy()
        for start, end in pairwise([*starts, len(batch)]):
            sets = [
                config.unpack(text) for text in batch["packed"][start:end].to_pylist()
            ]
            labels = all_labels[start:end]
            n_left = np.count_nonzero(sides[start:end] == LEFT)
            pairs = SignatureTreeSearch(
                sets, config.threshold, n_left, labels if connecting else None
            ).pairs()
            left_idx, right_idx, overlap = (
                np.array(list(pairs), np.int64).reshape(-1, 3).T
            )
            yield pa.record_batch(
                [*np.sort([labels[left_idx], labels[right_idx]], axis=0), overlap],
                names=schema.names,
            )

    tiles_with_text = tiles.join(blocks.texts, "node").select(
        *keys, TILE, SIDE, "label", "packed"
    )
    return map_tiles(tiles_with_text, keys, search_batch, schema)


def _assign_document_clusters(documents: DataFrame, sets: DataFrame) -> DataFrame:
    labelled_docs = store(
        documents.join(sets.select("digest", "label"), "digest", "left"), "labelled"
    )
    doc_key = struct(*DOCUMENT_KEY_COLUMNS, "doc_id")
    non_blank_docs = labelled_docs.filter("label IS NOT NULL")
    clusters = non_blank_docs.groupBy("label").agg(
        F.min(doc_key).alias("first"), count("*").alias("n")
    )
    representative_key = coalesce("first", doc_key)
    assignments = labelled_docs.join(
        store(clusters.filter("n > 1"), "classes"), "label", "left"
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        coalesce("n", lit(1)).alias("component_size"),
        (representative_key == doc_key).alias("is_representative"),
    )
    return store(assignments, "described")
