"""Build shingle sets and assign them to blocks so that any two similar sets share a block.

Each set is hash-partitioned into more buckets than the number of shingles by which it can differ from a similar
set, so two similar sets have some identical buckets (Deng et al. 2015). A bucket is a small random sample of
shingles from across the text. Unlike a single shingle, it stays rare as the corpus grows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    first,
    floor,
    monotonically_increasing_id,
    row_number,
    struct,
)

from twinsift.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    text_bytes,
    with_computed_columns,
)
from twinsift.llm.windows import HASH_MULTIPLIER, window_hashes, word_hashes
from twinsift.workspace import store, temporary_tables

# A key's low bits encode its level: sets are compared at level n if they may differ by fewer than 2**n shingles.
LEVEL_MASK = 63
# Level n has 2**n // SPARE_RATIO + 1 redundant keys, so a set can drop that many of its most frequent keys.
SPARE_RATIO = 8
# Number of extra buckets that get no key, so that the empty buckets of short texts can be skipped.
UNUSED_PARTS = 8


@dataclass(frozen=True)
class ShingleConfig:
    """The shingle size in words and the Jaccard similarity threshold."""

    words: int
    threshold: Fraction

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles. A text with too few words forms one shingle."""
        hashes = word_hashes(text.lower().split())
        sorted_shingles = np.sort(window_hashes(hashes, min(self.words, len(hashes))))
        return np.concatenate(
            [
                sorted_shingles[:1],
                sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
            ]
        )

    def unpack(self, compressed_text: bytes) -> np.ndarray:
        """Decompress a text and return its shingles. The compressed text is about a third of their size."""
        return self.shingles(zstandard.decompress(compressed_text))

    def describe(self, text: bytes) -> tuple[bytes, int, np.ndarray]:
        """Return the digest, size and blocking keys of a text's shingle set."""
        shingles = self.shingles(text)
        keys = (
            np.concatenate(list(self._part_keys(shingles)))
            if len(shingles)
            else shingles
        )
        return (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            len(shingles),
            keys.view(np.int64),
        )

    def _differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and a similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _part_keys(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the keys of the largest buckets at each level where the set can match one of equal or smaller size."""
        max_differences = self._differences(len(shingles))
        min_level = self._differences(
            math.ceil(len(shingles) * self.threshold)
        ).bit_length()
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        for level in range(min_level, max_differences.bit_length() + 1):
            n_spare_keys = 2**level // SPARE_RATIO + 1
            bucket_ids = np.arange(
                2**level + n_spare_keys + UNUSED_PARTS, dtype=np.uint64
            )
            boundaries = np.append(
                np.searchsorted(
                    shingles, bucket_ids * np.uint64(2**64 // len(bucket_ids))
                ),
                len(shingles),
            )
            bucket_hashes = np.diff(prefix_sums[boundaries]) + bucket_ids * np.uint64(
                HASH_MULTIPLIER
            )
            largest_buckets = np.argsort(-np.diff(boundaries), kind="stable")[
                : min(max_differences + 1, 2**level) + n_spare_keys
            ]
            yield bucket_hashes[largest_buckets] & ~np.uint64(LEVEL_MASK) | np.uint64(
                level
            )


@dataclass(frozen=True)
class ShingleBlocks:
    """The materialized tables of a similarity search. A ``node`` identifies one distinct, non-empty shingle set.

    ``documents`` has the document key, ``doc_id``, ``digest`` and ``n_shingles`` of each document. ``sets`` has
    ``node``, ``digest``, ``n_shingles`` and the ``first`` document of each set. ``members`` assigns nodes to
    a ``block``, and ``texts`` has the compressed text (``packed``) of each node that belongs to a block.
    """

    documents: DataFrame
    sets: DataFrame
    members: DataFrame
    texts: DataFrame


def build_blocks(docs: DataFrame, config: ShingleConfig) -> ShingleBlocks:
    """Deduplicate documents by shingle set, and group potentially similar sets into blocks."""
    texts = select_keyed_texts(docs)
    # The blocking keys dominate storage, so drop their tables before shuffling any text.
    with temporary_tables(docs.sparkSession) as retained_tables:
        schema = "digest binary, n_shingles bigint, keys array<bigint>"
        signatures = store(
            with_computed_columns(texts, config.describe, schema, text_bytes()).drop(
                "text"
            ),
            "described",
        )
        distinct_sets = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min(struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first"),
                first("keys").alias("keys"),
            )
        )
        nodes = store(
            distinct_sets.withColumn("node", monotonically_increasing_id()), "keyed"
        )
        documents = store(signatures.drop("keys").distinct(), "documents")
        sets = store(nodes.drop("keys"), "sets")
        members = store(
            _merge_blocks_by_min_node(_select_blocking_keys(nodes)), "members"
        )
        retained_tables += [documents, sets, members]

    candidate_nodes = sets.join(members.select("node").distinct(), "node").select(
        "node", "first.place", "first.version"
    )
    compressed_texts = with_computed_columns(
        texts,
        lambda text: (zstandard.compress(text, 1),),
        "packed binary",
        text_bytes(),
    )
    candidate_texts = compressed_texts.join(
        store(candidate_nodes, "wanted"), DOCUMENT_KEY_COLUMNS
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return ShingleBlocks(
        documents,
        sets,
        members,
        store(candidate_texts.select("node", "packed"), "texts"),
    )


def _select_blocking_keys(sets: DataFrame) -> DataFrame:
    """Return the keys each set shares with other sets, dropping its most frequent ones as redundant.

    The most frequent keys come from boilerplate. Two similar sets share more keys than either drops, so both
    retain their rarest shared key.
    """
    keys = sets.select("node", explode("keys").alias("key"))
    shared_keys = store(keys.groupBy("key").count().filter("count > 1"), "keys")
    level = col("key").bitwiseAND(LEVEL_MASK)
    frequency_rank = row_number().over(
        Window.partitionBy("node", level).orderBy(desc("count"), "key")
    )
    ranked_keys = keys.join(shared_keys, "key").withColumn("commonness", frequency_rank)
    blocking_keys = ranked_keys.filter(
        col("commonness") > floor(F.pow(2, level) / SPARE_RATIO) + 1
    )
    return store(blocking_keys.select("key", "node"), "deciding")


def _merge_blocks_by_min_node(keys: DataFrame) -> DataFrame:
    """Merge keys with the same minimum node, so that a near-duplicate cluster is not searched once per key."""
    key_blocks = keys.groupBy("key").agg(
        F.min("node").alias("block"), count("*").alias("holders")
    )
    return (
        keys.join(store(key_blocks.filter("holders > 1"), "leaders"), "key")
        .select("block", "node")
        .distinct()
    )
