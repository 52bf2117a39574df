"""Deduplicate passages using content-defined chunking.

Text is split at local minima of its gear hash (Bjørner et al. 2010). A boundary depends only
on the surrounding bytes, so an insertion changes only the adjacent chunks. Chunks are compared by
a 128-bit digest, and only digests are shuffled to find duplicates.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from twinsift.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    text_bytes,
    with_computed_columns,
)
from twinsift.llm.spans import remove_spans
from twinsift.llm.windows import window_minima, word_hashes
from twinsift.workspace import store

# One random number per byte value. A 16-bit gear hash depends only on the last 16 bytes.
GEAR_TABLE = word_hashes([bytes([byte]) for byte in range(256)]).astype(np.uint16)
INSIDE_WORD = np.int32(1 << 16)
INSIDE_CHARACTER = np.int32(1 << 17)
CHUNKS_SCHEMA = "high array<bigint>, low array<bigint>, start array<int>, size array<int>, seen array<boolean>"


def remove_repeated_chunks(
    docs: DataFrame, min_span: int = 128, reach: int = 16, max_size: int = 256
) -> DataFrame:
    """Remove runs of consecutive duplicate chunks that cover at least ``min_span`` bytes.

    The first occurrence, by ``doc_id`` and then position, is kept; documents with the same ``doc_id`` each keep
    it. Up to a chunk or two remain at each end of a duplicate passage. Null and empty texts have no chunks,
    and identical rows are not deduplicated against each other. Adds the columns of
    :func:`twinsift.llm.spans.remove_spans`, replacing any with the same names; empty input produces empty output.
    See :func:`find_chunk_boundaries` for the chunk size parameters.
    """
    if reach < 1 or max_size < 4 * reach:
        raise ValueError(
            "reach must be positive, and max_size at least four times as large."
        )
    chunker = partial(_chunk_text, reach=reach, max_size=max_size)
    chunked_docs = store(
        with_computed_columns(
            select_keyed_texts(docs), chunker, CHUNKS_SCHEMA, text_bytes()
        ).drop("doc_id", "text"),
        "chunks",
    )
    chunks = chunked_docs.select(
        *DOCUMENT_KEY_COLUMNS,
        inline(arrays_zip("high", "low", "start", "size", "seen"))
    )

    first_in_doc = chunks.filter(~col("seen"))
    digest_doc_ranges = first_in_doc.groupBy("high", "low").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    shared_digests = store(
        digest_doc_ranges.filter("first < last").drop("last"), "digests"
    )
    cross_doc_duplicates = (
        first_in_doc.join(shared_digests, ["high", "low"])
        .filter("place > first")
        .drop("first")
    )
    duplicates = chunks.filter("seen").unionByName(cross_doc_duplicates)
    spans = duplicates.select(
        *DOCUMENT_KEY_COLUMNS, "start", (col("start") + col("size")).alias("end")
    )
    return remove_spans(docs, store(spans, "repeats"), min_span)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``(hash << 1) + GEAR_TABLE[byte]`` after each byte, vectorized over the input."""
    hashes = GEAR_TABLE[data]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes


def find_chunk_boundaries(text: bytes, reach: int, max_size: int) -> list[int]:
    """Return the start offset of each chunk, followed by the text length.

    A boundary is the lowest-cost position within ``reach`` bytes on both sides, so chunks average about twice that.
    Word boundaries are preferred over character boundaries, and ties are broken by the lowest hash. Repetitive
    text with no local minimum is still split within ``max_size`` bytes.
    """
    if len(text) <= 2 * reach + 1:
        return [0, len(text)] if text else [0]
    data = np.frombuffer(text, np.uint8)
    # cost[i] is the cost of splitting after byte i.
    cost = (
        gear_hashes(data)[:-1]
        + (data[:-1] > ord(" ")) * INSIDE_WORD
        + (data[1:] >> 6 == 2) * INSIDE_CHARACTER
    )
    minima = window_minima(cost, reach)
    inner_cost = cost[reach:-reach]
    cut_points = (
        np.flatnonzero(
            (inner_cost < minima[: len(inner_cost)])
            & (inner_cost <= minima[reach + 1 :])
        )
        + reach
        + 1
    )

    boundaries = [0]
    for cut_point in [*cut_points.tolist(), len(text)]:
        while cut_point - boundaries[-1] > max_size:
            search_start = boundaries[-1] + max_size // 2
            boundaries.append(
                search_start
                + int(cost[search_start : search_start + max_size // 2].argmin())
                + 1
            )
        boundaries.append(cut_point)
    return boundaries


def _chunk_text(text: bytes, reach: int, max_size: int) -> tuple:
    boundaries = find_chunk_boundaries(text, reach, max_size)
    digests = [
        xxhash.xxh3_128_digest(text[start:end]) for start, end in pairwise(boundaries)
    ]
    first_occurrence: dict[bytes, int] = {}
    is_duplicate = [
        first_occurrence.setdefault(digest, i) < i for i, digest in enumerate(digests)
    ]
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
    starts = np.array(boundaries, np.int32)
    return high, low, starts[:-1], np.diff(starts), is_duplicate
