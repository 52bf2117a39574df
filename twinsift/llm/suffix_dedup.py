"""Exact substring deduplication using longest-previous-factor arrays over a sharded suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Suffixes are sharded by the minimizer of their
window: the minimum hash of its fixed-length substrings. Identical windows therefore land in the same shard,
while adjacent suffixes usually share a minimizer and are shuffled together as one *segment* of text.
A minimizer that occurs only once cannot be part of a duplicate, so its text is never sent to a shard.

Large shards are split into slices. Windows with an earlier match in their slice are resolved. The rest go
through another pass with longer substrings, in which duplicates are already reduced to one per slice and
windows that only shared a common phrase land in different shards.

One array supports multiple lengths: sharding uses the shortest, and suffixes are compared up to the longest.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from twinsift.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    text_bytes,
    with_computed_columns,
)
from twinsift.llm.previous_factors import longest_previous_factors
from twinsift.llm.spans import count_covered_bytes, remove_spans
from twinsift.llm.windows import (
    consecutive_runs,
    expand_ranges,
    run_starts,
    window_hashes,
    window_minima,
)
from twinsift.session import get_parallelism
from twinsift.workspace import store

PASSAGE_KEYS = [*DOCUMENT_KEY_COLUMNS, "start"]
WINDOWS_PER_PASSAGE = 1 << 14
WINDOWS_PER_SLICE = 1 << 14
# Small shards are batched into one suffix array until it reaches this many entries.
WINDOWS_PER_ARRAY = 1 << 13
# Each pass divides the number of minimizer candidates by this factor, making the substrings longer.
NARROWING_FACTOR = 16

LATER, FIRST, OPEN = "later", "first", "open"
RUNS_SCHEMA = "place bigint, version bigint, start int, end int, width int, kind string, data binary"
# Pads suffixes that reach the end of their document. This byte never occurs in valid UTF-8.
PADDING_BYTE = b"\xff"


class Segment(NamedTuple):
    """Consecutive windows of one document that share the minimizer ``key``."""

    place: int
    version: int
    start: int
    key: int
    slice: int
    slices: int
    windows: int
    data: bytes


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 400,
    keep_first: bool = True,
    windows_per_slice: int = WINDOWS_PER_SLICE,
    report_length: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts at an earlier position.

    Positions are ordered by ``doc_id``, then by offset within the document; different texts with the same
    id are ordered by hash. Matches may overlap but never cross document boundaries. If ``keep_first`` is
    false, the first occurrence is also removed. Nothing is removed from null, empty or short texts, and
    duplicate rows do not match each other. Adds the columns of :func:`twinsift.llm.spans.remove_spans`,
    overwriting any with the same names. Empty input produces empty output.

    If ``report_length`` is set, ``n_repeated`` counts the bytes that would be removed at that length. This is
    a cheap way to identify documents that share passages too short to be removed.
    """
    spans = find_repeated_spans(
        docs, [min_length, report_length or min_length], windows_per_slice
    )
    removable_spans = spans.filter(col("kind") == LATER) if keep_first else spans
    width = col("width")
    metrics = (
        {"n_repeated": count_covered_bytes(width == report_length)}
        if report_length
        else {}
    )
    return remove_spans(
        docs, removable_spans, chosen=width == min_length, figures=metrics
    )


def find_repeated_spans(
    docs: DataFrame, lengths: Sequence[int], windows_per_slice: int = WINDOWS_PER_SLICE
) -> DataFrame:
    """Return the byte spans of repeated windows: document key, ``start``, ``end``, ``width``, ``kind``.

    Spans may overlap, and ``width`` is one of ``lengths``. ``LATER`` spans cover windows with an earlier match;
    together with ``FIRST`` spans, they cover every window that has any match.
    """
    widths = sorted(set(lengths))
    if widths[0] < 1 or windows_per_slice < 2 * widths[-1]:
        raise ValueError(
            "The lengths must be positive, and a slice must hold twice as many windows."
        )
    return _resolve_repeats(_split_passages(docs, widths), widths, 0, windows_per_slice)


def _resolve_repeats(
    passages: DataFrame, widths: list[int], pass_idx: int, windows_per_slice: int
) -> DataFrame:
    """Run one pass over all widths, then recurse on the unresolved runs of each width."""
    choices = max(
        min(widths[-1] * 2 // 3, widths[0] * 4 // 5) // NARROWING_FACTOR**pass_idx, 1
    )
    segments = _shared_segments(passages, widths, choices, pass_idx, windows_per_slice)
    partitioned = segments.repartition(
        get_parallelism(passages.sparkSession), "key", "slice"
    )
    sorted_segments = partitioned.sortWithinPartitions("key", "slice", *PASSAGE_KEYS)
    runs = store(
        sorted_segments.mapInArrow(partial(_match_slices, widths=widths), RUNS_SCHEMA),
        "runs",
    )
    resolved = runs.filter(col("kind") != OPEN).drop("data")
    for width in widths:
        unresolved = runs.filter(
            (col("kind") == OPEN) & (col("width") == width)
        ).select(*PASSAGE_KEYS, "data")
        if not unresolved.isEmpty():
            resolved = resolved.union(
                _resolve_repeats(unresolved, [width], pass_idx + 1, windows_per_slice)
            )
    return resolved


def _split_passages(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Split texts into overlapping passages of bounded size. Each window belongs to exactly one passage."""
    texts = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY_COLUMNS, text_bytes().alias("data"))
        .filter(length("data") >= widths[0])
    )
    starts = explode(
        sequence(lit(0), length("data") - widths[0], lit(WINDOWS_PER_PASSAGE))
    )
    passage = substring("data", col("start") + 1, WINDOWS_PER_PASSAGE + widths[-1] - 1)
    return texts.withColumn("start", starts).select(
        *PASSAGE_KEYS, passage.alias("data")
    )


def _shared_segments(
    passages: DataFrame,
    widths: list[int],
    choices: int,
    seed: int,
    windows_per_slice: int,
) -> DataFrame:
    """Return a row for each :class:`Segment` whose minimizer occurs more than once."""
    min_width, max_width = widths[0], widths[-1]
    find_minimizers = partial(
        _minimizer_runs, width=min_width, choices=choices, seed=seed
    )
    schema = "key array<bigint>, offset array<int>, windows array<int>, occurrences array<int>"
    minimizer_arrays = store(
        with_computed_columns(passages, find_minimizers, schema, "data").drop("data"),
        "minimizers",
    )
    minimizers = minimizer_arrays.select(
        *PASSAGE_KEYS, inline(arrays_zip("key", "offset", "windows", "occurrences"))
    )

    # Use a minimum load per segment: even one with few windows holds a full window of bytes.
    shard_load = F.sum(greatest("windows", lit(max_width // 4)))
    shards = minimizers.groupBy("key").agg(
        F.sum("occurrences").alias("occurrences"),
        ceil(shard_load / windows_per_slice).alias("slices"),
    )
    candidate_shards = store(
        shards.filter("occurrences > 1").drop("occurrences"), "shards"
    )
    requests = collect_set(struct("key", "slices", "offset", "windows")).alias(
        "requests"
    )
    requests_by_passage = (
        minimizers.join(candidate_shards, "key").groupBy(*PASSAGE_KEYS).agg(requests)
    )

    joined = passages.join(requests_by_passage, PASSAGE_KEYS).select(
        *PASSAGE_KEYS, "data", inline("requests")
    )
    segment_columns = {
        "start": col("start") + col("offset"),
        "slice": pmod(xxhash64(*PASSAGE_KEYS, "offset", "key"), "slices"),
        "data": substring("data", col("offset") + 1, col("windows") + max_width - 1),
    }
    return joined.withColumns(segment_columns).select(*Segment._fields)


def _minimizer_runs(
    data: bytes, width: int, choices: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, start offset, window count and occurrence count for each run of windows sharing a minimizer."""
    hashes = window_hashes(
        np.frombuffer(data, np.uint8)[: WINDOWS_PER_PASSAGE + width - 1],
        width - choices + 1,
        seed,
    )
    # Pack the position into the low bits so that each window's minimum also locates its leftmost minimizer.
    position_mask = np.uint64((1 << (WINDOWS_PER_PASSAGE + choices).bit_length()) - 1)
    positions = (
        window_minima(
            hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64), choices
        )
        & position_mask
    )
    position_changes = run_starts(positions)
    keys = hashes[positions[position_changes]].view(np.int64)
    key_changes = run_starts(keys)
    offsets = np.append(position_changes[key_changes], len(positions)).astype(np.int32)
    occurrences = np.diff(key_changes, append=len(keys)).astype(np.int32)
    return keys[key_changes], offsets[:-1], np.diff(offsets), occurrences


def _match_slices(
    batches: Iterable[pa.RecordBatch], widths: list[int]
) -> Iterator[pa.RecordBatch]:
    """Match sorted segments in batches of complete slices, so a task holds only one suffix array at a time."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    distinct_segments = (Segment(*row) for row, _ in groupby(rows))
    buffer, num_windows = [], 0
    for _, segments in groupby(
        distinct_segments, lambda segment: (segment.key, segment.slice)
    ):
        for segment in segments:
            buffer.append(segment)
            num_windows += segment.windows
        if num_windows >= WINDOWS_PER_ARRAY:
            yield _match_segments(sorted(buffer), widths)
            buffer, num_windows = [], 0
    if buffer:
        yield _match_segments(sorted(buffer), widths)


def _match_segments(segments: list[Segment], widths: list[int]) -> pa.RecordBatch:
    """Return window runs (``RUNS_SCHEMA``) for segments given in corpus order. ``OPEN`` runs include their bytes."""
    places, versions, starts, _, _, slice_counts, window_counts, chunks = zip(*segments)
    window_counts = np.array(window_counts)
    max_width = widths[-1]
    sizes = window_counts + max_width - 1
    data = b"".join(
        chunk.ljust(size, PADDING_BYTE) for chunk, size in zip(chunks, sizes)
    )
    offsets = np.cumsum(sizes) - sizes
    window_starts = expand_ranges(offsets, window_counts)
    bytes_left = (
        np.repeat(offsets + [len(chunk) for chunk in chunks], window_counts)
        - window_starts
    )

    match_lengths, sources = longest_previous_factors(data, window_starts, max_width)
    may_match_elsewhere, masks = (
        np.repeat(np.array(slice_counts) > 1, window_counts),
        {},
    )
    for width in widths:
        is_repeat = (match_lengths >= width) & (bytes_left >= width)
        is_unmatched = (match_lengths < width) & (bytes_left >= width)
        is_source = np.bincount(sources[is_repeat], minlength=len(window_starts)) > 0
        masks_by_kind = {
            LATER: is_repeat,
            FIRST: is_unmatched & is_source,
            OPEN: is_unmatched & may_match_elsewhere,
        }
        masks |= {(width, kind): mask for kind, mask in masks_by_kind.items()}

    runs = [consecutive_runs(window_starts[mask]) for mask in masks.values()]
    labels = [
        label
        for label, (first_windows, _) in zip(masks, runs)
        for _ in range(len(first_windows))
    ]
    run_widths = np.array([width for width, _ in labels], np.int32)
    kinds = [kind for _, kind in labels]
    span_starts, last_windows = np.concatenate(runs, axis=1)
    span_ends = last_windows + run_widths
    segment_idx = np.searchsorted(offsets, span_starts, side="right") - 1
    shift = (np.array(starts) - offsets)[segment_idx]
    payloads = [
        data[start:end] if kind == OPEN else None
        for kind, start, end in zip(kinds, span_starts, span_ends)
    ]
    columns = {
        "place": np.array(places)[segment_idx],
        "version": np.array(versions)[segment_idx],
        "start": (span_starts + shift).astype(np.int32),
        "end": (span_ends + shift).astype(np.int32),
        "width": run_widths,
        "kind": pa.array(kinds, pa.string()),
        "data": pa.array(payloads, pa.binary()),
    }
    return pa.record_batch(columns)
