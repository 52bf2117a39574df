import re
from collections import Counter
from itertools import pairwise

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows
from twinsift.llm import queries
from twinsift.llm.chunk_dedup import (
    GEAR_TABLE,
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_chunks,
)


def split_into_chunks(data):
    return [
        data[start:end] for start, end in pairwise(find_chunk_boundaries(data, 16, 256))
    ]


def reference_chunks(data):
    """Split after each local cost minimum (16-byte radius, leftmost on ties), capping chunks at 256 bytes."""
    gear_table = [xxhash.xxh3_64_intdigest(bytes([byte])) for byte in range(256)]
    costs = []
    rolling_hash = 0
    for byte, next_byte in pairwise(data):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**16
        costs.append((next_byte >> 6 == 2, byte > 32, rolling_hash))
    local_minima = (
        i for i in range(16, len(costs) - 16) if costs[i - 1] > costs[i] <= costs[i + 1]
    )
    cut_points = [
        i + 1
        for i in local_minima
        if min(costs[i - 16 : i]) > costs[i] <= min(costs[i + 1 : i + 17])
    ]
    boundaries = [0]
    for cut_point in [*cut_points, len(data)]:
        while cut_point - boundaries[-1] > 256:
            boundaries.append(
                min(
                    range(boundaries[-1] + 128, boundaries[-1] + 256),
                    key=costs.__getitem__,
                )
                + 1
            )
        boundaries.append(cut_point)
    return [data[start:end] for start, end in pairwise(boundaries)]


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(generate_text(50, 0).encode(), np.uint8)
    expected = 0
    for byte, actual in zip(data, gear_hashes(data)):
        expected = ((expected << 1) + int(GEAR_TABLE[byte])) % 2**16
        assert actual == expected


@settings(deadline=None)
@given(st.text(max_size=60), st.integers(1, 200))
def test_chunks_respect_max_size_and_utf8_boundaries(text, repeats):
    chunks = split_into_chunks((text * repeats).encode())
    assert "".join(chunk.decode() for chunk in chunks) == text * repeats
    assert all(0 < len(chunk) <= 256 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    data = generate_text(2000, 1).encode()
    for i in range(0, len(data), 997):
        assert (
            len(
                set(split_into_chunks(data))
                - set(split_into_chunks(data[:i] + b"inserted" + data[i:]))
            )
            <= 4
        )


def test_job_matches_sequential_deduplication(spark, documents, corpus_dir):
    actual = collect_by_key(queries.repeated_chunks(spark, corpus_dir), "doc_id")
    seen = set()
    assert len(actual) == len(documents)
    for row in sorted(documents, key=lambda row: row["doc_id"]):
        data = bytearray((row["text"] or "").encode())
        duplicate_mask = bytearray()
        for chunk in reference_chunks(bytes(data)):
            duplicate_mask += (b"x" if chunk in seen else b"-") * len(chunk)
            seen.add(chunk)
        spans = list(re.finditer(b"x{128,}", duplicate_mask))
        for span in reversed(spans):
            del data[span.start() : span.end()]
        result = actual[row["doc_id"]]
        assert (result["text"], result["n_removed"], result["n_spans"]) == (
            data.decode(),
            len(duplicate_mask) - len(data),
            len(spans),
        )


def test_detects_duplicate_passages_at_any_offset_without_false_positives(spark):
    texts = [
        f"{generate_text(5 + n % 50, n)} {generate_text(51, f'passage {n // 2}')} {generate_text(30, n + 0.5)}"
        for n in range(400)
    ]
    removed_bytes = collect_by_key(
        remove_repeated_chunks(make_documents_df(spark, texts)), "doc_id", "n_removed"
    )
    assert [removed_bytes[n] > 0 for n in range(400)] == [False, True] * 200


def test_handles_null_ids_duplicates_ties_and_conflicting_columns(spark):
    text = generate_text(60, 2)
    rows = [(None, text), (1, text), (1, text), (1, f"{text} tie"), (2, None)]
    actual = collect_rows(
        remove_repeated_chunks(
            with_conflicting_columns(make_documents_df(spark, rows), "n_removed")
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        [(None, ""), *rows[1:4], (2, "")]
    )
    assert_conflicting_columns_preserved(actual, "n_removed")


def test_empty_table(spark):
    assert (
        remove_repeated_chunks(make_documents_df(spark, []))
        .select("text", "n_removed")
        .collect()
        == []
    )
