"""Compute longest previous factors from a suffix array (Crochemore and Ilie 2008).

Among the suffixes that start before a given one, its longest common prefix (LCP) is with one of the two nearest
in suffix order. These are the previous and next smaller values in the suffix array.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte length and source of the longest earlier match for each of the ascending ``starts``.

    Suffixes are compared up to ``depth`` bytes and must be at least that long. The source is an index into
    ``starts`` and is undefined where the length is 0.
    """
    order, lcp = suffix_array(data, starts, depth)
    prev_ranks, lengths = _previous_smaller(order, lcp, np.arange(len(order)))
    sources = order[prev_ranks]

    # Find next smaller values by searching the reversed array. Skip full matches, which cannot be improved.
    partial_ranks = np.flatnonzero(lengths < depth)
    next_ranks, next_lengths = _previous_smaller(
        order[::-1], np.roll(lcp, -1)[::-1], len(order) - 1 - partial_ranks
    )
    is_longer = next_lengths > lengths[partial_ranks]
    lengths[partial_ranks[is_longer]], sources[partial_ranks[is_longer]] = (
        next_lengths[is_longer],
        order[::-1][next_ranks[is_longer]],
    )

    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return lengths[rank], sources[rank]


def suffix_array(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``starts`` in suffix order, and each suffix's LCP length with its predecessor."""
    # Pad rows to whole 8-byte words plus a sentinel word, so adjacent rows can be compared a word at a time.
    width = (depth + 7) // 8 * 8 + 8
    prefixes = sliding_window_view(np.frombuffer(data + bytes(16), np.uint8), width)[
        starts
    ]
    prefixes[:, depth:] = 0
    order = np.argsort(prefixes.view(f"V{width}").ravel(), kind="stable").astype(
        np.int32
    )

    words = prefixes.view("<u8").take(order, axis=0)
    words[1::2, -1] = 1
    mismatch_idx = (words[1:] != words[:-1]).argmax(axis=1)
    rows = np.arange(len(mismatch_idx))
    diff_bits = words[rows, mismatch_idx] ^ words[rows + 1, mismatch_idx]
    trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
    lcp = np.minimum(mismatch_idx * 8 + trailing_zeros // 8, depth)
    return order, np.concatenate([[0], lcp]).astype(np.int32)


def _previous_smaller(
    order: np.ndarray, lcp: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``ranks``, return the rank of the previous smaller value (-1 if none) and the LCP length with it."""
    # Sparse table: level k holds minima over the 2**k ranks ending at each index. A leading sentinel stops every search.
    levels = [np.pad(np.stack([order + 1, lcp]), ((0, 0), (1, 0)))]
    while (step := 1 << len(levels) - 1) * 2 <= len(order):
        next_level = levels[-1].copy()
        np.minimum(
            levels[-1][:, step:], levels[-1][:, :-step], out=next_level[:, step:]
        )
        levels.append(next_level)

    match_ranks, lengths = ranks.copy(), lcp[ranks]
    unresolved = np.flatnonzero(levels[0][0][ranks] > order[ranks])
    cursor = match_ranks[unresolved]
    running_lcp = lengths[unresolved]
    position = order[ranks[unresolved]]
    for level, (min_position, min_lcp) in reversed(list(enumerate(levels))):
        skip = min_position[cursor] > position
        running_lcp = np.where(
            skip, np.minimum(running_lcp, min_lcp[cursor]), running_lcp
        )
        cursor -= skip * (1 << level)
    match_ranks[unresolved], lengths[unresolved] = cursor, running_lcp
    return match_ranks - 1, lengths
