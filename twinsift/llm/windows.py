"""Array helpers for sliding-window hashes, sliding-window minima and run detection."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The 64-bit golden ratio constant: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values, by repeatedly doubling the window size."""
    hashes = values.astype(np.uint64) + np.uint64(seed)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        mixed = hashes[:-step] * np.uint64(HASH_MULTIPLIER)
        mixed ^= mixed >> np.uint64(32)
        mixed += hashes[step:]
        hashes = mixed
        current_width = current_width + step
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. The array must not be empty."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last value of each run of consecutive integers in an ascending array."""
    breaks = np.flatnonzero(np.diff(positions) != 1)
    return np.concatenate([positions[:1], positions[breaks + 1]]), np.concatenate(
        [positions[breaks], positions[-1:]]
    )


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``counts``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )
