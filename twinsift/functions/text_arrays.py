"""NumPy representation of the strings in an Arrow batch, for vectorized pairwise comparison."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BITS = 64
# Only this many of a batch's most frequent characters get a column in the position table.
MAX_LOOKUP_SYMBOLS = 255
PAIRS_PER_CHUNK = 16_384


def encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, treating null as empty. Return the distinct strings and each row's index."""
    encoded = pc.dictionary_encode(values.fill_null(""))
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def ragged_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate every ``range(start, start + count)``. Return each element's range index, and the elements."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )


class TextArray(ABC):
    """Base class for a vectorized similarity over distinct strings, addressed by index arrays ``a`` and ``b``.

    All strings are concatenated into one ``symbols`` array, with characters numbered by descending frequency.
    """

    def __init__(self, strings: pa.Array):
        joined = "".join(strings.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        frequency = np.bincount(code_points, minlength=1)
        alphabet = np.flatnonzero(frequency)
        symbol_lookup = np.zeros(len(frequency), np.int64)
        symbol_lookup[alphabet[np.argsort(-frequency[alphabet])]] = np.arange(
            len(alphabet)
        )
        self.alphabet_size = len(alphabet)
        self.symbols = symbol_lookup[code_points]
        self.length = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self.start = np.cumsum(self.length) - self.length
        self._wide_positions: dict[int, dict[int, int]] = {}

    @abstractmethod
    def _score(
        self, longer: np.ndarray, shorter: np.ndarray, dtype: type
    ) -> np.ndarray:
        """Score pairs of non-identical strings, using bitmasks of ``dtype`` over the longer string."""

    def similarity(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute the exact similarity of each pair of strings ``a[i]`` and ``b[i]``."""
        swap = self.length[a] < self.length[b]
        longer = np.where(swap, b, a)
        shorter = np.where(swap, a, b)
        # Downcast the lengths to the smallest integer type so that they sort in linear time.
        shorter_lengths = self.length[shorter].astype(
            np.min_scalar_type(self.length.max(initial=0))
        )
        fits_uint64 = self.fits_word[longer]
        scores = np.ones(len(a))
        for dtype, selected in ((np.uint64, fits_uint64), (object, ~fits_uint64)):
            pair_indices = np.flatnonzero(selected & (a != b))
            sorted_indices = pair_indices[
                np.argsort(shorter_lengths[pair_indices], kind="stable")[::-1]
            ]
            for offset in range(0, len(pair_indices), PAIRS_PER_CHUNK):
                chunk = sorted_indices[offset : offset + PAIRS_PER_CHUNK]
                scores[chunk] = self._score(longer[chunk], shorter[chunk], dtype)
        return scores

    @cached_property
    def fits_word(self) -> np.ndarray:
        """Boolean mask of the strings that can be scored with 64-bit words. The rest use slower Python integers."""
        fits = self.length <= WORD_BITS
        rare_char_offsets = np.flatnonzero(self.symbols >= MAX_LOOKUP_SYMBOLS)
        fits[np.searchsorted(self.start, rare_char_offsets, side="right") - 1] = False
        return fits

    def _steps(
        self, longer: np.ndarray, shorter: np.ndarray, dtype: type
    ) -> Iterator[np.ndarray]:
        """For each character of the shorter strings, yield bitmasks of its positions in the longer strings.

        Pairs must be sorted by descending length of the shorter string, so that the active pairs always come first.
        """
        lengths = self.length[shorter]
        starts = self.start[shorter]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        if dtype is object:
            lookups = [self._positions_in(string_id) for string_id in longer.tolist()]
            for step, count in enumerate(active_counts):
                symbols = self.symbols[starts[:count] + step].tolist()
                yield np.array(
                    [lookup.get(symbol, 0) for lookup, symbol in zip(lookups, symbols)],
                    object,
                )
        else:
            table, columns, width = self._position_table
            row_offsets = longer * width
            for step, count in enumerate(active_counts):
                yield table.take(
                    row_offsets[:count] + columns[step:].take(starts[:count])
                )

    @cached_property
    def _position_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """A flattened table of position bitmasks by string and symbol, each character's column, and the row width."""
        width = min(self.alphabet_size, MAX_LOOKUP_SYMBOLS) + 1
        columns = np.minimum(self.symbols, MAX_LOOKUP_SYMBOLS).astype(np.uint8)
        string_ids, offsets = ragged_ranges(self.start, self.length * self.fits_word)
        table = np.zeros(len(self.length) * width, np.uint64)
        np.add.at(
            table,
            string_ids * width + columns[offsets],
            1 << (offsets - self.start[string_ids]).astype(np.uint64),
        )
        return table, columns, width

    def _positions_in(self, string_id: int) -> dict[int, int]:
        """Return cached position bitmasks by symbol for a string that does not fit the position table."""
        if string_id not in self._wide_positions:
            positions = self._wide_positions[string_id] = {}
            for bit, symbol in enumerate(
                self.symbols[self.start[string_id] :][: self.length[string_id]].tolist()
            ):
                positions[symbol] = positions.get(symbol, 0) | 1 << bit
        return self._wide_positions[string_id]
