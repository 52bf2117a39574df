"""Vectorized Jaro-Winkler and token-set similarity over Arrow batches, as Spark has no built-in for either.

Both use bit-parallel algorithms and advance all pairs by one character per NumPy step.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.functions.text import WHITESPACE_PATTERN
from twinsift.functions.text_arrays import WORD_BITS, TextArray, encode, ragged_ranges

# Winkler prefix bonus: when the Jaro similarity exceeds BONUS_ABOVE, each common prefix character
# (up to BONUS_CHARACTERS) adds BONUS_SHARE * (1 - jaro).
BONUS_ABOVE = 0.7
BONUS_CHARACTERS = 4
BONUS_SHARE = 0.1


def compare_arrays(
    array_cls: type[TextArray], left: pa.Array, right: pa.Array
) -> pa.Array:
    """Return the row-wise similarity of two string arrays, or null where either side is null."""
    strings, codes = encode(pa.concat_arrays([left, right]))
    scores = array_cls(strings).similarity(codes[: len(left)], codes[len(left) :])
    return pa.array(
        scores,
        mask=pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False),
    )


class JaroWinklerTextArray(TextArray):
    """Jaro similarity with the Winkler bonus for a common prefix."""

    def _score(
        self, longer: np.ndarray, shorter: np.ndarray, dtype: type
    ) -> np.ndarray:
        matches, transpositions = self._matches(longer, shorter, dtype)
        shorter_ratio = matches / np.maximum(self.length[shorter], 1)
        jaro = (
            matches / self.length[longer]
            + shorter_ratio
            + (matches - transpositions) / np.maximum(matches, 1)
        ) / 3
        prefix_bonus = (
            BONUS_SHARE * self._common_beginning(longer, shorter) * (1 - jaro)
        )
        return np.where(jaro > BONUS_ABOVE, jaro + prefix_bonus, jaro)

    def _matches(
        self, longer: np.ndarray, shorter: np.ndarray, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count matches and transpositions. ``x & -x`` isolates the lowest set bit, i.e. the first position."""
        max_distance = np.maximum(self.length[longer] // 2 - 1, 0)
        window = _low_bit_mask(max_distance + 1, dtype)
        matched_mask = np.zeros_like(window)
        history = []
        for step, positions in enumerate(self._steps(longer, shorter, dtype)):
            num_active = len(positions)
            candidates = positions & window[:num_active] & ~matched_mask[:num_active]
            matched_mask[:num_active] |= candidates & -candidates
            window = window[:num_active] << 1 | (max_distance[:num_active] > step)
            history.append((positions, candidates != 0))
        matches = _count_bits(matched_mask)

        # Iterate over both matched sequences together and mark the positions where the characters are equal.
        in_order_mask = np.zeros_like(matched_mask)
        for positions, has_match in history:
            remaining = matched_mask[: len(positions)]
            lowest_bit = (remaining & -remaining) * has_match
            in_order_mask[: len(positions)] |= lowest_bit & positions
            remaining ^= lowest_bit
        return matches, (matches - _count_bits(in_order_mask)) // 2

    def _common_beginning(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        prefix_matches = self._beginnings[0][a] == self._beginnings[0][b]
        prefix_length = prefix_matches.astype(np.uint8)
        for symbols in self._beginnings[1:]:
            prefix_matches &= symbols[a] == symbols[b]
            prefix_length += prefix_matches.view(np.uint8)
        return prefix_length

    @cached_property
    def _beginnings(self) -> np.ndarray:
        """Prefix symbols, one row per character position. Short strings are padded with a sentinel symbol."""
        offsets = np.arange(BONUS_CHARACTERS)[:, None]
        padded = np.pad(self.symbols, (0, BONUS_CHARACTERS))
        symbols = np.where(
            offsets < self.length, padded[self.start + offsets], self.alphabet_size
        )
        return symbols.astype(np.min_scalar_type(self.alphabet_size))


class TokenSetTextArray(TextArray):
    """Token-set ratio: the best longest common subsequence (LCS) ratio among two token sets and their intersection.

    Each string is stored as its sorted distinct tokens, each followed by a space. Shared tokens then only
    need to be masked out of both strings before computing the LCS of the remainder. Every length
    includes one trailing space that the ratio excludes, hence the ``- 1`` throughout.
    """

    def __init__(self, strings: pa.Array):
        token_lists = pc.split_pattern_regex(strings, f"{WHITESPACE_PATTERN}+")
        tokens = pc.list_flatten(token_lists).cast(pa.string())
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        tokens = tokens.filter(non_empty)
        string_idx = pc.list_parent_indices(token_lists).to_numpy()[non_empty]

        # The composite key sorts tokens by string index, then alphabetically.
        rank = pc.rank(tokens, tiebreaker="dense").to_numpy().astype(np.int64)
        self.key_stride = len(tokens) + 1
        self.word_keys, unique_idx = np.unique(
            string_idx * self.key_stride + rank, return_index=True
        )
        string_idx = string_idx[unique_idx]
        self.first_word = np.searchsorted(string_idx, np.arange(len(strings) + 1))
        padded_tokens = pc.binary_join_element_wise(tokens.take(unique_idx), "", " ")
        super().__init__(
            pc.binary_join(pa.ListArray.from_arrays(self.first_word, padded_tokens), "")
        )

        self.word_length = pc.utf8_length(padded_tokens).to_numpy().astype(np.int64)
        self.word_offset = (
            np.cumsum(self.word_length) - self.word_length - self.start[string_idx]
        )
        self.word_bit = 1 << (rank[unique_idx] % WORD_BITS).astype(np.uint64)
        self.word_masks = np.zeros(len(strings), np.uint64)
        np.bitwise_or.at(self.word_masks, string_idx, self.word_bit)
        self.size = np.maximum(self.length - 1, 1)

    def similarity(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the token-set ratio of each pair. A string with no tokens scores 0, even against itself."""
        return super().similarity(a, b) * (self.length[a] > 0)

    def _score(
        self, longer: np.ndarray, shorter: np.ndarray, dtype: type
    ) -> np.ndarray:
        pair_idx, longer_token_idx, shorter_token_idx = self._shared_words(
            longer, shorter
        )
        span_masks = _low_bit_mask(self.word_length[shorter_token_idx], dtype)
        length_mask = _low_bit_mask(self.length[longer], dtype)
        longer_diff_mask = length_mask.copy()
        shorter_diff_mask = length_mask.copy()
        np.subtract.at(
            longer_diff_mask,
            pair_idx,
            span_masks << self.word_offset[longer_token_idx].astype(dtype),
        )
        np.subtract.at(
            shorter_diff_mask,
            pair_idx,
            span_masks << self.word_offset[shorter_token_idx].astype(dtype),
        )

        # Bit-parallel LCS (Hyyrö, 2004): each cleared bit is one character of the longest common subsequence.
        unmatched = length_mask.copy()
        for step, positions in enumerate(self._steps(longer, shorter, dtype)):
            num_active = len(positions)
            state = unmatched[:num_active]
            matches = (state & positions & longer_diff_mask[:num_active]) * (
                shorter_diff_mask[:num_active] >> step & 1
            )
            state[:] = (state + matches) | (state - matches)

        padded_shared_length = np.bincount(
            pair_idx, self.word_length[shorter_token_idx], len(longer)
        )
        shared_length = np.maximum(padded_shared_length - 1, 0)
        lcs_length = np.maximum(
            padded_shared_length + _count_bits(~unmatched & length_mask) - 1, 0
        )
        min_length = self.size[shorter]
        max_length = self.size[longer]
        return np.maximum(
            2 * lcs_length / (min_length + max_length),
            2 * shared_length / (shared_length + min_length),
        )

    def _shared_words(
        self, longer: np.ndarray, shorter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shared token's pair index and its token indices for the longer and shorter strings."""
        pair_idx, token_idx = ragged_ranges(
            self.first_word[shorter],
            self.first_word[shorter + 1] - self.first_word[shorter],
        )
        candidates = np.flatnonzero(
            self.word_masks[longer][pair_idx] & self.word_bit[token_idx]
        )
        pair_idx = pair_idx[candidates]
        token_idx = token_idx[candidates]
        lookup_keys = (
            self.word_keys[token_idx] + (longer - shorter)[pair_idx] * self.key_stride
        )
        match_idx = np.minimum(
            np.searchsorted(self.word_keys, lookup_keys), len(self.word_keys) - 1
        )
        found = self.word_keys[match_idx] == lookup_keys
        return pair_idx[found], match_idx[found], token_idx[found]


def _low_bit_mask(bit_counts: np.ndarray, dtype: type) -> np.ndarray:
    return (np.ones(1, dtype) << bit_counts.astype(dtype)) - 1


def _count_bits(masks: np.ndarray) -> np.ndarray:
    return np.bitwise_count(masks).astype(np.int64)
