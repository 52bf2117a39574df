"""Find similar sets within a tile by traversing two signature trees together.

A leaf stores a set's token bitmap and size. An internal node stores the bitwise OR of its descendants'
bitmaps and the range of their sizes. These give an upper bound on the overlap of any two sets under a pair
of nodes, so pairs that cannot reach the threshold are pruned along with their subtrees.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
BITS_PER_TOKEN = 8
# Number of bitmap words compared per step. Bounds memory use during traversal.
WORDS_PER_STEP = 1 << 17


class Nodes(NamedTuple):
    """One tree level. ``hidden`` is the maximum number of tokens any descendant set loses to its own bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Nodes":
        """Build the parent level."""
        group_starts = np.arange(0, len(self.hidden), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return Nodes(
            *[
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            ]
        )

    def take(self, chosen: np.ndarray) -> "Nodes":
        """Return the nodes at the given indices."""
        return Nodes(*[values.take(chosen, axis=0) for values in self])

    def may_match(self, others: "Nodes", threshold: Fraction) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound on overlap meets the threshold."""
        common_bits = np.bitwise_count(self.bitmaps & others.bitmaps).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = common_bits + np.minimum(self.hidden, others.hidden)
        max_overlap = np.minimum(max_overlap, np.minimum(self.largest, others.largest))
        return meets_jaccard_threshold(
            max_overlap, self.smallest + others.smallest, threshold
        )


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether two sets with this overlap and size sum meet the Jaccard threshold, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class SignatureTreeSearch:
    """Search for pairs of ``sets`` (sorted, non-empty token arrays) whose similarity meets ``threshold``.

    Sets before index ``split`` are paired with the remaining sets; a split of 0 performs a self-join.
    If ``labels`` is given, sets with the same label are treated as connected: the traversal skips nodes
    that are already connected and yields only the pairs needed to connect the rest.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        threshold: Fraction,
        split: int,
        labels: np.ndarray | None = None,
    ):
        self.sets = sets
        self.threshold = threshold
        self.within = split == 0
        self.connecting = labels is not None
        self.labels = labels.copy() if self.connecting else np.arange(len(sets))
        self.compared = 0

        leaves = _build_leaves(sets)
        # Similar sets tend to share their smallest token, so sorting by it puts them in the same subtree.
        order = np.lexsort([leaves.smallest, np.array([tokens[0] for tokens in sets])])
        self.members = (
            (order, order)
            if self.within
            else (order[order < split], order[order >= split])
        )
        self.levels = [[leaves.take(members) for members in self.members]]
        while any(len(nodes.hidden) > 1 for nodes in self.levels[-1]):
            self.levels.append([nodes.parents() for nodes in self.levels[-1]])

    def pairs(self) -> Iterator[tuple[int, int, int]]:
        """Yield the two set indices and the overlap of each matching pair."""
        batch_size = max(
            WORDS_PER_STEP // self.levels[0][0].bitmaps.shape[1], FAN_OUT**2
        )
        stack = [(len(self.levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            height, a, b = stack.pop()
            a, b = self._promising(height, a, b)
            if height == 0:
                yield from self._verify(self.members[0][a], self.members[1][b])
                continue
            a, b = self._children(height, a, b)
            stack += [
                (height - 1, a[i : i + batch_size], b[i : i + batch_size])
                for i in range(0, len(a), batch_size)
            ]

    def _promising(
        self, height: int, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node pairs that span multiple labels and may contain similar sets."""
        (min_a, max_a), (min_b, max_b) = [
            self._label_range(members, height) for members in self.members
        ]
        labels_differ = np.minimum(min_a[a], min_b[b]) < np.maximum(max_a[a], max_b[b])
        a, b = a[labels_differ], b[labels_differ]
        self.compared += len(a)
        left, right = self.levels[height]
        is_candidate = left.take(a).may_match(right.take(b), self.threshold)
        return a[is_candidate], b[is_candidate]

    def _label_range(
        self, members: np.ndarray, height: int
    ) -> tuple[np.ndarray, np.ndarray]:
        labels = self.labels[members]
        subtree_starts = np.arange(0, len(members), FAN_OUT**height)
        return np.minimum.reduceat(labels, subtree_starts), np.maximum.reduceat(
            labels, subtree_starts
        )

    def _children(
        self, height: int, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets_a, offsets_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        a = np.add.outer(a * FAN_OUT, offsets_a).ravel()
        b = np.add.outer(b * FAN_OUT, offsets_b).ravel()
        left, right = self.levels[height - 1]
        is_valid = (a < len(left.hidden)) & (b < len(right.hidden))
        if self.within:
            is_valid &= a <= b
        return a[is_valid], b[is_valid]

    def _verify(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        for a, b in zip(left.tolist(), right.tolist()):
            if self.labels[a] == self.labels[b]:
                continue
            tokens_a, tokens_b = self.sets[a], self.sets[b]
            overlap = np.count_nonzero(
                tokens_b.take(np.searchsorted(tokens_b, tokens_a), mode="clip")
                == tokens_a
            )
            if meets_jaccard_threshold(
                overlap, len(tokens_a) + len(tokens_b), self.threshold
            ):
                yield a, b, int(overlap)
                if self.connecting:
                    self.labels[self.labels == self.labels[b]] = self.labels[a]


def _build_leaves(sets: Sequence[np.ndarray]) -> Nodes:
    """Build the leaf level. Tokens unique to one set cannot overlap, so they are omitted to keep bitmaps sparse."""
    sizes = np.array([len(tokens) for tokens in sets])
    _, token_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared_ranks = np.cumsum(frequencies > 1)
    num_words = int(min(shared_ranks[-1], BITS_PER_TOKEN * sizes.max())) // 64 + 1
    is_shared = frequencies[token_ids] > 1
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    word_idx, bit_idx = np.divmod(
        shared_ranks[token_ids[is_shared]] % (64 * num_words), 64
    )

    bitmaps = np.zeros(len(sets) * num_words, np.uint64)
    np.bitwise_or.at(
        bitmaps,
        set_ids * num_words + word_idx,
        np.uint64(1) << bit_idx.astype(np.uint64),
    )
    bitmaps = bitmaps.reshape(len(sets), num_words)
    collisions = np.bincount(set_ids, minlength=len(sets)) - np.bitwise_count(
        bitmaps
    ).sum(axis=1, dtype=np.int64)
    return Nodes(bitmaps, sizes, sizes, collisions)
