"""Count document tokens under a unigram language model without materializing the tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts its distinct
pre-tokens into a trie whose nodes store the forward score of their prefix. The score is computed once for all
pre-tokens sharing that prefix, and each terminal node caches its token count for later occurrences.
"""

import math
import re
import string
from array import array
from dataclasses import dataclass

from pyspark.sql import DataFrame

from twinsift.llm.frames import text_bytes, with_computed_columns
from twinsift.llm.normalizer import Normalizer
from twinsift.llm.piece_model import NORMAL, USER_DEFINED, PieceModel

# A pre-token is a newline, or a word with its leading spaces and punctuation. Tokens never span pre-tokens.
SEPARATORS = re.escape(f" {string.punctuation}«»“”‘’–—…")
PRE_TOKEN = re.compile(f"[{SEPARATORS}]+[^{SEPARATORS}\n]*|[^{SEPARATORS}\n]+|\n")
# Score penalty for an unknown character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
NODES_PER_TRIE = 2_000_000
# An odd number larger than any code point, used to pack a node id and a character into one key.
EDGE_STRIDE = 0x110003


@dataclass(frozen=True)
class UnigramModel:
    """Log-probabilities by piece. An unknown character is one token, or one per byte with ``byte_fallback``."""

    scores: dict[str, float]
    normalizer: Normalizer
    byte_fallback: bool

    @classmethod
    def of(cls, model: PieceModel) -> "UnigramModel":
        """Build from a SentencePiece model. BPE models only have ranks, so scores are derived using Zipf's law."""
        pieces = sorted(
            (piece for piece in model.pieces if piece.kind == NORMAL),
            key=lambda piece: -piece.score,
        )
        harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
        scores = {
            piece.text: (
                piece.score if model.is_unigram else -math.log(rank * harmonic_sum)
            )
            for rank, piece in enumerate(pieces, 1)
        }
        user_defined_scores = {
            piece.text: 0.0 for piece in model.pieces if piece.kind == USER_DEFINED
        }
        return cls(scores | user_defined_scores, model.normalizer, model.byte_fallback)


def count_tokens(
    docs: DataFrame, model: UnigramModel, nodes_per_trie: int = NODES_PER_TRIE
) -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens``, the length of the most likely segmentation of each full ``text``.

    Ties are broken in favor of the longest final piece. Null and empty texts have zero tokens, duplicate
    rows are preserved, existing columns with these names are overwritten, and empty input produces empty
    output. No shuffle is required. Each task resets its trie after ``nodes_per_trie`` nodes, which bounds
    memory use without affecting the counts.
    """
    trie = ForwardTrie(model, nodes_per_trie)

    def count_text_tokens(text: bytes) -> tuple[int, int]:
        pre_tokens = PRE_TOKEN.findall(model.normalizer.normalize(text)[0].decode())
        return len(pre_tokens), sum(map(trie.__getitem__, pre_tokens))

    return with_computed_columns(
        docs, count_text_tokens, "n_pretokens bigint, n_tokens bigint", text_bytes()
    )


class ForwardTrie(dict):
    """Maps a pre-token to the token count of its terminal node, inserting it on first lookup."""

    def __init__(self, model: UnigramModel, max_nodes: int = NODES_PER_TRIE):
        super().__init__()
        self.model, self.max_nodes = model, max_nodes
        self.beginnings = {
            piece[:end] for piece in model.scores for end in range(len(piece))
        }
        self.unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        """Reset the trie to its root. Nodes are integer ids, each with a forward score, token count and suffix state.

        Most nodes have a single child, which takes the next id and whose edge character is stored in ``onward``.
        Only the remaining edges are stored in ``branches``.
        """
        super().clear()
        self.onward, self.branches = [None], {}
        self.endings = {"": _Ending("", {})}
        self.forward, self.tokens, self.ends_in = (
            array("d", [0]),
            array("i", [0]),
            [self.endings[""]],
        )

    def __missing__(self, pre_token: str) -> int:
        if len(self.tokens) > self.max_nodes:
            self.clear()
        path = [0]
        node = 0
        next_chars = self.onward
        branches = self.branches
        for char in pre_token:
            node = (
                node + 1
                if next_chars[node] == char
                else branches.get(node * EDGE_STRIDE + ord(char))
            )
            if node is None:
                self._grow(path, pre_token[len(path) - 1 :])
                break
            path.append(node)
        count = self[pre_token] = self.tokens[path[-1]]
        return count

    def _grow(self, path: list[int], suffix: str) -> None:
        """Append nodes for ``suffix`` to the path, scoring each as the best ancestor-plus-piece score (Viterbi)."""
        forward_scores = self.forward
        token_counts = self.tokens
        node_states = self.ends_in
        state = self.ends_in[path[-1]]
        self.branches[path[-1] * EDGE_STRIDE + ord(suffix[0])] = len(token_counts)
        self.onward += [*suffix[1:], None]
        for node, char in enumerate(suffix, len(token_counts)):
            state, pieces = state.steps.get(char) or self._step(state, char)
            best_score = None
            for length, score, num_tokens in pieces:
                total_score = forward_scores[path[-length]] + score
                if best_score is None or total_score > best_score:
                    best_score = total_score
                    best_count = token_counts[path[-length]] + num_tokens
            forward_scores.append(best_score)
            token_counts.append(best_count)
            node_states.append(state)
            path.append(node)

    def _step(
        self, state: "_Ending", char: str
    ) -> tuple["_Ending", list[tuple[int, float, int]]]:
        """Compute and cache the next state and the (length, score, token count) of each piece ending at ``char``."""
        scores = self.model.scores
        text = state.text + char
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            (len(suffix), scores[suffix], 1) for suffix in suffixes if suffix in scores
        ]
        if char not in scores:
            pieces.append(
                (
                    1,
                    self.unknown_score,
                    len(char.encode()) if self.model.byte_fallback else 1,
                )
            )
        partial_match = next(suffix for suffix in suffixes if suffix in self.beginnings)
        transition = state.steps[char] = (
            self.endings.setdefault(partial_match, _Ending(partial_match, {})),
            pieces,
        )
        return transition


@dataclass(frozen=True, slots=True)
class _Ending:
    """Suffix state: the longest suffix of a node's text that is a proper prefix of a piece, with cached transitions."""

    text: str
    steps: dict[str, tuple]
