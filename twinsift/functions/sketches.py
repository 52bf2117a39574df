"""Fixed-size string sketches that let a join condition bound similarity without reading the strings.

A sketch encodes a multiset of tokens, such as characters, as a bitmask. Each token sets the first free bit at or
after its initial slot (linear probing). Shared tokens set bits in both masks, so the overlap bounds the number of
shared tokens. Sketches and bounds are SQL expressions; most bounds also have a vectorized NumPy version.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np

from twinsift.functions.text import character_codes_sql, distinct_words_sql
from twinsift.functions.vectorized import BONUS_CHARACTERS, BONUS_SHARE

Sketch = Mapping[str, str]
Sketches = Mapping[str, np.ndarray]

MASK_BITS = 62
# A character's initial slot is its first index here. Frequent ones get extra slots and overflow into those of rare ones.
CHARACTER_BIT_LAYOUT = "eeee0aaa1iii2ooo3rrr4sss5tt6ll7nn8uu9ddqccjppxzhhwvbkmgyf    ."


@dataclass(frozen=True)
class SimilarityBound:
    """A sketch-based similarity bound for pruning candidate pairs.

    ``sketch`` maps a string to a few named numeric values.
    ``least_loss`` returns a lower bound on the loss (``1 - similarity``) from two sketches.
    ``within`` checks whether the original strings are within a given loss, faster than scoring them.
    ``least_losses`` is the vectorized ``least_loss``, using NumPy broadcasting over arrays of sketches.
    """

    sketch: Callable[[str], Sketch]
    least_loss: Callable[[Sketch, Sketch], str]
    within: Callable[[str, str, float], str] | None = None
    least_losses: Callable[[Sketches, Sketches], np.ndarray] | None = None


def dice_bound(tokenize: Callable[[str], str]) -> SimilarityBound:
    """Build a bound for any similarity that is at most the Dice coefficient of the arrays from ``tokenize``.

    Tokens are split across two masks by hash. With a single mask, unrelated long strings would share most bits.
    """
    mask_predicates = {"low": "h < 0", "high": "h >= 0"}

    def build_sketch(text: str) -> Sketch:
        hashes = f"transform({tokenize(text)}, t -> hash(t))"
        masks = {
            name: _build_bitmask(f"filter({hashes}, h -> {predicate})")
            for name, predicate in mask_predicates.items()
        }
        return masks | {"size": _token_count(f"size({tokenize(text)})")}

    def max_overlap_sql(x: Sketch, y: Sketch) -> str:
        return " - ".join(
            [
                x["size"],
                *[f"bit_count({x[name]} & ~{y[name]})" for name in mask_predicates],
            ]
        )

    def loss_bound_sql(a: Sketch, b: Sketch) -> str:
        return f"1 - 2D * least({max_overlap_sql(a, b)}, {max_overlap_sql(b, a)}) / ({a['size']} + {b['size']})"

    def loss_bound_numpy(a: Sketches, b: Sketches) -> np.ndarray:
        overflow_counts = [
            x["size"] - sum(np.bitwise_count(x[name]) for name in mask_predicates)
            for x in (a, b)
        ]
        max_overlap = sum(
            np.bitwise_count(a[name] & b[name]) for name in mask_predicates
        ) + np.minimum(*overflow_counts)
        return 1 - 2 * max_overlap / (a["size"] + b["size"])

    return SimilarityBound(build_sketch, loss_bound_sql, least_losses=loss_bound_numpy)


def _build_bitmask(token_codes: str) -> str:
    """Return SQL that builds a bitmask from token codes by linear probing.

    Adding a bit to the mask carries up to the first free bit. Overflow past the top bit is dropped.
    """
    updated_mask = f"(mask | (mask + shiftleft(1L, pmod(home, {MASK_BITS})))) & {2**MASK_BITS - 1}L"
    return f"aggregate({token_codes}, 0L, (mask, home) -> {updated_mask})"


def _max_shared_tokens(a: Sketch, b: Sketch, mask_name: str = "mask") -> str:
    """Return SQL for an upper bound on shared tokens. Each bit set in only one mask implies an unshared token."""
    return f"least({', '.join(f'{x['size']} - bit_count({x[mask_name]} & ~{y[mask_name]})' for x, y in ((a, b), (b, a)))})"


def _token_count(count_expr: str) -> str:
    """Return SQL for the token count as a double, which avoids overflow checks in the join.

    An empty string counts as one token so that two empty strings match.
    """
    return f"double(greatest({count_expr}, 1))"


def _character_sketch(text: str) -> dict[str, str]:
    return {
        "mask": _build_bitmask(
            character_codes_sql(text, CHARACTER_BIT_LAYOUT, MASK_BITS)
        ),
        "size": _token_count(f"length({text})"),
    }


def _dice_loss_bound(a: Sketch, b: Sketch) -> str:
    return f"1 - 2D * {_max_shared_tokens(a, b)} / ({a['size']} + {b['size']})"


def _edit_loss_bound(a: Sketch, b: Sketch) -> str:
    """Return SQL for a lower bound on edit loss. Each unshared character of the longer string costs one edit."""
    return f"1 - {_max_shared_tokens(a, b)} / greatest({a['size']}, {b['size']})"


def _within_edit_distance(a: str, b: str, loss: float) -> str:
    """Return SQL that checks the edit loss is at most ``loss``. The threshold lets ``levenshtein`` exit early."""
    return (
        f"levenshtein({a}, {b}, int(greatest(length({a}), length({b})) * {loss}D)) >= 0"
    )


def _jaro_winkler_sketch(text: str) -> Sketch:
    """Build a Jaro-Winkler sketch, packing the prefix into one integer at 16 bits per character, low bits first.

    The bound is evaluated for every pair in the table, so per-string values are precomputed here. The product
    of two ``overflow`` values is at least the smaller of the two counts of characters that overflowed the mask.
    """
    char_sketch = _character_sketch(text)
    prefix_codes = [
        f"(ascii(substr({text}, {i + 1}, 1)) & 32767) * {2 ** (16 * i)}L"
        for i in range(BONUS_CHARACTERS)
    ]
    overflow = f"sqrt({char_sketch['size']} - bit_count({char_sketch['mask']}))"
    return {
        "mask": char_sketch["mask"],
        "overflow": overflow,
        "inverse": f"1 / {char_sketch['size']}",
        "beginning": " | ".join(prefix_codes),
    }


def _jaro_winkler_loss_bound(a: Sketch, b: Sketch) -> str:
    """Return SQL for a lower bound on Jaro-Winkler loss.

    In the best case all ``m`` shared characters match without transpositions and the prefix bonus applies. The loss
    is then ``(2 - m / |a| - m / |b|) / 3``, reduced by a tenth per common prefix character. The prefix length is
    computed without branching, from the trailing zeros of the XOR of the packed prefixes.
    """
    prefix_xor = f"({a['beginning']} ^ {b['beginning']})"
    prefix_length = f"shiftright(bit_count(~{prefix_xor} & ({prefix_xor} - 1)), 4)"
    max_overlap = (
        f"bit_count({a['mask']} & {b['mask']}) + {a['overflow']} * {b['overflow']}"
    )
    return f"(2 - ({max_overlap}) * ({a['inverse']} + {b['inverse']})) * ({1 / 3}D - {BONUS_SHARE / 3}D * {prefix_length})"


def _jaro_winkler_loss_bound_numpy(a: Sketches, b: Sketches) -> np.ndarray:
    prefix_xor = a["beginning"] ^ b["beginning"]
    # Each character uses 15 of its 16 bits, so counting the lowest set bit with the trailing zeros gives the same result.
    prefix_length = np.bitwise_count(prefix_xor ^ (prefix_xor - 1)) >> 4
    max_overlap = (
        np.bitwise_count(a["mask"] & b["mask"]) + a["overflow"] * b["overflow"]
    )
    return (2 - max_overlap * (a["inverse"] + b["inverse"])) * (
        1 / 3 - np.float32(BONUS_SHARE / 3) * prefix_length
    )


def _token_set_sketch(text: str) -> Sketch:
    """Build a token-set sketch.

    Each word sets one bit in ``words``. In ``spans`` it sets one bit per character, plus one for its separator.
    """
    words = distinct_words_sql(text)
    return _character_sketch(f"array_join({words}, ' ')") | {
        "words": f"aggregate({words}, 0L, (mask, word) -> mask | shiftleft(1L, int(xxhash64(word) & 63)))",
        "spans": _build_bitmask(
            f"flatten(transform({words}, word -> array_repeat(hash(word), length(word) + 1)))"
        ),
    }


def _token_set_loss_bound(a: Sketch, b: Sketch) -> str:
    """Return SQL for a lower bound on token-set loss.

    In the best case the shared characters form a common subsequence, or every potentially shared word matches.
    """
    word_overlap = f"greatest({_max_shared_tokens(a, b, 'spans')}, 0)"
    min_size = f"least({a['size']}, {b['size']})"
    word_loss = f"if({a['words']} & {b['words']} = 0, 1, 2D * {min_size} / ({word_overlap} + {min_size}) - 1)"
    return f"least({_dice_loss_bound(a, b)}, {word_loss})"


def _token_set_loss_bound_numpy(a: Sketches, b: Sketches) -> np.ndarray:
    def max_overlap(mask_name: str) -> np.ndarray:
        overflow_counts = [x["size"] - np.bitwise_count(x[mask_name]) for x in (a, b)]
        return np.bitwise_count(a[mask_name] & b[mask_name]) + np.minimum(
            *overflow_counts
        )

    word_overlap = np.maximum(max_overlap("spans"), 0) * (a["words"] & b["words"] != 0)
    word_ratio = word_overlap / (word_overlap + np.minimum(a["size"], b["size"]))
    return 1 - 2 * np.maximum(max_overlap("mask") / (a["size"] + b["size"]), word_ratio)


EDIT_BOUND = SimilarityBound(_character_sketch, _edit_loss_bound, _within_edit_distance)
JARO_WINKLER_BOUND = SimilarityBound(
    _jaro_winkler_sketch,
    _jaro_winkler_loss_bound,
    least_losses=_jaro_winkler_loss_bound_numpy,
)
TOKEN_SET_BOUND = SimilarityBound(
    _token_set_sketch, _token_set_loss_bound, least_losses=_token_set_loss_bound_numpy
)
