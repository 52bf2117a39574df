"""SQL expressions for similarity join keys. Similar strings are guaranteed to share at least one key."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from twinsift.functions.text import character_codes_sql, distinct_words_sql

# Named expressions that are added as columns in order. Any may be a generator, and the last is the join key.
KeyExpressions = Mapping[str, str]

# Segments are as long as the edit budget permits, up to this size. The cap leaves out the end of a string,
# where names and addresses have their most common words.
MAX_SEGMENT_LENGTH = 5
# Above this loss, a string needs so many segments that maximum-length ones would include those common words.
LONG_SEGMENT_LOSS = 0.125
# Below this loss, no string of a supported length allows even one edit, so only exact matches pass.
EXACT_MATCH_LOSS = 1e-8
# A multiset needing more partitions than this has too few distinct tokens in each, so it is keyed by length bucket only.
MAX_PARTS = 16
# Characters by descending frequency in English. Round-robin assignment in this order balances the partitions.
CHARACTERS_BY_FREQUENCY = " etaoinsrhldcumfpgwybvkxjqz0123456789"


@dataclass(frozen=True)
class JoinKeys:
    """Builders for the probe keys (``sought``) and index keys (``held``) of a similarity join.

    If two strings are within a given loss (``1 - similarity``), a probe key of one equals an index key of the other.
    Both builders take a string expression and that loss, and return key expressions such as
    ``{"_key": "explode(...)"}``.

    Above ``max_loss`` the keys no longer prune effectively. Up to ``rare_loss`` they are selective enough to join
    a whole table on. If ``longer_seeks`` is set, probing with a string finds all similar strings of equal or
    shorter length.
    """

    sought: Callable[[str, float], KeyExpressions]
    held: Callable[[str, float], KeyExpressions]
    max_loss: float
    rare_loss: float
    longer_seeks: bool = False


def dice_join_keys(tokenize: Callable[[str], str]) -> JoinKeys:
    """Build join keys for any similarity bounded above by the Dice coefficient of the arrays from ``tokenize``."""

    def build_key_exprs(text: str, loss: float, bands: int) -> KeyExpressions:
        multiset = f"sort_array(transform({tokenize(text)}, token -> hash(token)))"
        return {
            "_bag": f"explode(array({multiset}))",
            "_key": f"explode({_multiset_partition_keys('_bag', loss, bands)})",
        }

    return JoinKeys(
        partial(build_key_exprs, bands=1),
        partial(build_key_exprs, bands=2),
        max_loss=0.13,
        rare_loss=0.06,
    )


def _probe_segment_keys(text: str, loss: float) -> KeyExpressions:
    """Build edit distance probe keys (Li et al. 2011) from a segment, its position bucket and a length bucket.

    The longer string allows ``k`` edits and probes with its first ``k + 1`` segments. For some ``i``, segment ``i``
    is unchanged and has just ``i`` edits before it. In the other string it is shifted at most ``i`` positions left
    or ``min(i, k - i)`` positions right. Position and length buckets widen with that tolerance, so each segment
    probes one or two of each, and the number of keys is linear in the string length.
    """
    if loss < EXACT_MATCH_LOSS:
        return {"_key": f"xxhash64({text})"}
    size = _segment_size(loss)
    min_start = f"_number * {size - 1}D"
    max_start = f"_number * {size}D + least(_number, double(_edits) - _number)"
    return {
        "_edits": f"int(length({text}) * {loss}D)",
        "_bands": f"sequence({_length_bucket(f'length({text}) - _edits', loss)}, {_length_bucket(f'length({text})', loss)})",
        "(_number, _place)": f"posexplode(sequence(1, _edits * {size} + 1, {size}))",
        "_segment": f"xxhash64(substr({text}, _place, {size}))",
        "_zone": f"explode(sequence({_position_bucket(min_start, size)}, {_position_bucket(max_start, size)}))",
        "_band": "explode(_bands)",
        "_key": "xxhash64(_segment, _zone, _band)",
    }


def _index_segment_keys(text: str, loss: float) -> KeyExpressions:
    """Build index keys for every segment that a longer string may probe for.

    A segment truncated by the end of the string only matches the end of another string.
    """
    if loss < EXACT_MATCH_LOSS:
        return {"_key": f"xxhash64({text})"}
    size = _segment_size(loss)
    max_edits = f"int(length({text}) * {loss / (1 - loss)}D)"
    return {
        "_band": _length_bucket(f"length({text})", loss),
        "_place": f"explode(sequence(1, least(greatest(length({text}), 1), {max_edits} * {size} + 1)))",
        "_key": f"xxhash64(xxhash64(substr({text}, _place, {size})), {_position_bucket('_place - 1D', size)}, _band)",
    }


def _segment_size(loss: float) -> int:
    """Return a segment length short enough that the last required segment starts within the string."""
    return min(MAX_SEGMENT_LENGTH - (loss > LONG_SEGMENT_LOSS), int(0.92 / loss))


def _position_bucket(start: str, size: int) -> str:
    return f"floor(log1p({start}) * {1 / math.log((size + 1) / (size - 1))}D)"


def _length_bucket(length: str, loss: float) -> str:
    return f"floor(log1p({length}) * {-1 / math.log1p(-loss)}D)"


def _multiset_partition_keys(multiset: str, loss: float, bands: int) -> str:
    """Build keys for a sorted integer multiset (Arasu et al. 2006) from a length bucket and each partition's tokens.

    Tokens are partitioned by residue class. Two multisets within a given Dice loss differ in at most ``k`` tokens,
    where ``k`` follows from the length bucket of the larger one, so at least one of ``k + 1`` partitions is
    identical. The smaller multiset falls in the same bucket or the one below.
    """
    bucket_width = math.log((1 + loss) / (1 - loss))
    length_bucket = f"floor(ln(greatest(size({multiset}), 1)) / {bucket_width}D)"
    num_partitions = (
        f"int(floor(exp((band + 1) * {bucket_width}D) + 1e-6) * {2 * loss}D) + 1"
    )
    partition_keys = f"transform(sequence(0, n - 1), part -> xxhash64(band, part, filter({multiset}, t -> pmod(t, n) = part)))"
    bucket_keys = f"transform(array({num_partitions}), n -> if(n <= {MAX_PARTS}, {partition_keys}, array(band)))[0]"
    return f"flatten(transform(sequence({length_bucket}, {length_bucket} + {bands - 1}), band -> {bucket_keys}))"


def _token_set_keys(text: str, loss: float, seeking: bool) -> KeyExpressions:
    """Build token-set ratio keys: probe keys if ``seeking`` is true, otherwise index keys.

    A pair can match through shared words, or through a common subsequence and therefore shared characters.
    In the first case, unshared words can only take up a limited length, so at least one word starting within
    that length is shared. This is a prefix filter with words weighted by length.
    """
    joined_words = "array_join(_words, ' ')"
    prefix = (
        f"left({joined_words}, int(length({joined_words}) * {2 * loss / (1 + loss)}D))"
    )
    words = (
        f"slice(_words, 1, regexp_count({prefix}, ' ') + 1)" if seeking else "_words"
    )
    partition_keys = _multiset_partition_keys("_bag", loss, bands=1 if seeking else 2)
    return {
        "_words": distinct_words_sql(text),
        "_bag": f"explode(array(sort_array({character_codes_sql(joined_words, CHARACTERS_BY_FREQUENCY)})))",
        "_key": f"explode(transform({words}, word -> xxhash64(word)) || {partition_keys})",
    }


EDIT_JOIN_KEYS = JoinKeys(
    _probe_segment_keys,
    _index_segment_keys,
    max_loss=0.45,
    rare_loss=0.1,
    longer_seeks=True,
)
TOKEN_SET_JOIN_KEYS = JoinKeys(
    partial(_token_set_keys, seeking=True),
    partial(_token_set_keys, seeking=False),
    max_loss=0.13,
    rare_loss=0.06,
)
