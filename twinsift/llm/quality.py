"""Quality filtering: reject documents whose character or common-word distribution is atypical for their language.

The first pass over the corpus builds a profile for each language. The second computes the Jensen-Shannon
distance between each document's two histograms and that profile. Short texts have noisy histograms, so each
check has a minimum length, and its threshold is raised by the expected sampling divergence at that length.
"""

import json
import math
import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    percentile,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from twinsift.llm.frames import (
    left_join_as_struct,
    unique_column_name,
    text_bytes,
    use_small_batches,
    with_computed_columns,
)
from twinsift.llm.windows import window_hashes, word_hashes
from twinsift.operators.ordering import get_top_n_per_group
from twinsift.workspace import store

WHITE_SPACE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
REPEAT_WINDOW = 8
# Character classes, defined by Unicode general category. All other characters fall into one extra class.
CLASS_CATEGORIES = ("Ll", ("Lu", "Lt"), ("L", "M"), "N", "Z", "P", "S")
N_CLASSES = len(CLASS_CATEGORIES) + 1
# Shares are quantized to thousandths, so computing their exact median needs only a small aggregate.
SHARE_STEPS = 1000
# A task flushes its partial counts once it has buffered this many distinct words.
WORDS_PER_FLUSH = 300_000

COUNTS_SCHEMA = "lang string, word binary, char_class int, share int, count bigint"
QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, char_distance double, word_distance double, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances are square roots of the divergence in bits and range from 0 to 1.

    The range of the word distance depends on the share of the language covered by its common words. Its
    threshold is therefore relative: a fraction of the distance from the profile to a text with no common words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.16
    max_relative_word_distance: float = 0.55
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 50
    common_words: int = 24
    min_profile_documents: int = 10

    def fails_base(self, n_words: int, n_repeat_words: int) -> bool:
        """Return whether a text is too short or too repetitive, regardless of language."""
        return (
            n_words < self.min_words
            or 100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Add quality metrics computed over each full ``text``, and the ``kept`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in repeated 8-word windows. A text is rejected if ``base_failed`` is true,
    or if its ``char_distance`` or ``word_distance`` exceeds the threshold.

    ``profiles`` defaults to :func:`build_language_profiles` of the input. A text whose ``lang`` has no profile is
    compared with the pooled profile on characters only; a null ``lang`` is treated as its own language. If a text
    is too short to compare, the distance is null and that check is skipped. Null and empty texts fail the base
    rules. Duplicate rows get the same result and do not affect other rows. Existing columns with the output names
    are overwritten, and empty input gives empty output.
    """
    profiles = build_language_profiles(docs, rules) if profiles is None else profiles
    profile_json = to_json(
        struct("pooled", "char_shares", "words", "word_shares")
    ).alias("profile")
    profile_col = unique_column_name(docs, "profile")
    pooled_profile = profiles.filter("pooled").agg(F.max(profile_json)).first()[0]
    lang_profiles = profiles.filter("NOT pooled").select("lang", profile_json)
    docs_with_profile = left_join_as_struct(
        docs, lang_profiles, {"lang": col("lang").cast("string")}, profile_col
    )
    return with_computed_columns(
        docs_with_profile,
        _QualityEvaluator(rules, pooled_profile),
        QUALITY_SCHEMA,
        text_bytes(),
        f"{profile_col}.profile",
    ).drop(profile_col)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    evaluated = evaluate_quality(
        docs.select("text", "lang", struct("*").alias("row")), rules
    )
    return evaluated.filter("kept").select("row.*")


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build the expected histograms for each ``lang`` with enough distinct texts that pass the base rules.

    ``char_shares`` holds the median share of each character class, which is robust to a minority of junk texts.
    ``words`` holds the most frequent alphabetic words, with ties broken by byte order, and ``word_shares`` their
    shares of all words. An extra ``pooled`` row has the character shares across all languages, and no words.
    """
    use_small_batches(docs.sparkSession)
    partial_counts = _distinct_texts(docs).mapInArrow(
        partial(_count_batches, rules=rules), COUNTS_SCHEMA
    )
    counts = store(
        partial_counts.groupBy("lang", "word", "char_class", "share").agg(
            F.sum("count").alias("count")
        ),
        "counts",
    )

    share_counts = counts.filter("word IS NULL")
    median = (percentile("share", 0.5, col("count")) / SHARE_STEPS).alias("median")
    medians = share_counts.groupBy("lang", "char_class").agg(
        median, F.sum("count").alias("documents")
    )
    word_counts = counts.filter("word IS NOT NULL").select(
        "lang", col("word").cast("string"), "count"
    )
    alphabetic_words = word_counts.filter(col("word").rlike(r"\A[\p{L}\p{M}]{1,30}\z"))
    top_words = get_top_n_per_group(
        alphabetic_words, ["lang"], [desc("count"), "word"], rules.common_words, "rank"
    )
    stats = medians.selectExpr(
        "lang", "struct(char_class, median) AS char_share", "documents"
    )
    for word_stats in (
        top_words.selectExpr("lang", "struct(rank, word, count) AS common"),
        word_counts.select("lang", "count"),
    ):
        stats = stats.unionByName(word_stats, allowMissingColumns=True)

    lang_stats = stats.groupBy("lang").agg(
        sort_array(collect_list("char_share"))["median"].alias("char_shares"),
        sort_array(collect_list("common")).alias("common"),
        F.sum("count").alias("total"),
        F.max("documents").alias("documents"),
    )
    profiles = lang_stats.filter(
        col("documents") >= rules.min_profile_documents
    ).selectExpr(
        "lang",
        "char_shares",
        "common.word AS words",
        "transform(common.count, n -> n / total) AS word_shares",
    )
    char_shares = expr(
        "sort_array(collect_list(struct(char_class, median))).median AS char_shares"
    )
    pooled_profile = (
        share_counts.groupBy("char_class")
        .agg(median)
        .agg(char_shares)
        .withColumn("pooled", lit(True))
    )
    return store(
        profiles.withColumn("pooled", lit(False)).unionByName(
            pooled_profile, allowMissingColumns=True
        ),
        "profiles",
    )


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Return the Jensen-Shannon distance between two non-empty histograms."""
    distributions = np.array([p / p.sum(), q / q.sum()])
    ratios = np.divide(
        2 * distributions,
        distributions.sum(axis=0),
        out=np.ones_like(distributions),
        where=distributions > 0,
    )
    return math.sqrt(max((distributions * np.log2(ratios)).sum() / 2, 0))


def count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a window that occurs more than once. Windows are compared by 64-bit hash."""
    hashes = window_hashes(word_hashes(words), REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


class _CharacterClassCounter:
    """Counts a text's characters by class, caching the class of each code point."""

    def __init__(self):
        self.known = np.full(sys.maxunicode + 1, -1, np.int8)

    def histogram(self, text: bytes) -> np.ndarray:
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        classes = self.known.take(code_points)
        if (classes < 0).any():
            for code_point in np.unique(code_points[classes < 0]):
                category = (
                    "Z"
                    if chr(code_point).isspace()
                    else unicodedata.category(chr(code_point))
                )
                self.known[code_point] = [
                    *map(category.startswith, CLASS_CATEGORIES),
                    True,
                ].index(True)
            classes = self.known.take(code_points)
        return np.bincount(classes, minlength=N_CLASSES)


class _QualityEvaluator:
    """Computes the ``QUALITY_SCHEMA`` fields for one text, given its language profile as JSON."""

    def __init__(self, rules: QualityRules, pooled_profile: str | None):
        self.rules = rules
        self.pooled_profile = pooled_profile
        self.classes = _CharacterClassCounter()

    def __call__(self, text: bytes, profile_json: str | None) -> tuple:
        words = text.split()
        char_counts = self.classes.histogram(text)
        lines = [line for line in text.split(b"\n") if line.strip()]
        word_chars = int(char_counts.sum()) - _count_characters(WHITE_SPACE, text)
        n_repeat_words = count_repeated_words(words)
        base_failed = self.rules.fails_base(len(words), n_repeat_words)
        metrics = (
            len(words),
            word_chars,
            _count_characters(SYMBOLS, text),
            len(lines) - len(set(lines)),
            n_repeat_words,
            base_failed,
        )
        profile_json = profile_json or self.pooled_profile
        if profile_json is None:
            return *metrics, None, None, not base_failed

        rules = self.rules
        profile = json.loads(profile_json)
        if profile["pooled"]:
            observed = _merge_caseless_letters(char_counts)
            expected = _merge_caseless_letters(profile["char_shares"])
            distance = _profile_distance(observed, expected, rules.min_chars_to_compare)
            rejected = base_failed or _exceeds_distance_limit(
                distance, rules.max_char_distance, len(observed), len(words)
            )
            return *metrics, distance, None, not rejected

        term_frequencies = Counter(text.lower().split())
        common_word_counts = [
            term_frequencies[word.encode()] for word in profile["words"]
        ]
        word_counts = np.array(
            [*common_word_counts, len(words) - sum(common_word_counts)]
        )
        word_shares = [*profile["word_shares"], max(1 - sum(profile["word_shares"]), 0)]
        char_distance = _profile_distance(
            char_counts, profile["char_shares"], rules.min_chars_to_compare
        )
        word_distance = _profile_distance(
            word_counts, word_shares, rules.min_words_to_compare
        )
        no_common_words_distance = jensen_shannon_distance(
            np.array([0, 1]), np.array([sum(word_shares[:-1]), word_shares[-1]])
        )
        rejected = (
            base_failed
            or _exceeds_distance_limit(
                char_distance, rules.max_char_distance, len(char_counts), len(words)
            )
            or _exceeds_distance_limit(
                word_distance,
                rules.max_relative_word_distance * no_common_words_distance,
                len(word_counts),
                len(words),
            )
        )
        return *metrics, char_distance, word_distance, not rejected


def _merge_caseless_letters(histogram: np.ndarray | list[float]) -> np.ndarray:
    """Count caseless letters as lowercase, so that no language is rejected because of its script."""
    lower, upper, caseless, *others = histogram
    return np.array([lower + caseless, upper, *others])


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate texts within each language, grouping only the hashes and the texts that share a hash."""
    texts = docs.select(col("lang").cast("string"), text_bytes().alias("text"))
    hashed = texts.withColumn("digest", xxhash64("lang", "text"))
    duplicate_digests = store(
        hashed.groupBy("digest").count().filter("count > 1").select("digest"),
        "repeated",
    )
    unique_texts, duplicate_texts = [
        hashed.join(duplicate_digests, "digest", how).drop("digest")
        for how in ("left_anti", "left_semi")
    ]
    return unique_texts.union(duplicate_texts.distinct())


def _profile_distance(
    counts: np.ndarray, shares: list[float], min_length: int
) -> float | None:
    comparable = counts.sum() >= max(min_length, 1) and any(shares)
    return jensen_shannon_distance(counts, np.array(shares)) if comparable else None


def _exceeds_distance_limit(
    distance: float | None, limit: float, n_bins: int, n_words: int
) -> bool:
    """Return whether a distance exceeds the limit, allowing for the expected sampling divergence at ``n_words``."""
    sampling_divergence = (n_bins - 1) / (8 * max(n_words, 1) * math.log(2))
    return distance is not None and distance**2 > limit**2 + sampling_divergence


def _count_characters(characters: bytes, text: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _count_batches(
    batches: Iterable[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate texts by language into ``COUNTS_SCHEMA``: word counts, and document counts by class and share."""
    class_counter = _CharacterClassCounter()
    word_counts = defaultdict(Counter)
    share_counts = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(*batch.to_pydict().values()):
            words = text.split()
            if words and not rules.fails_base(len(words), count_repeated_words(words)):
                histogram = class_counter.histogram(text)
                share_counts[lang].update(
                    enumerate((histogram * SHARE_STEPS // histogram.sum()).tolist())
                )
                word_counts[lang].update(text.lower().split())
        if sum(map(len, word_counts.values())) >= WORDS_PER_FLUSH:
            yield from _flush_counts(word_counts, share_counts)
    yield from _flush_counts(word_counts, share_counts)


def _flush_counts(
    word_counts: dict[str, Counter], share_counts: dict[str, Counter]
) -> Iterator[pa.RecordBatch]:
    for lang in list(word_counts):
        word_counter = word_counts.pop(lang)
        share_counter = share_counts.pop(lang)
        yield _build_counts_batch(
            lang, list(word_counter), [(None, None)] * len(word_counter), word_counter
        )
        yield _build_counts_batch(
            lang, [None] * len(share_counter), list(share_counter), share_counter
        )


def _build_counts_batch(
    lang: str | None, words: list, shares: list[tuple], counter: Counter
) -> pa.RecordBatch:
    columns = {
        "lang": pa.repeat(pa.scalar(lang, pa.string()), len(counter)),
        "word": pa.array(words, pa.binary()),
        "char_class": pa.array([char_class for char_class, _ in shares], pa.int32()),
        "share": pa.array([share for _, share in shares], pa.int32()),
        "count": pa.array(list(counter.values()), pa.int64()),
    }
    return pa.record_batch(columns)
