import math
import re
import string
import unicodedata
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, read_rows, collect_rows
from twinsift.llm import queries
from twinsift.llm.quality import (
    QualityRules,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
CASELESS_TRANSLATION = {
    ord(letter): 0x5D0 + i % 27
    for i, letter in enumerate(string.ascii_lowercase + "éö")
}


def reference_base_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    ]
    return [
        *counts,
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    ]


def count_character_classes(text):
    """Count characters by class: lowercase, uppercase, other letter, number, whitespace, punctuation, symbol, other."""
    class_indices = {
        "Ll": 0,
        "Lu": 1,
        "Lt": 1,
        "L": 2,
        "M": 2,
        "N": 3,
        "Z": 4,
        "P": 5,
        "S": 6,
    }
    counts = [0] * 8
    for char, count in Counter(text).items():
        category = "Z" if char.isspace() else unicodedata.category(char)
        counts[class_indices.get(category, class_indices.get(category[0], 7))] += count
    return counts


def count_words(text):
    return Counter(WORD_PATTERN.findall(text.encode().lower().decode()))


def jensen_shannon_divergence(p_counts, q_counts):
    prob_pairs = [
        (a / sum(p_counts), b / sum(q_counts)) for a, b in zip(p_counts, q_counts)
    ]
    return (
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in prob_pairs
            for prob in pair
            if prob
        )
        / 2
    )


def reference_quality_verdicts(texts):
    """Yield each text of at least 50 words with its distances and verdict. All texts must share one language."""
    valid_texts = [text for text in set(texts) if not reference_base_metrics(text)[-1]]
    char_profile = np.median(
        [
            [1000 * count // len(text) for count in count_character_classes(text)]
            for text in valid_texts
        ],
        axis=0,
    )
    corpus_counts = count_words(" ".join(valid_texts))
    common_words = sorted(
        filter(str.isalpha, corpus_counts),
        key=lambda word: (-corpus_counts[word], word.encode()),
    )[:24]

    def build_histogram(counts):
        return [
            *[counts[word] for word in common_words],
            counts.total() - sum(counts[word] for word in common_words),
        ]

    max_divergence = jensen_shannon_divergence(
        build_histogram(Counter("-")), build_histogram(corpus_counts)
    )
    for text in texts:
        if (word_counts := count_words(text)).total() >= 50:
            char_divergence = jensen_shannon_divergence(
                count_character_classes(text), char_profile
            )
            word_divergence = jensen_shannon_divergence(
                build_histogram(word_counts), build_histogram(corpus_counts)
            )
            sampling_bias = 1 / (8 * word_counts.total() * math.log(2))
            is_outlier = (
                char_divergence > 0.16**2 + 7 * sampling_bias
                or word_divergence > 0.55**2 * max_divergence + 24 * sampling_bias
            )
            yield text, (
                char_divergence**0.5,
                word_divergence**0.5,
                not is_outlier and text in valid_texts,
            )


def test_jensen_shannon_distance_matches_known_values():
    distances = [
        jensen_shannon_distance(np.array([4, 0]), np.array(other))
        for other in ([1, 0], [0, 9], [1, 1])
    ]
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_base_metrics_match_reference(spark, documents, corpus_dir):
    actual = collect_by_key(queries.quality_verdicts(spark, corpus_dir), "doc_id")
    assert {doc_id: list(row.values())[1:7] for doc_id, row in actual.items()} == {
        row["doc_id"]: reference_base_metrics(row["text"] or "") for row in documents
    }
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())


def test_distances_and_verdicts_match_reference(spark, documents, corpus_dir):
    actual = collect_by_key(queries.quality_verdicts(spark, corpus_dir), "doc_id")
    for lang in ("en", "de", "es", "fr"):
        actual_by_text = {
            row["text"] or "": actual[row["doc_id"]]
            for row in documents
            if row["lang"] == lang
        }
        for text, expected in reference_quality_verdicts(actual_by_text):
            assert tuple(actual_by_text[text].values())[-3:] == pytest.approx(expected)


def test_duplicate_texts_do_not_affect_other_verdicts(spark):
    # The uppercase text is synthetic test data.
    texts = [
        *[generate_text(200, seed) for seed in range(20)],
        generate_text(200, 99).upper().replace("THE", "BUY"),
    ]
    baseline, with_duplicates = [
        collect_by_key(
            evaluate_quality(make_documents_df(spark, texts + texts[-1:] * n)), "doc_id"
        )
        for n in (0, 300)
    ]
    assert [row["kept"] for _, row in sorted(baseline.items())] == [True] * 20 + [False]
    assert all(with_duplicates[doc_id] == row for doc_id, row in baseline.items())


def test_verdicts_agree_with_labels(spark, generated_dir):
    actual = collect_by_key(queries.quality_verdicts(spark, generated_dir), "doc_id")
    labels = [
        label
        for label in read_rows(generated_dir, "labels")
        if not actual[label["doc_id"]]["base_failed"]
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        matches = [
            actual[label["doc_id"]]["kept"] == quality
            for label in labels
            if label["quality"] == quality
        ]
        assert len(matches) > 20 and np.mean(matches) >= min_recall


def test_each_distance_check_rejects_independently_when_applicable(spark):
    keywords = [word for word in generate_text(900, 1).split() if len(word) > 3]
    # Synthetic texts, deliberately corrupted for this test.
    cases = {
        (-1, generate_text(300, 1).upper()): (False, True, True),
        (-2, " ".join(keywords)): (False, True, True),
        (-3, " ".join(keywords[:30])): (True, True, False),
        (-4, " ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ")): (True, False, False),
        (-5, generate_text(300, 1).upper(), "rare"): (False, True, False),
        (-7, generate_text(300, 1).translate(CASELESS_TRANSLATION), "rare"): (
            True,
            True,
            False,
        ),
        (-6, generate_text(60, 1)): (True, True, True),
    }
    docs_df = make_documents_df(
        spark, [*[generate_text(300, seed) for seed in range(2, 40)], *cases]
    )
    profiles_df = build_language_profiles(docs_df)
    assert collect_by_key(profiles_df, "lang", "words")["en"][:2] == ["the", "of"]
    actual = collect_by_key(evaluate_quality(docs_df, profiles=profiles_df), "doc_id")
    for (doc_id, *_), expected in cases.items():
        row = actual[doc_id]
        assert (
            row["kept"],
            row["char_distance"] is not None,
            row["word_distance"] is not None,
        ) == expected
    assert actual[-1]["word_distance"] < 0.2 and actual[-2]["char_distance"] < 0.2


def test_word_distance_alone_rejects_foreign_and_repetitive_text_of_typical_length(
    spark,
):
    english_to_spanish = dict(
        zip("the of and to in a is".split(), "los de que al en y es".split())
    )
    # Synthetic texts, deliberately corrupted for this test.
    foreign_text = " ".join(
        english_to_spanish.get(word, word) for word in generate_text(80, 1).split()
    )
    repetitive_text = " ".join(
        word for word in generate_text(30, 1).split() for _ in range(6)
    )
    cases = [
        (-1, foreign_text),
        (-2, repetitive_text),
        (-3, generate_text(80, 1)),
        (-4, generate_text(180, 1)),
    ]
    actual = collect_rows(
        evaluate_quality(
            make_documents_df(
                spark, [*[generate_text(300, seed) for seed in range(2, 40)], *cases]
            )
        )
    )
    rejected = [row for row in actual if not row["kept"]]
    assert sorted(row["doc_id"] for row in rejected) == [-2, -1]
    assert all(
        not row["base_failed"] and row["char_distance"] < QualityRules.max_char_distance
        for row in rejected
    )


def test_word_distance_threshold_scales_with_common_word_frequency_per_language(spark):
    def make_text(seed, common_word):
        return " ".join(
            common_word if common_word and i % 20 == 0 else f"w{seed}x{i}"
            for i in range(400)
        )

    rows = [
        (seed, make_text(seed, common_word), lang)
        for seed in range(10, 30)
        for lang, common_word in [("few", "ja"), ("no", "")]
    ]
    docs_df = make_documents_df(spark, [*rows, (-1, make_text(30, ""), "few")])
    assert [
        row["doc_id"]
        for row in collect_rows(evaluate_quality(docs_df))
        if not row["kept"]
    ] == [-1]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(None, generate_text(200, seed // 2), None, None) for seed in range(20)] + [
        (1, None, None),
        (2, ""),
    ]
    actual = collect_rows(
        evaluate_quality(
            with_conflicting_columns(make_documents_df(spark, rows), "kept")
        )
    )
    outcome_counts = Counter(
        (row["doc_id"], row["kept"], row["char_distance"] is None) for row in actual
    )
    assert outcome_counts == {
        (None, True, False): 20,
        (1, False, True): 1,
        (2, False, True): 1,
    }
    assert_conflicting_columns_preserved(actual, "kept")


def test_empty_table(spark):
    assert evaluate_quality(make_documents_df(spark, [])).select("kept").collect() == []
