"""Test the vectorized similarity functions against their reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from twinsift.functions.similarity import JARO_WINKLER, LEVENSHTEIN, TOKEN_SET
from twinsift.functions.vectorized import JaroWinklerTextArray, TokenSetTextArray
from twinsift.session import create_small_dataframe

SIMILARITY_IMPLEMENTATIONS = [
    (JaroWinklerTextArray, brute_force.jaro_winkler),
    (TokenSetTextArray, brute_force.token_set),
]
TEXTS = st.one_of(
    st.text("ab ", max_size=12),
    st.text("abcdé🥐 \t\xa0", max_size=30),
    st.text("abc ", min_size=60, max_size=70),
    st.lists(
        st.sampled_from(["ab", "abc", "mill", "road", "rd", "x" * 31, "z" * 70]),
        max_size=5,
    ).map(" ".join),
    st.text(max_size=10),
)


def assert_matches_reference(array_class, reference_func, strings):
    text_array = array_class(pa.array(strings, pa.string()))
    indices = np.arange(len(strings))
    expected = np.array([[reference_func(a, b) for b in strings] for a in strings])
    scores = text_array.similarity(
        np.repeat(indices, len(indices)), np.tile(indices, len(indices))
    )
    np.testing.assert_allclose(scores, expected.ravel(), atol=1e-14)


@pytest.mark.parametrize("kind, textbook", SIMILARITY_IMPLEMENTATIONS)
@settings(max_examples=150, deadline=None, database=None)
@given(strings=st.lists(TEXTS, min_size=1, max_size=7, unique=True))
def test_scores_match_reference(kind, textbook, strings):
    assert_matches_reference(kind, textbook, strings)


@pytest.mark.parametrize("kind, textbook", SIMILARITY_IMPLEMENTATIONS)
def test_large_alphabets(kind, textbook):
    strings = [
        "".join(chr(0x4E00 + start + offset) for offset in range(20))
        for start in range(0, 400, 13)
    ]
    assert_matches_reference(kind, textbook, strings)


@pytest.mark.parametrize("kind, textbook", SIMILARITY_IMPLEMENTATIONS)
def test_string_lengths_near_64_bit_word_boundaries(kind, textbook):
    strings = [
        ("abcde fg" * 20)[:length] + suffix
        for length in (61, 62, 63, 64, 127)
        for suffix in ("a", "z")
    ]
    assert_matches_reference(kind, textbook, strings)


@pytest.mark.parametrize(
    "a, b, expected",
    [
        ("martha", "marhta", (0.666667, 0.961111, 0.833333)),
        ("dwayne", "duane", (0.666667, 0.84, 0.727273)),
        ("dixon", "dicksonx", (0.5, 0.813333, 0.615385)),
        ("abc", "xyz", (0, 0, 0)),
        ("ab", "ab", (1, 1, 1)),
        ("new york mets", "new york yankees", (0.6875, 0.906731, 0.761905)),
        ("fuzzy was a bear", "fuzzy fuzzy was a bear", (0.727273, 0.907955, 1)),
        ("a b", "c d", (0.333333, 0.555556, 0.333333)),
        ("café", "cafe", (0.75, 0.883333, 0.75)),
        ("", "", (1, 1, 0)),
        ("", "a", (0, 0, 0)),
        (None, "a", (None, None, None)),
    ],
)
def test_known_values(spark, a, b, expected):
    pair_df = create_small_dataframe(spark, [(a, b)], "a string, b string")
    scores_df = pair_df.select(
        [
            measure.compare(pair_df.a, pair_df.b)
            for measure in (LEVENSHTEIN, JARO_WINKLER, TOKEN_SET)
        ]
    )
    assert list(scores_df.collect()[0]) == pytest.approx(expected, abs=1e-6)
