from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    mutate_text,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_by_key, collect_rows, run_sql
from twinsift.llm import queries, signature_tree
from twinsift.llm.jaccard_join import cluster_near_duplicates, similar_pairs
from twinsift.llm.queries_sql import NEAR_DUPLICATE_CLASSES_SQL
from twinsift.llm.shingle_blocks import ShingleConfig, build_blocks
from twinsift.llm.signature_tree import SignatureTreeSearch

THRESHOLDS = st.sampled_from(
    [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
# Similarities fall on both sides of the threshold, so connected components form chains rather than cliques.
NEAR_DUPLICATE_TEXTS = [
    mutate_text(generate_text(60 + 50 * (n % 3), n % 3), 1 + n % 5, n)
    for n in range(150)
]


def reference_jaccard_pairs(texts, shingle_size, threshold):
    sets = [
        set(zip(*[text.split()[start:] for start in range(shingle_size)]))
        for text in texts
    ]
    pairs = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
    }
    return {
        pair: similarity
        for pair, similarity in pairs.items()
        if similarity >= threshold
    }


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=40),
    THRESHOLDS,
    st.booleans(),
)
def test_tree_search_matches_brute_force(sets, threshold, is_bipartite):
    split = len(sets) // 2 * is_bipartite
    search = SignatureTreeSearch(
        [np.array(sorted(tokens), np.uint64) for tokens in sets], threshold, split
    )
    assert sorted(
        (min(a, b), max(a, b), overlap) for a, b, overlap in search.pairs()
    ) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        and (not split or a < split <= b)
    ]


def test_bitmap_collisions_cause_no_false_negatives(monkeypatch):
    monkeypatch.setattr(signature_tree, "BITS_PER_TOKEN", 1)
    config = ShingleConfig(3, Fraction(4, 5))
    actual = SignatureTreeSearch(
        [config.shingles(text.encode()) for text in NEAR_DUPLICATE_TEXTS],
        config.threshold,
        0,
    ).pairs()
    assert {(min(a, b), max(a, b)) for a, b, _ in actual} == set(
        reference_jaccard_pairs(NEAR_DUPLICATE_TEXTS, 3, 0.8)
    )


def test_node_bounds_prune_most_pairs():
    config = ShingleConfig(3, Fraction(9, 10))
    sets = [
        config.shingles(mutate_text(generate_text(200, n // 2), 1, n).encode())
        for n in range(500)
    ]
    search = SignatureTreeSearch(sets, config.threshold, 0)
    assert len(list(search.pairs())) == 250
    assert search.compared < 500 * 499 / 2 / 10


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 400), st.floats(0, 1), THRESHOLDS, st.integers())
def test_sets_at_threshold_share_blocking_keys(overlap, left_fraction, threshold, seed):
    num_differences = int(overlap / threshold) - overlap
    words = [f"{seed}.{i}".encode() for i in range(overlap + num_differences)]
    num_left_only = int(left_fraction * num_differences)
    texts = [
        b" ".join(words[: overlap + num_left_only]),
        b" ".join(words[num_left_only:]),
    ]
    left, right = map(ShingleConfig(1, threshold).describe, texts)
    assert len(np.intersect1d(left[2], right[2])) >= 2


def test_boilerplate_does_not_create_large_blocks(spark):
    texts = [
        f"{generate_text(100, n)} {generate_text(50, 'boilerplate')}"
        for n in range(1000)
    ]
    assert (
        build_blocks(
            make_documents_df(spark, texts), ShingleConfig(5, Fraction(4, 5))
        ).members.count()
        < 50
    )


def test_job_matches_sql(spark, corpus_dir):
    actual_df = queries.near_duplicates(spark, corpus_dir)
    assert_same_table(
        actual_df.toArrow(), run_sql(NEAR_DUPLICATE_CLASSES_SQL, corpus_dir)
    )


def test_slicing_blocks_preserves_connected_components(spark):
    components = brute_force.find_component_roots_and_depths(
        reference_jaccard_pairs(NEAR_DUPLICATE_TEXTS, 3, 0.85)
    )
    actual_df = cluster_near_duplicates(
        make_documents_df(spark, NEAR_DUPLICATE_TEXTS), 3, 0.85, sets_per_slice=3
    )
    assert collect_by_key(actual_df, "doc_id", "component_id") == {
        n: components.get(n, [n])[0] for n in range(len(NEAR_DUPLICATE_TEXTS))
    }


def test_similar_pairs_use_one_representative_for_exact_duplicates(spark):
    pairs_df, members_df = similar_pairs(
        make_documents_df(
            spark, [*NEAR_DUPLICATE_TEXTS, NEAR_DUPLICATE_TEXTS[0], None]
        ),
        sets_per_slice=16,
    )
    assert collect_by_key(pairs_df, ("doc1_id", "doc2_id"), "jaccard") == pytest.approx(
        reference_jaccard_pairs(NEAR_DUPLICATE_TEXTS, 5, 0.8)
    )
    assert collect_by_key(members_df, "doc_id", "representative_id") == {
        n: n % 150 for n in range(151)
    }


def test_handles_null_ids_duplicates_ties_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (None, "alone"),
        (1, "A b"),
        (1, "A b"),
        (1, "other"),
        (2, None),
        (3, " "),
    ]
    actual = collect_rows(
        cluster_near_duplicates(
            with_conflicting_columns(make_documents_df(spark, rows), "component_id")
        )
    )
    expected = [
        (1, 2, False),
        (None, 1, True),
        (1, 2, True),
        (1, 2, True),
        (1, 1, True),
        (2, 1, True),
        (3, 1, True),
    ]
    columns = ["doc_id", "text", "component_id", "component_size", "is_representative"]
    assert Counter(tuple(map(row.get, columns)) for row in actual) == Counter(
        map(tuple.__add__, rows, expected)
    )
    assert_conflicting_columns_preserved(actual, "component_id")


def test_empty_table(spark):
    assert (
        cluster_near_duplicates(make_documents_df(spark, []))
        .select("component_id")
        .collect()
        == []
    )


def test_job_matches_brute_force(spark, documents, corpus_dir):
    words_by_doc = {
        row["doc_id"]: (row["text"] or "").encode().lower().split() for row in documents
    }
    sets = {
        n: {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        for n, words in words_by_doc.items()
    }
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sets, 2)}
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= 90 * (len(sets[a]) + len(sets[b]) - n)
    ]
    components = brute_force.find_component_roots_and_depths(edges)
    actual = queries.near_duplicates(spark, corpus_dir).collect()
    assert edges and {row[:3] for row in actual} == {
        (n, len(sets[n]), components.get(n, [n])[0]) for n in sets
    }
