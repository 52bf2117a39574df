import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_table, read_rows, run_sql
from twinsift.llm import queries
from twinsift.llm.block_search import Segment, quantize, top_k_search
from twinsift.llm.queries_sql import BEST_INNER_PRODUCTS_SQL
from twinsift.session import create_small_dataframe

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"
MATRICES = arrays(
    np.int64,
    st.tuples(st.integers(1, 60), st.integers(1, 4)),
    elements=st.integers(-3, 3),
)


@settings(deadline=None, max_examples=300)
@given(MATRICES, st.integers(1, 9), st.integers(1, 6), st.sampled_from([0, 2**26 + 1]))
def test_pruning_preserves_top_k_including_ties(vectors, block_size, k, offset):
    vectors, ids = vectors + offset, np.arange(len(vectors))
    actual = Segment.of(ids, vectors, block_size).search(ids[::3], vectors[::3], k)
    expected = [
        (query_id, vec_id, -neg_score)
        for query_id in ids[::3]
        for neg_score, vec_id in sorted(
            (-int(vectors[n] @ vectors[query_id]), n) for n in ids if n != query_id
        )[:k]
    ]
    assert list(zip(*actual)) == expected


def test_prunes_most_blocks_for_shuffled_clustered_vectors():
    rng = np.random.default_rng(0)
    ids = np.arange(4000)
    cluster_ids = rng.permutation(4000) // 40
    vectors = rng.integers(-60, 60, (100, 64))[cluster_ids] + rng.integers(
        -5, 5, (4000, 64)
    )
    segment = Segment.of(ids, vectors, 8)
    query_ids, neighbor_ids, _ = segment.search(ids[:100], vectors[:100], 5)
    assert (
        len(neighbor_ids) == 500
        and (cluster_ids[query_ids] == cluster_ids[neighbor_ids]).all()
    )
    assert segment.blocks_scored <= 10 * 100


def test_job_matches_sql_and_brute_force(spark, generated_dir):
    actual = queries.best_inner_products(spark, generated_dir).toArrow()
    assert_same_table(actual, run_sql(BEST_INNER_PRODUCTS_SQL, generated_dir))
    rows = read_rows(generated_dir, "embeddings")
    expected = []
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    for query_id in sorted(n for n in vectors if n % 50 == 0):
        ranked = sorted(
            (-math.sumprod(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:5], 1)
        ]
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == expected


def test_handles_edge_case_vectors_duplicate_ids_ties_and_conflicting_columns(spark):
    valid_rows = [
        (-1, [1.0, -0.5]),
        (2, [1.0]),
        (2, [1.0]),
        (2, [3.0]),
        (3, [1.0, 0.0, 7.0]),
        (4, []),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            create_small_dataframe(spark, valid_rows + invalid_rows, EMBEDDING_SCHEMA),
            "score",
        ),
        scale=1,
    )
    actual_df = top_k_search(
        vectors_df,
        vectors_df.filter("vec_id != 3"),
        k=5,
        block_size=2,
        queries_per_batch=1,
    )
    hits_by_query = {
        -1: [(2, 3), (2, 1), (2, 1), (3, 1), (4, 0)],
        2: [(-1, 3), (3, 3), (-1, 1), (-1, 1), (3, 1)],
        4: [(-1, 0), (2, 0), (2, 0), (2, 0), (3, 0)],
    }
    expected = [
        (query_id, rank, *hit)
        for query_id, hits in hits_by_query.items()
        for rank, hit in enumerate(hits, 1)
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_supports_large_norm_vectors_as_queries_and_candidates(spark):
    rows = [
        (0, [3.0, 1.0, 0.0]),
        (1, [2.0**61, 1.0, 0.0]),
        (2, [1.0, 2.0**30, 0.0]),
        (3, [0.0, 5.0, 3e38]),
    ]
    vectors_df = quantize(
        create_small_dataframe(
            spark, [*rows, (4, [-3e38, 0.0, 0.0])], EMBEDDING_SCHEMA
        ),
        scale=1,
    )
    actual_df = top_k_search(
        vectors_df, vectors_df.filter("vec_id < 4"), k=3, block_size=2
    )
    vectors = {
        vec_id: np.array([int(x) for x in vector], object) for vec_id, vector in rows
    }
    expected = [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in vectors.items()
        for rank, (neg_score, vec_id) in enumerate(
            sorted((-(query @ vectors[n]), n) for n in vectors if n != query_id), 1
        )
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


@pytest.mark.parametrize("component", [2.0**63, -3e38])
def test_raises_when_top_score_overflows_int64(spark, component):
    vectors_df = quantize(
        create_small_dataframe(spark, [(0, [1.0]), (9, [component])], EMBEDDING_SCHEMA),
        scale=1,
    )
    with pytest.raises(Exception, match="query 0 and vector 9 does not fit 64 bits"):
        top_k_search(vectors_df, vectors_df.filter("vec_id = 0"), k=1).collect()


def test_empty_tables(spark):
    empty_df, one_row_df = [
        quantize(create_small_dataframe(spark, rows, EMBEDDING_SCHEMA))
        for rows in ([], [(0, [1.0])])
    ]
    assert [
        top_k_search(*dfs, k=5).count()
        for dfs in [
            (empty_df, one_row_df),
            (one_row_df, empty_df),
            (one_row_df, one_row_df),
        ]
    ] == [0, 0, 0]
