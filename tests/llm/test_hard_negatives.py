import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_table, read_rows, run_sql
from twinsift.llm import queries
from twinsift.llm.hard_negatives import mine_hard_negatives
from twinsift.llm.queries_sql import HARD_NEGATIVES_SQL
from twinsift.llm.residues import SATURATED, ResidueProduct
from twinsift.session import create_small_dataframe

EMBEDDING_SCHEMA = "vec_id bigint, label string, embedding array<float>"


def reference_hard_negatives(rows, is_anchor, scale, positives=5, negatives=3):
    valid_rows = [
        (vec_id, label, [math.floor(scale * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = Counter()
    for anchor_id, anchor_label, anchor_vector in filter(
        lambda row: is_anchor(row[0]), valid_rows
    ):
        scored = [
            (sum(map(int.__mul__, anchor_vector, vector)), n, label)
            for n, label, vector in valid_rows
            if n != anchor_id
        ]
        ranked = sorted(scored, key=lambda row: (-row[0], row[1]))
        for pos_score, pos_id, _ in [row for row in ranked if row[2] == anchor_label][
            :positives
        ]:
            candidates = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 50 * pos_score <= 100 * row[0] <= 95 * pos_score
            ]
            triplets.update(
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_score, neg_id, _) in enumerate(candidates[:negatives], 1)
            )
    return triplets


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 10**6),
    st.integers(0, 9),
    st.sampled_from([1, 11, 125, 2**12, 2**31, 2**40, 2**130]),
)
def test_signed_dot_products_are_exact_up_to_saturation(seed, dim, max_magnitude):
    left, right = np.rint(
        np.random.default_rng(seed).uniform(-1, 1, (2, 4, dim)) * float(max_magnitude)
    )
    expected = [
        [sum(int(x) * int(y) for x, y in zip(a, b)) for b in right] for a in left
    ]
    actual = ResidueProduct(left, right).rows(slice(None)).tolist()
    assert actual == [
        [max(-SATURATED, min(score, SATURATED)) for score in row] for row in expected
    ]


def test_high_dimensional_dot_products_are_exact_beyond_float32_precision():
    vectors = np.array([[125.0], [-125.0]]) * np.ones(5001)
    product = ResidueProduct(vectors, vectors)
    assert product.rows(slice(1)).tolist() == [[5001 * 125**2, -5001 * 125**2]]
    assert {matrix.dtype for matrix in product.left} == {np.dtype(np.float32)} and len(
        product.moduli
    ) == 4
    assert int(np.float32(5001 * 125**2)) != 5001 * 125**2


def test_job_matches_sql_and_brute_force(spark, generated_dir):
    actual = queries.hard_negatives(spark, generated_dir).toArrow()
    assert_same_table(actual, run_sql(HARD_NEGATIVES_SQL, generated_dir))
    rows = [
        (
            row["vec_id"],
            (row["label"] + (row["vec_id"] % 7 == 0)) % 10,
            row["embedding"],
        )
        for row in read_rows(generated_dir, "embeddings")
    ]
    expected = reference_hard_negatives(rows, lambda vec_id: vec_id % 50 == 0, 256)
    assert (
        Counter(tuple(row.values()) for row in actual.to_pylist()) == expected
        and len(expected) > 100
    )


def test_handles_label_skew_across_tiles_ties_edge_case_vectors_duplicates_and_conflicting_columns(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    rng = random.Random(0)
    rows = [
        (n, rng.choice("aaabc"), [rng.randint(-6, 8) / 2 for _ in range(n % 4)])
        for n in range(-20, 160)
    ]
    rows += [
        *rows[:30],
        (3, "c", [4.0, 4.0, 4.0]),
        (300, "alone", [1.0]),
        (None, "a", [9.0]),
        (303, None, [9.0]),
    ]
    rows += [
        (306, "a", None),
        (309, "a", [9.0, None]),
        (312, "a", [math.nan]),
        (315, "b", [math.inf]),
    ]
    embeddings_df = create_small_dataframe(
        spark, rows, EMBEDDING_SCHEMA
    ).withColumnRenamed("label", "own")
    labelled_df = (
        with_conflicting_columns(embeddings_df, "rank", "table")
        .drop("label")
        .withColumnRenamed("own", "label")
    )
    actual_df = mine_hard_negatives(
        labelled_df, col("vec_id") % 3 == 0, positives=40, scale=1, rows_per_slice=16
    )
    expected = reference_hard_negatives(
        rows, lambda vec_id: vec_id % 3 == 0, 1, positives=40
    )
    assert Counter(map(tuple, actual_df.collect())) == expected
    assert {0, 1} <= {
        2 * neg_score - pos_score for *_, pos_score, neg_score in expected
    }


def test_int64_overflow_raises_only_for_returned_scores(spark):
    def mine_with_negative(negative):
        rows = [
            (0, "a", [2.0**32]),
            (1, "a", [2.0**32]),
            (2, "a", [10.0]),
            (3, "b", [negative]),
        ]
        return mine_hard_negatives(
            create_small_dataframe(spark, rows, EMBEDDING_SCHEMA),
            col("vec_id") == 0,
            scale=1,
        ).collect()

    assert mine_with_negative(9.0) == [(0, 2, 1, 3, 10 * 2**32, 9 * 2**32)]
    with pytest.raises(PythonException, match="64 bits"):
        mine_with_negative(3 * 2.0**30)


def test_handles_empty_table_and_rejects_invalid_window(spark):
    empty_df = create_small_dataframe(spark, [], EMBEDDING_SCHEMA)
    assert (
        mine_hard_negatives(empty_df, lit(True)).select("negative_id").collect() == []
    )
    with pytest.raises(ValueError, match="window"):
        mine_hard_negatives(empty_df, lit(True), window=(95, 50))
