import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_rows
from twinsift.llm import queries
from twinsift.llm.whitening import fit_whitening, identity_error, whiten
from twinsift.session import create_small_dataframe

INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_embeddings_df(spark, embeddings):
    return create_small_dataframe(
        spark, list(enumerate(embeddings)), "vec_id bigint, embedding array<double>"
    )


def write_embeddings(embeddings, output_dir):
    columns = {
        "vec_id": pa.array(range(len(embeddings)), pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), output_dir / "embeddings.parquet")
    return str(output_dir)


def test_query_matches_eigendecomposition_of_exact_covariance(
    spark, generated_dir, tmp_path
):
    embeddings = [row["embedding"] for row in read_rows(generated_dir, "embeddings")]
    embeddings += [embeddings[0]] * 200
    x = np.floor(1024 * np.array(embeddings)).astype(np.int64) + 100_000
    n = len(x)
    scaled_deviations = len(x) * x - x.sum(axis=0)
    variances, eigenvectors = [
        array[..., ::-1]
        for array in np.linalg.eigh(scaled_deviations.T @ scaled_deviations / n**3)
    ]
    expected = scaled_deviations / n @ eigenvectors[:, :8] / np.sqrt(variances[:8])

    result_df = queries.whitened_embeddings(
        spark, write_embeddings(embeddings + INVALID_EMBEDDINGS, tmp_path)
    )
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
        "decimal(38,0)",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == expected_dtypes
    sorted_table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: sorted_table[name].to_numpy().reshape(n, 8) for name in result_df.columns
    }
    assert (actual["component"] == np.arange(1, 9)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == np.square(scaled_deviations).sum(axis=1)).all()
    assert actual["wide_deviation"].tolist() == actual["deviation"].tolist()
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][1] * expected[1]),
        expected,
        atol=1e-10,
    )
    np.testing.assert_allclose(
        actual["explained"][0], variances[:8] / variances.sum(), rtol=1e-12
    )
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


def test_wide_deviation_stays_exact_on_int64_overflow(spark, tmp_path):
    embeddings = [[-1e7, 0.25], [0.0, 1.0], [1e7 + 1, -3.5]]
    x = np.floor(1024 * np.array(embeddings)).astype(np.int64).astype(object)
    expected = ((3 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    result_df = queries.whitened_embeddings(
        spark, write_embeddings(embeddings, tmp_path)
    )
    actual = collect_rows(result_df.filter("component = 1").sort("vec_id"))
    assert [row["wide_deviation"] for row in actual] == expected
    assert [row["deviation"] for row in actual] == [None, expected[1], None]


def test_whitens_all_components_when_covariance_is_ill_conditioned(spark):
    rng = np.random.default_rng(0)
    stddevs = np.logspace(0, -10, 12)
    noise = rng.normal(size=(3000, 12))
    scores = np.linalg.qr(noise - noise.mean(axis=0)).Q
    rotation = np.linalg.qr(rng.normal(size=(12, 12))).Q
    matrix = scores * stddevs * math.sqrt(3000) @ rotation
    embeddings_df = make_embeddings_df(spark, matrix.tolist()).repartition(5)
    whitening = fit_whitening(embeddings_df)
    np.testing.assert_allclose(np.sqrt(whitening.variances), stddevs, rtol=1e-5)
    assert identity_error(whiten(embeddings_df, whitening)) < 1e-5
    assert (
        abs(np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0] / stddevs[-1] ** 2 - 1)
        > 0.5
    )


@pytest.mark.parametrize(
    "rows, components",
    [
        ([[0.1, 0.7]] * 7, 0),
        ([[1.0, 2.0, 3.0, 4.0], [2.0, 0.0, 1.0, 7.0], [5.0, 5.0, 1.0, 0.5]], 2),
        ([[n / 10, 3.0, n / 5, n % 3] for n in range(30)], 2),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=[
        "equal rows",
        "fewer rows than dimensions",
        "dependent dimensions",
        "tied variances",
    ],
)
def test_drops_zero_variance_components(spark, rows, components):
    whitening = fit_whitening(make_embeddings_df(spark, rows))
    assert len(whitening.variances) == components
    assert whitening.total_variance == pytest.approx(np.var(rows, axis=0).sum())
    assert identity_error(whiten(make_embeddings_df(spark, rows), whitening)) < 1e-9


def test_handles_edge_case_vectors_duplicates_and_conflicting_columns(spark):
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [[4.0], [4.0, 0.0], [], [], *INVALID_EMBEDDINGS]),
        "whitened",
        "vector",
    )
    whitening = fit_whitening(embeddings_df)
    assert (whitening.centre.n, whitening.centre.sums) == (4, [8, 0])
    actual = collect_rows(whiten(embeddings_df, whitening))
    assert [row["whitened"] and round(*row["whitened"], 12) for row in actual] == [
        1,
        1,
        -1,
        -1,
        *[None] * 4,
    ]
    assert_conflicting_columns_preserved(actual, "whitened")
    assert identity_error(embeddings_df, "embedding") == 3


def test_empty_table(spark, tmp_path):
    assert (
        queries.whitened_embeddings(spark, write_embeddings([], tmp_path))
        .select("whitened")
        .collect()
        == []
    )
