"""Whiten embeddings by shifted CholeskyQR (Fukaya et al. 2020).

The centred data matrix is factored as ``Q @ R``, where ``Q`` has orthonormal columns. Each pass over the table
applies the inverses of the previous triangular factors, aggregates the Gram matrix, and computes its Cholesky
factor. The first Gram matrix gets a diagonal shift so that the factorisation succeeds on ill-conditioned input, and
later passes correct the error this introduces. The product of the factors is ``R``, whose singular vectors are the
principal axes. Unlike a covariance matrix, ``R`` does not square the condition number, so low-variance components
are also accurate.

Only per-dimension sums and d x d matrices are collected to the driver or sent to the tasks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import IntegralType

from twinsift.functions.evaluation import named
from twinsift.llm.frames import columns_except
from twinsift.llm.vectors import as_matrix, is_finite_vector

EPSILON = np.finfo(np.float64).eps
# Three passes handle any condition number within double precision; a fourth recovers from a numerical breakdown.
MAX_PASSES = 4
# Gram matrices are accumulated per batch, so rounding error grows with the batch size rather than the table size.
ROWS_PER_BATCH = 10_000
# Components whose standard deviation is below this fraction of the largest are treated as rounding noise.
NOISE_FLOOR = 1e-12


@dataclass(frozen=True)
class Centre:
    """Row count and per-dimension ``sums``. The sums are exact for integer vectors."""

    n: int
    sums: Sequence[Fraction]

    @classmethod
    def of(cls, vectors: DataFrame) -> "Centre":
        """Compute the centre of a DataFrame with a single ``vector`` column."""
        is_integral = isinstance(vectors.schema[0].dataType.elementType, IntegralType)
        elements = vectors.select(posexplode_outer("vector").alias("place", "x"))
        sum_expr = F.sum(col("x").cast("decimal(38, 0)" if is_integral else "double"))
        totals = (
            elements.groupBy("place")
            .agg(count("*").alias("rows"), sum_expr.alias("total"))
            .collect()
        )
        sums = [
            Fraction(row.total)
            for row in sorted(row for row in totals if row.place is not None)
        ]
        # Each vector yields exactly one row at position 0, or one with a null position if it is empty.
        return cls(sum(row.rows for row in totals if not row.place), sums)

    def mean(self) -> np.ndarray:
        """Return the mean as two rows: the rounded values and their rounding residuals."""
        exact = [total / self.n for total in self.sums]
        return np.array(
            [[float(x) for x in exact], [float(x - Fraction(float(x))) for x in exact]]
        )


@dataclass(frozen=True)
class Whitening:
    """Fitted whitening model: unit principal ``axes`` (one per column), their ``variances``, and the total variance."""

    centre: Centre
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit the top ``components`` principal components of a vector column (default: all), using population variance.

    Vectors that are null or contain a null or non-finite element are skipped. Shorter vectors are zero-padded, and
    duplicate rows are all counted. Zero-variance directions cannot be whitened and are dropped, so empty or constant
    input yields no components. The largest-magnitude element of each axis is positive; axes with equal variance
    form an arbitrary orthonormal basis of their subspace.
    """
    vectors = _select_finite_vectors(df, column)
    centre = Centre.of(vectors)
    _, singular_values, axes = np.linalg.svd(_triangular_factor(vectors, centre))
    centring_error = 16 * EPSILON * np.linalg.norm(centre.mean()) * math.sqrt(centre.n)
    selected = np.flatnonzero(
        singular_values > NOISE_FLOOR * singular_values.max(initial=0) + centring_error
    )[:components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes[selected]]
    variances = np.square(singular_values) / max(centre.n, 1)
    return Whitening(
        centre, axes[selected].T * signs, variances[selected], float(variances.sum())
    )


def whiten(df: DataFrame, whitening: Whitening, column: str = "embedding") -> DataFrame:
    """Add a ``whitened`` column: the centred vector projected onto each axis and scaled to unit variance.

    The result is null if the vector is null or contains a null or non-finite element. Elements beyond the fitted
    dimensions are ignored. Duplicate rows are preserved, and an existing ``whitened`` column is replaced.
    """
    mean = whitening.centre.mean()
    projection = whitening.axes / np.sqrt(whitening.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
        return pa.ListArray.from_arrays(
            offsets,
            (_centre_vectors(vectors, mean) @ projection).ravel(),
            mask=vectors.is_null(),
        )

    valid_vector = when(is_finite_vector(named(column)), named(column))
    # The generator blocks predicate pushdown, so filtering on the new column does not re-evaluate the UDF.
    return df.select(
        *columns_except(df, ["whitened"]),
        explode(array(project(valid_vector))).alias("whitened"),
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices, or 0 without vectors."""
    vectors = _select_finite_vectors(df, column)
    centre = Centre.of(vectors)
    covariance = _gram_matrix(vectors, centre.mean(), []) / max(centre.n, 1)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _select_finite_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_finite_vector(named(column))).select(
        named(column).alias("vector")
    )


def _centre_vectors(vectors: pa.ListArray, mean: np.ndarray) -> np.ndarray:
    return as_matrix(vectors, mean.shape[1]) - mean[0] - mean[1]


def _triangular_factor(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """Compute ``R`` for the centred vectors. A pass over nearly orthonormal input converges to working precision."""
    mean = centre.mean()
    width = len(centre.sums)
    factors = []
    initial_shift = 11 * (min(centre.n, ROWS_PER_BATCH) + width + 1) * width * EPSILON
    while len(factors) < MAX_PASSES:
        gram = _gram_matrix(vectors, mean, factors)
        if not np.isfinite(gram).all():
            raise OverflowError(
                "The squares of the vectors do not fit doubles; scale them down."
            )
        if not gram.any():
            return gram
        factors.append(
            _cholesky(gram, 0.0 if factors else initial_shift * np.trace(gram))
        )
        if len(factors) > 1 and np.linalg.norm(gram - np.eye(width), 2) < 0.5:
            break
    return reduce(np.matmul, reversed(factors))


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Return the shifted upper Cholesky factor. A minimum shift makes rank-deficient input positive definite."""
    floor = 4 * EPSILON * len(gram) * np.linalg.norm(gram, 2)
    min_eigenvalue = np.linalg.eigvalsh(gram)[0]
    return np.linalg.cholesky(
        gram + max(shift, floor - min_eigenvalue) * np.eye(len(gram)), upper=True
    )


def _gram_matrix(
    vectors: DataFrame, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the centred vectors after applying the inverse of each factor in order.

    Each task emits one partial matrix.
    """
    width = mean.shape[1]

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width, width))
        for batch in batches:
            columns = np.ascontiguousarray(_centre_vectors(batch["vector"], mean).T)
            for factor in factors:
                _forward_substitute(factor, columns)
            partial_gram += columns @ columns.T
        flat_indices = np.flatnonzero(np.triu(partial_gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": partial_gram.take(flat_indices)}
        )

    totals = (
        vectors.mapInArrow(compute_partial_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    upper = np.zeros((width, width))
    upper.put(*[column.to_numpy() for column in totals.columns])
    return upper + np.triu(upper, 1).T


def _forward_substitute(factor: np.ndarray, columns: np.ndarray) -> None:
    """Solve ``factor.T @ solution = columns`` in place. Recursive blocking does most of the work as matrix products."""
    half = len(factor) // 2
    if not half:
        columns /= factor
        return
    _forward_substitute(factor[:half, :half], columns[:half])
    columns[half:] -= factor[:half, half:].T @ columns[:half]
    _forward_substitute(factor[half:, half:], columns[half:])
