"""Helpers for validating vector columns and converting Arrow list arrays to matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are finite numbers."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(True)


def as_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert vectors to float64 matrix rows, truncated or zero-padded to ``width`` (default: the maximum length)."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    has_value = np.arange(lengths.max(initial=width or 0)) < lengths[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix[:, :width]
