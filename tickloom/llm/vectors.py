"""Helpers for validating vector columns and converting them to NumPy on executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import forall

from tickloom.functions.numbers import is_finite


def all_finite(vector: Column | str) -> Column:
    """Return true only if the vector is non-null and has no null, NaN or infinite component."""
    return forall(
        vector, lambda component: component.isNotNull() & is_finite(component)
    )


def to_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding rows to the longest vector or `min_width`, if greater."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first so that squaring cannot overflow or underflow. Rows must be non-zero."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
