"""Helpers for quantising embeddings to integers and converting vector columns to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform


def is_finite(vector: Column | str) -> Column:
    """Return true if all components are finite, and false or null otherwise, including for a null vector."""
    return forall(vector, lambda component: F.abs(component) < float("inf"))


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` in double precision and round down to an integer."""
    return transform(vector, lambda component: floor(component.cast("double") * scale))


def as_matrix(vectors: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``width`` columns."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix[:, :width]
