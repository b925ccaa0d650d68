"""Helpers for validating embeddings in Spark and converting them to and from NumPy matrices in tasks."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vectors_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id`` with its ``embedding`` as ``vector``, or null if the embedding is invalid.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. Rows with a null id
    are dropped. Duplicate ids are resolved by keeping the greatest valid vector.
    """
    return (
        _validate_vectors(embeddings)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def get_count_and_dimension(embeddings: DataFrame) -> tuple[int, int]:
    """Return the number of rows with a valid vector and the maximum dimension of those vectors (at least 1)."""
    count, dimension = (
        _validate_vectors(embeddings)
        .agg(F.count("vector"), F.max(F.array_size("vector")))
        .first()
    )
    return count, dimension or 1


def to_matrix(lists: pa.ListArray, width: int, dtype: type = np.float64) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, zero-padding shorter lists."""
    values = lists.flatten().to_numpy()
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width).astype(dtype)
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, even when squaring their values would overflow or underflow."""
    scaled = matrix / np.abs(matrix).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _validate_vectors(embeddings: DataFrame) -> DataFrame:
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    max_abs = F.greatest(
        F.abs(F.array_max(vector)), F.abs(F.array_min(vector))
    )  # NaN sorts above infinity
    is_valid = (
        (max_abs > 0) & (max_abs <= sys.float_info.max) & ~F.exists(vector, F.isnull)
    )
    vectors_df = embeddings.select(
        F.col("vec_id").cast("bigint"), F.when(is_valid, vector).alias("vector")
    )
    return vectors_df.dropna(subset=["vec_id"])
