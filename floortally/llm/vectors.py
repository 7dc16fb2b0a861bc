"""Utilities for embedding tables with ``vec_id`` and ``embedding`` columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, coalesce, col, forall, lit, when


def validate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id`` with its ``vector``, or null if it has no valid vector.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. For duplicate
    ids, the lexicographically smallest valid vector is kept. Rows with a null id and other columns are dropped.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = is_finite & (
        (array_max("embedding") != 0) | (array_min("embedding") != 0)
    )
    vectors = embeddings.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    )
    return (
        vectors.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each non-zero row, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
