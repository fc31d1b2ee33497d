"""Helpers for validating and deduplicating embeddings, and for handling them as NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.operators.skew import first_per_key


def is_finite(embedding: Column | str = "embedding") -> Column:
    """Return whether all components are finite. A null vector or component gives null, so filters drop the row."""
    return F.forall(embedding, lambda component: F.abs(component) < float("inf"))


def is_usable(embedding: Column | str = "embedding") -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null or non-finite component."""
    return F.coalesce(
        is_finite(embedding) & F.exists(embedding, lambda component: component != 0),
        F.lit(False),
    )


def deduplicate_by_id(vectors_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one `(vec_id, embedding, *extra_cols)` row per non-null id, preferring the first usable in sort order."""
    keyed_df = vectors_df.select(
        F.col("vec_id").cast("bigint"), "embedding", *extra_cols
    ).where("vec_id IS NOT NULL")
    return first_per_key(keyed_df, ["vec_id"], [~is_usable(), "embedding", *extra_cols])


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first so that squaring cannot overflow or underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
