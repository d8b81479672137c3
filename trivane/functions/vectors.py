"""Helpers for numeric array columns and executor-side conversion between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trivane.functions.cleaning import null_as_false, is_finite, quoted


def as_vector(columns: Sequence[str]) -> Column:
    """Combine columns into an array of doubles, replacing null with NaN."""
    element_exprs = [
        f"coalesce(double({quoted(name)}), double('NaN'))" for name in columns
    ]
    return F.expr(f"array({', '.join(element_exprs)})")


def is_valid_vector(vector: Column, width: int) -> Column:
    """Check that an array has exactly ``width`` elements, all finite. Never returns null."""
    # When the value is not found, array_contains returns null instead of false if the array contains a null.
    has_no_missing = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    return null_as_false(
        (F.size(vector) == width)
        & has_no_missing
        & is_finite(F.array_min(vector))
        & is_finite(F.array_max(vector))
    )


def build_finite_predicates(columns: Sequence[str]) -> list[str]:
    """Build a SQL predicate per column that checks it is finite. Wide expressions build faster as strings."""
    return [f"abs({quoted(name)}) < double('Infinity')" for name in columns]


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def map_vectors(vector: Column, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a row-wise matrix function to a column of equal-length arrays, one Arrow batch at a time."""

    def transform_batch(vectors: pa.Array) -> pa.Array:
        return from_matrix(func(to_matrix(vectors)))

    return F.arrow_udf(transform_batch, "array<double>")(vector)
