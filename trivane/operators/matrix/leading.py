"""Leading principal components of vectors that are too wide for a full covariance matrix.

Uses the randomised block Krylov method (Musco and Musco, 2015). Each iteration multiplies the correlation
matrix by a small block of vectors without materialising it, so compute and memory scale linearly with the
vector width rather than quadratically.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import column
from trivane.functions.vectors import to_matrix
from trivane.operators.matrix.pca import (
    filter_full_vectors,
    normalize_signs,
    principal_axes,
    require_variation,
)
from trivane.sources.tables import create_local_dataframe

_EXTRA_DIRECTIONS = 8
_ZERO_TOLERANCE = 1e-9


def leading_components(
    df: DataFrame,
    vector_col: str,
    width: int,
    components: int,
    seed: int = 42,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Approximate the leading principal components of the standardised vectors.

    Iteration stops when the relative gain in total explained variance falls below ``tolerance`` or the
    Krylov subspace cannot be extended. The returned components are orthonormal, and ``score_variance``
    is the exact variance along each one.
    """
    if not 1 <= components <= width:
        raise ValueError(f"vectors of width {width} have no {components} components")
    vectors_df = filter_full_vectors(df, vector_col, width).select(
        column(vector_col).alias("vector")
    )
    row_count, center, scale = _compute_vector_scaling(vectors_df)
    basis = np.empty((width, 0))
    basis_products = np.empty((width, 0))
    explained_variance = 0.0
    block = _orthonormalize_against(
        np.random.default_rng(seed).normal(
            size=(width, components + _EXTRA_DIRECTIONS)
        ),
        basis,
    )
    while block.size:
        block_product = _multiply_by_scatter(vectors_df, center, scale, block) / (
            row_count - 1
        )
        basis = np.hstack([basis, block])
        basis_products = np.hstack([basis_products, block_product])
        variances, eigenvectors = principal_axes(basis.T @ basis_products)
        previous_variance = explained_variance
        explained_variance = variances[:components].sum()
        if explained_variance - previous_variance < tolerance * explained_variance:
            break
        block = _orthonormalize_against(block_product, basis)
    loadings = normalize_signs(basis @ eigenvectors[:, :components])
    loading_rows = [
        (k + 1, j + 1, loadings[j, k], variances[k])
        for k in range(components)
        for j in range(width)
    ]
    return create_local_dataframe(
        df.sparkSession,
        loading_rows,
        "component int, dim_no int, loading double, score_variance double",
    )


def _compute_vector_scaling(
    vectors_df: DataFrame,
) -> tuple[int, np.ndarray, np.ndarray]:
    value = F.col("col").cast("double")
    by_position = vectors_df.select(F.posexplode("vector")).groupBy("pos")
    stats = by_position.agg(
        F.count("*"), F.avg(value), F.stddev_samp(value), F.min(value) == F.max(value)
    ).collect()
    if not stats:
        raise ValueError("at least two complete rows are needed")
    positions, counts, center, scale, is_constant = zip(*sorted(stats))
    require_variation([str(position + 1) for position in positions], is_constant)
    return counts[0], np.array(center), np.array(scale)


def _multiply_by_scatter(
    vectors_df: DataFrame, center: np.ndarray, scale: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute ``Z.T @ Z @ block`` for the standardised vectors ``Z`` by summing per-partition products."""

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(block.shape)
        for batch in batches:
            z = (to_matrix(batch["vector"]) - center) / scale
            partial_sum += z.T @ (z @ block)
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "value": partial_sum.ravel()}
        )

    partial_sums_df = vectors_df.mapInArrow(
        multiply_partition, "cell bigint, value double"
    )
    cell_totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cell_totals["value"].to_numpy().reshape(block.shape)


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the columns of ``candidates`` after projecting out ``basis``."""
    left_vectors, singular_values, _ = np.linalg.svd(
        candidates - basis @ (basis.T @ candidates), full_matrices=False
    )
    new_directions = left_vectors[
        :, singular_values > _ZERO_TOLERANCE * np.linalg.norm(candidates)
    ]
    return np.linalg.qr(new_directions - basis @ (basis.T @ new_directions))[0]
