"""Principal component analysis of tall-and-skinny tables.

Rows are aggregated into moments in a single pass. The size of the eigenproblem depends on the number of
variables rather than the row count, and all per-row results are projections that need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.functions.cleaning import column, quoted
from trivane.functions.vectors import (
    as_vector,
    double_literal,
    build_finite_predicates,
    is_valid_vector,
    map_vectors,
)
from trivane.operators.matrix.moments import (
    Moments,
    collect_moments,
    partial_moments,
    vector_moments,
)
from trivane.sources.tables import create_local_dataframe

_MODEL_SCHEMA = """
    component int, variable string, loading double, component_sd double, center double, scale double,
    variable_no int, eigenvalue double, rows_used bigint"""

# Floating-point tolerance for comparing explained variance ratios and loadings.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PcaModel:
    """A fitted PCA model; ``loadings`` has shape (variables, components), ordered by descending eigenvalue."""

    variables: tuple[str, ...]
    rows_used: int
    center: np.ndarray
    scale: np.ndarray
    eigenvalues: np.ndarray
    loadings: np.ndarray

    @classmethod
    def from_moments(
        cls,
        variables: Sequence[str],
        moments: Moments,
        center: bool = True,
        scale: bool = True,
    ) -> PcaModel:
        if scale:
            require_variation(
                variables,
                (
                    moments.is_constant
                    if center
                    else moments.is_constant & (moments.low == 0)
                ),
            )
        centers = moments.mean if center else np.zeros_like(moments.mean)
        offset = moments.mean - centers
        second_moments = (
            moments.scatter + moments.count * np.outer(offset, offset)
        ) / (moments.count - 1)
        scales = np.sqrt(np.diag(second_moments)) if scale else np.ones_like(centers)
        eigenvalues, loadings = principal_axes(
            second_moments / np.outer(scales, scales)
        )
        max_rank = moments.count - 1 if center else moments.count
        return cls(
            tuple(variables),
            moments.count,
            centers,
            scales,
            eigenvalues[:max_rank],
            loadings[:, :max_rank],
        )

    @property
    def components(self) -> int:
        return len(self.eigenvalues)

    @property
    def cumulative_shares(self) -> np.ndarray:
        cumulative_variance = np.cumsum(self.eigenvalues)
        return cumulative_variance / cumulative_variance[-1]

    def components_for(self, variance_ratio: float) -> int:
        """Return the minimum number of components that explain at least ``variance_ratio`` of the variance."""
        if not 0 < variance_ratio <= 1:
            raise ValueError(
                f"a share of the variance lies above 0 and at most at 1, not at {variance_ratio}"
            )
        return (
            int(
                np.searchsorted(
                    self.cumulative_shares, variance_ratio - _ROUNDING_TOLERANCE
                )
            )
            + 1
        )

    def leading(self, n_components: int) -> np.ndarray:
        if not 1 <= n_components <= self.components:
            raise ValueError(
                f"the model has {self.components} components, not {n_components}"
            )
        return self.loadings[:, :n_components]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per component and variable."""
        rows = [
            (
                k + 1,
                name,
                self.loadings[j, k],
                value**0.5,
                self.center[j],
                self.scale[j],
                j + 1,
                value,
                self.rows_used,
            )
            for k, value in enumerate(self.eigenvalues)
            for j, name in enumerate(self.variables)
        ]
        return create_local_dataframe(spark, rows, _MODEL_SCHEMA)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> PcaModel:
        table = model_df.toArrow().sort_by(
            [("component", "ascending"), ("variable_no", "ascending")]
        )
        n_variables = table["variable_no"][-1].as_py()
        matrices = {
            name: table[name].to_numpy().reshape(-1, n_variables)
            for name in table.column_names
        }
        return cls(
            tuple(matrices["variable"][0]),
            int(matrices["rows_used"][0, 0]),
            matrices["center"][0],
            matrices["scale"][0],
            matrices["eigenvalue"][:, 0],
            matrices["loading"].T,
        )


def require_variation(variables: Sequence[str], is_constant: Sequence[bool]) -> None:
    constant_variables = [name for name, flag in zip(variables, is_constant) if flag]
    if constant_variables:
        raise ValueError(
            f"cannot scale variables with fewer than two distinct values: {constant_variables}"
        )


def normalize_signs(eigenvectors: np.ndarray) -> np.ndarray:
    """Flip signs so that each column's largest-magnitude entry is positive, using the first entry on ties."""
    magnitudes = np.abs(eigenvectors)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=0) - _ROUNDING_TOLERANCE, axis=0
    )
    return eigenvectors * np.sign(
        eigenvectors[max_indices, np.arange(eigenvectors.shape[1])]
    )


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the sign-normalized unit eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return np.maximum(eigenvalues[::-1], 0), normalize_signs(eigenvectors[:, ::-1])


def filter_complete_rows(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Keep rows in which all ``variables`` are finite."""
    return df.filter(" AND ".join(build_finite_predicates(variables)))


def filter_full_vectors(df: DataFrame, vector_col: str, dimension: int) -> DataFrame:
    return df.filter(is_valid_vector(column(vector_col), dimension))


def correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of variables, using only complete rows."""
    moments = vector_moments(filter_complete_rows(df, variables), as_vector(variables))
    require_variation(variables, moments.is_constant)
    pairs = [
        (variable_a, variable_b, correlation, moments.count)
        for variable_a, correlations in zip(variables, moments.correlation)
        for variable_b, correlation in zip(variables, correlations)
    ]
    schema = (
        "variable_a string, variable_b string, correlation double, rows_used bigint"
    )
    return create_local_dataframe(df.sparkSession, pairs, schema)


def pca_fit(
    df: DataFrame, variables: Sequence[str], center: bool = True, scale: bool = True
) -> PcaModel:
    """Fit a PCA model on the complete rows."""
    moments = vector_moments(filter_complete_rows(df, variables), as_vector(variables))
    return PcaModel.from_moments(variables, moments, center, scale)


def pca_fit_vectors(df: DataFrame, vector_col: str, dimension: int) -> PcaModel:
    """Fit a standardized PCA model on finite arrays of length ``dimension``, naming variables by 1-based position."""
    moments = vector_moments(
        filter_full_vectors(df, vector_col, dimension), column(vector_col)
    )
    return PcaModel.from_moments(
        [str(position) for position in range(1, dimension + 1)], moments
    )


def project(
    df: DataFrame, keys: Sequence[str], model: PcaModel, n_components: int
) -> DataFrame:
    """Compute the scores ``pc1``, ``pc2``, ... and each row's ``squared_distance`` from the center.

    Missing values are imputed with the variable's center and counted in ``missing_cells``. Supports streaming input.
    """
    quoted_keys = [quoted(key) for key in keys]
    z_cols = [f"_z{position}" for position in range(len(model.variables))]
    predicates = build_finite_predicates(model.variables)
    z_score_exprs = [
        f"if({is_finite}, ({quoted(name)} - {double_literal(center)}) / {double_literal(scale)}, 0D) AS {alias}"
        for name, is_finite, center, scale, alias in zip(
            model.variables, predicates, model.center, model.scale, z_cols
        )
    ]
    score_exprs = [
        " + ".join(
            f"{alias} * {double_literal(loading)}"
            for alias, loading in zip(z_cols, axis)
        )
        + f" AS pc{k}"
        for k, axis in enumerate(model.leading(n_components).T, 1)
    ]
    missing_count_expr = " + ".join(
        f"if({is_finite}, 0, 1)" for is_finite in predicates
    )
    distance_expr = " + ".join(f"{alias} * {alias}" for alias in z_cols)
    return df.selectExpr(
        *quoted_keys, *z_score_exprs, f"{missing_count_expr} AS missing_cells"
    ).selectExpr(
        *quoted_keys,
        *score_exprs,
        f"{distance_expr} AS squared_distance",
        "missing_cells",
    )


def pca_scores(
    df: DataFrame, keys: Sequence[str], model: PcaModel, n_components: int
) -> DataFrame:
    """Project the complete rows onto the leading components."""
    scores_df = project(
        filter_complete_rows(df, model.variables), keys, model, n_components
    )
    return scores_df.drop("squared_distance", "missing_cells")


def residual_scores(
    df: DataFrame, keys: Sequence[str], model: PcaModel, n_components: int
) -> DataFrame:
    """Compute scores and squared reconstruction error for all rows, including those with missing values."""
    score_cols = [f"pc{k}" for k in range(1, n_components + 1)]
    residual = F.greatest(
        F.col("squared_distance")
        - sum(F.col(name) * F.col(name) for name in score_cols),
        F.lit(0.0),
    )
    return project(df, keys, model, n_components).select(
        *keys, *score_cols, residual.alias("residual"), "missing_cells"
    )


def vector_scores(
    df: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    model: PcaModel,
    n_components: int,
) -> DataFrame:
    """Compute a ``scores`` array per valid vector; a matrix product is faster than SQL expressions for wide vectors."""
    center = model.center
    weights = model.leading(n_components) / model.scale[:, None]
    scores = map_vectors(column(vector_col), lambda batch: (batch - center) @ weights)
    return filter_full_vectors(df, vector_col, len(center)).select(
        *keys, scores.alias("scores")
    )


def grouped_spectrum(
    df: DataFrame,
    keys: Sequence[str],
    variables: Sequence[str],
    n_components: int,
    min_rows: int,
) -> DataFrame:
    """Compute the top eigenvalues of each group's correlation matrix and their cumulative explained variance ratio.

    Groups with fewer than ``min_rows`` complete rows or with a constant variable are excluded.
    """
    partials_df = partial_moments(
        filter_complete_rows(df, variables), as_vector(variables), keys
    )
    fields = {
        "component": "int",
        "rows_used": "bigint",
        "eigenvalue": "double",
        "cumulative_share": "double",
    }
    schema = partials_df.select(
        *keys, *[F.lit(None).cast(dtype).alias(name) for name, dtype in fields.items()]
    ).schema
    key_names = list(keys)

    def compute_spectrum(group: pa.Table) -> pa.Table:
        (moments,) = collect_moments(group).values()
        is_valid = moments.count >= min_rows and not moments.is_constant.any()
        eigenvalues = (
            principal_axes(moments.correlation)[0][:n_components]
            if is_valid
            else np.empty(0)
        )
        n_eigenvalues = len(eigenvalues)
        key_table = group.select(key_names).take(np.zeros(n_eigenvalues, dtype=int))
        component_ids = np.arange(1, n_eigenvalues + 1, dtype=np.int32)
        ratios = np.cumsum(eigenvalues) / len(moments.mean)
        columns = [
            *key_table.columns,
            component_ids,
            np.full(n_eigenvalues, moments.count),
            eigenvalues,
            ratios,
        ]
        return pa.table(columns, names=[*key_names, *fields])

    return partials_df.groupBy(*keys).applyInArrow(compute_spectrum, schema)
