"""Missing-value imputation by iterative low-rank reconstruction (Josse and Husson, 2012 and 2016).

Missing values are initialised to the column means. Each iteration standardises the completed table,
reconstructs it from its leading components and updates the imputed values from that reconstruction,
until the residuals of the observed cells converge. That can take hundreds of iterations, so a full
table scan for each would be too expensive.

These scans can be avoided. In every iteration, a row's imputed values are an affine function of its
observed ones, and the function is the same for all rows with the same missingness pattern. One pass
collects the moments per pattern, the iterations update one affine map per pattern, and a second pass
applies the maps. The result is exact. Tables with too many patterns fall back to row-wise imputation.
"""

from __future__ import annotations

import base64
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trivane.functions.cleaning import quoted
from trivane.functions.vectors import as_vector, build_finite_predicates, map_vectors
from trivane.operators.matrix.moments import (
    collect_moments,
    partial_moments,
    vector_moments,
)
from trivane.operators.matrix.pca import principal_axes, require_variation
from trivane.operators.matrix.profile import column_scaling
from trivane.sources.progress import CheckpointConfig, StateTable
from trivane.sources.store import StagedWrite
from trivane.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

METHODS = ("em", "regularized")
MAX_ROUNDS = 1000
TOLERANCE = 1e-6

# Limit on pattern count times squared width. Twelve variables stay below it even if every pattern occurs.
MAX_PATTERN_CELLS = 600_000
_MAX_PATTERN_BITS = 62


@dataclass(frozen=True)
class Convergence:
    """Iteration state. ``rss`` is the latest sum of squared standardised residuals over the observed cells."""

    rounds: int = 0
    rss: float | None = None
    converged: bool = False


@dataclass(frozen=True)
class Imputation:
    """Imputation result. ``table`` is the imputed input, with each row's imputed value count in ``filled_cells``."""

    table: DataFrame
    ncp: int
    convergence: Convergence


def impute_pca(
    rows: DataFrame,
    variables: Sequence[str],
    ncp: int | None = None,
    method: str = "em",
    max_rounds: int = MAX_ROUNDS,
    tolerance: float = TOLERANCE,
    progress: CheckpointConfig | None = None,
    max_pattern_cells: int = MAX_PATTERN_CELLS,
) -> Imputation:
    """Impute null and non-finite values from ``ncp`` components, leaving observed values unchanged.

    If ``ncp`` is omitted, it is selected as in :func:`estimate_ncp`; 0 imputes column means. The
    ``regularized`` method shrinks each component by the noise estimated from the discarded ones. Imputed
    values are not clipped. If ``progress`` is set, an interrupted run resumes after its last completed iteration.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")
    if ncp is not None and not 0 <= ncp < len(variables):
        raise ValueError(
            f"the rank must lie between 0 and {len(variables) - 1}, not at {ncp}"
        )
    completion = _fill_with_means(rows, variables, max_pattern_cells)
    if ncp is None:
        ncp = next(
            rank for rank, _, _, is_chosen in _score_ranks(completion) if is_chosen
        )
    completion, convergence = _impute_until_converged(
        completion, ncp, method, max_rounds, tolerance, progress
    )
    log.info("imputed at rank %d: %s", ncp, convergence)

    finite_predicates = build_finite_predicates(variables)
    imputed_exprs = {
        name: f"if({is_finite}, double({quoted(name)}), _filled[{position}]) AS {quoted(name)}"
        for position, (name, is_finite) in enumerate(zip(variables, finite_predicates))
    }
    missing_count_expr = " + ".join(
        f"if({is_finite}, 0, 1)" for is_finite in finite_predicates
    )
    columns = [imputed_exprs.get(name, quoted(name)) for name in rows.columns]
    return Imputation(
        completion.filled().selectExpr(
            *columns, f"{missing_count_expr} AS filled_cells"
        ),
        ncp,
        convergence,
    )


def estimate_ncp(
    rows: DataFrame,
    variables: Sequence[str],
    ncp_max: int = 5,
    max_pattern_cells: int = MAX_PATTERN_CELLS,
) -> DataFrame:
    """Score each rank by generalised cross-validation and flag the first local minimum as ``chosen``."""
    scores = _score_ranks(_fill_with_means(rows, variables, max_pattern_cells), ncp_max)
    return create_local_dataframe(
        rows.sparkSession, scores, "ncp int, rss double, gcv double, chosen boolean"
    )


@dataclass(frozen=True)
class _LowRankFit:
    """Low-rank model that reconstructs a row ``x`` as ``mean + (x - mean) @ rebuild``.

    ``residual`` maps a centred row to its standardised residuals.
    """

    mean: np.ndarray
    rebuild: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, ncp: int, method: str
    ) -> _LowRankFit:
        scale = np.sqrt(np.diag(covariance))
        eigenvalues, axes = principal_axes(covariance / np.outer(scale, scale))
        top_eigenvalues = eigenvalues[:ncp]
        shrinkage = np.ones(ncp)
        if method == "regularized":
            shrinkage -= np.divide(
                eigenvalues[ncp:].mean(),
                top_eigenvalues,
                out=np.ones(ncp),
                where=top_eigenvalues > 0,
            )
        projection = (axes[:, :ncp] * shrinkage) @ axes[:, :ncp].T
        return cls(
            mean,
            projection / scale[:, None] * scale,
            (np.eye(len(mean)) - projection) / scale[:, None],
        )


@dataclass(frozen=True)
class _PatternCompletion:
    """An imputed table represented as ``level + (x - anchor) @ slope`` for each missingness pattern.

    The first axis of each array indexes the patterns, in ascending bitmask order. ``anchor`` and
    ``scatter`` are the mean and scatter matrix of the observed cells, with 0 at missing positions.
    """

    rows: DataFrame
    variables: Sequence[str]
    codes: np.ndarray
    counts: np.ndarray
    anchor: np.ndarray
    scatter: np.ndarray
    level: np.ndarray
    slope: np.ndarray
    by_row = False

    @classmethod
    def mean_filled(
        cls, rows: DataFrame, variables: Sequence[str]
    ) -> _PatternCompletion:
        zero_filled = [
            f"if({is_finite}, double({quoted(name)}), 0D)"
            for name, is_finite in zip(variables, build_finite_predicates(variables))
        ]
        with_pattern = rows.withColumn("_pattern", _observed_bitmask(variables))
        pattern_moments = collect_moments(
            partial_moments(
                with_pattern, F.expr(f"array({', '.join(zero_filled)})"), ["_pattern"]
            ).toArrow()
        )
        require_variation(variables, [not pattern_moments] * len(variables))
        bitmasks = np.array(sorted(bitmask for (bitmask,) in pattern_moments))
        counts, pattern_means, pattern_min, pattern_max, scatter = (
            np.array([getattr(pattern_moments[bitmask,], name) for bitmask in bitmasks])
            for name in ("count", "mean", "low", "high", "scatter")
        )
        observed = _observed(bitmasks, len(variables))
        col_min = pattern_min.min(0, where=observed, initial=np.inf)
        col_max = pattern_max.max(0, where=observed, initial=-np.inf)
        require_variation(variables, col_min >= col_max)
        level = np.where(
            observed, pattern_means, (counts @ pattern_means) / (counts @ observed)
        )
        return cls(
            rows,
            variables,
            bitmasks,
            counts,
            pattern_means,
            scatter,
            level,
            observed[:, None] * np.eye(len(variables)),
        )

    @property
    def observed(self) -> np.ndarray:
        return _observed(self.codes, len(self.variables))

    @property
    def row_count(self) -> int:
        return int(self.counts.sum())

    @property
    def observed_count(self) -> int:
        return int((self.counts @ self.observed).sum())

    def mean_and_covariance(self) -> tuple[np.ndarray, np.ndarray]:
        mean = self.counts @ self.level / self.row_count
        return mean, self._scatter_about(mean).sum(axis=0) / (self.row_count - 1)

    def rss(self, fit: _LowRankFit) -> float:
        squared_residuals = (
            (self._scatter_about(fit.mean) @ fit.residual) * fit.residual
        ).sum(axis=1)
        return max(float(squared_residuals[self.observed].sum()), 0.0)

    def refilled(self, fit: _LowRankFit) -> _PatternCompletion:
        observed = self.observed
        level = np.where(
            observed, self.level, fit.mean + (self.level - fit.mean) @ fit.rebuild
        )
        return replace(
            self,
            level=level,
            slope=np.where(observed[:, None], self.slope, self.slope @ fit.rebuild),
        )

    def saved(self, table: StateTable, state: Convergence) -> _PatternCompletion:
        """Checkpoint the bounded-size affine maps in the table metadata, which avoids running a Spark job."""
        encoded_maps = base64.b64encode(
            self.level.tobytes() + self.slope.tobytes()
        ).decode()
        table.commit(
            StagedWrite(StructType(), {}),
            table.parts,
            maps=encoded_maps,
            **asdict(state),
        )
        return self

    def restored(self, table: StateTable) -> _PatternCompletion:
        level, slope = np.split(
            np.frombuffer(base64.b64decode(table.saved["maps"])), [self.level.size]
        )
        return replace(
            self,
            level=level.reshape(self.level.shape),
            slope=slope.reshape(self.slope.shape),
        )

    def filled(self) -> DataFrame:
        bitmasks = self.codes
        pattern_means = self.anchor
        level = self.level
        slope = self.slope

        def impute_batch(batch: np.ndarray) -> np.ndarray:
            observed = np.isfinite(batch)
            pattern = np.searchsorted(
                bitmasks, observed @ (1 << np.arange(batch.shape[1]))
            )
            return level[pattern] + np.einsum(
                "ri,rij->rj",
                np.where(observed, batch - pattern_means[pattern], 0),
                slope[pattern],
            )

        return self.rows.withColumn(
            "_filled", map_vectors(as_vector(self.variables), impute_batch)
        )

    def _scatter_about(self, mean: np.ndarray) -> np.ndarray:
        shift = self.level - mean
        within_scatter = self.slope.transpose(0, 2, 1) @ self.scatter @ self.slope
        return (
            within_scatter
            + self.counts[:, None, None] * shift[:, :, None] * shift[:, None, :]
        )


@dataclass(frozen=True)
class _RowCompletion:
    """An imputed table represented by the array column ``_filled`` and materialised in each iteration."""

    rows: DataFrame
    variables: Sequence[str]
    row_count: int
    observed_count: int
    by_row = True

    @classmethod
    def mean_filled(cls, rows: DataFrame, variables: Sequence[str]) -> _RowCompletion:
        scaling = column_scaling(rows, variables)
        means = np.array([stats.center for stats in scaling])
        mean_imputed = map_vectors(
            as_vector(variables),
            lambda batch: np.where(np.isfinite(batch), batch, means),
        )
        return cls(
            rows.withColumn("_filled", mean_imputed),
            variables,
            rows.count(),
            sum(stats.observed for stats in scaling),
        )

    def mean_and_covariance(self) -> tuple[np.ndarray, np.ndarray]:
        moments = vector_moments(self.rows, F.col("_filled"))
        return moments.mean, moments.scatter / (moments.count - 1)

    def rss(self, fit: _LowRankFit) -> float:
        def compute_row_rss(batch: np.ndarray) -> np.ndarray:
            original, imputed = np.hsplit(batch, 2)
            return (((imputed - fit.mean) @ fit.residual) ** 2).sum(
                axis=1, where=np.isfinite(original), keepdims=True
            )

        return self.rows.select(
            F.sum(map_vectors(self._given_and_completed(), compute_row_rss)[0])
        ).collect()[0][0]

    def refilled(self, fit: _LowRankFit) -> _RowCompletion:
        def impute_batch(batch: np.ndarray) -> np.ndarray:
            original, imputed = np.hsplit(batch, 2)
            return np.where(
                np.isfinite(original),
                original,
                fit.mean + (imputed - fit.mean) @ fit.rebuild,
            )

        return replace(
            self,
            rows=self.rows.withColumn(
                "_filled", map_vectors(self._given_and_completed(), impute_batch)
            ),
        )

    def saved(self, table: StateTable, state: Convergence) -> _RowCompletion:
        return replace(self, rows=table.replace(self.rows, **asdict(state)))

    def restored(self, table: StateTable) -> _RowCompletion:
        return replace(self, rows=table.read())

    def filled(self) -> DataFrame:
        return self.rows

    def _given_and_completed(self) -> Column:
        return F.concat(as_vector(self.variables), F.col("_filled"))


_Completion = _PatternCompletion | _RowCompletion


def _observed_bitmask(variables: Sequence[str]) -> Column:
    """Return a bitmask column in which bit j is set if variable j is observed."""
    return F.expr(
        " + ".join(
            f"if({is_finite}, {1 << bit}L, 0L)"
            for bit, is_finite in enumerate(build_finite_predicates(variables))
        )
    )


def _observed(bitmasks: np.ndarray, width: int) -> np.ndarray:
    return (bitmasks[:, None] >> np.arange(width)) & 1 == 1


def _fill_with_means(
    rows: DataFrame, variables: Sequence[str], max_pattern_cells: int
) -> _Completion:
    width = len(variables)
    max_patterns = max_pattern_cells // width**2
    within_pattern_limit = width <= _MAX_PATTERN_BITS and (
        2**width <= max_patterns
        or rows.select(_observed_bitmask(variables)).distinct().count() <= max_patterns
    )
    return (_PatternCompletion if within_pattern_limit else _RowCompletion).mean_filled(
        rows, variables
    )


def _impute_until_converged(
    completion: _Completion,
    ncp: int,
    method: str,
    max_rounds: int = MAX_ROUNDS,
    tolerance: float = TOLERANCE,
    progress: CheckpointConfig | None = None,
) -> tuple[_Completion, Convergence]:
    """Iterate until the residuals converge or ``max_rounds`` is reached.

    Each iteration is checkpointed if ``progress`` is set. Row-wise iterations always are, to truncate their lineage.
    """
    settings = {
        "variables": list(completion.variables),
        "ncp": ncp,
        "method": method,
        "tolerance": tolerance,
    }
    table = StateTable(
        completion.rows.sparkSession,
        progress,
        limit=max_rounds,
        by_row=completion.by_row,
        **settings,
    )
    state = Convergence(
        **{name: value for name, value in table.saved.items() if name != "maps"}
    )
    if state.rounds:
        completion = completion.restored(table)
    while not state.converged and state.rounds < max_rounds:
        fit = _LowRankFit.of(*completion.mean_and_covariance(), ncp, method)
        rss = completion.rss(fit)
        converged = (
            state.rss is not None and abs(rss - state.rss) < tolerance * state.rss
        )
        completion = completion.refilled(fit)
        state = Convergence(state.rounds + 1, rss, converged)
        if progress or completion.by_row:
            completion = completion.saved(table, state)
    return completion, state


def _score_ranks(
    start: _Completion, ncp_max: int = 5
) -> list[tuple[int, float, float, bool]]:
    """Return ``(rank, rss, gcv, chosen)`` for each candidate rank."""
    n = start.row_count
    p = len(start.variables)
    observed_count = start.observed_count
    ranks = range(min(ncp_max, p - 1, n - 2) + 1)
    rss = [_impute_until_converged(start, rank, "regularized")[1].rss for rank in ranks]
    degrees_of_freedom = [
        observed_count - p - rank * (n + p - rank - 1) for rank in ranks
    ]
    gcv = [
        observed_count * rank_rss / dof**2 if dof else math.inf
        for rank_rss, dof in zip(rss, degrees_of_freedom)
    ]
    chosen_rank = next(
        (rank for rank in ranks[:-1] if gcv[rank + 1] > gcv[rank]), ranks[-1]
    )
    return [(rank, rss[rank], gcv[rank], rank == chosen_rank) for rank in ranks]
