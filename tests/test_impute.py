import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, connect
from trivane.jobs.matrix import impute_matrix
from trivane.operators.matrix import impute
from trivane.plans import matrix as plans
from trivane.sources.progress import CheckpointConfig
from trivane.sources.store import StoredTable

FEATURE_COLUMNS = ["a", "b", "c d", "e.f", "g", "h"]
SCHEMA = "id int, " + ", ".join(f"`{name}` double" for name in FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def districts(data_dir):
    return connect(data_dir).table("district_matrix").df().set_index("district_name")


@pytest.fixture(scope="module")
def planted():
    """Return a rank-2 matrix with very different column scales, and a copy with NaNs, an all-NaN row and an infinity."""
    rng = np.random.default_rng(5)
    signal = rng.normal(size=(150, 2)) @ rng.normal(size=(2, 6)) + 0.02 * rng.normal(
        size=(150, 6)
    )
    ground_truth = signal * [1, 10, 1e4, 1e-3, 5, 1] + [0, 1e6, 0, 0, -40, 3]
    masked = np.where(rng.random(ground_truth.shape) < 0.08, np.nan, ground_truth)
    masked[0], masked[1, 2] = np.nan, np.inf
    return ground_truth, masked


@pytest.fixture(scope="module")
def gappy(frame, planted):
    rows = [
        (n, *[None if n % 2 and np.isnan(x) else x for x in row])
        for n, row in enumerate(planted[1])
    ]
    return frame(SCHEMA, rows)


def build_imputed_rows(labels, matrix, imputed):
    return [
        (label, *row, int((~np.isfinite(original)).sum()))
        for label, row, original in zip(labels, imputed, matrix)
    ]


@pytest.mark.parametrize(
    ("query", "shrink"),
    [(plans.impute_pca_em, False), (plans.impute_pca_regularized, True)],
)
def test_district_imputation_matches_brute_force(
    spark, data_dir, districts, query, shrink
):
    imputed = brute_force.impute(districts.to_numpy(), 3, shrink)[0]
    assert_same_rows(
        query(spark, data_dir),
        build_imputed_rows(districts.index, districts.to_numpy(), imputed),
    )


def test_district_rank_scores_match_brute_force(spark, data_dir, districts):
    assert_same_rows(
        plans.estimate_ncp(spark, data_dir),
        brute_force.compute_rank_scores(districts.to_numpy()),
    )


def test_recovers_true_rank_and_masked_values(gappy, planted):
    ground_truth, masked = planted
    result = impute.impute_pca(gappy, FEATURE_COLUMNS)
    imputed = result.table.orderBy("id").toPandas()[FEATURE_COLUMNS].to_numpy()
    observed = np.isfinite(masked)
    assert (result.ncp, result.convergence.converged) == (2, True)
    assert (imputed[observed] == masked[observed]).all()
    assert (
        np.median(
            (np.abs(imputed - ground_truth) / ground_truth.std(axis=0))[~observed]
        )
        < 0.05
    )


@pytest.mark.parametrize(
    "max_pattern_cells", [impute.MAX_PATTERN_CELLS, 0], ids=["by pattern", "by row"]
)
def test_imputation_resumes_from_checkpoint(
    gappy, planted, output, commits, max_pattern_cells
):
    settings = {
        "progress": CheckpointConfig.of(output, gappy),
        "max_pattern_cells": max_pattern_cells,
    }
    impute.impute_pca(
        gappy, FEATURE_COLUMNS, 2, "regularized", max_rounds=2, **settings
    )
    commits.made.clear()
    result = impute.impute_pca(
        gappy, FEATURE_COLUMNS, 2, "regularized", max_rounds=3, **settings
    )
    imputed, rss, _ = brute_force.impute(planted[1], 2, shrink=True, max_rounds=3)
    assert [metadata["rounds"] for metadata in commits.to("output")] == [3]
    assert (result.convergence.rss, result.convergence.converged) == (
        pytest.approx(rss),
        False,
    )
    assert_same_rows(
        result.table, build_imputed_rows(range(150), planted[1], imputed), 1e-7
    )


def test_interrupted_job_does_not_recompute_completed_iterations(
    spark, gappy, planted, output, monkeypatch
):
    original_principal_axes = impute.principal_axes
    calls = []

    def fail_on_fifth_call(matrix):
        calls.append(matrix)
        if len(calls) == 5:
            raise InterruptedError
        return original_principal_axes(matrix)

    monkeypatch.setattr(impute, "principal_axes", fail_on_fifth_call)
    with pytest.raises(InterruptedError):
        impute_matrix(gappy, output, 2)
    impute_matrix(gappy, output, 2)
    _, rss, iterations = brute_force.impute(planted[1], 2, shrink=False)
    assert len(calls) == iterations + 1
    metadata = StoredTable(spark, f"{output}/completed").notes
    assert metadata == {
        "ncp": 2,
        "rounds": iterations,
        "rss": pytest.approx(rss),
        "converged": True,
    }


def test_rank_zero_imputes_column_means(frame):
    df = frame("x double, y int", [(1.0, None), (3.0, 4), (None, 8)])
    assert_same_rows(
        impute.impute_pca(df, ["x", "y"], 0).table,
        [(1.0, 6.0, 1), (3.0, 4.0, 0), (2.0, 8.0, 1)],
    )


@pytest.mark.parametrize("second", [(2.0, 2.0, None), (None, None, None)])
def test_rejects_constant_or_all_null_column(frame, second):
    with pytest.raises(ValueError, match=r"\['y'\]"):
        impute.impute_pca(
            frame("x double, y double", list(zip((1.0, 2.0, 3.0), second))),
            ["x", "y"],
            1,
        )


def test_rejects_invalid_settings(gappy):
    with pytest.raises(ValueError, match="method"):
        impute.impute_pca(gappy, FEATURE_COLUMNS, 2, "nearest")
    with pytest.raises(ValueError, match="rank"):
        impute.impute_pca(gappy, FEATURE_COLUMNS, 6)
