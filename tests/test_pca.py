import math
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows, connect
from trivane.jobs import matrix as jobs
from trivane.operators.matrix import diagnostics, leading, moments, pca
from trivane.plans import matrix as plans
from trivane.plans import streams
from trivane.plans.loans_sql import LOANS_CTES
from trivane.plans.matrix import VARIABLES
from trivane.sources.store import StoredTable, read_published_table

POINT_SCHEMA = "name string, x double, y double"
FIVE_POINTS = [
    ("a", 1.0, 2.0),
    ("b", 2.0, 1.0),
    ("c", 3.0, 4.0),
    ("d", 4.0, 3.0),
    ("e", 5.0, 5.0),
]
POINTS_WITH_MISSING_VALUES = [
    *FIVE_POINTS,
    ("f", None, 1.0),
    ("g", math.nan, 1.0),
    ("h", 1.0, math.inf),
]


@pytest.fixture(scope="module")
def districts(data_dir):
    districts_pdf = (
        connect(data_dir).table("district_matrix").df().set_index("district_name")
    )
    complete_pdf = districts_pdf.dropna()
    eigenvalues, eigenvectors = brute_force.components(complete_pdf.to_numpy())
    scores = brute_force.standardize(complete_pdf.to_numpy()) @ eigenvectors
    return SimpleNamespace(
        table=districts_pdf,
        complete=complete_pdf,
        values=eigenvalues,
        axes=eigenvectors,
        scores=scores,
    )


@pytest.fixture(scope="module")
def embeddings(data_dir):
    is_valid = "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
    return np.array(
        connect(data_dir)
        .sql(f"SELECT embedding FROM embeddings WHERE {is_valid}")
        .fetchall()
    )[:, 0]


def compute_individual_metrics(districts):
    n = len(districts.scores)
    return [
        (
            name,
            k + 1,
            row[k] ** 2 / (row**2).sum(),
            100 * row[k] ** 2 / (n * districts.values[k]),
        )
        for name, row in zip(districts.complete.index, districts.scores)
        for k in range(3)
    ]


def test_model_matches_reference(spark, data_dir, districts):
    centers = districts.complete.mean()
    scales = districts.complete.std()
    expected = [
        (
            k + 1,
            name,
            districts.axes[j, k],
            eigenvalue**0.5,
            centers[name],
            scales[name],
        )
        for k, eigenvalue in enumerate(districts.values)
        for j, name in enumerate(VARIABLES)
    ]
    assert_same_rows(plans.pca_fit(spark, data_dir), expected)


def test_scores_match_reference(spark, data_dir, districts):
    expected = [
        (name, *row[:3])
        for name, row in zip(districts.complete.index, districts.scores)
    ]
    assert_same_rows(plans.pca_scores(spark, data_dir), expected)


def test_explained_variance_and_component_selection(spark, data_dir, districts):
    cumulative = np.cumsum(districts.values) / 9
    scree = [
        (k + 1, variance, variance**0.5, variance / 9, cumulative[k])
        for k, variance in enumerate(districts.values)
    ]
    assert_same_rows(plans.explained_variance(spark, data_dir), scree)
    selection = [
        (
            pct,
            (cumulative < pct / 100).sum() + 1,
            100 * cumulative[cumulative >= pct / 100][0],
        )
        for pct in (70, 80)
    ]
    assert_same_rows(plans.select_components(spark, data_dir), selection)


def test_variable_coordinates_equal_correlations_with_scores(
    spark, data_dir, districts
):
    coords = np.corrcoef(districts.complete.to_numpy(), districts.scores, rowvar=False)[
        :9, 9:
    ]
    expected = [
        (name, k + 1, coords[j, k], coords[j, k] ** 2, 100 * districts.axes[j, k] ** 2)
        for j, name in enumerate(VARIABLES)
        for k in range(9)
    ]
    assert_same_rows(plans.pca_variable_diagnostics(spark, data_dir), expected)


def test_individual_diagnostics(spark, data_dir, districts):
    assert_same_rows(
        plans.pca_individual_diagnostics(spark, data_dir),
        compute_individual_metrics(districts),
    )


def test_ranked_individuals(spark, data_dir, districts):
    expected = []
    for component in (1, 2, 3):
        for col_idx, metric in ((2, "cos2"), (3, "contrib")):
            rows = [
                row
                for row in compute_individual_metrics(districts)
                if row[1] == component
            ]
            rows.sort(
                key=lambda row, col_idx=col_idx: (-round(row[col_idx], 12), row[0])
            )
            expected += [
                (component, metric, rank, row[0], row[col_idx])
                for rank, row in enumerate(rows[:20], 1)
            ]
    assert_same_rows(plans.rank_individuals(spark, data_dir), expected)


@pytest.mark.parametrize("k", [None, 2, 10])
def test_ranking_breaks_ties_by_name_with_and_without_limit(frame, k):
    rows = [("b", 1, 0.5), ("a", 1, 0.5), ("c", 1, None), ("d", 1, 0.9), ("e", 2, 0.1)]
    ranked_df = diagnostics.rank_individuals(
        frame("name string, component int, cos2 double", rows), "name", k, ["cos2"]
    )
    expected = [
        (2, 1, "e"),
        *[(1, rank, name) for rank, name in enumerate("dab"[:k], 1)],
    ]
    assert_same_rows(ranked_df.select("component", "rank_no", "name"), expected)


def test_biplot(spark, data_dir, districts):
    points = [
        ("district", name, row)
        for name, row in zip(districts.complete.index, districts.scores)
    ]
    points += [
        ("variable", name, row)
        for name, row in zip(VARIABLES, districts.axes * districts.values**0.5)
    ]
    axis_pairs = list(combinations(range(3), 2))
    expected = [
        (x + 1, y + 1, kind, label, row[x], row[y])
        for kind, label, row in points
        for x, y in axis_pairs
    ]
    assert_same_rows(plans.biplot_table(spark, data_dir), expected)


def test_stream_scoring_imputes_missing_values_with_mean(spark, data_dir, districts):
    z = (districts.table - districts.complete.mean()) / districts.complete.std()
    scores = z.fillna(0).to_numpy() @ districts.axes
    missing_counts = z.isna().sum(axis=1)
    expected = [
        (name, *row[:3], (row[3:] ** 2).sum(), missing_counts[name])
        for name, row in zip(z.index, scores)
    ]
    assert_same_rows(streams.stream_pca_scoring(spark, data_dir), expected)


def test_client_profiles(spark, data_dir):
    profiles = connect(data_dir).sql(
        f"""{LOANS_CTES} SELECT client_uuid, count(*), avg(principal), avg(coalesce(term, 0)),
            avg(coalesce(times_rescheduled, 0)), avg((account_status = 'Late')::INT) FROM book GROUP BY ALL"""
    )
    profiles_pdf = profiles.df().set_index("client_uuid").astype(float)
    scores = (
        brute_force.standardize(profiles_pdf.to_numpy())
        @ brute_force.components(profiles_pdf.to_numpy())[1]
    )
    expected = [(name, *row[:2]) for name, row in zip(profiles_pdf.index, scores)]
    assert_same_rows(plans.client_profile_pca(spark, data_dir), expected)


def test_spectrum_of_wide_vectors(spark, data_dir, embeddings):
    eigenvalues = brute_force.components(embeddings)[0]
    cumulative = np.cumsum(eigenvalues) / 64
    expected = [
        (
            k + 1,
            eigenvalues[k],
            cumulative[k],
            bool(k <= (cumulative < 0.8).sum()),
            len(embeddings),
        )
        for k in range(64)
    ]
    assert_same_rows(plans.pca_wide_vectors(spark, data_dir), expected)


def test_reduce_vectors_scores_only_valid_vectors(spark, frame, output):
    valid = (
        np.random.default_rng(3).normal(size=(12, 3)).astype(np.float32).astype(float)
    )
    invalid = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 2.0],
        [1.0, math.nan, 2.0],
        [1.0, 2.0, 3.0, 4.0],
    ]
    scree_df = jobs.reduce_vectors(
        frame("embeddings", list(enumerate([*valid.tolist(), *invalid]))),
        output,
        3,
        share=0.5,
    )
    num_retained = scree_df.filter("retained").count()
    expected = (
        brute_force.standardize(valid)
        @ brute_force.components(valid)[1][:, :num_retained]
    )
    scores = read_published_table(spark, f"{output}/scores").orderBy("vec_id").collect()
    np.testing.assert_allclose([row.scores for row in scores], expected, atol=1e-9)


def assert_captures_top_variance(components_df, vectors, num_components):
    components_pdf = components_df.toPandas()
    loadings = components_pdf.pivot(
        index="dim_no", columns="component", values="loading"
    ).to_numpy()
    variances = components_pdf.groupby("component").score_variance.first().to_numpy()
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(num_components), atol=1e-9)
    scores = brute_force.standardize(vectors) @ loadings
    np.testing.assert_allclose(scores.var(axis=0, ddof=1), variances, atol=1e-9)
    assert (loadings.max(axis=0) >= -loadings.min(axis=0)).all()
    assert (np.diff(variances) <= 0).all()
    assert (
        variances.sum()
        >= 0.995 * brute_force.components(vectors)[0][:num_components].sum()
    )


def test_leading_components_of_embeddings(spark, data_dir, embeddings):
    components_df = plans.approx_leading_components(spark, data_dir)
    assert_captures_top_variance(components_df, embeddings, 8)
    assert_same_rows(plans.approx_leading_components(spark, data_dir), components_df)


@pytest.mark.parametrize("rows", [3, 300])
def test_leading_components_of_high_dimensional_vectors(frame, rows):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(rows, 6)) @ rng.normal(size=(6, 400)) + rng.normal(
        size=(rows, 400)
    )
    vectors_df = frame(
        "v array<double>", [(vector,) for vector in [*vectors.tolist(), None, [1.0]]]
    )
    assert_captures_top_variance(
        leading.leading_components(vectors_df, "v", 400, 4), vectors, 4
    )


def test_pca_matches_hand_computed_values(spark, frame, output):
    points_df = frame(POINT_SCHEMA, POINTS_WITH_MISSING_VALUES)
    jobs.fit_components(points_df, output)
    assert StoredTable(spark, f"{output}/model").notes == {"rows_left_out": 3}
    model = jobs.load_model(spark, f"{output}/model")
    np.testing.assert_allclose(model.eigenvalues, [1.8, 0.2])
    np.testing.assert_allclose(model.loadings * 2**0.5, [[1, 1], [1, -1]])
    assert [model.components_for(threshold) for threshold in (0.5, 0.9, 0.91, 1)] == [
        1,
        1,
        2,
        2,
    ]
    for normalize, total in ((False, 80.0), (True, 100.0)):
        metrics_df = diagnostics.individual_diagnostics(
            points_df, "name", model, 2, normalize
        )
        assert_same_rows(
            metrics_df.groupBy("component").sum("contrib"), [(1, total), (2, total)]
        )
    centroid_df = diagnostics.individual_diagnostics(
        frame(POINT_SCHEMA, [("m", *model.center)]), "name", model, 1
    )
    assert_same_rows(centroid_df, [("m", 1, 0.0, None, 0.0)])


@pytest.mark.parametrize(
    ("center", "scale"), [(True, False), (False, True), (False, False)]
)
def test_centering_and_scaling_are_optional(frame, center, scale):
    matrix = np.array([row[1:] for row in FIVE_POINTS]) * [1, 7]
    model = pca.pca_fit(
        frame("x double, y double", matrix.tolist()), ["x", "y"], center, scale
    )
    matrix = matrix - matrix.mean(axis=0) * center
    matrix = matrix / np.sqrt((matrix**2).sum(axis=0) / 4) if scale else matrix
    np.testing.assert_allclose(model.eigenvalues, np.linalg.svd(matrix)[1] ** 2 / 4)


def test_degenerate_input_raises(frame):
    with pytest.raises(ValueError, match=r"\['y'\]"):
        pca.pca_fit(
            frame(
                POINT_SCHEMA,
                [("a", 1.0, 0.1), ("b", 2.0, 0.1), ("c", 3.0, 0.1), ("d", None, 5.0)],
            ),
            ["x", "y"],
        )
    with pytest.raises(ValueError, match="two complete rows"):
        pca.correlation_matrix(
            frame(POINT_SCHEMA, POINTS_WITH_MISSING_VALUES[5:]), ["x", "y"]
        )
    two_row_model = pca.pca_fit(frame(POINT_SCHEMA, FIVE_POINTS[:2]), ["x", "y"])
    with pytest.raises(ValueError, match="has 1 components"):
        two_row_model.leading(2)


def test_moments_are_numerically_stable_with_large_offsets_and_many_partitions(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(0, 400, numPartitions=20)
    actual = moments.vector_moments(
        df, F.expr("array(1e9 + id % 7, double(id * id % 11))")
    )
    expected = np.cov(np.arange(400) % 7, np.arange(400) ** 2 % 11)
    np.testing.assert_allclose(actual.scatter / 399, expected, atol=1e-6)
