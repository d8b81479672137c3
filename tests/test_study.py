import math

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, connect
from trivane.jobs import matrix as jobs
from trivane.operators import quantiles
from trivane.operators.matrix import panel, profile
from trivane.plans import matrix as plans
from trivane.plans.matrix import VARIABLES
from trivane.plans.matrix_sql import INDICATOR_PIVOT_SQL
from trivane.sources.store import StoredTable, read_published_table

YEARS = range(2016, 2021)

# Synthetic panel with a duplicate row, conflicting and missing values, similar indicator names and out-of-region countries.
PANEL_ROWS = [
    (name, name[:3], indicator, "code", 1.0, None, None, value, math.nan)
    for name, indicator, value in [
        ("Aland", "GDP per head", 5.0),
        ("Aland", "GDP per head", 5.0),
        ("Aland", "School places", 1.0),
        ("Aland", "School places", 2.0),
        ("Borea", "GDP growth", 7.0),
        ("Borea", "GDP growth", math.nan),
        ("Borea", "Schooling years", 9.0),
        ("Cyra", "School places", None),
        ("Dune", "gdp per head", 3.0),
        ("Elsewhere", "GDP per head", 4.0),
        ("Unlisted", "GDP per head", 4.0),
    ]
]
COUNTRY_ROWS = [(code, "North", None) for code in ("Ala", "Bor", "Cyr", "Dun")] + [
    ("Els", None, None)
]


@pytest.fixture(scope="module")
def sheets(frame):
    return frame("indicator_panel", PANEL_ROWS), frame("country_meta", COUNTRY_ROWS)


def load_pivoted_panel(data_dir, region=panel.STUDY_REGION, year=panel.STUDY_YEAR):
    sql = INDICATOR_PIVOT_SQL.replace(panel.STUDY_REGION, region).replace(
        "y2019", f"y{year}"
    )
    return connect(data_dir).sql(sql).df().set_index("country_name")


def brute_force_impute(pdf):
    rank = next(
        score[0]
        for score in brute_force.compute_rank_scores(pdf.to_numpy())
        if score[3]
    )
    return brute_force.impute(pdf.to_numpy(), rank, shrink=False)[0], rank


def test_pivot_reports_conflicts_and_name_collisions(spark, sheets, output):
    matrix = jobs.pivot_study(*sheets, output, "North", 2019, ["GDP", "School"])
    assert matrix.columns == ["country_name", "gdp", "school"]
    assert_same_rows(
        matrix, [("Aland", 5.0, None), ("Borea", 7.0, None), ("Cyra", None, None)]
    )
    assert_same_rows(
        read_published_table(spark, f"{output}/conflicts"),
        [("Aland", "School", 1.0, 2.0)],
    )
    assert_same_rows(
        read_published_table(spark, f"{output}/name_collisions"),
        [("GDP", "GDP per head"), ("GDP", "GDP growth")],
    )


def test_pivot_accepts_full_indicator_names(sheets, output):
    matrix = jobs.pivot_study(
        *sheets, output, "North", 2019, ["GDP per head", "Schooling years"]
    )
    assert matrix.columns == ["country_name", "gdp", "schooling"]
    assert_same_rows(matrix, [("Aland", 5.0, None), ("Borea", None, 9.0)])


def test_rejects_unknown_years_and_ambiguous_short_names(sheets):
    with pytest.raises(ValueError, match="not 1999"):
        panel.select_period(sheets[0], 1999)
    with pytest.raises(ValueError, match="gdp"):
        panel.short_names(["GDP per head", "GDP growth"])


def test_publish_observations_overwrites_only_input_year_partitions(
    spark, sheets, output
):
    jobs.publish_observations(*sheets, output)
    unaffected_paths = StoredTable(spark, f"{output}/observations").locations(["2016"])
    revised_df = (
        sheets[0].drop("y2016").filter("country_name IN ('Elsewhere', 'Unlisted')")
    )
    observations = jobs.publish_observations(revised_df, sheets[1], output)
    assert (
        StoredTable(spark, f"{output}/observations").locations(["2016"])
        == unaffected_paths
    )
    assert observations.filter("year_no = 2016").count() == len(PANEL_ROWS)
    expected = [
        ("Els", "code", 2019, 4.0, None, True),
        ("Unl", "code", 2019, 4.0, None, False),
    ]
    assert_same_rows(observations.filter("year_no > 2016"), expected)


def test_prepared_matrix_matches_brute_force_imputation(spark, data_dir):
    pdf = load_pivoted_panel(data_dir)
    imputed, rank = brute_force_impute(pdf)
    expected = [
        (name, *row, null_count, rank)
        for name, row, null_count in zip(pdf.index, imputed, pdf.isna().sum(axis=1))
    ]
    assert_same_rows(plans.indicator_study_prepare(spark, data_dir), expected)


def test_report_resumes_from_saved_matrix(spark, data_dir, output, commits):
    input_dfs = plans.read_indicator_tables(spark, data_dir)
    jobs.prepare_study(*input_dfs, output)
    report = jobs.report_study(*input_dfs, output)
    assert len(commits.to("matrix")) == 1

    pdf = load_pivoted_panel(data_dir)
    imputed = brute_force_impute(pdf)[0]
    eigenvalues, eigenvectors = brute_force.components(imputed)
    expected = []
    for k, eigenvalue in enumerate(eigenvalues[:3]):
        for name, loading in zip(VARIABLES, eigenvectors[:, k]):
            metrics = (
                loading * eigenvalue**0.5,
                loading**2 * eigenvalue,
                100 * loading**2,
            )
            expected.append(("variable", name, k + 1, *metrics, 100 * eigenvalue / 9))
        for name, z in zip(pdf.index, brute_force.standardize(imputed)):
            score = z @ eigenvectors[:, k]
            metrics = (
                score,
                score**2 / (z @ z) if z @ z >= 1e-12 else None,
                100 * score**2 / (len(imputed) * eigenvalue),
            )
            expected.append(("country", name, k + 1, *metrics, 100 * eigenvalue / 9))
    assert_same_rows(report, expected, 1e-6)
    expected_counts = {
        "summary": 9,
        "moments": 9,
        "model": 81,
        "explained_variance": 9,
        "components_needed": 2,
        "variables": 81,
    }
    for name, row_count in {**expected_counts, "countries": 9 * len(imputed)}.items():
        assert read_published_table(spark, f"{output}/{name}").count() == row_count


def test_pca_eigenvalues_by_region_and_year(spark, data_dir):
    expected = []
    for (region,) in (
        connect(data_dir)
        .sql("SELECT DISTINCT region FROM country_meta WHERE region NOT NULL")
        .fetchall()
    ):
        for year in YEARS:
            complete_pdf = load_pivoted_panel(data_dir, region, year).dropna()
            if len(complete_pdf) >= 10 and (complete_pdf.nunique() > 1).all():
                eigenvalues = brute_force.components(complete_pdf.to_numpy())[0]
                cumulative_ratios = np.cumsum(eigenvalues) / 9
                expected += [
                    (
                        region,
                        year,
                        k + 1,
                        len(complete_pdf),
                        eigenvalues[k],
                        cumulative_ratios[k],
                    )
                    for k in range(3)
                ]
    assert_same_rows(plans.pca_by_region_year(spark, data_dir), expected)


def test_projects_all_years_onto_base_year_components(spark, data_dir):
    base_pdf = load_pivoted_panel(data_dir).dropna()
    eigenvectors = brute_force.components(base_pdf.to_numpy())[1][:, :3]
    expected = []
    for year in YEARS:
        z = (
            load_pivoted_panel(data_dir, year=year).dropna() - base_pdf.mean()
        ) / base_pdf.std()
        expected += [
            (name, year, *row)
            for name, row in zip(z.index, z.to_numpy() @ eigenvectors)
        ]
    assert_same_rows(plans.pca_project_years(spark, data_dir), expected)


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    pdf = connect(data_dir).table("indicator_panel").df()
    summary_rows = plans.approx_column_summary(spark, data_dir).collect()
    assert (
        len(summary_rows)
        == (pdf.groupby("indicator_name")[[f"y{year}" for year in YEARS]].count() > 0)
        .sum()
        .sum()
    )
    for row in summary_rows:
        values = pdf[pdf.indicator_name == row.indicator_name][
            f"y{row.year_no}"
        ].dropna()
        assert (row.observed, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean == pytest.approx(values.mean())
        for name, fraction in profile.QUARTILES.items():
            assert (values < row[name]).sum() <= (fraction + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (fraction - 0.001) * len(values) - 1


@pytest.mark.parametrize("tasks_per_sketch", [quantiles.TASKS_PER_SKETCH, 2])
def test_exact_quartiles_of_large_tied_sparse_and_all_null_columns(
    spark, monkeypatch, tasks_per_sketch
):
    monkeypatch.setattr(quantiles, "TASKS_PER_SKETCH", tasks_per_sketch)
    df = spark.range(0, 30_002, numPartitions=6).selectExpr(
        "exp(10 * sin(id)) AS smooth",
        "sqrt(id) AS sorted",
        "double(if(id % 3 = 0, 5, id % 11)) AS tied",
        "double(if(id < 15001, 0, 100)) AS split",
        "if(id < 4, double(id * id), double('NaN')) AS tiny",
        "double(NULL) AS empty",
    )
    expected = [("empty", 0, 30_002, *[None] * 6)]
    for name, values in df.drop("empty").toPandas().items():
        minimum, q1, median, q3, maximum = np.nanquantile(
            values, [0, 0.25, 0.5, 0.75, 1]
        )
        expected.append(
            (
                name,
                values.count(),
                values.isna().sum(),
                minimum,
                q1,
                median,
                values.mean(),
                q3,
                maximum,
            )
        )
    assert_same_rows(profile.column_summary(df, df.columns), expected, 1e-12)


def test_summary_lists_columns_of_empty_table(frame):
    assert_same_rows(
        profile.column_summary(frame("x double", []), ["x"]), [("x", 0, 0, *[None] * 6)]
    )


def test_variance_is_stable_with_large_offset_and_requires_two_values(frame):
    df = frame(
        "x double, y double", [(1e9 + 1, 3.0), (1e9 + 2, None), (1e9 + 3, math.nan)]
    )
    assert_same_rows(
        profile.column_moments(df, ["x", "y"]), [("x", 1e9 + 2, 1.0), ("y", 3.0, None)]
    )


def test_standardize_keeps_incomplete_rows_and_saves_scaling_parameters(
    spark, frame, output
):
    schema = "name string, x double"
    scaled_df = jobs.standardize_matrix(
        frame(schema, [("a", 1.0), ("b", 3.0), ("c", 5.0), ("d", math.nan)]), output
    )
    assert_same_rows(scaled_df, [("a", -1.0), ("b", 0.0), ("c", 1.0), ("d", None)])
    assert_same_rows(
        read_published_table(spark, f"{output}/scaling"), [("x", 3, 3.0, 2.0)]
    )
    with pytest.raises(ValueError, match="two distinct values"):
        jobs.standardize_matrix(
            frame(schema, [("a", 0.1), ("b", 0.1), ("c", None)]), output
        )


def test_indicator_coverage_matches_hand_computed_values(frame):
    countries = frame(
        "country_meta",
        [("Ala", "North", None), ("Cyr", "North", None), ("Bor", None, None)],
    )
    coverage = panel.indicator_coverage(frame("indicator_panel", PANEL_ROWS), countries)
    expected = [
        ("North", "School places", 2016, 2, 2, 0.0, 1),
        ("North", "GDP per head", 2016, 2, 1, 50.0, 2),
        ("North", "GDP per head", 2019, 2, 1, 50.0, 1),
        ("North", "School places", 2019, 2, 1, 50.0, 2),
        ("North", "GDP per head", 2020, 2, 0, 100.0, 1),
        ("North", "School places", 2020, 2, 0, 100.0, 2),
    ]
    assert_same_rows(coverage.filter("year_no NOT IN (2017, 2018)"), expected)
