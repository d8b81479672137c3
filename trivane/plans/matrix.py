"""Multivariate queries over ``indicator_panel``, ``country_meta``, ``district_matrix`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trivane.jobs import matrix as jobs
from trivane.operators.loans.risk import PROFILE_VARIABLES, client_profiles
from trivane.operators.matrix import diagnostics, impute, leading, panel, pca, profile
from trivane.plans.loans import read_portfolio
from trivane.session import materialize, new_scratch_dir
from trivane.sources.csv import csv_sink
from trivane.sources.tables import read_table

VARIABLES = panel.short_names(panel.STUDY_INDICATORS)
COMPONENTS = 3
EMBEDDING_WIDTH = 64


def read_indicator_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "indicator_panel"), read_table(
        spark, data_dir, "country_meta"
    )


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "district_matrix")


def fit_district_pca(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, pca.PcaModel]:
    districts_df = read_districts(spark, data_dir)
    return districts_df, pca.pca_fit(districts_df, VARIABLES)


def indicator_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the study's indicators for its region and year to one row per country, keeping missing values."""
    return jobs.pivot_study(
        *read_indicator_tables(spark, data_dir), new_scratch_dir(spark, "study")
    )


def indicator_study_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the study matrix at a cross-validated rank, export it to CSV and read it back."""
    return jobs.prepare_study(
        *read_indicator_tables(spark, data_dir), new_scratch_dir(spark, "study")
    )


def indicator_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study, from the raw panel to variable and country coordinates on the leading components."""
    return jobs.report_study(
        *read_indicator_tables(spark, data_dir), new_scratch_dir(spark, "study")
    )


def panel_melt_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the full panel into yearly observations with regions and publish them partitioned by year."""
    return jobs.publish_observations(
        *read_indicator_tables(spark, data_dir), new_scratch_dir(spark, "observations")
    )


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank indicators by completeness per region and year, to help select a study's variables."""
    return panel.indicator_coverage(*read_indicator_tables(spark, data_dir))


def approx_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with approximate quartiles for each indicator and year."""
    readings_df = panel.melt_years(read_table(spark, data_dir, "indicator_panel"))
    return profile.approx_summary(readings_df, ["indicator_name", "year_no"], "reading")


def pca_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading eigenvalues per region and year, to check whether the PCA structure is stable."""
    study_df = panel.filter_panel(
        panel.join_country_metadata(*read_indicator_tables(spark, data_dir)),
        None,
        panel.STUDY_INDICATORS,
    )
    group_keys = ["region", "year_no"]
    pivoted_df = panel.pivot_indicators(
        panel.melt_years(study_df),
        [*group_keys, "country_name"],
        panel.STUDY_INDICATORS,
    )
    spectrum_df = pca.grouped_spectrum(
        pivoted_df, group_keys, VARIABLES, COMPONENTS, min_rows=10
    )
    return spectrum_df.withColumnRenamed("rows_used", "countries")


def pca_project_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each country's yearly observations onto the components fitted on the study year."""
    return jobs.project_years(
        *read_indicator_tables(spark, data_dir), new_scratch_dir(spark, "projection")
    )


def matrix_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the district matrix to CSV and read it back."""
    return csv_sink(
        read_districts(spark, data_dir),
        new_scratch_dir(spark, "matrix-csv"),
        "district_name",
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's missing count, minimum, maximum, exact quartiles and mean."""
    return profile.column_summary(read_districts(spark, data_dir), VARIABLES)


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's mean and variance, which show whether the matrix needs scaling."""
    return profile.column_moments(read_districts(spark, data_dir), VARIABLES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center and scale each variable so that none dominates because of its units."""
    return jobs.standardize_matrix(
        read_districts(spark, data_dir), new_scratch_dir(spark, "scaling")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of variables over districts with no missing values."""
    return pca.correlation_matrix(read_districts(spark, data_dir), VARIABLES)


def impute_pca_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the district matrix using iterative (EM) PCA with three components."""
    return jobs.impute_matrix(
        read_districts(spark, data_dir),
        new_scratch_dir(spark, "imputation"),
        COMPONENTS,
        "em",
    )


def impute_pca_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the district matrix using regularized iterative PCA, which reduces overfitting in sparse rows."""
    output_dir = new_scratch_dir(spark, "imputation")
    return jobs.impute_matrix(
        read_districts(spark, data_dir), output_dir, COMPONENTS, "regularized"
    )


def estimate_ncp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate imputation rank by cross-validation and identify the best one."""
    return impute.estimate_ncp(read_districts(spark, data_dir), VARIABLES)


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the standardized district matrix and return the saved model."""
    model_df = jobs.fit_components(
        read_districts(spark, data_dir), new_scratch_dir(spark, "components")
    )
    return model_df.select(
        "component", "variable", "loading", "component_sd", "center", "scale"
    )


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores on the first three components for each district with no missing values."""
    districts_df, model = fit_district_pca(spark, data_dir)
    return pca.pca_scores(districts_df, ["district_name"], model, COMPONENTS)


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance explained by each component (the scree table)."""
    return diagnostics.explained_variance(spark, fit_district_pca(spark, data_dir)[1])


def select_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of components needed to explain 70% and 80% of the variance."""
    return diagnostics.select_components(spark, fit_district_pca(spark, data_dir)[1])


def pca_variable_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's coordinate, quality of representation and contribution per component."""
    return diagnostics.variable_diagnostics(spark, fit_district_pca(spark, data_dir)[1])


def pca_individual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's quality of representation and contribution per leading component."""
    districts_df, model = fit_district_pca(spark, data_dir)
    return diagnostics.individual_diagnostics(
        districts_df, "district_name", model, COMPONENTS
    ).drop("coord")


def rank_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 districts per leading component, by quality of representation and by contribution."""
    return diagnostics.rank_individuals(
        pca_individual_diagnostics(spark, data_dir), "district_name", k=20
    )


def biplot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute biplot coordinates of districts and variables for each pair of the first three components."""
    districts_df, model = fit_district_pca(spark, data_dir)
    return diagnostics.biplot_table(
        districts_df, "district_name", model, COMPONENTS, kind="district"
    )


def pca_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the embeddings, publish the model and reduced vectors, and return the scree table."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return jobs.reduce_vectors(
        embeddings_df, new_scratch_dir(spark, "reduced-vectors"), EMBEDDING_WIDTH
    )


def approx_leading_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top eight components of the embeddings without computing their covariance matrix."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return leading.leading_components(
        embeddings_df, "embedding", EMBEDDING_WIDTH, components=8
    )


def client_profile_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each client's borrowing and repayment profile onto two principal components."""
    profiles_df = materialize(client_profiles(read_portfolio(spark, data_dir)))
    return pca.pca_scores(
        profiles_df, ["client_uuid"], pca.pca_fit(profiles_df, PROFILE_VARIABLES), 2
    )
