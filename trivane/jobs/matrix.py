"""Standardization, imputation and PCA jobs for a labelled matrix, and the indicator study built on them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.operators.matrix import diagnostics, pca, profile
from trivane.operators.matrix import panel as panels
from trivane.operators.matrix.impute import MAX_ROUNDS, impute_pca
from trivane.operators.matrix.panel import STUDY_INDICATORS, STUDY_REGION, STUDY_YEAR
from trivane.operators.matrix.pca import PcaModel
from trivane.session import run_concurrently, materialize
from trivane.sources.csv import MatrixCsv, csv_sink
from trivane.sources.progress import CheckpointConfig, digest
from trivane.sources.store import (
    StoredTable,
    publish,
    publish_all,
    read_published_table,
)
from trivane.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# A fully imputed row lies at the centroid up to rounding error, so its direction is meaningless.
_CENTRE_TOLERANCE = 1e-12


def save_model(
    spark: SparkSession, model: PcaModel, path: str, **metadata: int
) -> DataFrame:
    return publish(model.to_frame(spark).coalesce(1), path, **metadata)


def load_model(spark: SparkSession, path: str) -> PcaModel:
    return PcaModel.from_frame(read_published_table(spark, path))


def standardize_matrix(matrix: DataFrame, output: str) -> DataFrame:
    """Standardize all columns except the first and publish the scaling parameters to ``<output>/scaling``."""
    scaling = profile.column_scaling(matrix, matrix.columns[1:])
    scaling_df = create_local_dataframe(
        matrix.sparkSession,
        scaling,
        "variable string, observed bigint, center double, scale double",
    )
    publish(scaling_df.coalesce(1), f"{output}/scaling")
    return profile.standardize(matrix, scaling)


def impute_matrix(
    matrix: DataFrame,
    output: str,
    ncp: int | None = None,
    method: str = "em",
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Impute missing values in all columns except the first and publish the result to ``<output>/completed``.

    The table metadata records the rank, round count and convergence status. An interrupted run resumes
    from the checkpoint in ``<output>/progress``.
    """
    checkpoint_config = CheckpointConfig.of(f"{output}/progress", matrix)
    result = impute_pca(
        matrix, matrix.columns[1:], ncp, method, max_rounds, progress=checkpoint_config
    )
    return publish(
        result.table,
        f"{output}/completed",
        ncp=result.ncp,
        **asdict(result.convergence),
    )


def fit_components(matrix: DataFrame, output: str) -> DataFrame:
    """Fit a standardized PCA on all columns except the first and publish the model to ``<output>/model``.

    The table metadata records the number of rows excluded because of missing values.
    """
    model = pca.pca_fit(matrix, matrix.columns[1:])
    num_excluded = matrix.count() - model.rows_used
    log.info("fitted %d rows and left out %d with gaps", model.rows_used, num_excluded)
    return save_model(
        matrix.sparkSession, model, f"{output}/model", rows_left_out=num_excluded
    )


def reduce_vectors(
    embeddings: DataFrame, output: str, width: int, share: float = 0.8
) -> DataFrame:
    """Reduce (key, array) rows with standardized PCA, keeping enough components to explain ``share`` of the variance.

    Publishes ``<output>/model`` and ``<output>/scores`` and returns the scree table.
    """
    spark, (key_col, vector_col) = embeddings.sparkSession, embeddings.columns[:2]
    model = pca.pca_fit_vectors(embeddings, vector_col, width)
    num_components = model.components_for(share)
    run_concurrently(
        spark,
        lambda: save_model(spark, model, f"{output}/model"),
        lambda: publish(
            pca.vector_scores(embeddings, [key_col], vector_col, model, num_components),
            f"{output}/scores",
        ),
    )
    return diagnostics.explained_variance(spark, model).select(
        "component",
        "eigenvalue",
        "cumulative_share",
        (F.col("component") <= num_components).alias("retained"),
        F.lit(model.rows_used).cast("bigint").alias("rows_used"),
    )


def publish_observations(
    panel: DataFrame, countries: DataFrame, output: str
) -> DataFrame:
    """Publish the panel in long form as ``<output>/observations``, replacing only the years that it holds."""
    long_df = panels.melt_years(panels.join_country_metadata(panel, countries))
    table = StoredTable(panel.sparkSession, f"{output}/observations", F.col("year_no"))
    table.replace_parts(
        long_df.select(
            "country_code", "indicator_code", "year_no", "reading", "region", "in_meta"
        ),
        emptied=map(str, panels.year_columns(panel).values()),
    )
    return table.read()


def pivot_study(
    panel: DataFrame,
    countries: DataFrame,
    output: str,
    region: str = STUDY_REGION,
    year: int = STUDY_YEAR,
    indicators: Sequence[str] = STUDY_INDICATORS,
) -> DataFrame:
    """Pivot one region and year of the panel to one row per country and publish it to ``<output>/pivot``.

    Cells with conflicting values go to ``<output>/conflicts`` and are null in the pivot. Distinct
    indicators that map to the same variable name go to ``<output>/name_collisions``.
    """
    filtered_df = panels.filter_panel(
        panels.join_country_metadata(panel, countries), region, indicators
    )
    columns = ("country_name", "indicator", "indicator_name", "reading")
    observations = materialize(panels.select_period(filtered_df, year).select(*columns))
    tables = {
        "pivot": panels.pivot_indicators(observations, ["country_name"], indicators),
        "conflicts": panels.find_conflicting_cells(observations, ["country_name"]),
        "name_collisions": panels.find_name_collisions(observations),
    }
    return publish_all(output, **tables)["pivot"]


def prepare_study(
    panel: DataFrame,
    countries: DataFrame,
    output: str,
    region: str = STUDY_REGION,
    year: int = STUDY_YEAR,
    indicators: Sequence[str] = STUDY_INDICATORS,
) -> DataFrame:
    """Pivot the panel, select a rank, impute missing values and write the matrix as CSV to ``<output>/matrix``.

    If the saved matrix has the same pivot digest, it is reused and imputation is skipped.
    """
    pivot_df = pivot_study(panel, countries, output, region, year, indicators)
    pivot_digest = digest(pivot_df)
    saved_matrix = MatrixCsv(panel.sparkSession, f"{output}/matrix")
    if saved_matrix.notes.get("pivot") == pivot_digest:
        return saved_matrix.read()
    result = impute_pca(pivot_df, panels.short_names(indicators))
    imputed_df = result.table.withColumn("ncp", F.lit(result.ncp))
    return csv_sink(
        imputed_df,
        saved_matrix.path,
        "country_name",
        pivot=pivot_digest,
        **asdict(result.convergence),
    )


def report_study(
    panel: DataFrame,
    countries: DataFrame,
    output: str,
    region: str = STUDY_REGION,
    year: int = STUDY_YEAR,
    indicators: Sequence[str] = STUDY_INDICATORS,
    components: int = 3,
) -> DataFrame:
    """Run the full indicator study and return variable and country diagnostics for the leading components.

    In addition to the outputs of :func:`prepare_study`, publishes ``summary``, ``moments``, ``model``,
    ``explained_variance``, ``components_needed``, ``variables`` and ``countries`` under ``output``.
    The last two cover all components.
    """
    spark = panel.sparkSession
    variables = panels.short_names(indicators)
    matrix = prepare_study(panel, countries, output, region, year, indicators)

    def fit_and_publish_pca() -> tuple[PcaModel, dict[str, DataFrame]]:
        model = pca.pca_fit(matrix, variables)
        tables = {
            "moments": profile.column_moments(matrix, variables),
            "model": model.to_frame(spark).coalesce(1),
            "explained_variance": diagnostics.explained_variance(spark, model).coalesce(
                1
            ),
            "components_needed": diagnostics.select_components(spark, model).coalesce(
                1
            ),
            "variables": diagnostics.variable_diagnostics(spark, model).coalesce(1),
            "countries": diagnostics.individual_diagnostics(
                matrix,
                "country_name",
                model,
                model.components,
                min_squared_distance=_CENTRE_TOLERANCE,
            ),
        }
        return model, publish_all(output, **tables)

    def publish_summary() -> None:
        publish(profile.column_summary(matrix, variables), f"{output}/summary")

    (model, tables), _ = run_concurrently(spark, fit_and_publish_pca, publish_summary)
    variable_stats_df = (
        tables["variables"]
        .withColumnRenamed("variable", "label")
        .withColumn("kind", F.lit("variable"))
    )
    country_stats_df = (
        tables["countries"]
        .withColumnRenamed("country_name", "label")
        .withColumn("kind", F.lit("country"))
    )
    variance_pct = F.element_at(
        F.lit((100 * model.eigenvalues / len(variables)).tolist()), F.col("component")
    )
    return (
        variable_stats_df.unionByName(country_stats_df)
        .filter(F.col("component") <= components)
        .select(
            "kind",
            "label",
            "component",
            "coord",
            "cos2",
            "contrib",
            variance_pct.alias("variance_pct"),
        )
    )


def project_years(
    panel: DataFrame,
    countries: DataFrame,
    output: str,
    region: str = STUDY_REGION,
    year: int = STUDY_YEAR,
    indicators: Sequence[str] = STUDY_INDICATORS,
    components: int = 3,
) -> DataFrame:
    """Fit a PCA on one year, save it to ``<output>/model`` and project every year's complete rows onto it."""
    spark = panel.sparkSession
    keys = ["country_name", "year_no"]
    observations = panels.melt_years(
        panels.filter_panel(
            panels.join_country_metadata(panel, countries), region, indicators
        )
    )
    pivot_df = materialize(panels.pivot_indicators(observations, keys, indicators))
    model = pca.pca_fit(
        pivot_df.filter(F.col("year_no") == year), panels.short_names(indicators)
    )
    save_model(spark, model, f"{output}/model")
    return pca.pca_scores(
        pivot_df, keys, load_model(spark, f"{output}/model"), components
    )
