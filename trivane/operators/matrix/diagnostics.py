"""Diagnostic tables for a fitted PCA model: scree, variables, individuals and biplot."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.functions.cleaning import column, null_as_false, quoted
from trivane.functions.vectors import double_literal
from trivane.operators.matrix.pca import (
    PcaModel,
    filter_complete_rows,
    pca_scores,
    project,
)
from trivane.operators.ordered import sorted_running_sums
from trivane.operators.relational import melt_long, nested_aggregate, top_k
from trivane.sources.tables import create_local_dataframe


def explained_variance(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Return the scree table: each component's eigenvalue and explained variance ratio."""
    eigenvalues = model.eigenvalues
    rows = zip(
        range(1, model.components + 1),
        eigenvalues,
        eigenvalues**0.5,
        eigenvalues / eigenvalues.sum(),
        model.cumulative_shares,
    )
    schema = "component int, eigenvalue double, component_sd double, variance_share double, cumulative_share double"
    return create_local_dataframe(spark, rows, schema)


def select_components(
    spark: SparkSession, model: PcaModel, thresholds_pct: Sequence[int] = (70, 80)
) -> DataFrame:
    """Return the number of components needed for each threshold and the percentage of variance they explain."""
    component_counts = {
        threshold: model.components_for(threshold / 100) for threshold in thresholds_pct
    }
    rows = [
        (threshold, count, 100 * model.cumulative_shares[count - 1])
        for threshold, count in component_counts.items()
    ]
    return create_local_dataframe(
        spark, rows, "threshold_pct int, components int, explained_pct double"
    )


def variable_diagnostics(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Return the correlation ``coord``, its square ``cos2`` and the percent ``contrib`` per variable and component."""
    loading = F.col("loading")
    coord = loading * F.col("component_sd")
    return model.to_frame(spark).select(
        "variable",
        "component",
        coord.alias("coord"),
        (coord * coord).alias("cos2"),
        (100 * loading * loading).alias("contrib"),
    )


def individual_diagnostics(
    df: DataFrame,
    key: str,
    model: PcaModel,
    n_components: int,
    normalize: bool = False,
    min_squared_distance: float = 0.0,
) -> DataFrame:
    """Return the score ``coord``, the quality ``cos2`` and the percent ``contrib`` per complete row and component.

    ``cos2`` is the component's share of the row's squared distance from the centroid over all variables.
    It is null at the centroid or within ``min_squared_distance`` of it, where the direction is undefined.
    Contributions divide by n and so sum to 100 (n - 1) / n; with ``normalize`` they sum to 100.
    """
    divisor = model.rows_used - 1 if normalize else model.rows_used
    distance_expr = f"if(squared_distance >= {double_literal(min_squared_distance)}, squared_distance, 0D)"
    metric_structs = [
        f"""struct({k} AS component, pc{k} AS coord, try_divide(pc{k} * pc{k}, {distance_expr}) AS cos2,
                   try_divide(100 * pc{k} * pc{k}, {double_literal(divisor * eigenvalue)}) AS contrib)"""
        for k, eigenvalue in enumerate(model.eigenvalues[:n_components], 1)
    ]
    scores = project(
        filter_complete_rows(df, model.variables), [key], model, n_components
    )
    return scores.selectExpr(quoted(key), f"inline(array({', '.join(metric_structs)}))")


def rank_individuals(
    diagnostics: DataFrame,
    key: str,
    k: int | None = None,
    measures: Sequence[str] = ("cos2", "contrib"),
) -> DataFrame:
    """Rank :func:`individual_diagnostics` in descending order per component and measure, keeping the top ``k``.

    When ``k`` is set, a first pass hashes the rows into ``k`` buckets to avoid a full sort. At least ``k`` rows
    reach the smallest bucket maximum, so rows below that threshold can be pruned, leaving few to sort.
    """
    group_cols = ["component", "measure"]
    metric = F.col("figure")
    long_df = melt_long(
        diagnostics,
        [key, "component"],
        {name: name for name in measures},
        "measure",
        "figure",
    )
    non_null_df = long_df.filter(metric.isNotNull())
    order_by = [metric.desc(), column(key)]
    output_cols = [*group_cols, "rank_no", column(key), metric]
    if k is None:
        return sorted_running_sums(
            non_null_df, group_cols, order_by, rank_no=F.lit(1)
        ).select(*output_cols)
    bucketed = non_null_df.withColumn("bucket", F.pmod(F.hash(metric), F.lit(k)))
    threshold_agg = {"bar": F.when(F.count("*") == k, F.min(metric))}
    thresholds = nested_aggregate(
        bucketed, group_cols, ["bucket"], {"figure": F.max(metric)}, threshold_agg
    )
    # Safe to broadcast: there is one threshold per component and measure, regardless of row count.
    candidates = non_null_df.join(F.broadcast(thresholds), group_cols).filter(
        ~null_as_false(metric < F.col("bar"))
    )
    return top_k(candidates, group_cols, order_by, k).select(*output_cols)


def biplot_table(
    df: DataFrame,
    key: str,
    model: PcaModel,
    n_components: int,
    kind: str = "individual",
) -> DataFrame:
    """Return coordinates of rows (labelled ``kind``) and variables for every pair of leading components.

    The coordinates are not rescaled for display.
    """
    component_numbers = range(1, n_components + 1)
    individuals = pca_scores(df, [key], model, n_components).withColumnRenamed(
        key, "label"
    )
    coords = model.leading(n_components) * model.eigenvalues[:n_components] ** 0.5
    variables = create_local_dataframe(
        df.sparkSession,
        [("variable", name, *point) for name, point in zip(model.variables, coords)],
        f"kind string, label string, {', '.join(f'pc{k} double' for k in component_numbers)}",
    )
    points = individuals.withColumns(
        {"kind": F.lit(kind), "label": F.col("label").cast("string")}
    )
    pair_structs = [
        f"struct({x} AS x_component, {y} AS y_component, kind, label, pc{x} AS x, pc{y} AS y)"
        for x, y in combinations(component_numbers, 2)
    ]
    return points.unionByName(variables).selectExpr(
        f"inline(array({', '.join(pair_structs)}))"
    )
