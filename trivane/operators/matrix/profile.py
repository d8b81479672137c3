"""Per-variable statistics, each computed over that variable's finite values regardless of other columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import (
    case_when,
    column,
    finite_or_null,
    quoted,
    safe_divide,
)
from trivane.operators.matrix.pca import require_variation
from trivane.operators.ordered import sorted_running_sums
from trivane.operators.quantiles import approx_quantiles, sketch_salt_key
from trivane.operators.relational import grouped_total, melt_long, alias_columns
from trivane.sources.tables import create_local_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The sketch's relative rank error is at most 1 / accuracy. With at least _MIN_BRACKETED values, the
# margin also covers the two adjacent values used to interpolate a quartile.
_SKETCH_ACCURACY = 2000
_BRACKET_MARGIN = 2 / _SKETCH_ACCURACY
_MIN_BRACKETED = 4 * _SKETCH_ACCURACY


class Scaling(NamedTuple):
    variable: str
    observed: int
    center: float
    scale: float


def nullify_non_finite(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values in ``variables`` with null."""
    return df.withColumns({name: finite_or_null(column(name)) for name in variables})


def column_moments(
    df: DataFrame, variables: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Compute each variable's mean and sample variance, rounded to ``decimals`` places."""
    return _aggregate_per_variable(
        df,
        variables,
        lambda v: f"round(avg({v}), {decimals}) AS mean, round(var_samp({v}), {decimals}) AS variance",
    )


def column_scaling(df: DataFrame, variables: Sequence[str]) -> list[Scaling]:
    """Compute each variable's mean and sample standard deviation; raise ``ValueError`` if any is constant or empty."""
    stats = _aggregate_per_variable(
        df,
        variables,
        lambda v: f"count({v}), avg({v}), stddev_samp({v}), min({v}) < max({v}) AS varies",
    ).collect()
    require_variation(variables, [not row.varies for row in stats])
    return [Scaling(*row[:-1]) for row in stats]


def standardize(df: DataFrame, scalings: Sequence[Scaling]) -> DataFrame:
    """Center and scale the variables. Non-finite values become null and incomplete rows are kept."""
    return df.withColumns(
        {
            s.variable: (finite_or_null(column(s.variable)) - s.center) / s.scale
            for s in scalings
        }
    )


def column_summary(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute each variable's observed and missing counts, min, max, mean and exact, linearly interpolated quartiles.

    Spark's exact percentile collects all values of a variable in a single task. To avoid that, a sketch first
    brackets each quartile. A second pass clamps values outside the brackets to a bracket boundary, which
    preserves ranks within the brackets and leaves under 1% of the values to shuffle and sort.
    """
    stats_df = _sketch_quartile_brackets(df, variables)
    stats = stats_df.collect() or [
        (name, 0, 0, None, None, None, []) for name in variables
    ]
    clamped_cols = {
        name: _clamp_to_brackets(column(name), bounds)
        for name, observed, *_, bounds in stats
        if observed >= _MIN_BRACKETED
    }
    clamped_df = nullify_non_finite(df, variables).withColumns(clamped_cols)
    long_df = melt_long(
        clamped_df, [], {name: name for name in variables}, "variable", "value"
    ).dropna()
    counts_df = grouped_total(long_df, ["variable", "value"], [], count="copies")
    ranked_df = sorted_running_sums(
        counts_df, ["variable"], [F.col("value")], upto=F.col("copies")
    )
    quartiles_df = ranked_df.groupBy("variable").agg(
        *alias_columns({name: _quantile(p) for name, p in QUARTILES.items()})
    )
    return (
        create_local_dataframe(df.sparkSession, stats, stats_df.schema.toDDL())
        .join(quartiles_df, "variable", "left")
        .select(
            "variable",
            "observed",
            "missing",
            "minimum",
            "q1",
            "median",
            "mean",
            "q3",
            "maximum",
        )
    )


def approx_summary(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute exact count, min, max and mean per group, and quartiles within ``rank_error``. Expects finite values."""
    summary_df = approx_quantiles(df, keys, value_col, QUARTILES, rank_error)
    return summary_df.select(
        *keys, "observed", "minimum", "q1", "median", "mean", "q3", "maximum"
    )


def pairwise_correlation(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute each pair's covariance and correlation over rows where both are finite. Supports streaming input."""
    pairs = list(combinations(sorted(variables), 2))
    structs = ", ".join(
        f"struct({n} AS pair_no, {quoted(a)} AS a, {quoted(b)} AS b)"
        for n, (a, b) in enumerate(pairs)
    )
    a = F.when(F.col("b").isNotNull(), F.col("a"))
    b = F.when(F.col("a").isNotNull(), F.col("b"))
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    agg_exprs = {
        "rows_used": F.count(a),
        "covariance": F.covar_samp(a, b),
        "correlation": F.when(
            both_vary,
            safe_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)),
        ),
    }
    name_a, name_b = (F.lit(list(names))[F.col("pair_no")] for names in zip(*pairs))
    by_pair = (
        nullify_non_finite(df, variables)
        .selectExpr(f"inline(array({structs}))")
        .groupBy("pair_no")
    )
    return by_pair.agg(*alias_columns(agg_exprs)).select(
        name_a.alias("variable_a"), name_b.alias("variable_b"), *agg_exprs
    )


def _aggregate_per_variable(
    df: DataFrame,
    variables: Sequence[str],
    build_agg_sql: Callable[[str], str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the SQL aggregates for all variables in a single aggregation, with one row per group and variable."""
    structs = ", ".join(f"struct({build_agg_sql(quoted(name))})" for name in variables)
    aggregated_df = (
        nullify_non_finite(df, variables)
        .groupBy(*keys)
        .agg(F.expr(f"array({structs})").alias("figures"))
    )
    variable_name = F.lit(list(variables))[F.col("pos")]
    return aggregated_df.select(F.posexplode("figures")).select(
        variable_name.alias("variable"), "col.*"
    )


def _sketch_quartile_brackets(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute each variable's counts, min, max, mean, and lower and upper bounds (``edges``) for each quartile.

    Sketches are merged separately per salt bucket. A global quartile lies within the range of the
    per-bucket quartiles, so the smallest lower bound and the largest upper bound enclose it.
    """
    probabilities = [
        f"{p + sign * _BRACKET_MARGIN}D" for p in QUARTILES.values() for sign in (-1, 1)
    ]
    partials_df = _aggregate_per_variable(
        df.withColumn("_branch", sketch_salt_key()),
        variables,
        lambda v: f"""
            count({v}) AS observed, count(*) - count({v}) AS missing, min({v}) AS minimum, sum({v}) AS total,
            max({v}) AS maximum, percentile_approx({v}, array({", ".join(probabilities)}), {_SKETCH_ACCURACY}) AS edges""",
        ["_branch"],
    )
    merged_bounds = [
        (F.max if i % 2 else F.min)(F.col("edges")[i])
        for i in range(len(probabilities))
    ]
    return partials_df.groupBy("variable").agg(
        F.sum("observed").alias("observed"),
        F.sum("missing").alias("missing"),
        F.min("minimum").alias("minimum"),
        safe_divide(F.sum("total"), F.sum("observed")).alias("mean"),
        F.max("maximum").alias("maximum"),
        F.array(*merged_bounds).alias("edges"),
    )


def _clamp_to_brackets(value: Column, bounds: Sequence[float]) -> Column:
    """Clamp values outside the ascending (low, high) brackets to a bracket boundary, leaving the rest unchanged."""
    brackets = list(zip(bounds[::2], bounds[1::2]))
    cases = [
        (value >= low, F.least(value, F.lit(high))) for low, high in reversed(brackets)
    ]
    return case_when([*cases, (value.isNotNull(), bounds[0])])


def _quantile(probability: float) -> Column:
    """Build an interpolated quantile aggregate over distinct values and ``upto``, the running sum of ``copies``."""
    position = (F.col("upto_total") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("upto") > round_fn(position), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
