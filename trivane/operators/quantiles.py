"""Approximate quantiles using a two-stage sketch merge.

Spark merges all partial sketches of a group in a single task, which becomes a bottleneck on tables with hundreds of
thousands of input splits. This module assigns tasks to salt buckets and merges each bucket's sketches separately.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trivane.functions.cleaning import column
from trivane.operators.relational import alias_columns

TASKS_PER_SKETCH = 1000


def sketch_salt_key() -> Column:
    """Return a salt key that limits each merge to at most ``TASKS_PER_SKETCH`` sketches per group."""
    return F.floor(F.spark_partition_id() / TASKS_PER_SKETCH)


def approx_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    rank_error: float,
    copies: str | None = None,
) -> DataFrame:
    """Compute exact ``observed``, ``minimum``, ``mean`` and ``maximum`` per group, plus a quantile per probability.

    Each quantile is a value from the group, with a relative rank error of at most ``rank_error``. Nulls are ignored.
    ``copies`` names an optional frequency weight column, which should have low cardinality: Spark's sketch does not
    support weights, so one sketch is built per distinct weight and they are merged as evenly spaced weighted points.
    """
    num_points = math.ceil(1 / rank_error)
    probability_grid = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_points}D' for i in range(num_points))})"
    )
    weighted_df = rows.withColumns(
        {
            "_copies": column(copies) if copies else F.lit(1),
            "_branch": sketch_salt_key(),
        }
    )
    partial_aggs = {
        "_observed": F.count(column(value)) * F.col("_copies"),
        "_total": F.sum(column(value)) * F.col("_copies"),
        "_minimum": F.min(column(value)),
        "_maximum": F.max(column(value)),
    }
    sketch = F.percentile_approx(column(value), probability_grid, 4 * num_points).alias(
        "_points"
    )
    sketches_df = weighted_df.groupBy(*keys, "_copies", "_branch").agg(
        *alias_columns(partial_aggs), sketch
    )
    points_df = sketches_df.select(
        *keys, *partial_aggs, F.posexplode_outer("_points").alias("_step", "_point")
    )

    group_window = Window.partitionBy(*keys)
    cdf = F.try_divide(
        F.sum("_observed").over(group_window.orderBy("_point")),
        F.sum("_observed").over(group_window),
    )
    observed, total = (
        F.sum(F.when(F.zeroifnull("_step") == 0, F.col(name)))
        for name in ("_observed", "_total")
    )
    final_aggs = {
        "observed": observed,
        "minimum": F.min("_minimum"),
        "mean": F.try_divide(total, observed),
        "maximum": F.max("_maximum"),
        **{
            name: F.min(F.when(F.col("_share") >= p, F.col("_point")))
            for name, p in probabilities.items()
        },
    }
    return (
        points_df.withColumn("_share", cdf)
        .groupBy(*keys)
        .agg(*alias_columns(final_aggs))
    )
