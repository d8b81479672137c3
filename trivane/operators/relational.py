"""Join, aggregation, percentage and reshaping helpers used by the other operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trivane.functions.cleaning import column, percent, quoted, safe_divide


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which must have one row per key, to rows whose join keys may be skewed.

    Adaptive query execution broadcasts the lookup if it is small, and otherwise splits the skewed
    partitions of ``rows``. Splitting requires that both sides come directly from a shuffle and that nothing
    downstream relies on their partitioning, which is not the case next to an aggregation on the same keys.
    Null-safe equality gives the join its own shuffle key, so both conditions always hold.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row; unlike a window, this does not force a group into a single task."""
    return lookup_join(
        rows, rows.groupBy(*keys).agg(*alias_columns(aggregates)), keys, "inner"
    )


def grouped_total(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    count: str | None = None,
) -> DataFrame:
    """Sum ``measures`` per group, returning 0 if all values are null; ``count`` names an optional row count column."""
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in map(quoted, measures)
    ]
    return rows.groupBy(*keys).agg(
        *totals, *([F.count("*").alias(count)] if count else [])
    )


def nested_aggregate(
    rows: DataFrame,
    outer_keys: Sequence[str],
    inner_keys: Sequence[str],
    inner_aggs: Mapping[str, Column],
    outer_aggs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by ``outer_keys`` and ``inner_keys``, then aggregate those results by ``outer_keys``."""
    return (
        rows.groupBy(*outer_keys, *inner_keys)
        .agg(*alias_columns(inner_aggs))
        .groupBy(*outer_keys)
        .agg(*alias_columns(outer_aggs))
    )


def distinct_count(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact number of distinct non-null values per group."""
    return rows.groupBy(*keys).agg(F.count_distinct(value_col).alias(output_col))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Build a weighted mean aggregate that treats null values as zero, so their weights still count."""
    return safe_divide(F.zeroifnull(F.sum(weight * value)), F.sum(weight))


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to ``order`` (nulls sort first).

    Uses an aggregation so that hot keys are reduced map-side before the shuffle. Columns named in
    ``aggregates`` are computed over all rows of the key instead.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *aggregates)]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return (
        rows.groupBy(*keys)
        .agg(latest, *alias_columns(aggregates))
        .select(*keys, "_latest.*", *aggregates)
    )


def latest_group(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Return all rows with the highest ``version`` for each key. Assumes a bounded number of rows per key."""
    version_rank = F.rank().over(Window.partitionBy(key).orderBy(F.desc(version)))
    return rows.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")


def with_first_period(rows: DataFrame, entity_col: str, period_col: str) -> DataFrame:
    """Add ``first_period`` and ``is_first`` to a table with one row per entity and period."""
    first_period_df = rows.withColumn(
        "first_period", F.min(period_col).over(Window.partitionBy(entity_col))
    )
    return first_period_df.withColumn(
        "is_first", F.col(period_col) == F.col("first_period")
    )


def share_of_group(measure: str, keys: Sequence[str]) -> Column:
    """Return each row's percentage of its group total, or null if the total is 0. Use only on aggregated rows."""
    return percent(F.col(measure), F.sum(measure).over(Window.partitionBy(*keys)))


def with_share_of_total(report_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each row's percentage of the grand total as ``<measure>_pct``. Use only on small, fixed-size reports."""
    totals = {f"_total_{name}": F.sum(name) for name in measures}
    with_totals_df = report_df.agg(
        F.collect_list(F.struct("*")).alias("_rows"), *alias_columns(totals)
    ).select(F.inline("_rows"), *totals)
    percentages = {
        f"{name}_pct": percent(F.col(name), F.col(total))
        for name, total in zip(measures, totals)
    }
    return with_totals_df.withColumns(percentages).drop(*totals)


def complete_levels(
    report_df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[Mapping[str, str]],
    measures: Sequence[str],
) -> DataFrame:
    """Ensure every key has a row for each of ``levels``, zero-filling the measures of missing combinations.

    Each level maps the report's category columns to values. If ``keys`` is empty, all levels are
    returned even when the report has no rows.
    """
    category_cols = list(levels[0])
    zeros = [
        F.lit(0).cast(report_df.schema[name].dataType).alias(name) for name in measures
    ]
    defaults = [
        F.struct(*[F.lit(level[name]).alias(name) for name in category_cols], *zeros)
        for level in levels
    ]
    if keys:
        padded_df = report_df.select(
            *keys, F.inline(F.array(F.struct(*category_cols, *measures), *defaults))
        )
    else:
        defaults_df = report_df.sparkSession.range(0, 1, numPartitions=1).select(
            F.inline(F.array(*defaults))
        )
        padded_df = report_df.select(*category_cols, *measures).unionByName(defaults_df)
    return grouped_total(padded_df, [*keys, *category_cols], measures)


def with_sort_order(
    report_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    output_col: str = "sort_no",
) -> DataFrame:
    """Add a 1-based row number within each group of aggregated rows, in ascending ``order`` with nulls last."""
    window = Window.partitionBy(*keys).orderBy(
        *[expr.asc_nulls_last() for expr in order]
    )
    return report_df.withColumn(output_col, F.row_number().over(window))


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order``, ranked from 1.

    Each task emits at most ``k`` rows per group. Spark applies this window group limit itself up to a
    configured threshold; for larger ``k``, rows are first ranked within their input partition.
    """

    def limit_per_group(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows.withColumn("_slice", F.spark_partition_id()), [*keys, "_slice"]
        ).drop("_slice", rank_col)
    return limit_per_group(rows, keys)


def melt_long(
    rows: DataFrame,
    id_cols: Sequence[str],
    labels: Mapping[str, str | int],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and column in ``labels``, storing the column's label in ``label_col``."""
    structs = [
        F.struct(F.lit(label).alias(label_col), column(name).alias(value_col))
        for name, label in labels.items()
    ]
    return rows.select(*id_cols, F.inline(F.array(*structs)))


def pivot_wide(
    rows: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    labels: Sequence[str],
) -> DataFrame:
    """Pivot from long to wide format in a single shuffle; missing or conflicting values become null."""
    value_exprs = {
        label: F.when(F.col(pivot_col) == label, F.col(value_col)) for label in labels
    }
    agg_exprs = {
        label: F.when(F.min(expr) == F.max(expr), F.min(expr))
        for label, expr in value_exprs.items()
    }
    return rows.groupBy(*keys).agg(*alias_columns(agg_exprs))
