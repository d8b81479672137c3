"""Running and sliding aggregates over groups of any size.

A standard window processes each group in a single task. These operators split each group into bounded
chunks, aggregate within each chunk, and propagate only the chunk totals between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trivane.operators.relational import grouped_total
from trivane.session import materialize

# Three levels of blocks, with at most 2**22 rows per block, cover all 64-bit positions.
_BLOCK_BITS = 21
_BLOCK_LEVELS = 3


def running_sums(
    df: DataFrame, keys: Sequence[str], position_col: str, **exprs: Column
) -> DataFrame:
    """Add a per-group running sum of each non-null expression, up to and including the current row.

    ``position_col`` must hold integers that are unique within a group; gaps are allowed. Keys must not be null.
    """
    prepared_df = df.withColumns(
        {**exprs, "_position": F.col(position_col).cast("bigint")}
    )
    return _sums_by_block(prepared_df, keys, list(exprs), _BLOCK_LEVELS).drop(
        "_position"
    )


def _sums_by_block(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], levels: int
) -> DataFrame:
    if levels == 1:
        return df.withColumns(
            {
                name: F.sum(name).over(_cumulative_window(keys, ["_position"]))
                for name in sum_cols
            }
        )
    blocks_df = df.withColumn("_block", F.shiftright("_position", _BLOCK_BITS))
    totals_df = grouped_total(blocks_df, [*keys, "_block"], sum_cols).withColumnRenamed(
        "_block", "_position"
    )
    if levels == _BLOCK_LEVELS:
        totals_df = materialize(totals_df)
    block_totals = {f"_own{levels}_{name}": F.col(name) for name in sum_cols}
    offsets_df = _sums_by_block(
        totals_df.withColumns(block_totals), keys, sum_cols, levels - 1
    ).select(
        *keys,
        F.col("_position").alias("_block"),
        *[
            (F.col(name) - F.col(total)).alias(f"_earlier_{name}")
            for name, total in zip(sum_cols, block_totals)
        ],
    )
    return _running_sums_with_offsets(
        blocks_df, offsets_df, [*keys, "_block"], ["_position"], sum_cols
    ).drop("_block")


def sorted_running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], **exprs: Column
) -> DataFrame:
    """Add running sums of non-null expressions in any sort order, and the group totals as ``<name>_total``.

    Rows are range-partitioned and materialized with their partition ID, so partition assignments stay
    stable if a stage is recomputed. Summing a literal 1 gives ranks.
    """
    sum_cols = list(exprs)
    partitioned_df = df.withColumns(exprs).repartitionByRange(*keys, *order)
    staged_df = materialize(
        partitioned_df.withColumns(
            {"_slice": F.spark_partition_id(), "_everything": F.lit(0)}
        )
    )
    keys = keys or ["_everything"]
    running_window = _cumulative_window(keys, ["_slice"])
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = grouped_total(staged_df, [*keys, "_slice"], sum_cols).select(
        *keys,
        "_slice",
        *[
            (F.sum(name).over(running_window) - F.col(name)).alias(f"_earlier_{name}")
            for name in sum_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols],
    )
    return _running_sums_with_offsets(
        staged_df, offsets_df, [*keys, "_slice"], order, sum_cols
    ).drop("_slice", "_everything")


def rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    span: int,
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates over a trailing window of ``span`` positions, including the current row.

    Positions are bucketed into blocks of several spans, and the last span of each block is replicated
    into the next. Positions must be unique within a group.
    """
    block_size = 8 * span
    offset = F.pmod(position_col, F.lit(block_size))
    start = F.col(position_col) - offset
    blocks = F.when(
        offset > block_size - span, F.array(start, start + block_size)
    ).otherwise(F.array(start))
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rangeBetween(1 - span, Window.currentRow)
    )
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.col("_block") == start)
        .drop("_block")
    )


def _cumulative_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _running_sums_with_offsets(
    df: DataFrame,
    offsets_df: DataFrame,
    chunk_keys: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute running sums within each chunk, offset by the ``_earlier_<name>`` totals of the preceding chunks."""
    sums = {
        name: F.col(f"_earlier_{name}")
        + F.sum(name).over(_cumulative_window(chunk_keys, order))
        for name in sum_cols
    }
    return (
        df.join(offsets_df, list(chunk_keys))
        .withColumns(sums)
        .drop(*[f"_earlier_{name}" for name in sum_cols])
    )
