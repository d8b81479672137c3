"""Bellman backups over a model layout optimized for a hundred or more iterations.

Each sweep joins state values to their incoming transitions and aggregates by state. Loop-invariant work
is done once:

* Transitions are merged into one *link* per (state, successor) pair, with actions pivoted into
  columns, so a sweep is a single aggregation with a single shuffle.
* Links are materialized, partitioned by successor and cached; lost partitions are reread from storage.
  A sweep's output is co-partitioned with the links, so the next sweep's join needs no shuffle.
* A hub (hot key) is a state with more incoming transitions than an average partition holds. Hubs are
  salted: their incoming transitions are distributed across several *copies*. Each copy has the hub's
  outgoing links and computes the same value in its own partition, so salting adds no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.operators.decisions.model import STATE_ACTION_KEYS
from trivane.session import materialize, clone_session

# Additional actions overflow into extra rows, which requires a second aggregation per sweep.
MAX_ACTIONS_PER_LINK = 8
MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 2_000_000
_COPIES_PER_SHARE = 4

# Adaptive query execution would replan the whole chain of sweeps after every stage. The other settings
# avoid overhead that grows with the length of the chain.
_SWEEP_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


class BellmanBackup:
    """A context manager that owns the cached links. State value DataFrames must belong to its ``session``."""

    def __init__(
        self, model: DataFrame, discount: float, partitions: int | None = None
    ):
        validate_discount(discount)
        spark = model.sparkSession
        self.discount = discount
        self.model = materialize(model)
        num_rows, min_action, max_action = self.model.agg(
            F.count("*"), F.min("action_no"), F.max("action_no")
        ).collect()[0]
        action_span = max_action - min_action + 1 if num_rows else 1
        self._lanes = min(action_span, MAX_ACTIONS_PER_LINK)
        self._group = [] if action_span == self._lanes else ["action_group"]
        self._partitions = partitions or choose_partition_count(spark, num_rows)
        self.session = create_sweep_session(spark, self._partitions)
        self.hubs = self._find_hubs(num_rows)
        self.keys = ["state_id", "copy"] if self.hubs else ["state_id"]
        self._join_keys = ["target", "target_copy"][: len(self.keys)]
        # Materialize the links to truncate their lineage, which is repeated in every sweep's plan.
        self.links = (
            materialize(self._build_links(min_action or 0), self.session)
            .repartition(*self._join_keys)
            .persist()
        )

    def __enter__(self) -> BellmanBackup:
        return self

    def __exit__(self, *_) -> None:
        self.links.unpersist()

    def states(self) -> DataFrame:
        return (
            self.links.filter(F.col("state_id") == F.col("target"))
            .select("state_id")
            .distinct()
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate each hub's rows once per salt value, stored in the ``copy`` column."""
        if not self.hubs:
            return df
        return df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), self._copies("state_id") - 1))
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Drop the replicated rows and salt column added by :meth:`spread`."""
        return df.filter(F.col("copy") == 0).drop("copy") if self.hubs else df

    def sweeper(
        self, q_term_sql: str, passthrough_cols: Sequence[str]
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a Bellman backup function whose input has one row per state in :meth:`states`, salted by :meth:`spread`.

        ``q_term_sql`` is a SQL template for a link's contribution to a Q-value, in terms of ``{reward}``, the
        discounted probability ``{weight}`` and the successor's columns. The output has the ``keys``, the maximum
        Q-value as ``best_q``, and the state's own ``passthrough_cols``.
        """
        q_terms = [
            q_term_sql.format(reward=f"reward_{slot}", weight=f"weight_{slot}")
            for slot in range(self._lanes)
        ]
        agg_exprs = [
            F.expr(
                f"greatest({', '.join(f'sum({term})' for term in q_terms)}, NULL) AS best_q"
            )
        ]
        agg_exprs += [
            F.expr(f"max(if(state_id = target, {name}, NULL)) AS {name}")
            for name in passthrough_cols
        ]
        keys = [F.col(key) for key in (*self.keys, *self._group)]

        def sweep(values: DataFrame) -> DataFrame:
            successors = values.withColumnsRenamed(
                dict(zip(self.keys, self._join_keys))
            )
            updated_df = (
                self.links.join(successors.hint("shuffle_hash"), self._join_keys)
                .groupBy(*keys)
                .agg(*agg_exprs)
            )
            if not self._group:
                return updated_df
            return updated_df.groupBy(*self.keys).agg(
                *[F.max(name).alias(name) for name in ("best_q", *passthrough_cols)]
            )

        return sweep

    def _find_hubs(self, num_rows: int) -> dict[int, int]:
        """Return the copy count per hub. Each hub exceeds the average partition size, so partitions outnumber hubs.

        The count is capped for hubs with many outgoing transitions so that replication cost does not outweigh the gain.
        """
        if self._partitions < 3:
            return {}
        avg_rows = num_rows / self._partitions
        in_degrees = (
            self.model.dropna(subset="next_state_id").groupBy("next_state_id").count()
        )
        in_degrees = dict(in_degrees.filter(F.col("count") > avg_rows).collect())
        if not in_degrees:
            return {}
        out_degrees = (
            self.model.filter(F.col("state_id").isin(*in_degrees))
            .groupBy("state_id")
            .count()
        )
        out_degrees = dict.fromkeys(in_degrees, 1) | dict(out_degrees.collect())
        return {
            hub: math.ceil(
                min(
                    _COPIES_PER_SHARE * in_degree / avg_rows,
                    (in_degree * self._partitions / out_degrees[hub]) ** 0.5,
                )
            )
            for hub, in_degree in in_degrees.items()
        }

    def _copies(self, state_col: str) -> Column:
        map_entries = ", ".join(
            f"{hub}L, {num_copies}" for hub, num_copies in self.hubs.items()
        )
        return F.expr(f"coalesce(try_element_at(map({map_entries}), {state_col}), 1)")

    def _build_links(self, min_action: int) -> DataFrame:
        """Build the links, adding a self-loop per state that holds its rewards and propagates its own columns."""
        outgoing_df = self.model.dropna(subset="next_state_id").selectExpr(
            *STATE_ACTION_KEYS,
            "next_state_id AS target",
            f"{self.discount}D * prob AS weight",
            "0D AS reward",
        )
        self_loops = self.model.selectExpr(
            *STATE_ACTION_KEYS,
            "state_id AS target",
            "0D AS weight",
            "prob * reward AS reward",
        )
        action_offset = f"(bigint(action_no) - {min_action})"
        pivot_exprs = [
            F.expr(
                f"sum(if({action_offset} % {self._lanes} = {slot}, {name}, NULL)) AS {name}_{slot}"
            )
            for slot in range(self._lanes)
            for name in ("reward", "weight")
        ]
        transitions = outgoing_df.unionByName(self_loops).withColumn(
            "action_group", F.expr(f"{action_offset} DIV {self._lanes}")
        )
        links = transitions.groupBy("state_id", *self._group, "target").agg(
            *pivot_exprs
        )
        if not self.hubs:
            return links
        salt = F.pmod(F.hash("state_id", "copy"), self._copies("target"))
        target_copy = F.when(
            F.col("target") == F.col("state_id"), F.col("copy")
        ).otherwise(salt)
        return self.spread(links).withColumn("target_copy", target_copy)


def validate_discount(discount: float) -> None:
    if not 0 <= discount <= 1:
        raise ValueError(f"the discount must lie between 0 and 1, not at {discount}")


def create_sweep_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Create a session tuned for hundreds of short iterations with fixed partitioning."""
    return clone_session(
        spark, {**_SWEEP_CONF, "spark.sql.shuffle.partitions": str(partitions)}
    )


def choose_partition_count(spark: SparkSession, num_rows: int) -> int:
    return _partition_count(num_rows, spark.sparkContext.defaultParallelism)


def _partition_count(num_rows: int, num_cores: int) -> int:
    """Choose enough partitions for each to fit in memory, and up to one per core if worth the task overhead."""
    return max(
        2,
        math.ceil(num_rows / MAX_PARTITION_ROWS),
        min(num_cores, math.ceil(num_rows / MIN_PARTITION_ROWS)),
    )
