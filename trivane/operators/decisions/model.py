"""Transition tables, single Bellman backups and policies.

A transition table has rows ``(state_id, action_no, next_state_id, prob, reward, done)``. A *model* is
such a table after :func:`normalize_transitions`. A *policy* is a table of ``(state_id, action_no)`` pairs
and chooses uniformly among the actions listed for a state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivane.functions.actions import TIE_TOLERANCE
from trivane.functions.cleaning import null_as_false
from trivane.operators.relational import (
    lookup_join,
    alias_columns,
    with_group_aggregates,
)
from trivane.session import materialize

DISCOUNT = 0.9
STATE_ACTION_KEYS = ["state_id", "action_no"]
MODEL_COLUMNS = (*STATE_ACTION_KEYS, "next_state_id", "prob", "reward", "done")

_SUM_TOLERANCE = 1e-6


def clean_outcomes(df: DataFrame) -> DataFrame:
    """Replace null rewards with 0 and set ``next_state_id`` to null on terminal transitions."""
    next_state = F.when(~F.col("done"), F.col("next_state_id"))
    return df.withColumns(
        {"reward": F.zeroifnull("reward"), "next_state_id": next_state}
    )


def filter_possible_outcomes(transitions: DataFrame) -> DataFrame:
    return clean_outcomes(transitions.filter(F.col("prob") > 0)).select(*MODEL_COLUMNS)


def normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Keep outcomes with a positive probability and rescale them to sum to 1 per state-action pair."""
    with_totals = with_group_aggregates(
        filter_possible_outcomes(transitions), STATE_ACTION_KEYS, mass=F.sum("prob")
    )
    return with_totals.withColumn("prob", F.col("prob") / F.col("mass")).drop("mass")


def find_invalid_transitions(transitions: DataFrame) -> DataFrame:
    """Return the state-action pairs that have invalid probabilities or reference an unknown next state."""
    prob = F.col("prob")
    known_states = transitions.select(
        F.col("state_id").alias("next_state_id"), F.lit(True).alias("is_known")
    ).distinct()
    pair_stats = (
        lookup_join(transitions, known_states, ["next_state_id"])
        .groupBy(*STATE_ACTION_KEYS)
        .agg(
            F.sum(F.greatest(prob, F.lit(0.0))).alias("prob_sum"),
            F.count_if((prob < 0) | (prob > 1)).alias("bad_probs"),
            F.count_if((prob > 0) & ~F.col("done") & F.col("is_known").isNull()).alias(
                "dangling"
            ),
        )
    )
    bad_sum = F.abs(F.col("prob_sum") - 1) > _SUM_TOLERANCE
    invalid_pairs = pair_stats.filter(
        bad_sum | (F.col("bad_probs") > 0) | (F.col("dangling") > 0)
    )
    return invalid_pairs.select(
        *STATE_ACTION_KEYS,
        "prob_sum",
        bad_sum.alias("bad_sum"),
        "bad_probs",
        "dangling",
    )


def find_terminal_states(transitions: DataFrame) -> DataFrame:
    """Return the states whose transitions all end the episode."""
    return (
        transitions.groupBy("state_id")
        .agg(F.bool_and("done").alias("ends"))
        .filter("ends")
        .drop("ends")
    )


def compute_state_values(q: DataFrame, score_col: str) -> DataFrame:
    """Return each state's maximum action value as ``state_value``."""
    return q.groupBy("state_id").agg(F.max(score_col).alias("state_value"))


def with_next_values(df: DataFrame, values: DataFrame) -> DataFrame:
    """Join the columns of ``values`` on each row's ``next_state_id``, filling missing values with 0."""
    joined = lookup_join(
        df, values.withColumnRenamed("state_id", "next_state_id"), ["next_state_id"]
    )
    return joined.withColumns(
        {name: F.zeroifnull(name) for name in values.columns if name != "state_id"}
    )


def compute_q_values(
    model: DataFrame, values: DataFrame, discount: float = DISCOUNT
) -> DataFrame:
    """Compute one Bellman backup: each action's expected reward plus the discounted next ``state_value``."""
    weighted_return = F.col("prob") * (
        F.col("reward") + discount * F.col("state_value")
    )
    outcomes = with_next_values(model, values.select("state_id", "state_value"))
    return outcomes.groupBy(*STATE_ACTION_KEYS).agg(
        F.sum(weighted_return).alias("q_value")
    )


def is_tied_with_max(score_col: str, max_col: str) -> Column:
    """Return whether a score is within ``TIE_TOLERANCE`` of its group's maximum, or that maximum is null."""
    return F.col(max_col).isNull() | null_as_false(
        F.col(score_col) >= F.col(max_col) - TIE_TOLERANCE
    )


def filter_max_score_rows(
    df: DataFrame, score_col: str, keys: Sequence[str] = ("state_id",)
) -> DataFrame:
    """Return the rows that tie for their group's maximum score.

    The input is read twice, so a score that Spark sums must be materialized first: two floating-point sums
    of the same large numbers can differ by more than ``TIE_TOLERANCE``.
    """
    with_max = with_group_aggregates(df, keys, _highest=F.max(score_col))
    return with_max.filter(is_tied_with_max(score_col, "_highest")).drop("_highest")


def argmax_ties(
    df: DataFrame, keys: Sequence[str], item_col: str, score_col: str, output_col: str
) -> DataFrame:
    """Return each group's maximum score and an ascending array of the items that tie for it."""
    groups = filter_max_score_rows(df, score_col, keys).groupBy(*keys)
    return groups.agg(
        F.max(score_col).alias(score_col),
        F.sort_array(F.collect_list(item_col)).alias(output_col),
    )


def greedy_policy(
    q: DataFrame, score_col: str = "q_value", terminal_states: DataFrame | None = None
) -> DataFrame:
    """Return ``best_q`` and the ``best_actions`` array per state, excluding ``terminal_states``.

    ``q`` must be materialized; see :func:`filter_max_score_rows`.
    """
    greedy = argmax_ties(
        q, ["state_id"], "action_no", score_col, "best_actions"
    ).withColumnRenamed(score_col, "best_q")
    return (
        greedy
        if terminal_states is None
        else greedy.join(terminal_states, "state_id", "left_anti")
    )


def policy_from_checkpoint(transitions: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """Return each state's available actions with the highest checkpoint Q-value, or all of them if none has a value."""
    available_actions = (
        filter_possible_outcomes(transitions).select(*STATE_ACTION_KEYS).distinct()
    )
    return filter_max_score_rows(
        available_actions.join(checkpoint, STATE_ACTION_KEYS, "left"), "q_online"
    ).select(*STATE_ACTION_KEYS)


def build_policy_model(transitions: DataFrame, policy: DataFrame) -> DataFrame:
    """Build the single-action model induced by ``policy``. States it omits choose uniformly among all actions."""
    outcomes = filter_possible_outcomes(transitions)
    policy_actions = policy.select(
        *STATE_ACTION_KEYS, F.lit(1).alias("listed")
    ).distinct()
    actions = (
        outcomes.groupBy(*STATE_ACTION_KEYS)
        .agg(F.sum("prob").alias("mass"))
        .join(policy_actions, STATE_ACTION_KEYS, "left")
    )
    with_counts = with_group_aggregates(
        actions, ["state_id"], chosen=F.sum("listed"), offered=F.count("*")
    )
    selected_actions = with_counts.filter(
        F.col("listed").isNotNull() | F.col("chosen").isNull()
    )
    normalizers = selected_actions.select(
        *STATE_ACTION_KEYS,
        (F.col("mass") * F.coalesce("chosen", "offered")).alias("mass"),
    )
    policy_columns = {"action_no": F.lit(0), "prob": F.col("prob") / F.col("mass")}
    return (
        lookup_join(outcomes, normalizers, STATE_ACTION_KEYS, "inner")
        .withColumns(policy_columns)
        .select(*MODEL_COLUMNS)
    )


def policy_improvement(
    model: DataFrame, checkpoint: DataFrame, discount: float = DISCOUNT
) -> DataFrame:
    """Compare each state's greedy actions in the checkpoint with those from a one-step lookahead on its values."""
    q = materialize(
        compute_q_values(
            model, compute_state_values(checkpoint, "q_online"), discount
        ).join(checkpoint, STATE_ACTION_KEYS, "left")
    )
    with_max = with_group_aggregates(
        q, ["state_id"], old_best=F.max("q_online"), new_best=F.max("q_value")
    )
    conditions = {
        "old_actions": is_tied_with_max("q_online", "old_best"),
        "new_actions": is_tied_with_max("q_value", "new_best"),
    }
    action_lists = {
        name: F.sort_array(F.collect_list(F.when(is_greedy, F.col("action_no"))))
        for name, is_greedy in conditions.items()
    }
    comparison = with_max.groupBy("state_id").agg(*alias_columns(action_lists))
    return comparison.withColumn(
        "changed", F.col("old_actions") != F.col("new_actions")
    )
