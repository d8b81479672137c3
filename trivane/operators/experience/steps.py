"""Episode summaries and transition estimates from a log of agent steps, deduplicated by ``step_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trivane.functions.cleaning import null_as_false
from trivane.operators.decisions.model import (
    MODEL_COLUMNS,
    STATE_ACTION_KEYS,
    clean_outcomes,
    filter_possible_outcomes,
)
from trivane.operators.ordered import running_sums
from trivane.operators.relational import (
    grouped_total,
    lookup_join,
    with_group_aggregates,
)
from trivane.session import materialize

OUTCOME_KEYS = [*STATE_ACTION_KEYS, "next_state_id", "done"]
GOAL_STEPS = 475
SESSION_GAP_SECONDS = 30 * 60


def distinct_steps(steps: DataFrame) -> DataFrame:
    return steps.dropDuplicates(["step_id"])


def filter_valid_steps(steps: DataFrame) -> DataFrame:
    """Return the deduplicated steps that are terminal or have a next state."""
    return clean_outcomes(
        distinct_steps(steps.filter(F.col("done") | F.col("next_state_id").isNotNull()))
    )


def score_aggregates() -> list[Column]:
    """Return aggregate expressions for the step count, the undiscounted reward and whether any step is terminal."""
    score = F.sum(F.zeroifnull("reward"))
    return [
        F.count("*").alias("step_total"),
        score.alias("score"),
        F.bool_or("done").alias("finished"),
    ]


def number_episode_steps(steps: DataFrame) -> DataFrame:
    """Number each episode's steps from 1 and flag those logged after its first terminal step."""
    done_flag = F.col("done").cast("int")
    deduped_df = distinct_steps(steps.select("step_id", "episode_id", "done"))
    numbered_df = running_sums(
        deduped_df,
        ["episode_id"],
        "step_id",
        step_count=F.lit(1),
        ends_so_far=done_flag,
    )
    return numbered_df.select(
        "step_id",
        "episode_id",
        "step_count",
        (F.col("ends_so_far") > done_flag).alias("after_end"),
    )


def episode_returns(steps: DataFrame) -> DataFrame:
    """Return each episode's length, undiscounted score and first and last state, up to its first terminal step."""
    terminal_steps = (
        steps.filter("done")
        .groupBy("episode_id")
        .agg(F.min("step_id").alias("last_step_id"))
    )
    episode_steps = lookup_join(
        distinct_steps(steps), terminal_steps, ["episode_id"]
    ).filter(_is_within_episode())
    return episode_steps.groupBy("episode_id").agg(
        *score_aggregates(),
        F.min_by("state_id", "step_id").alias("first_state_id"),
        F.max_by("state_id", "step_id").alias("last_state_id"),
    )


def sessionize_episodes(
    steps: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, goal: int = GOAL_STEPS
) -> DataFrame:
    """Split episodes at gaps longer than ``gap_seconds`` and score each session up to its first terminal step.

    Steps in the same time bucket of width ``gap_seconds`` always share a session, so sessionization runs over
    buckets. The number of buckets is bounded by an episode's time span, regardless of its step count.
    """
    bucket_id = F.expr(
        f"bigint(logged_at - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {gap_seconds}"
    )
    bucketed_df = steps.withColumn("slot_no", bucket_id)
    buckets = bucketed_df.groupBy("episode_id", "slot_no").agg(
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        F.min(F.when(F.col("done"), F.col("step_id"))).alias("last_step_id"),
    )
    window = Window.partitionBy("episode_id").orderBy("slot_no")
    within_gap = null_as_false(
        F.col("first_at") - F.lag("last_at").over(window)
        <= F.expr(f"INTERVAL {gap_seconds} SECONDS")
    )
    session_window = Window.partitionBy("episode_id", "session_start")
    sessions = (
        buckets.withColumn("opening", F.when(~within_gap, F.col("first_at")))
        .withColumn("session_start", F.max("opening").over(window))
        .select(
            "episode_id",
            "slot_no",
            "session_start",
            F.max("last_at").over(session_window).alias("session_end"),
            F.min("last_step_id").over(session_window).alias("last_step_id"),
        )
    )
    joined_df = lookup_join(
        distinct_steps(bucketed_df), sessions, ["episode_id", "slot_no"], "inner"
    )
    scores = (
        joined_df.filter(_is_within_episode())
        .groupBy("episode_id", "session_start", "session_end")
        .agg(*score_aggregates())
    )
    return scores.withColumn("at_goal", F.col("step_total") > goal)


def count_outcomes(steps: DataFrame) -> DataFrame:
    """Count ``visits`` and sum ``reward`` per state, action and outcome. Results are additive across separate logs."""
    return grouped_total(
        filter_valid_steps(steps), OUTCOME_KEYS, ["reward"], count="visits"
    )


def with_estimates(counts: DataFrame) -> DataFrame:
    """Add each outcome's ``prob`` and ``mean_reward`` to the materialized output of :func:`count_outcomes`."""
    visits = F.col("visits")
    estimates = {
        "prob": visits / F.col("pair_visits"),
        "mean_reward": F.col("reward") / visits,
    }
    return (
        with_group_aggregates(counts, STATE_ACTION_KEYS, pair_visits=F.sum(visits))
        .withColumns(estimates)
        .drop("pair_visits")
    )


def estimate_transitions(steps: DataFrame) -> DataFrame:
    """Estimate the transition probability and mean reward of each outcome per state-action pair."""
    return with_estimates(materialize(count_outcomes(steps))).drop("reward")


def to_transition_model(estimates: DataFrame) -> DataFrame:
    """Convert transition estimates to the schema that the solvers expect."""
    return estimates.withColumn("reward", F.col("mean_reward")).select(*MODEL_COLUMNS)


def model_log_mismatch(steps: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the total variation distance between observed and modelled outcomes per logged state-action pair."""
    log_df = filter_valid_steps(steps).select(*OUTCOME_KEYS, F.lit(1).alias("visits"))
    union_df = log_df.unionByName(
        filter_possible_outcomes(transitions).select(*OUTCOME_KEYS, "prob"),
        allowMissingColumns=True,
    )
    outcomes = materialize(grouped_total(union_df, OUTCOME_KEYS, ["visits", "prob"]))
    visits, prob = F.col("visits"), F.col("prob")
    totals_df = with_group_aggregates(
        outcomes, STATE_ACTION_KEYS, pair_visits=F.sum(visits), mass=F.sum(prob)
    )
    prob_diff = F.try_divide(visits, F.col("pair_visits")) - F.try_divide(
        prob, F.col("mass")
    )
    by_state_action = totals_df.filter(F.col("pair_visits") > 0).groupBy(
        *STATE_ACTION_KEYS
    )
    return by_state_action.agg(
        F.sum(visits).alias("visits"),
        (F.sum(F.abs(prob_diff)) / 2).alias("distance"),
        F.sum(F.when(prob == 0, visits).otherwise(0)).alias("impossible_steps"),
    )


def _is_within_episode() -> Column:
    return ~null_as_false(F.col("step_id") > F.col("last_step_id"))
