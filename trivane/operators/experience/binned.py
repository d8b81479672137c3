"""Fitted Q iteration (Ernst et al., 2005) on continuous observations, with a piecewise constant model.

Observations are binned into cells, so regression reduces to averaging within each cell. Such a regressor
cannot diverge (Gordon, 1995), and it depends on the frames only through aggregated cell-to-cell transitions:
the log is read once, and the rounds run on a table whose size is bounded by the bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import null_as_false
from trivane.operators.decisions.model import STATE_ACTION_KEYS, compute_q_values
from trivane.operators.decisions.solvers import iteration_trace
from trivane.operators.experience.frames import (
    ACTION_VALUES,
    FRAME,
    distinct_frames,
    greedy_push,
    is_sound,
)
from trivane.operators.experience.learning import LEARNING_DISCOUNT
from trivane.operators.experience.steps import (
    OUTCOME_KEYS,
    to_transition_model,
    with_estimates,
)
from trivane.operators.relational import (
    grouped_total,
    lookup_join,
    nested_aggregate,
    weighted_mean,
)
from trivane.session import materialize

EPISODE_STEPS = 500
ROUNDS = 40

# (low, high, bins) for cart position, cart velocity, pole angle and pole angular velocity, each with an overflow
# bin on either side. The position and angle ranges end just inside the thresholds at which an episode fails.
BINS = ((-2.3, 2.3, 3), (-0.5, 0.5, 1), (-0.19, 0.19, 8), (-1.6, 1.6, 8))

Bins = Sequence[tuple[float, float, int]]


def discretize_observation(observation_col: str, bins: Bins) -> Column:
    """Map a complete observation vector to its cell number."""
    cell_no = F.lit(0)
    for feature_index, (low, high, num_bins) in enumerate(bins):
        cell_no = cell_no * (num_bins + 2) + F.width_bucket(
            F.col(observation_col)[feature_index], F.lit(low), F.lit(high), num_bins
        )
    return cell_no


def fit_binned_q(
    frames: DataFrame,
    rounds: int = ROUNDS,
    discount: float = LEARNING_DISCOUNT,
    bins: Bins = BINS,
) -> tuple[DataFrame, DataFrame]:
    """Return the fitted model (``q_left`` and ``q_right`` per ``cell_no``) and each round's mean squared ``loss``.

    An action never taken in a cell has a Q-value of 0 there. Fitting uses no randomness and the values are
    rounded, so the same frames always produce the same model.
    """
    if rounds < 2:
        raise ValueError(f"fitted Q iteration takes at least two rounds, not {rounds}")
    done = F.col("outcome.done")
    reward = F.col("outcome.reward")
    transitions = frames.filter(is_sound()).select(
        *FRAME,
        discretize_observation("observation", bins).alias("state_id"),
        "action_no",
        F.when(~done, discretize_observation("outcome.observation", bins)).alias(
            "next_state_id"
        ),
        done,
        reward,
        (reward * reward).alias("squared_reward"),
    )
    counts = grouped_total(
        distinct_frames(transitions),
        OUTCOME_KEYS,
        ["reward", "squared_reward"],
        count="visits",
    )
    estimates = with_estimates(materialize(counts))
    trace = iteration_trace(
        to_transition_model(estimates), discount, tolerance=0, max_sweeps=rounds - 1
    )
    q = compute_q_values(
        to_transition_model(estimates),
        trace.filter(F.col("sweep_no") == rounds - 1),
        discount,
    )
    q_columns = [
        F.round(
            F.zeroifnull(F.max(F.when(F.col("action_no") == action, F.col("q_value")))),
            9,
        ).alias(name)
        for action, name in ACTION_VALUES.items()
    ]
    model = q.groupBy(F.col("state_id").alias("cell_no")).agg(*q_columns)
    return model, _compute_round_losses(estimates, trace, rounds, discount)


def score_frames(frames: DataFrame, model: DataFrame, bins: Bins = BINS) -> DataFrame:
    """Return each valid frame's action values under a binned model and whether the frame ended in failure."""
    failed = null_as_false(
        F.col("outcome.done") & (F.col("outcome.step_count") < EPISODE_STEPS)
    ).alias("failed")
    binned_frames = frames.filter(is_sound()).select(
        *FRAME, discretize_observation("observation", bins).alias("cell_no"), failed
    )
    scored_frames = lookup_join(
        distinct_frames(binned_frames), model, ["cell_no"]
    ).fillna(0.0, list(ACTION_VALUES.values()))
    return scored_frames.select(
        *FRAME, *ACTION_VALUES.values(), greedy_push().alias("greedy_action"), "failed"
    )


def _compute_round_losses(
    estimates: DataFrame, trace: DataFrame, rounds: int, discount: float
) -> DataFrame:
    """Compute each round's mean squared error.

    A round fits the mean target per cell and action, so its loss is the variance of the targets within those groups.
    """
    previous_values = trace.selectExpr(
        "sweep_no + 1 AS round_no", "state_id AS next_state_id", "state_value"
    )
    estimates_by_round = estimates.withColumn(
        "round_no", F.explode(F.sequence(F.lit(1), F.lit(rounds)))
    )
    visits = F.col("visits")
    reward = F.col("mean_reward")
    future_value = discount * F.zeroifnull("state_value")
    squared_target = (
        F.col("squared_reward") / visits
        + 2 * reward * future_value
        + future_value * future_value
    )
    variance = (
        weighted_mean(squared_target, visits)
        - weighted_mean(reward + future_value, visits) ** 2
    )
    return nested_aggregate(
        lookup_join(estimates_by_round, previous_values, ["round_no", "next_state_id"]),
        ["round_no"],
        STATE_ACTION_KEYS,
        {"variance": variance, "visits": F.sum(visits)},
        {"loss": F.greatest(weighted_mean(F.col("variance"), visits), F.lit(0.0))},
    )
