"""Fitted Q iteration on continuous observations, using one MLlib regressor of any type per action.

Unlike :mod:`trivane.operators.experience.binned`, this requires no predefined bins, but every iteration
trains on all frames. Plain regression trees reuse their binned frames across iterations; see
:mod:`trivane.operators.experience.trees`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Predictor, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trivane.operators.decisions.solvers import require_positive
from trivane.operators.experience.frames import (
    ACTION_VALUES,
    FRAME,
    greedy_push,
    sound_frames,
)
from trivane.operators.experience.learning import LEARNING_DISCOUNT
from trivane.operators.experience.trees import TreeTrainer, is_plain_tree
from trivane.operators.relational import alias_columns
from trivane.session import run_concurrently
from trivane.sources.progress import StateTable

# Each iteration is a full fit rather than one gradient step, so targets can update much faster than in a neural network.
REFIT_TARGET_RATE = 0.9
RELATIVE_TOLERANCE = 0.01
MAX_REFITS = 300


@dataclass(frozen=True)
class RegressorFit:
    """Training result: ``model`` maps a ``features`` vector to ``q_left`` and ``q_right``; ``losses`` is per iteration."""

    model: PipelineModel
    losses: list[float]
    settled: bool


def fit_regressor_q(
    frames: DataFrame,
    regressor: Predictor,
    discount: float = LEARNING_DISCOUNT,
    target_rate: float = REFIT_TARGET_RATE,
    tolerance: float = RELATIVE_TOLERANCE,
    max_rounds: int = MAX_REFITS,
) -> RegressorFit:
    """Fit each action's Q-value to the reward plus the discounted maximum target value of the next observation.

    After each fit, a soft update moves the targets toward the predictions by the fraction ``target_rate``. Training
    converges when the magnitude of the mean temporal-difference (TD) error is at most ``tolerance`` times the mean
    absolute TD target, both computed from the latest fit. Actions absent from the data get a Q-value of 0.
    """
    require_positive(max_rounds=max_rounds)
    if is_plain_tree(regressor):
        with TreeTrainer(
            sound_frames(frames), regressor, discount, target_rate
        ) as trainer:
            losses, converged = _refit_until_converged(
                trainer.refit, tolerance, max_rounds
            )
        trees = trainer.models()
        return RegressorFit(
            PipelineModel(
                [trees.get(n) or _zero_value_transformer(n) for n in ACTION_VALUES]
            ),
            losses,
            converged,
        )

    spark, label = frames.sparkSession, F.col("label")
    target_cols = {name: f"target_{name}" for name in ACTION_VALUES.values()}
    initial_df = sound_frames(frames).select(
        "observation", "action_no", "outcome", F.col("outcome.reward").alias("label")
    )
    state_table = StateTable(spark, None)
    state_df = state_table.replace(
        initial_df.withColumns(dict.fromkeys(target_cols.values(), F.lit(0.0)))
    )
    observed_actions = {
        action for (action,) in state_df.select("action_no").distinct().collect()
    }

    def fit_action(train_df: DataFrame, action: int) -> Transformer:
        if action not in observed_actions:
            return _zero_value_transformer(action)
        estimator = (
            regressor.copy()
            .setFeaturesCol("features")
            .setLabelCol("label")
            .setPredictionCol(ACTION_VALUES[action])
        )
        return estimator.fit(train_df.filter(F.col("action_no") == action))

    reward, gamma = F.col("outcome.reward"), F.when(
        F.col("outcome.done"), 0.0
    ).otherwise(discount)
    soft_updates = {
        old: F.col(old) + target_rate * (F.col(new) - F.col(old))
        for new, old in target_cols.items()
    }
    td_target = reward + gamma * F.greatest(*target_cols)
    metrics = {
        "loss": (label - F.col("fitted")) ** 2,
        "drift": td_target - F.col("fitted"),
        "size": F.abs(td_target),
    }
    model = None

    def refit() -> Mapping[str, float]:
        nonlocal state_df, model
        train_df = state_df.withColumn(
            "features", array_to_vector(F.col("observation"))
        )
        model = PipelineModel(
            run_concurrently(
                spark,
                *[partial(fit_action, train_df, action) for action in ACTION_VALUES],
            )
        )
        scored_df = model.transform(train_df).select(
            *state_df.columns, F.array(*target_cols)[F.col("action_no")].alias("fitted")
        )
        observer = Observation()
        next_q_df = _with_action_values(scored_df, "outcome.observation", model)
        next_q_df = next_q_df.observe(
            observer,
            *alias_columns(
                {name: F.zeroifnull(F.avg(col)) for name, col in metrics.items()}
            ),
        )
        relabelled_df = next_q_df.withColumns(soft_updates).withColumn(
            "label", reward + gamma * F.greatest(*target_cols.values())
        )
        state_df = state_table.replace(relabelled_df.select(*state_df.columns))
        return observer.get

    losses, converged = _refit_until_converged(refit, tolerance, max_rounds)
    return RegressorFit(model, losses, converged)


def score_with_regressor(frames: DataFrame, model: PipelineModel) -> DataFrame:
    """Return the Q-values and greedy action for each valid frame."""
    scored_df = _with_action_values(sound_frames(frames), "observation", model)
    return scored_df.select(
        *FRAME, *ACTION_VALUES.values(), greedy_push().alias("greedy_action")
    )


def _refit_until_converged(
    refit: Callable[[], Mapping[str, float]], tolerance: float, max_rounds: int
) -> tuple[list[float], bool]:
    losses, converged = [], False
    while not converged and len(losses) < max_rounds:
        metrics = refit()
        losses.append(metrics["loss"])
        converged = abs(metrics["drift"]) <= tolerance * metrics["size"]
    return losses, converged


def _zero_value_transformer(action: int) -> Transformer:
    return SQLTransformer(
        statement=f"SELECT *, 0D AS {ACTION_VALUES[action]} FROM __THIS__"
    )


def _with_action_values(
    df: DataFrame, observation_col: str, model: PipelineModel
) -> DataFrame:
    return model.transform(
        df.withColumn("features", array_to_vector(F.col(observation_col)))
    )
