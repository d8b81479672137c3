"""Deep Q-learning (Mnih et al., 2015) on logged frames, one network per run.

Each run is split into segments the size of the replay buffer, so training on a segment needs only its own frames and
those of the previous segment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import null_as_false
from trivane.functions.vectors import to_matrix
from trivane.operators.experience.frames import (
    ACTION_VALUES,
    BATCH_FRAMES,
    BUFFER_FRAMES,
    FRAME,
    MINIBATCH_FRAMES,
    MINIBATCHES,
    READINGS,
    SEED,
    WARM_UP_FRAMES,
    batch_number,
    is_sound,
)
from trivane.operators.experience.learners import Learning, Training, train_in_stages
from trivane.operators.experience.learning import LEARNING_DISCOUNT, TARGET_RATE
from trivane.operators.experience.steps import GOAL_STEPS
from trivane.operators.relational import lookup_join
from trivane.session import materialize
from trivane.sources.progress import CheckpointConfig

_BATCH_FIELDS = """
    batch_no: bigint, buffer_frames: bigint, replay_frames: bigint, warmed_up: boolean,
    best_steps: bigint, updates: bigint, loss: double, at_goal: boolean"""


@dataclass(frozen=True)
class DqnSettings(Learning):
    """DQN hyperparameters.

    A batch triggers training only if its buffer holds more than ``warm_up_frames`` frames, including invalid ones.
    """

    sizes: tuple[int, ...] = (READINGS, 64, 64, len(ACTION_VALUES))
    relu: bool = False
    learning_rate: float = 0.05
    discount: float = LEARNING_DISCOUNT
    target_rate: float = TARGET_RATE
    seed: int = SEED
    batch_frames: int = BATCH_FRAMES
    warm_up_frames: int = WARM_UP_FRAMES
    buffer_frames: int = BUFFER_FRAMES
    minibatch_frames: int = MINIBATCH_FRAMES
    minibatches: int = MINIBATCHES
    goal_steps: int = GOAL_STEPS

    @property
    def buffer_batches(self) -> int:
        return self.buffer_frames // self.batch_frames


def train_networks(
    frames: DataFrame, settings: DqnSettings, progress: CheckpointConfig | None = None
) -> Training:
    """Train on each run batch by batch, stopping after the first batch with an episode longer than ``goal_steps``.

    The report has one row per batch. Minibatches are sampled from the buffer's valid frames (``replay_frames``).
    """
    training_frames = _frames_until_goal(frames, settings)
    segment_frames = training_frames.distinct().withColumn(
        "segment_no", F.explode(F.array("segment_no", F.col("segment_no") + 1))
    )
    segments = training_frames.select("run_id", "segment_no")
    return train_in_stages(
        segment_frames, segments, _train_segment, _BATCH_FIELDS, settings, progress
    )


def _frames_until_goal(frames: DataFrame, settings: DqnSettings) -> DataFrame:
    batch_no = batch_number(settings.batch_frames)
    steps = F.col("outcome.step_count")
    cutoffs = (
        frames.filter(steps > settings.goal_steps)
        .groupBy("run_id")
        .agg(F.min(batch_no).alias("last_batch"))
    )
    training_frames = lookup_join(frames, materialize(cutoffs), ["run_id"]).filter(
        ~null_as_false(batch_no > F.col("last_batch"))
    )
    transition_fields = F.array(
        *[
            F.col(name).cast("double")
            for name in ("action_no", "outcome.reward", "outcome.done")
        ]
    )
    return training_frames.select(
        *FRAME,
        batch_number(settings.batch_frames * settings.buffer_batches).alias(
            "segment_no"
        ),
        F.zeroifnull(steps).alias("step_count"),
        F.when(
            is_sound(),
            F.concat("observation", "outcome.observation", transition_fields),
        ).alias("experience"),
    )


def _train_segment(
    learner: np.ndarray, segment: pa.Table, settings: DqnSettings
) -> list[dict]:
    segment = segment.sort_by("frame_no")
    run_id, segment_no = (segment[name][0].as_py() for name in ("run_id", "segment_no"))
    batch_numbers = segment["frame_no"].to_numpy() // settings.batch_frames
    step_counts = segment["step_count"].to_numpy()
    valid_batch_numbers = batch_numbers[segment["experience"].is_valid().to_numpy()]
    experience = (
        to_matrix(segment["experience"].drop_null())
        if len(valid_batch_numbers)
        else None
    )

    batch_metrics = []
    for batch_no in np.unique(
        batch_numbers[batch_numbers >= segment_no * settings.buffer_batches]
    ).tolist():
        buffer_bounds = batch_no + 1 - settings.buffer_batches, batch_no + 1
        buffered_steps = step_counts[
            slice(*np.searchsorted(batch_numbers, buffer_bounds))
        ]
        start, end = np.searchsorted(valid_batch_numbers, buffer_bounds).tolist()
        warmed_up = len(buffered_steps) > settings.warm_up_frames
        best_steps = int(buffered_steps.max())
        losses = []
        if warmed_up and end > start:
            rng = np.random.default_rng([settings.seed, run_id % 2**64, batch_no])
            sample_indices = rng.integers(
                start, end, (settings.minibatches, settings.minibatch_frames)
            )
            losses = [
                settings.learn(learner, experience[minibatch])
                for minibatch in sample_indices
            ]
        batch_metrics.append(
            {
                "batch_no": batch_no,
                "buffer_frames": len(buffered_steps),
                "replay_frames": end - start,
                "warmed_up": warmed_up,
                "best_steps": best_steps,
                "updates": len(losses),
                "loss": float(np.mean(losses)) if losses else None,
                "at_goal": best_steps > settings.goal_steps,
            }
        )
    return batch_metrics
