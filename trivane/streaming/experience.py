"""Streaming jobs for agent steps and pole-balancing frames.

Superseded files remain readable for ``retention_seconds``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trivane.operators.experience import frames, steps
from trivane.operators.experience.frames import BUFFER_FRAMES, WARM_UP_FRAMES
from trivane.operators.experience.steps import (
    GOAL_STEPS,
    OUTCOME_KEYS,
    SESSION_GAP_SECONDS,
)
from trivane.operators.relational import latest_group, latest_rows
from trivane.session import materialize
from trivane.sources.changelog import ChangeLog
from trivane.sources.store import RETENTION_SECONDS, StoredTable
from trivane.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    BatchContext,
    start_foreach_batch,
    with_settings,
)


def monitor_episodes(
    arriving_steps: DataFrame,
    output: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    goal: int = GOAL_STEPS,
    interval: str | None = None,
    retention_seconds: float = RETENTION_SECONDS,
) -> StreamingQuery:
    """Maintain each episode's sessions in ``<output>/sessions``; see :func:`sessions_report`.

    A late-arriving step can merge two sessions or move an episode's end. The step history is therefore stored
    in ``<output>/steps``, and each batch recomputes all sessions of the episodes it contains.
    """
    spark = arriving_steps.sparkSession
    steps_log = ChangeLog(
        spark, f"{output}/steps", "episode_id", steps.distinct_steps, retention_seconds
    )
    sessions_log = _open_sessions_log(spark, output, retention_seconds)

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        if context.is_new_to(steps_log):
            steps_log.add(batch_df, **context.notes)
        if context.is_new_to(sessions_log):
            history_df = (
                materialize(steps_log.matching(batch_df))
                if context.batch_no
                else batch_df
            )
            sessions_df = steps.sessionize_episodes(history_df, gap_seconds, goal)
            sessions_log.add(_with_batch_no(sessions_df, context), **context.notes)

    steps_df = arriving_steps.select(
        "step_id", "logged_at", "episode_id", "reward", "done"
    )
    return start_foreach_batch(steps_df, process_batch, output, interval)


def sessions_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the length, score and goal flag of each session, as of the latest batch."""
    return _open_sessions_log(spark, output).current().drop("batch_no")


def track_transitions(
    arriving_steps: DataFrame,
    output: str,
    interval: str | None = None,
    retention_seconds: float = RETENTION_SECONDS,
) -> StreamingQuery:
    """Maintain outcome counts in ``<output>/transitions``; see :func:`transitions_report`.

    The state store holds the counts and the ids of counted steps, so duplicates are detected however late they arrive.
    """
    transitions_log = _open_transitions_log(
        arriving_steps.sparkSession, output, retention_seconds
    )

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        # The state store is only updated when the batch is evaluated, so materialize replayed batches too.
        batch_df = materialize(batch_df)
        if context.is_new_to(transitions_log):
            transitions_log.add(batch_df, **context.notes)

    counts_df = with_settings(
        steps.count_outcomes(arriving_steps), ROCKSDB_STATE_SETTINGS
    )
    return start_foreach_batch(
        counts_df, process_batch, output, interval, output_mode="update"
    )


def transitions_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the estimated transition table, as of the latest batch."""
    return steps.with_estimates(_open_transitions_log(spark, output).current()).drop(
        "reward"
    )


def collect_frames(
    arriving_frames: DataFrame,
    output: str,
    capacity: int = BUFFER_FRAMES,
    warm_up: int = WARM_UP_FRAMES,
    goal: int = GOAL_STEPS,
    interval: str | None = None,
    retention_seconds: float = RETENTION_SECONDS,
) -> StreamingQuery:
    """Maintain each run's replay buffer and its status under ``output``; see :func:`buffer_report`.

    Each batch appends its frames to ``<output>/buffer`` and reads back only the buffers of the affected runs.
    Duplicate and evicted frames are filtered out on read and physically removed at the next compaction.
    """
    spark = arriving_frames.sparkSession
    buffer_log = _open_buffer_log(spark, output, capacity, retention_seconds)
    status_log = _open_status_log(spark, output, retention_seconds)

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        if context.is_new_to(buffer_log):
            buffer_log.add(batch_df, capacity=capacity, **context.notes)
        if context.is_new_to(status_log):
            buffered_df = (
                buffer_log.matching(batch_df)
                if context.batch_no
                else buffer_log.current()
            )
            status_log.add(
                _with_batch_no(
                    frames.buffer_status(buffered_df, warm_up, goal), context
                ),
                **context.notes,
            )

    return start_foreach_batch(arriving_frames, process_batch, output, interval)


def read_buffered_frames(spark: SparkSession, output: str) -> DataFrame:
    """Return the deduplicated frames in each run's replay buffer, as of the latest batch."""
    return _open_buffer_log(
        spark, output, StoredTable(spark, f"{output}/buffer").notes.get("capacity")
    ).current()


def buffer_report(spark: SparkSession, output: str) -> DataFrame:
    """Return each run's buffer summary, including its warm-up and goal flags, as of the latest batch."""
    return _open_status_log(spark, output).current().drop("batch_no")


def _with_batch_no(df: DataFrame, context: BatchContext) -> DataFrame:
    return df.withColumn("batch_no", F.lit(context.batch_no).cast("bigint"))


def _open_sessions_log(
    spark: SparkSession, output: str, retention_seconds: float = RETENTION_SECONDS
) -> ChangeLog:
    keep_latest = partial(latest_group, key="episode_id", version="batch_no")
    return ChangeLog(
        spark, f"{output}/sessions", "episode_id", keep_latest, retention_seconds
    )


def _open_transitions_log(
    spark: SparkSession, output: str, retention_seconds: float = RETENTION_SECONDS
) -> ChangeLog:
    keep_max_visits = partial(latest_rows, keys=OUTCOME_KEYS, order=["visits"])
    return ChangeLog(
        spark, f"{output}/transitions", "state_id", keep_max_visits, retention_seconds
    )


def _open_buffer_log(
    spark: SparkSession,
    output: str,
    capacity: int,
    retention_seconds: float = RETENTION_SECONDS,
) -> ChangeLog:
    trim_to_capacity = partial(frames.replay_buffer, capacity=capacity)
    return ChangeLog(
        spark, f"{output}/buffer", "run_id", trim_to_capacity, retention_seconds
    )


def _open_status_log(
    spark: SparkSession, output: str, retention_seconds: float = RETENTION_SECONDS
) -> ChangeLog:
    keep_latest = partial(latest_group, key="run_id", version="batch_no")
    return ChangeLog(
        spark, f"{output}/status", "run_id", keep_latest, retention_seconds
    )
