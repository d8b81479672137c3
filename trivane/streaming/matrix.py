"""Streaming jobs for a labelled matrix: a key column followed by the variable columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trivane.jobs.matrix import load_model
from trivane.operators.matrix.pca import residual_scores
from trivane.operators.matrix.profile import pairwise_correlation
from trivane.sources.store import RETENTION_SECONDS, StoredTable
from trivane.streaming.runner import (
    BatchContext,
    build_stream_writer,
    start_foreach_batch,
    with_settings,
)

# A streaming query keeps one state store per shuffle partition.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def score_arrivals(
    arriving_matrix: DataFrame,
    model_path: str,
    output: str,
    components: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each row with a saved PCA model and append the scores and residuals to ``<output>/scores``.

    The output is a Parquet directory whose file sink metadata log ensures Spark reads each batch exactly once.
    """
    model = load_model(arriving_matrix.sparkSession, model_path)
    scores_df = residual_scores(
        arriving_matrix, arriving_matrix.columns[:1], model, components
    )
    return (
        build_stream_writer(scores_df, output, interval)
        .format("parquet")
        .start(f"{output}/scores")
    )


def track_correlations(
    arriving_matrix: DataFrame,
    output: str,
    interval: str | None = None,
    retention_seconds: float = RETENTION_SECONDS,
) -> StreamingQuery:
    """Publish ``<output>/correlations`` after each batch; the state is a few moments per pair of variables."""
    table = StoredTable(
        arriving_matrix.sparkSession,
        f"{output}/correlations",
        retention_seconds=retention_seconds,
    )

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        table.replace(batch_df, **context.notes)

    correlations_df = with_settings(
        pairwise_correlation(arriving_matrix, arriving_matrix.columns[1:]),
        _STATE_PARTITION_SETTINGS,
    )
    return start_foreach_batch(
        correlations_df, process_batch, output, interval, output_mode="complete"
    )
