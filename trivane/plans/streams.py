"""Query wrappers for the streaming jobs. Each replays a stored table as a stream and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trivane.jobs.matrix import fit_components
from trivane.plans.loans import UPDATES_END, read_exports
from trivane.session import new_scratch_dir
from trivane.sources.store import read_published_table
from trivane.sources.tables import read_table, stream_table
from trivane.streaming import experience, loans, matrix


def stream_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly origination and its weighted interest rate as loans are booked."""
    output_dir = new_scratch_dir(spark, "origination")
    clients_df = read_table(spark, data_dir, "dim_client")
    loans.track_origination(
        stream_table(spark, data_dir, "fact_repayment"), clients_df, output_dir
    ).awaitTermination()
    return loans.origination_report(spark, output_dir)


def stream_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning clients per month, handling late-arriving loans that change a client's first month."""
    output_dir = new_scratch_dir(spark, "new-clients")
    clients_df = read_table(spark, data_dir, "dim_client")
    loans.track_new_clients(
        stream_table(spark, data_dir, "fact_repayment"), clients_df, output_dir
    ).awaitTermination()
    return loans.new_clients_report(spark, output_dir)


def stream_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each loan's balance and account status from the update stream."""
    output_dir = new_scratch_dir(spark, "loan-status")
    updates_df = stream_table(spark, data_dir, "repayment_updates")
    loans.track_loan_status(
        updates_df, *read_exports(spark, data_dir), output_dir, UPDATES_END
    ).awaitTermination()
    return loans.loan_status_report(spark, output_dir)


def stream_pca_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming districts with a saved PCA model and report each one's reconstruction error."""
    output_dir = new_scratch_dir(spark, "scoring")
    fit_components(read_table(spark, data_dir, "district_matrix"), output_dir)
    districts_df = stream_table(spark, data_dir, "district_matrix")
    matrix.score_arrivals(
        districts_df, f"{output_dir}/model", output_dir
    ).awaitTermination()
    return spark.read.parquet(f"{output_dir}/scores")


def stream_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the correlations of all variables without rereading earlier rows."""
    output_dir = new_scratch_dir(spark, "correlations")
    matrix.track_correlations(
        stream_table(spark, data_dir, "district_matrix"), output_dir
    ).awaitTermination()
    return read_published_table(spark, f"{output_dir}/correlations")


def stream_episode_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize episodes by inactivity gap and report each session's length, score and goal flag."""
    output_dir = new_scratch_dir(spark, "episodes")
    experience.monitor_episodes(
        stream_table(spark, data_dir, "agent_steps"), output_dir
    ).awaitTermination()
    return experience.sessions_report(spark, output_dir)


def stream_transition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the estimated transition table as steps arrive."""
    output_dir = new_scratch_dir(spark, "transitions")
    experience.track_transitions(
        stream_table(spark, data_dir, "agent_steps"), output_dir
    ).awaitTermination()
    return experience.transitions_report(spark, output_dir)


def stream_replay_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's bounded replay buffer, including its warm-up and goal status."""
    output_dir = new_scratch_dir(spark, "replay")
    experience.collect_frames(
        stream_table(spark, data_dir, "pole_frames"), output_dir
    ).awaitTermination()
    return experience.buffer_report(spark, output_dir)
