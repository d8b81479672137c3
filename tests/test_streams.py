"""Check that streaming results match batch results with out-of-order rows, multiple files and crash recovery."""

import datetime as dt
import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from trivane.jobs.matrix import fit_components
from trivane.operators.matrix.profile import pairwise_correlation
from trivane.plans import experience_sql, loans_sql, streams, streams_sql
from trivane.plans.loans import UPDATES_END, read_exports
from trivane.sources.store import read_published_table
from trivane.sources.tables import read_parquet_stream, read_table, stream_table
from trivane.streaming import experience, loans, matrix
from trivane.streaming.runner import with_settings


@pytest.fixture
def replay(spark, small_data_dir, tmp_path, commits):
    """Stream a table as three shuffled files, failing the second batch before it commits ``fail_on_table`` (if given)."""

    def replay_table(source_table, start_query, fail_on_table=None):
        arrow_table = pq.read_table(f"{small_data_dir}/{source_table}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_no, row_indices in enumerate(
            np.array_split(np.random.default_rng(11).permutation(len(arrow_table)), 3)
        ):
            pq.write_table(
                arrow_table.take(row_indices), input_dir / f"{batch_no}.parquet"
            )
            if batch_no == 2:
                os.utime(input_dir / "2.parquet", (1e9, 1e9))
            stream = read_parquet_stream(
                spark, str(input_dir), source_table, files_per_batch=1
            )
            if batch_no == 1 and fail_on_table:
                commits.stop_at(fail_on_table)
                with pytest.raises(
                    StreamingQueryException, match="stopped before a commit"
                ):
                    start_query(stream).awaitTermination()
            else:
                start_query(stream).awaitTermination()

    return replay_table


@pytest.fixture
def clients(spark, small_data_dir):
    return read_table(spark, small_data_dir, "dim_client")


def test_origination(spark, small_data_dir, replay, clients, output):
    replay(
        "fact_repayment",
        lambda stream: loans.track_origination(stream, clients, output),
        "origination",
    )
    assert_matches_sql(
        loans.origination_report(spark, output),
        streams_sql.ORIGINATION_WITH_RATE_SQL,
        small_data_dir,
    )


def test_new_clients(spark, small_data_dir, replay, clients, output):
    replay(
        "fact_repayment",
        lambda stream: loans.track_new_clients(stream, clients, output),
        "counts",
    )
    assert_matches_sql(
        loans.new_clients_report(spark, output),
        loans_sql.NEW_VS_EXISTING_SQL,
        small_data_dir,
    )


def test_loan_status(spark, small_data_dir, replay, output):
    exports = read_exports(spark, small_data_dir)
    replay(
        "repayment_updates",
        lambda stream: loans.track_loan_status(stream, *exports, output, UPDATES_END),
        "status",
    )
    assert_matches_sql(
        loans.loan_status_report(spark, output),
        streams_sql.CURRENT_LOAN_STATUS_SQL,
        small_data_dir,
    )
    with pytest.raises(ValueError, match="as of 2020-06-22"):
        loans.track_loan_status(None, *exports, output, dt.date(2021, 1, 1))


def test_scoring(spark, small_data_dir, replay, output):
    fit_components(read_table(spark, small_data_dir, "district_matrix"), output)
    replay(
        "district_matrix",
        lambda stream: matrix.score_arrivals(stream, f"{output}/model", output),
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/scores"),
        streams.stream_pca_scoring(spark, small_data_dir),
    )


def test_correlations(spark, small_data_dir, replay, output, commits):
    replay(
        "district_matrix",
        lambda stream: matrix.track_correlations(stream, output),
        "correlations",
    )
    assert_matches_sql(
        read_published_table(spark, f"{output}/correlations"),
        streams_sql.PAIRWISE_CORRELATION_SQL,
        small_data_dir,
    )
    assert len(commits.to("correlations")) == 3


def test_correlation_is_null_for_too_few_rows_or_zero_variance(frame):
    df = frame(
        "c double, b double, a double",
        [(0.1, None, 1.0), (0.1, None, 2.0), (None, 5.0, 3.0)],
    )
    expected = [
        ("a", "b", 1, None, None),
        ("a", "c", 2, 0.0, None),
        ("b", "c", 0, None, None),
    ]
    assert_same_rows(pairwise_correlation(df, df.columns), expected)


def test_episode_monitor(spark, small_data_dir, replay, output):
    replay(
        "agent_steps",
        lambda stream: experience.monitor_episodes(stream, output),
        "sessions",
    )
    assert_matches_sql(
        experience.sessions_report(spark, output),
        streams_sql.EPISODE_SESSIONS_SQL,
        small_data_dir,
    )


def test_transition_model(spark, small_data_dir, replay, output):
    replay(
        "agent_steps",
        lambda stream: experience.track_transitions(stream, output),
        "transitions",
    )
    model = experience.transitions_report(spark, output)
    assert_matches_sql(model, experience_sql.ESTIMATED_TRANSITIONS_SQL, small_data_dir)


def test_replay_buffer_evicts_old_frames(spark, small_data_dir, replay, output):
    replay(
        "pole_frames",
        lambda stream: experience.collect_frames(stream, output, capacity=150),
        "status",
    )
    status = experience.buffer_report(spark, output)
    assert_matches_sql(
        status,
        streams_sql.REPLAY_BUFFER_STATUS_SQL.replace("100000", "150"),
        small_data_dir,
    )
    buffered_counts = (
        experience.read_buffered_frames(spark, output).groupBy("run_id").count()
    )
    assert_same_rows(buffered_counts, status.select("run_id", "buffer_frames"))


def test_sink_rejects_stream_with_different_checkpoint(
    spark, small_data_dir, clients, output
):
    stream = stream_table(spark, small_data_dir, "fact_repayment")
    loans.track_origination(stream, clients, output).awaitTermination()
    shutil.copytree(f"{output}/origination", f"{output}/restored/origination")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        loans.track_origination(
            stream, clients, f"{output}/restored"
        ).awaitTermination()


def test_stream_settings_do_not_modify_original_session(spark, small_data_dir):
    conf_key = "spark.sql.shuffle.partitions"
    stream = with_settings(
        stream_table(spark, small_data_dir, "district_matrix"), {conf_key: "3"}
    )
    assert (
        stream.isStreaming,
        stream.sparkSession.conf.get(conf_key),
        spark.conf.get(conf_key),
    ) == (True, "3", "8")
