"""Check that a small micro-batch reads and writes few rows after a large backfill. All rows are generated from their IDs."""

import datetime as dt
import json
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trivane.sources.schemas import SCHEMAS
from trivane.sources.tables import read_parquet_stream
from trivane.streaming import experience, loans

HISTORY_ROWS = 120_000
STEP_EXPRS = {
    "episode_id": "id % 3000",
    "state_id": "id % 30000",
    "logged_at": "'2021-03-01'",
    "done": "false",
}
LOAN_EXPRS = {"client_uuid": "id % 30000", "start_date": "'2019-01-01'"}
UPDATE_EXPRS = {"loan_id": "id % 100000", "changed_at": "'2020-06-01'"}
FRAME_EXPRS = {"run_id": "id % 3000", "frame_no": "id DIV 3000"}
FRAME_EXPRS |= dict.fromkeys(["logged_at", "observation", "outcome"], "NULL")


def measure_row_io(spark, log_dir, action):
    """Run ``action``, logging Spark events to a new directory, and return the total records read and written."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    records_read = sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
    )
    return records_read, sum(
        metrics["Output Metrics"]["Records Written"] for metrics in task_metrics
    )


@pytest.fixture
def assert_cheap(spark, tmp_path):
    def check_incremental_io(table_name, column_exprs, start_query):
        input_dir = str(tmp_path / "inbox")
        schema = StructType.fromDDL(SCHEMAS[table_name])
        columns = [
            F.expr(column_exprs.get(field.name, "id"))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]

        def ingest_batch(start_id, end_id):
            spark.range(start_id, end_id, numPartitions=1).select(*columns).write.mode(
                "append"
            ).parquet(input_dir)
            start_query(
                read_parquet_stream(spark, input_dir, table_name)
            ).awaitTermination()

        ingest_batch(0, HISTORY_ROWS)
        ingest_small_batch = partial(ingest_batch, HISTORY_ROWS, HISTORY_ROWS + 3)
        records_read, records_written = measure_row_io(
            spark, tmp_path / "log", ingest_small_batch
        )
        assert 3 <= records_read < HISTORY_ROWS / 10
        assert 0 < records_written < 500

    return check_incremental_io


def test_episode_monitor(assert_cheap, output):
    assert_cheap(
        "agent_steps",
        STEP_EXPRS,
        lambda stream: experience.monitor_episodes(stream, output),
    )


def test_transition_model(assert_cheap, output):
    assert_cheap(
        "agent_steps",
        STEP_EXPRS,
        lambda stream: experience.track_transitions(stream, output),
    )


def test_replay_buffer(assert_cheap, output):
    assert_cheap(
        "pole_frames",
        FRAME_EXPRS,
        lambda stream: experience.collect_frames(stream, output),
    )


def test_new_clients(assert_cheap, frame, output):
    clients = frame("dim_client", [(str(n), None, None, None) for n in range(30_000)])
    assert_cheap(
        "fact_repayment",
        LOAN_EXPRS,
        lambda stream: loans.track_new_clients(stream, clients, output),
    )


def test_loan_status(assert_cheap, frame, output):
    static_args = (
        frame("fact_repayment", []),
        frame("dim_client", []),
        output,
        dt.date(2020, 6, 22),
    )
    assert_cheap(
        "repayment_updates",
        UPDATE_EXPRS,
        lambda stream: loans.track_loan_status(stream, *static_args),
    )
