import os
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from trivane.session import (
    run_concurrently,
    materialize,
    get_shared_dir,
    short_lived_work_folders,
    clone_session,
)


def make_stub_session(master, checkpoint_dir):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", None))


def test_shared_dir_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    assert get_shared_dir(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_dir(make_stub_session("local[2]", None)).startswith(str(tmp_path))


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_only_scoped_work_dirs_are_deleted_on_exit(spark):
    unscoped_df = materialize(spark.range(1))
    with short_lived_work_folders(spark):
        scoped_df = materialize(spark.range(1))
    assert [
        os.path.exists(urlparse(df.inputFiles()[0]).path)
        for df in (unscoped_df, scoped_df)
    ] == [True, False]


def test_cloned_session_inherits_config_and_isolates_overrides(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert cloned_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
