from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from trivane.session import build_session, cleanup_scratch_dirs
from trivane.sources.schemas import SCHEMAS
from trivane.sources.store import StoredTable
from trivane.sources.tables import create_local_dataframe


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("trivane-tests", "local[*]", settings)
    yield session
    cleanup_scratch_dirs(session)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, list], DataFrame]:
    """Build a DataFrame from rows and either the name of an input table or a schema."""
    return lambda schema, rows: create_local_dataframe(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark SQL settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


class CommitRecorder:
    """Records each commit's metadata and can inject a failure just before a chosen commit."""

    def __init__(self) -> None:
        self.made: list[tuple[str, dict]] = []
        self._stop: tuple[str, int] | None = None

    def stop_at(self, table: str, after: int = 0) -> None:
        """Allow ``after`` more commits to the table, then raise ``InterruptedError`` once."""
        self._stop = table, len(self.to(table)) + after

    def to(self, table: str) -> list[dict]:
        return [metadata for name, metadata in self.made if name == table]

    def check(self, table: str, metadata: dict) -> None:
        if self._stop == (table, len(self.to(table))):
            self._stop = None
            raise InterruptedError(f"stopped before a commit to {table}")
        self.made.append((table, metadata))


@pytest.fixture
def commits(monkeypatch) -> CommitRecorder:
    recorder = CommitRecorder()
    original_commit = StoredTable.commit

    def record_and_commit(table, draft, dropped, **metadata):
        recorder.check(os.path.basename(table.path), metadata)
        original_commit(table, draft, dropped, **metadata)

    monkeypatch.setattr(StoredTable, "commit", record_and_commit)
    return recorder
