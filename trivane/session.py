"""Spark session helpers and the shared scratch space that jobs use to truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trivane.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every Column triples the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets stages with the same generated code share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SCRATCH_DIR_NAME = f"trivane-{uuid.uuid4().hex}"
_scratch_dir_name = ContextVar("scratch", default=_SCRATCH_DIR_NAME)


def build_session(
    app_name: str = "trivane",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the settings that the library is tuned for."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with overridden SQL settings, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_settings.get(name) != value:
            new_session.conf.set(name, value)
    return new_session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within the block. Unlike a cloned session, this starts no extra Python workers."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only a local session falls back
    to a temporary directory when that setting is missing.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trivane-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{_scratch_dir_name.get()}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_work_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block."""
    dir_name = f"{_SCRATCH_DIR_NAME}/{uuid.uuid4().hex}"
    token = _scratch_dir_name.set(dir_name)
    try:
        yield
    finally:
        _scratch_dir_name.reset(token)
        Folder(spark, get_shared_dir(spark)).remove(dir_name)


def cleanup_scratch_dirs(spark: SparkSession) -> None:
    """Delete the scratch directories created by this process; DataFrames that read them become unusable."""
    Folder(spark, get_shared_dir(spark)).remove(_SCRATCH_DIR_NAME)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so it is computed once and survives executor loss.

    The copy is Parquet, so later plans get column pruning and accurate size statistics: a join broadcasts it if
    it is small, without first shuffling the other side. Pass ``target_session`` to read it back in another session.
    """
    path = new_scratch_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that grouping by ``key`` runs one task per bucket with no shuffle.

    Spark reads bucketing metadata only from its catalog. The table is dropped once loaded, leaving its files in place.
    """
    spark = df.sparkSession
    table_name = f"spark_catalog.default.trivane_{uuid.uuid4().hex}"
    # Use an absolute URI, as the catalog resolves relative paths against the warehouse directory.
    path = unquote(Folder(spark, new_scratch_dir(spark, "buckets")).uri())
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
