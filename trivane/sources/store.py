"""Versioned tables with atomic commits.

``mode("overwrite")`` deletes a table before writing the new one, so an interrupted job leaves nothing
to read and a job cannot merge into the table it reads. Here each write goes to a new directory,
and a small JSON manifest then lists the directories that make up the table::

    <path>/_versions/00000002.json
    <path>/00000001-3f9a1c2e/part=2019/...
    <path>/00000002-b07d44aa/part=2020/...

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from trivane.session import run_concurrently
from trivane.sources.files import Folder

RETENTION_SECONDS = 6 * 3600.0

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""


@dataclass(frozen=True)
class StagedWrite:
    """Data files that have been written but not yet committed."""

    schema: StructType
    folders: dict[str, list[str]]

    def only(self, part: str) -> StagedWrite:
        return StagedWrite(
            self.schema,
            {name: folders for name, folders in self.folders.items() if name == part},
        )


class StoredTable:
    """A snapshot of the table at ``path`` as of opening, plus any commits made through this instance.

    ``part`` is the partition expression; partitions are read and overwritten independently. Its values must be
    a bounded set of integers or plain words, and never null. Each version carries ``notes``: small JSON
    metadata committed atomically with the data, such as the last batch applied. Superseded files are
    retained for ``retention_seconds``, and at least until the next commit, so in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column | None = None,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.part = part
        self._log = Folder(spark, f"{self.path}/_versions")
        self._retention_seconds = retention_seconds
        self._written: dict[str, float] = {}
        manifest_files = [name for name in self._log.names() if name.endswith(".json")]
        self._head = (
            json.loads(self._log.read_text(manifest_files[-1]))
            if manifest_files
            else {}
        )
        self._opened_at = self.version

    @property
    def exists(self) -> bool:
        return bool(self._head)

    @property
    def version(self) -> int:
        return self._head.get("version", 0)

    @property
    def notes(self) -> dict[str, Any]:
        return self._head.get("notes", {})

    @property
    def parts(self) -> list[str]:
        return sorted(self._folders)

    def locations(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current version's data directories, for use by external readers."""
        selected_partitions = self.parts if partitions is None else partitions
        return [
            f"{self.path}/{folder}"
            for part in selected_partitions
            for folder in self._folders.get(part, [])
        ]

    def superseded(self) -> list[str]:
        """Return data directories the current version does not reference; they may be deleted while no job is writing."""
        roots = {
            name
            for name in Folder(self.spark, self.path).names()
            if re.fullmatch(r"\d{8}-[0-9a-f]{8}", name)
        }
        return [f"{self.path}/{name}" for name in sorted(roots - self._roots())]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._rows_in(
            self.locations(partitions), StructType.fromJson(self._head["schema"])
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        return self._rows_in(
            [
                f"{self.path}/{name}"
                for paths in staged.folders.values()
                for name in paths
            ],
            staged.schema,
        )

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the committed data."""
        self.commit(self.draft(rows), self.parts, **notes)
        return self.read()

    def replace_parts(
        self, rows: DataFrame, emptied: Iterable[str] = (), **notes: Any
    ) -> None:
        """Overwrite the partitions present in ``rows``, drop those in ``emptied`` and keep the rest."""
        staged = self.draft(rows)
        self.commit(staged, {*staged.folders, *emptied}, **notes)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite the table by applying ``merge_fn`` to the union of its rows and ``changes``."""
        self.replace(
            merge_fn(self.read().unionByName(changes) if self.exists else changes),
            **notes,
        )

    def draft(self, rows: DataFrame) -> StagedWrite:
        """Stage ``rows`` in a new directory; they are not visible to readers until committed."""
        root = f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        location = f"{self.path}/{root}"
        self._written[root] = time.monotonic()
        if self.part is None:
            self._save(rows.write, location)
            return StagedWrite(rows.schema, {_UNPARTITIONED: [root]})
        self._save(
            rows.withColumn(_PARTITION_COLUMN, self.part).write.partitionBy(
                _PARTITION_COLUMN
            ),
            location,
        )
        partition_dirs = [
            name
            for name in Folder(self.spark, location).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return StagedWrite(
            rows.schema,
            {name.partition("=")[2]: [f"{root}/{name}"] for name in partition_dirs},
        )

    def commit(
        self, staged: StagedWrite, dropped_partitions: Iterable[str], **notes: Any
    ) -> None:
        """Commit a new version: the current partitions minus ``dropped_partitions``, plus the staged files."""
        dropped_partitions = set(dropped_partitions)
        folders = {
            part: paths
            for part, paths in self._folders.items()
            if part not in dropped_partitions
        }
        for part, new_paths in staged.folders.items():
            folders[part] = folders.get(part, []) + new_paths
        manifest = {
            "version": self.version + 1,
            "schema": staged.schema.jsonValue(),
            "folders": folders,
            "notes": notes,
        }
        manifest_json = json.dumps(manifest)
        self._log.create_text(f"{manifest['version']:08d}.json", manifest_json)
        previous_roots = self._roots()
        self._head = json.loads(manifest_json)
        self._tidy(previous_roots | self._roots())

    def _save(self, writer: DataFrameWriter, location: str) -> None:
        writer.parquet(location)

    def _rows_in(self, locations: list[str], schema: StructType) -> DataFrame:
        return (
            self._load(locations, schema)
            if locations
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def _load(self, locations: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*locations)

    @property
    def _folders(self) -> dict[str, list[str]]:
        return self._head.get("folders", {})

    def _roots(self) -> set[str]:
        return {
            folder.partition("/")[0]
            for paths in self._folders.values()
            for folder in paths
        }

    def _tidy(self, active_roots: set[str]) -> None:
        """Delete old manifests and data unreferenced for the retention period, but only if this instance wrote them."""
        now = time.monotonic()
        for root, last_used in list(self._written.items()):
            if root in active_roots:
                self._written[root] = now
            elif now - last_used >= self._retention_seconds:
                Folder(self.spark, self.path).remove(root)
                del self._written[root]
        if self.version - 2 > self._opened_at:
            self._log.remove(f"{self.version - 2:08d}.json")


def publish(rows: DataFrame, path: str, **notes: Any) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads the committed data."""
    return StoredTable(rows.sparkSession, path).replace(rows, **notes)


def publish_all(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish independent tables concurrently to ``<output>/<name>`` and return the committed data by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(publish, df, f"{output}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a published table."""
    return StoredTable(spark, path).read()
