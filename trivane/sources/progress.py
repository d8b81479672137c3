"""Checkpoints for iterative jobs. Only a run with the same inputs and settings resumes from a checkpoint."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.functions.cleaning import quoted
from trivane.session import new_scratch_dir
from trivane.sources.store import StagedWrite, StoredTable


def digest(df: DataFrame) -> str:
    """Return a fingerprint of a DataFrame's columns and rows, independent of row order."""
    hash_args = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in df.columns
    )
    row_hash = F.expr(f"xxhash64({hash_args})").cast("decimal(28,0)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).collect()[0]
    return f"{','.join(df.columns)}:{row_count}:{hash_sum}"


@dataclass(frozen=True)
class CheckpointConfig:
    """A run's checkpoint path and the digests of the inputs its state is derived from."""

    path: str
    inputs: tuple[str, ...]

    @classmethod
    def of(cls, path: str, *inputs: DataFrame | None) -> CheckpointConfig:
        """Build a config from the digests of ``inputs``.

        Pass the tables as read from the source: recomputed floating-point sums may differ in their last bits.
        """
        return cls(path, tuple(digest(df) for df in inputs if df is not None))

    def within(self, name: str) -> CheckpointConfig:
        """Return a config for subdirectory ``name``, for jobs that make several runs on the same inputs."""
        return CheckpointConfig(f"{self.path}/{name}", self.inputs)


class StateTable(StoredTable):
    """Checkpointed state of one run. Without ``progress``, it uses a scratch directory and only truncates lineage.

    A run with an iteration ``limit`` records ``rounds`` in its commit metadata. It can resume a run that had
    a lower limit, but not one that has already exceeded the current limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress: CheckpointConfig | None,
        part: Column | None = None,
        limit: float = math.inf,
        **settings: Any,
    ):
        super().__init__(
            spark,
            progress.path if progress else new_scratch_dir(spark, "state"),
            part,
            retention_seconds=0,
        )
        self._run = json.dumps(
            {"inputs": progress and progress.inputs, **settings}, sort_keys=True
        )
        self._limit = limit

    @property
    def saved(self) -> dict[str, Any]:
        """This run's latest commit metadata; empty if there is no state or it belongs to another run."""
        is_resumable = (
            self.notes.get("run") == self._run
            and self.notes.get("rounds", 0) <= self._limit
        )
        return (
            {name: value for name, value in self.notes.items() if name != "run"}
            if is_resumable
            else {}
        )

    def commit(
        self, staged: StagedWrite, dropped_partitions: Iterable[str], **notes: Any
    ) -> None:
        """Commit a staged write. A run's first commit also drops any state left by another run."""
        super().commit(
            staged,
            dropped_partitions if self.saved else self.parts,
            run=self._run,
            **notes,
        )
