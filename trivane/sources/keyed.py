"""Tables that support upserts by key, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.operators.relational import lookup_join
from trivane.sources.store import StoredTable

IDS_PER_RANGE = 1 << 22
MAX_PARTITIONS = 1024

# Up to this many partitions, each task writes its own file per partition. Above it, that creates too many files.
_SMALL_PARTITION_COUNT = 16


class KeyedTable(StoredTable):
    """A versioned table in which all rows sharing a key are replaced together.

    The first key is an integer id, and each range of ``ids_per_range`` ids maps to one partition. A merge
    rewrites the affected partitions (copy-on-write), which keeps reads cheap and suits periodic batch jobs;
    streams use a ``ChangeLog`` instead. For a small table, pass ``ids_per_range=None`` to use a single
    partition and allow keys of any type.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        ids_per_range: int | None = IDS_PER_RANGE,
    ):
        partition_expr = (
            F.expr(f"pmod({keys[0]} DIV {ids_per_range}, {MAX_PARTITIONS})")
            if ids_per_range
            else None
        )
        super().__init__(spark, path, partition_expr)
        self.keys = list(keys)

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``."""
        return self._compared(self.read(self._parts_of(rows)), rows, "left_semi")

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        return super().replace(self._gathered(rows, self._parts_of(rows)), **notes)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Upsert by applying ``merge_fn`` to the union of ``changes`` and the stored rows with matching keys."""
        affected_partitions = self._parts_of(changes)
        if self.locations(affected_partitions):
            matched_df, unchanged_df = (
                self._compared(self.read(affected_partitions), changes, how)
                for how in ("left_semi", "left_anti")
            )
            merged_df = merge_fn(matched_df.unionByName(changes)).unionByName(
                unchanged_df
            )
        else:
            merged_df = merge_fn(changes)
        self.replace_parts(
            self._gathered(merged_df, affected_partitions), affected_partitions, **notes
        )

    def _compared(self, stored_df: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            stored_df, rows.select(*self.keys).distinct(), self.keys, how
        )

    def _gathered(self, rows: DataFrame, partitions: Sequence[str]) -> DataFrame:
        """Rebalance rows by partition when writing many partitions; AQE splits large ones across tasks."""
        if len(partitions) <= _SMALL_PARTITION_COUNT:
            return rows
        return (
            rows.withColumn("_range", self.part)
            .hint("rebalance", "_range")
            .drop("_range")
        )

    def _parts_of(self, rows: DataFrame) -> list[str]:
        if self.part is None:
            return self.parts
        return [str(row[0]) for row in rows.select(self.part).distinct().collect()]
