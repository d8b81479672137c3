"""Merge-on-read tables, where changes are appended on write and resolved on read."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from trivane.operators.relational import lookup_join
from trivane.sources.store import RETENTION_SECONDS, StagedWrite, StoredTable

MIN_RUNS_TO_COMPACT = 4
_KEY_RANGES = 64
_PAGE_ROWS = 2048


class ChangeLog(StoredTable):
    """A merge-on-read table whose write cost scales with the size of the change, not the size of the table.

    Each change is stored as a *run*, sorted by the integer ``key``. ``resolve`` reduces rows to their current state,
    and must give the same result if some of them have already been resolved. Runs are compacted once the newer ones
    together are as large as an older one, which keeps the run count and write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        resolve: Callable[[DataFrame], DataFrame],
        retention_seconds: float = RETENTION_SECONDS,
    ):
        super().__init__(spark, path, retention_seconds=retention_seconds)
        self.key, self._resolve = key, resolve

    def current(self) -> DataFrame:
        return self._resolved(self.read())

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``rows``, using Parquet statistics to skip other pages."""
        keys = rows.select(self.key)
        return self._resolved(
            lookup_join(
                self.read().filter(self._near(keys)),
                keys.distinct(),
                [self.key],
                "inner",
            )
        )

    def add(self, rows: DataFrame, **notes: Any) -> None:
        run_sizes = dict(self.notes.get("runs", {}))
        runs_to_compact = _select_runs_to_compact(run_sizes)
        if runs_to_compact:
            rows = self._resolve(rows.unionByName(self.read(runs_to_compact)))
            rows = rows.repartitionByRange(self.key, F.hash(*rows.columns))
        else:
            rows = self._resolve(rows)
        write_metrics = Observation()
        staged = self.draft(
            rows.sortWithinPartitions(self.key).observe(
                write_metrics, F.count("*").alias("rows")
            )
        )
        run_sizes, folders = {
            name: size
            for name, size in run_sizes.items()
            if name not in runs_to_compact
        }, {}
        if size := write_metrics.get["rows"]:
            name = str(self.version + 1)
            run_sizes[name], (folders[name],) = size, staged.folders.values()
        self.commit(
            StagedWrite(staged.schema, folders),
            runs_to_compact,
            runs=run_sizes,
            **notes,
        )

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return self._resolve(rows) if len(self.parts) > 1 else rows

    def _near(self, keys: DataFrame) -> Column:
        """Build a pushdown predicate that covers all ``keys`` with a bounded number of ranges."""
        min_max_aggs = F.min(self.key), F.max(self.key)
        min_key, max_key = keys.agg(*min_max_aggs).first()
        if min_key is None:
            return F.lit(False)
        ranges = (
            keys.groupBy(
                F.expr(f"{self.key} DIV {(max_key - min_key) // _KEY_RANGES + 1}")
            )
            .agg(*min_max_aggs)
            .collect()
        )
        return F.expr(
            " OR ".join(
                f"{self.key} BETWEEN {lower} AND {upper}" for _, lower, upper in ranges
            )
        )

    def _save(self, writer: DataFrameWriter, location: str) -> None:
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(location)


def _select_runs_to_compact(run_sizes: dict[str, int]) -> list[str]:
    """Select the oldest run that is no larger than all newer runs combined, along with those newer runs."""
    names = list(run_sizes)
    sizes = list(run_sizes.values())
    start_indices = (
        i
        for i in range(len(run_sizes) - MIN_RUNS_TO_COMPACT + 1)
        if sizes[i] <= sum(sizes[i + 1 :])
    )
    return names[next(start_indices, len(run_sizes)) :]
