"""Single-pass computation of vector means and co-moments, the sufficient statistics for PCA."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trivane.functions.vectors import from_matrix, to_matrix

MERGE_BRANCHES = 16
_MAX_BUFFERED_VALUES = 4_000_000


@dataclass(frozen=True)
class Moments:
    """Mergeable summary statistics; ``scatter`` is the sum of outer products of deviations from the mean."""

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        mean = matrix.mean(axis=0)
        deviations = matrix - mean
        return cls(
            len(matrix),
            mean,
            matrix.min(axis=0),
            matrix.max(axis=0),
            deviations.T @ deviations,
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge using the pairwise update of Chan, Golub and LeVeque (1979), which is stable under large offsets."""
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
        )

    @property
    def is_constant(self) -> np.ndarray:
        return self.low == self.high

    @property
    def correlation(self) -> np.ndarray:
        norms = np.sqrt(np.diag(self.scatter))
        correlation = np.clip(self.scatter / np.outer(norms, norms), -1, 1)
        np.fill_diagonal(correlation, 1)
        return correlation

    def packed(self) -> np.ndarray:
        return np.concatenate(
            [[self.count], self.mean, self.low, self.high, self.scatter.ravel()]
        )

    @classmethod
    def unpacked(cls, values: np.ndarray) -> Moments:
        dimension = math.isqrt(len(values)) - 1
        matrix = values[1:].reshape(dimension + 3, dimension)
        return cls(int(values[0]), matrix[0], matrix[1], matrix[2], matrix[3:])


def partial_moments(
    df: DataFrame, vector: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate finite, equal-length vectors into at most ``MERGE_BRANCHES`` packed ``moments`` rows per group.

    Each task pre-aggregates its partition using matrix products, so only partial aggregates are shuffled,
    regardless of key skew. :func:`collect_moments` performs the final merge.
    """
    vectors_df = df.select(*keys, vector.alias("vector"))
    schema = df.select(*keys, F.lit(None).cast("array<double>").alias("moments")).schema
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_summaries(
            (pair for batch in batches for pair in _summarize_batch(batch)),
            arrow_schema,
        )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_summaries(
            (pair for batch in batches for pair in _unpack_moments(batch)), arrow_schema
        )

    salt = F.spark_partition_id() % MERGE_BRANCHES
    partials_df = vectors_df.mapInArrow(summarize_partition, schema).withColumn(
        "_branch", salt
    )
    return (
        partials_df.repartition(*keys, "_branch")
        .drop("_branch")
        .mapInArrow(merge_partials, schema)
    )


def collect_moments(partials: pa.Table) -> dict[tuple, Moments]:
    """Merge the output of :func:`partial_moments` into one ``Moments`` per grouping key tuple."""
    moments_by_key: dict[tuple, Moments] = {}
    for key, moments in _unpack_moments(partials):
        moments_by_key[key] = (
            moments_by_key[key] + moments if key in moments_by_key else moments
        )
    return moments_by_key


def vector_moments(df: DataFrame, vector: Column) -> Moments:
    """Compute moments over the entire DataFrame. Requires at least two rows."""
    moments = collect_moments(partial_moments(df, vector).toArrow()).get(())
    if moments is None or moments.count < 2:
        raise ValueError("at least two complete rows are needed")
    return moments


def _key_tuples(columns: Sequence[pa.Array], num_rows: int) -> list[tuple]:
    return (
        list(zip(*[values.to_pylist() for values in columns]))
        if columns
        else [()] * num_rows
    )


def _summarize_batch(batch: pa.RecordBatch) -> Iterator[tuple[tuple, Moments]]:
    keys = batch.schema.names[:-1]
    matrix = to_matrix(batch["vector"])
    if not keys:
        yield (), Moments.of(matrix)
        return
    indexed_keys = pa.table(batch.select(keys)).append_column(
        "row", pa.array(np.arange(len(batch)))
    )
    groups = indexed_keys.group_by(keys, use_threads=False).aggregate([("row", "list")])
    for key, row_indices in zip(
        _key_tuples(groups.select(keys).columns, len(groups)), groups["row_list"]
    ):
        yield key, Moments.of(matrix[row_indices.values.to_numpy()])


def _unpack_moments(
    partials: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[tuple, Moments]]:
    if len(partials):
        keys = _key_tuples(partials.columns[:-1], len(partials))
        yield from zip(keys, map(Moments.unpacked, to_matrix(partials["moments"])))


def _merge_summaries(
    summaries: Iterable[tuple[tuple, Moments]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge summaries by key, flushing the buffer early to bound memory use for high-cardinality keys."""
    buffer: dict[tuple, Moments] = {}

    def flush_buffer() -> pa.RecordBatch:
        keys = [
            pa.array(values, field.type) for values, field in zip(zip(*buffer), schema)
        ]
        packed = from_matrix(
            np.stack([moments.packed() for moments in buffer.values()])
        )
        buffer.clear()
        return pa.record_batch([*keys, packed], names=schema.names)

    for key, moments in summaries:
        buffer[key] = buffer[key] + moments if key in buffer else moments
        if (len(buffer) - 1) * moments.scatter.size > _MAX_BUFFERED_VALUES:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()
