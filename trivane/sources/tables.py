"""Batch and streaming readers for Parquet input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trivane.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def parquet_scan(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read arbitrary Parquet files. Raise if a column in ``schema`` is missing instead of filling it with nulls."""
    inferred_df = spark.read.parquet(path)
    if schema is None:
        return inferred_df
    missing_columns = [
        name
        for name in StructType.fromDDL(schema).names
        if name not in inferred_df.columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    return spark.read.schema(schema).parquet(path)


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path`` with the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Replay a stored table as a stream."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return read_parquet_stream(
        spark, f"{data_dir}/{{{table_name}}}.parquet", table_name
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as model parameters, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
