"""Context managers that measure Parquet writes and shuffle sizes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.dataset as ds
from pyspark.sql import DataFrameWriter, SparkSession


class WriteRecord(NamedTuple):
    path: str
    rows: int
    columns: list[str]


@contextmanager
def parquet_writes() -> Iterator[list[WriteRecord]]:
    """Record the path, row count and columns of each Parquet write inside the block."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        dataset = ds.dataset(urlparse(path).path)
        writes.append(WriteRecord(path, dataset.count_rows(), dataset.schema.names))

    with patch.object(DataFrameWriter, "parquet", write_and_record):
        yield writes


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield bytes per shuffle ID, populated on exit. Only new files still on disk after a Parquet write are counted."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    bytes_by_shuffle = Counter()
    file_sizes = {}
    original_write = DataFrameWriter.parquet

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def write_and_measure(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size

    existing_files = list_shuffle_files()
    with patch.object(DataFrameWriter, "parquet", write_and_measure):
        yield bytes_by_shuffle
    for file, size in file_sizes.items():
        bytes_by_shuffle[file.name.split("_")[1]] += size
