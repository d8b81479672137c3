"""Helpers for starting streaming queries that update tables with exactly-once semantics.

The jobs use no watermarks, which would drop late data. They keep their state in Spark's state store or in
change logs, so the cost of a batch depends on its own size rather than on the full history.

Spark can replay the last batch after a restart. To keep writes idempotent, each table records the
:class:`BatchContext` of the last batch applied in its commit metadata.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trivane.session import short_lived_work_folders, clone_session
from trivane.sources.files import Folder
from trivane.sources.store import StoredTable

# For state that grows with the data: RocksDB stores it on executor disks, and each batch uploads only its changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class BatchContext:
    """Identifies the stream and micro-batch being processed. The stream id is stable for the life of its checkpoint."""

    stream_id: str
    batch_no: int

    @property
    def notes(self) -> dict[str, Any]:
        return asdict(self)

    def is_new_to(self, table: StoredTable) -> bool:
        """Return whether this batch has yet to be applied to ``table``.

        Raise if another stream wrote the table, since batch numbers are not comparable across streams.
        """
        if table.notes.get("stream_id", self.stream_id) != self.stream_id:
            raise RuntimeError(
                f"{table.path} was filled under another checkpoint; restore that or use a new output"
            )
        return self.batch_no > table.notes.get("batch_no", -1)


def with_settings(stream_df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind the stream to a cloned session so that ``settings`` do not affect other jobs."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return clone_session(spark, settings).readStream.table(
            f"{database}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def build_stream_writer(
    stream_df: DataFrame, output: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints to ``<output>/checkpoint``.

    It triggers every ``interval`` if one is given; otherwise it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output}/checkpoint"
    ).trigger(**trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchContext], None],
    output: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    def process_batch_with_cleanup(batch_df: DataFrame, batch_no: int) -> None:
        stream_id = json.loads(
            Folder(batch_df.sparkSession, f"{output}/checkpoint").read_text("metadata")
        )["id"]
        with short_lived_work_folders(batch_df.sparkSession):
            process_batch(batch_df, BatchContext(stream_id, batch_no))

    return (
        build_stream_writer(stream_df, output, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch_with_cleanup)
        .start()
    )
