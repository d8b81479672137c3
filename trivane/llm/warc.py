"""Read and write web pages as dictionary-compressed WARC archives.

Tasks stream the files directly, so the directory must be accessible to every executor through PyArrow: a shared
mount, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.llm.rows import bounded_sample
from trivane.llm.warc_format import (
    RESPONSE,
    Capture,
    encode_record,
    read_archive,
    train_dictionary,
    write_archive,
)
from trivane.operators.relational import lookup_join, alias_columns
from trivane.session import materialize
from trivane.sources.files import Folder

_FILE_SUFFIX = ".warc.zst"
_SAMPLE_PAYLOAD_BYTES = 1 << 15
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 512
_RECORD_SCHEMA = "page_id bigint, url string, record_type string, record_id string, original_record_id string, payload binary"


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: dt.datetime | None = None,
    revisit_min_bytes: int = 1000,
    sample_records: int = 1000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) and one file per task to a new or empty directory.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest ID is stored as a
    response and the others as revisits. Null IDs sort lowest and ties go to the greatest URL; exact duplicates of
    the stored page are stored again. Null HTML becomes an empty payload, a null or empty URL reads back as null, and
    control characters in URLs are percent-encoded. Records are timestamped with ``captured_at`` (default: now).

    The dictionary is trained on at most ``sample_records`` records and omitted if there are too few pages.
    Each file is moved to its final name once complete, and a retried task overwrites it. The file manifest (``file``,
    ``records``, ``bytes``) is written last, as Parquet under ``_index``, and returned.
    """
    spark = pages.sparkSession
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    sha1 = F.unhex(F.sha1("payload"))

    sample = bounded_sample(captures, sample_records, F.lit(pages.count()), seed=0)
    sample = sample.withColumns(
        {"sha1": sha1, "payload": F.substring("payload", 1, _SAMPLE_PAYLOAD_BYTES)}
    )
    training_records = [
        _encode_row(row, date)
        for row in sample.toArrow().sort_by("sample_no").to_pylist()
    ]
    dictionary = train_dictionary(training_records, dictionary_bytes, level)

    captures = captures.withColumn("sha1", sha1)
    page_key = F.struct("page_id", "url")
    by_digest = captures.filter(F.length("payload") >= revisit_min_bytes).groupBy(
        "sha1"
    )
    duplicates = by_digest.agg(
        F.max(page_key).alias("original"), F.count("*").alias("count")
    ).filter(F.col("count") > 1)
    joined_df = lookup_join(captures, materialize(duplicates.drop("count")), ["sha1"])
    joined_df = joined_df.withColumn(
        "original", F.when(F.col("original") != page_key, F.col("original"))
    )
    output_uri = Folder(spark, path).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, batch.num_rows, 256)
        )
        records = (
            _encode_row(row, date) for rows in slices for row in rows.to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        fs, out_dir = _resolve_filesystem(output_uri)
        fs.create_dir(out_dir)
        name = f"pages-{TaskContext.get().partitionId():06d}{_FILE_SUFFIX}"
        tmp_path = f"{out_dir}/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            count = write_archive(
                stream, chain([first_record], records), dictionary, level
            )
            size = stream.tell()
        fs.move(tmp_path, f"{out_dir}/{name}")
        yield pa.RecordBatch.from_pylist(
            [{"file": name, "records": count, "bytes": size}]
        )

    joined_df.mapInArrow(
        write_partition, "file string, records bigint, bytes bigint"
    ).write.parquet(f"{path}/_index/files")
    return spark.read.parquet(f"{path}/_index/files")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from the archives in a directory, streaming them in bounded batches.

    The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``original_record_id`` and ``payload``.
    Only revisits have an ``original_record_id`` and only responses a ``payload``; ``resolve_revisits`` joins them.
    """
    schema = pa.schema(
        {"page_id": pa.int64()}
        | dict.fromkeys(
            ["url", "record_type", "record_id", "original_record_id"], pa.string()
        )
        | {"payload": pa.binary()}
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, file_path = _resolve_filesystem(quote(uri, safe=":/@"))
            with fs.open_input_file(file_path) as stream:
                for records in _batch_records(read_archive(stream)):
                    yield pa.RecordBatch.from_pylist(records, schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_FILE_SUFFIX}")
        .load(path)
    )
    return files_df.select("path").mapInArrow(read_partition, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` (original page ID) and ``payload_exprs`` per record.

    ``payload_exprs`` are expressions over ``payload``, defaulting to the payload itself. Revisits get their values
    from the original, or nulls if it is missing. Select only what is needed to keep payloads out of the shuffle.
    """
    payload_exprs = payload_exprs or {"payload": F.col("payload")}
    base_cols = ["page_id", "url", "record_type"]
    projected_df = materialize(
        records.select(
            *base_cols, "record_id", "original_record_id", *alias_columns(payload_exprs)
        )
    )
    responses = projected_df.filter(F.col("record_type") == RESPONSE)
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_exprs
    )
    revisits = projected_df.filter(F.col("record_type") != RESPONSE)
    revisits = revisits.select(
        *base_cols, F.col("original_record_id").alias("record_id")
    )
    resolved_df = lookup_join(
        revisits, originals.dropDuplicates(["record_id"]), ["record_id"]
    ).drop("record_id")
    return resolved_df.unionByName(
        responses.select(*base_cols, *payload_exprs), allowMissingColumns=True
    )


def _encode_row(row: dict, date: str) -> bytes:
    original = (
        Capture(**row["original"], sha1=row["sha1"]) if row.get("original") else None
    )
    return encode_record(
        Capture(row["page_id"], row["url"], row["sha1"]), row["payload"], date, original
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, mapping the ``s3a`` scheme to ``s3``."""
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )


def _batch_records(records: Iterator[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record["payload"] or b"") + _RECORD_OVERHEAD_BYTES
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
