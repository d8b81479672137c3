"""Build shuffled training shards with a two-pass external shuffle.

The first pass partitions rows by seeded hashes: into shards by id, then into enough buckets per shard that each
bucket fits in memory. The second pass shuffles each bucket with Fisher-Yates and writes it. Concatenating a shard's
buckets gives a uniformly random permutation of its rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trivane.llm.arrays import GOLDEN_GAMMA, mix64
from trivane.llm.rows import pack_rows, row_hash, unpack_rows

# Estimated in-memory size of a row, excluding its text.
_ROW_OVERHEAD_BYTES = 128
_BUCKETS_PER_TASK = 8
_MAX_BROADCAST_BUCKETS = 4_000_000


def assign_shard(doc_id: Column, shards: int, seed: int = 0) -> Column:
    """Assign an id to a shard by consistent hashing. When a shard is added, ids only ever move to the new shard."""

    def assign(keys: pa.Array) -> pa.Array:
        return pa.array(_jump_hash(keys.to_numpy(), shards))

    return F.arrow_udf(assign, "int")(_shard_key(doc_id, seed))


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> None:
    """Write every row once under ``<path>/rows/shard=<n>``, and the bucket offsets under ``<path>/buckets``.

    Rows with the same id (including null) share a shard but are bucketed independently, so even a huge group of
    duplicates is spread across buckets. Null text is treated as empty. The order is deterministic for the same rows
    and settings; only the positions of duplicate rows depend on the input partitioning. ``path`` must not already
    contain shards.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
    row_sizes = docs.select(
        assign_shard(F.col("doc_id"), shards, seed).alias("shard"),
        row_bytes.alias("weight"),
    )
    buckets_per_shard = np.ones(shards, np.uint64)
    for shard, shard_bytes in row_sizes.groupBy("shard").sum("weight").collect():
        buckets_per_shard[shard] = -(-shard_bytes // bucket_bytes)

    def assign_buckets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        hash_counts = Counter()
        for keys, hashes in batches:
            shard = _jump_hash(keys.to_numpy(), shards)
            draw = mix64(
                hashes.to_numpy().view(np.uint64)
                + _number_duplicates(hashes, hash_counts) * GOLDEN_GAMMA
            )
            bucket = (draw % buckets_per_shard[shard]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [shard, bucket, draw.view(np.int64)], ["shard", "bucket", "position"]
            )

    bucket_udf = F.arrow_udf(
        assign_buckets, "struct<shard: int, bucket: int, position: bigint>"
    ).asNondeterministic()
    bucketed = pack_rows(
        docs, place=bucket_udf(_shard_key(F.col("doc_id"), seed), row_hash(docs, seed))
    )
    num_partitions = _task_count(docs.sparkSession, int(buckets_per_shard.sum()))
    bucketed = bucketed.select("place.*", "row").repartition(
        num_partitions, "shard", "bucket"
    )
    shuffled = bucketed.groupBy("shard", "bucket").applyInArrow(
        _shuffle_bucket, bucketed.schema
    )
    writer = shuffled.sortWithinPartitions("shard", "bucket", "position").write.option(
        "compression", "zstd"
    )
    # A partitioned write of an empty DataFrame produces no files, which would lose the schema.
    writer.parquet(f"{path}/rows", partitionBy=None if docs.isEmpty() else "shard")

    counts = (
        docs.sparkSession.read.parquet(f"{path}/rows")
        .groupBy("shard", "bucket")
        .count()
    )
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - F.col("count")
    counts.withColumn("first_slot", first_slot).write.parquet(f"{path}/buckets")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_shards``, adding ``shard`` and ``slot`` (a contiguous 0-based index in the shard)."""
    offsets = spark.read.parquet(f"{path}/buckets")
    if offsets.count() <= _MAX_BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    joined = spark.read.parquet(f"{path}/rows").join(offsets, ["shard", "bucket"])
    return unpack_rows(
        joined, shard=F.col("shard"), slot=F.col("first_slot") + F.col("position")
    )


def _task_count(spark: SparkSession, num_buckets: int) -> int:
    """Return the session's shuffle partition count, adjusted so there are between one and a few buckets per task."""
    default_partitions = min(
        num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(default_partitions, -(-num_buckets // _BUCKETS_PER_TASK))


def _shard_key(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id.cast("bigint"))


def _jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Apply jump consistent hashing (Lamping and Veach, 2014), returning each key's last jump below ``shards``."""
    shard = np.zeros(len(keys), np.int32)
    active, state = np.arange(len(keys)), keys
    while len(active):
        state = mix64(state)
        target = np.floor((shard[active] + 1) * (2.0**53 / ((state >> 11) + 1)))
        in_range = target < shards
        active, state = active[in_range], state[in_range]
        shard[active] = target[in_range]
    return shard


def _number_duplicates(hashes: pa.Array, hash_counts: Counter) -> np.ndarray:
    """Number duplicate rows from 1. They are interchangeable, so a retry in another row order gives the same result."""
    occurrences = []
    for hash_value in hashes.to_numpy().tolist():
        hash_counts[hash_value] += 1
        occurrences.append(hash_counts[hash_value])
    return np.array(occurrences, np.uint64)


def _shuffle_bucket(bucket: pa.Table) -> pa.Table:
    """Shuffle a bucket with Fisher-Yates. The random draws in ``position`` determine the initial order and the seed."""
    draws = bucket["position"].to_numpy()
    positions = np.arange(len(draws))
    order = np.argsort(draws).tolist()
    swap_indices = (
        mix64(mix64(positions + draws.sum())) % (positions + 1).view(np.uint64)
    ).tolist()
    for i in range(len(order) - 1, 0, -1):
        j = swap_indices[i]
        order[i], order[j] = order[j], order[i]
    return bucket.take(order).set_column(
        bucket.column_names.index("position"), "position", pa.array(positions)
    )
