import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import assert_extra_columns_preserved, make_edge_case_documents
from trivane.llm.arrays import mix64
from trivane.llm.queries import read_corpus_table, shuffled_shards
from trivane.llm.sharding import _jump_hash, _shuffle_bucket, read_shards, write_shards


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in sizes for n in range(sizes[shard])
    }


def test_query_assigns_each_document_exactly_once(spark, data_dir):
    rows = shuffled_shards(spark, data_dir).collect()
    texts = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [(n, len(t.encode()) + 1, zlib.crc32(t.encode())) for n, t in texts],
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_jump_hash_is_balanced_and_moves_keys_only_to_new_shard():
    keys = mix64(np.arange(170_000))
    before = _jump_hash(keys, 16)
    after = _jump_hash(keys, 17)
    assert np.bincount(after) == pytest.approx([10_000] * 17, rel=0.04)
    assert set(after[before != after]) == {16}


def test_bucket_permutations_are_uniformly_distributed():
    bucket_positions = mix64(np.arange(9000)).view(np.int64).reshape(-1, 3)
    buckets = (
        pa.table({"position": positions, "row": ["a", "b", "c"]})
        for positions in bucket_positions
    )
    permutation_counts = Counter(
        "".join(_shuffle_bucket(bucket)["row"].to_pylist()) for bucket in buckets
    )
    assert list(permutation_counts.values()) == pytest.approx([500] * 6, rel=0.15)


def test_order_is_random_and_depends_only_on_rows_and_seed(spark, tmp_path):
    docs = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text")
    layouts = []
    for name, df, seed in (
        ("a", docs, 0),
        ("b", docs.repartition(5), 0),
        ("c", docs, 1),
    ):
        write_shards(df, str(tmp_path / name), shards=2, seed=seed, bucket_bytes=20_000)
        layouts.append(sorted(read_shards(spark, str(tmp_path / name)).collect()))
    assert layouts[0] == layouts[1] != layouts[2]
    assert_contiguous_slots(layouts[0])
    assert (
        abs(
            np.corrcoef([(row.doc_id, row.slot) for row in layouts[0]], rowvar=False)[
                0, 1
            ]
        )
        < 0.1
    )


def test_heavily_duplicated_rows_are_spread_across_buckets(spark, output):
    write_shards(
        spark.range(3000).selectExpr("7L AS doc_id", "'same' AS text"),
        output,
        bucket_bytes=40_000,
    )
    assert_contiguous_slots(read_shards(spark, output).collect())
    sizes = [row["count"] for row in spark.read.parquet(f"{output}/buckets").collect()]
    assert sum(sizes) == 3000
    assert max(sizes) < 450


def test_task_count_scales_with_corpus_size(spark, configure, output):
    configure({"spark.sql.shuffle.partitions": "1"})
    write_shards(
        spark.range(400).selectExpr("id AS doc_id", "'' AS text"),
        output,
        shards=1,
        bucket_bytes=1280,
    )
    assert len(spark.read.parquet(f"{output}/rows").inputFiles()) == 5


def test_preserves_edge_case_rows_and_rejects_overwrite(spark, odd_docs, output):
    write_shards(
        odd_docs.selectExpr("*", "'stale' AS shard", "'stale' AS SLOT"), output
    )
    rows = assert_extra_columns_preserved(read_shards(spark, output))
    assert_same_rows([row[:5] for row in rows], make_edge_case_documents())
    assert_contiguous_slots(rows)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_shards(odd_docs, output)


def test_empty_table_preserves_columns(spark, no_docs, output):
    write_shards(no_docs, output)
    assert read_shards(spark, output).collect() == []
    assert read_shards(spark, output).columns == [*no_docs.columns, "shard", "slot"]
