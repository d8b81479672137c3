import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trivane.operators.relational import grouped_total
from trivane.sources.changelog import ChangeLog
from trivane.sources.keyed import KeyedTable
from trivane.sources.progress import CheckpointConfig, StateTable
from trivane.sources.store import (
    StoredTable,
    publish,
    publish_all,
    read_published_table,
)

AMOUNT_SCHEMA = "id bigint, amount bigint"


def summed(rows):
    return grouped_total(rows, ["id"], ["amount"])


def test_reading_unpublished_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        read_published_table(spark, output)


def test_publish_replaces_data_and_metadata_together(spark, frame, output):
    publish(frame(AMOUNT_SCHEMA, [(1, 10)]), output, source="first")
    publish(frame(AMOUNT_SCHEMA, [(2, 20)]), output, source="second")
    table = StoredTable(spark, output)
    assert (table.version, table.notes) == (2, {"source": "second"})
    assert_same_rows(table.read(), [(2, 20)])
    assert_same_rows(spark.read.parquet(*table.locations()), [(2, 20)])


def test_failed_write_preserves_previous_version(spark, frame, output):
    publish(frame(AMOUNT_SCHEMA, [(1, 10)]), output)
    with pytest.raises(Exception, match="broken on purpose"):
        publish(
            spark.range(4).withColumn(
                "amount", F.raise_error("broken on purpose").cast("bigint")
            ),
            output,
        )
    assert_same_rows(read_published_table(spark, output), [(1, 10)])


def test_stale_writer_cannot_overwrite_committed_version(spark, frame, output):
    stale_table = StoredTable(spark, output)
    publish(frame(AMOUNT_SCHEMA, [(1, 10)]), output)
    with pytest.raises(FileExistsError):
        stale_table.replace(frame(AMOUNT_SCHEMA, [(2, 20)]))
    assert_same_rows(read_published_table(spark, output), [(1, 10)])


def test_merge_rewrites_only_affected_partitions(spark, frame, output):
    table = KeyedTable(spark, output, ["id"], ids_per_range=10)
    table.replace(frame(AMOUNT_SCHEMA, [(1, 1), (2, 2), (11, 11), (-25, 25)]))
    unaffected_paths = table.locations(["1"])
    table.merge(frame(AMOUNT_SCHEMA, [(1, 5), (31, 31)]), summed)
    assert table.locations(["1"]) == unaffected_paths
    assert_same_rows(
        read_published_table(spark, output),
        [(1, 6), (2, 2), (11, 11), (-25, 25), (31, 31)],
    )
    assert_same_rows(
        table.read_matching(frame(AMOUNT_SCHEMA, [(2, 0), (2, 0), (99, 0)])), [(2, 2)]
    )


def test_keyed_table_writes_one_file_per_partition(spark, output):
    stored_df = KeyedTable(spark, output, ["id"], ids_per_range=10).replace(
        spark.range(200).repartition(6)
    )
    assert (stored_df.count(), len(stored_df.inputFiles())) == (200, 20)


def test_changelog_compacts_only_small_runs(spark, frame, output):
    changelog = ChangeLog(spark, output, "id", summed)
    changelog.add(frame(AMOUNT_SCHEMA, [(n, 1) for n in range(-50, 50)]))
    (large_run_path,) = changelog.locations()
    for rows in ([], *[[(n % 2, 10)] for n in range(5)]):
        changelog.add(frame(AMOUNT_SCHEMA, rows))
    assert (len(changelog.locations()), changelog.locations()[0]) == (2, large_run_path)
    expected = {n: 1 for n in range(-50, 50)} | {0: 31, 1: 21}
    assert_same_rows(ChangeLog(spark, output, "id", summed).current(), expected.items())
    lookup_df = frame(
        AMOUNT_SCHEMA, [(-(2**63), 0), (-7, 0), (1, 0), (1, 0), (2**63 - 1, 0)]
    )
    assert_same_rows(changelog.matching(lookup_df), [(-7, 1), (1, 21)])
    assert changelog.matching(frame(AMOUNT_SCHEMA, [])).collect() == []


def test_snapshot_remains_readable_after_later_commits(spark, frame, output):
    table = StoredTable(spark, output)
    snapshot_df = table.replace(frame(AMOUNT_SCHEMA, [(1, 0)]))
    for amount in range(1, 4):
        table.replace(frame(AMOUNT_SCHEMA, [(1, amount)]))
    assert_same_rows(snapshot_df, [(1, 0)])


def test_merge_drops_emptied_partition(spark, frame, output):
    table = KeyedTable(spark, output, ["id"], ids_per_range=10)
    table.replace(frame(AMOUNT_SCHEMA, [(1, 1)]))
    table.merge(frame(AMOUNT_SCHEMA, [(1, 2)]), lambda rows: rows.filter("amount > 5"))
    assert table.parts == []
    assert table.read().collect() == []
    assert table.read().columns == ["id", "amount"]


def test_writer_cleans_up_only_its_own_files(spark, frame, output):
    publish(frame(AMOUNT_SCHEMA, [(0, 0)]), output)
    table = StoredTable(spark, output, retention_seconds=0)
    (existing_path,) = table.locations()
    os.mkdir(f"{output}/unrelated")
    written_paths = []
    for amount in range(3):
        table.replace(frame(AMOUNT_SCHEMA, [(1, amount)]))
        written_paths += table.locations()
    assert [os.path.exists(path) for path in (existing_path, *written_paths)] == [
        True,
        False,
        True,
        True,
    ]
    assert table.superseded() == [existing_path, written_paths[1]]


def test_publish_all_writes_one_subdirectory_per_table(spark, frame, output):
    tables = publish_all(
        output, left=frame(AMOUNT_SCHEMA, [(1, 1)]), right=frame(AMOUNT_SCHEMA, [])
    )
    assert_same_rows(tables["left"], [(1, 1)])
    assert_same_rows(read_published_table(spark, f"{output}/right"), [])


def test_checkpoint_is_scoped_to_input_and_settings(spark, frame, output):
    def open_state_table(rows, rate=0.5, limit=5):
        return StateTable(
            spark,
            CheckpointConfig.of(output, frame(AMOUNT_SCHEMA, rows)),
            limit=limit,
            rate=rate,
        )

    rows = [(1, None), (2, 5), (2, 5)]
    open_state_table(rows).replace_parts(frame(AMOUNT_SCHEMA, [(7, 7)]), rounds=3)
    assert open_state_table(rows[::-1]).saved == {"rounds": 3}
    assert not open_state_table(rows, limit=2).saved
    assert not open_state_table(rows, rate=0.6).saved
    assert not open_state_table([(None, 1), *rows[1:]]).saved
    open_state_table(rows[:1]).replace_parts(frame(AMOUNT_SCHEMA, [(8, 8)]))
    assert_same_rows(read_published_table(spark, output), [(8, 8)])
