"""Check the physical plan properties that queries need to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from trivane.operators.decisions.backup import BellmanBackup
from trivane.operators.loans import book
from trivane.operators.relational import with_group_aggregates
from trivane.plans import experience, loans, matrix


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x"
    )
    below_max_df = (
        with_group_aggregates(df, ["key"], top=F.max("x"))
        .groupBy("key")
        .agg(F.count_if(F.expr("x < top")))
    )
    assert len(below_max_df.collect()) == 60_001
    assert "skew=true" in get_executed_plan(below_max_df)


@pytest.mark.parametrize(
    "next_state", ["id % 1500", "id % 2 * (id DIV 2)"], ids=["even", "with a hub"]
)
def test_each_sweep_adds_one_shuffle_and_reads_cached_transitions(spark, next_state):
    transitions_df = spark.range(3000).selectExpr(
        "id DIV 2 AS state_id",
        "0 AS action_no",
        f"{next_state} AS next_state_id",
        "0.5D AS prob",
        "1D AS reward",
    )
    with BellmanBackup(transitions_df, 0.9, partitions=16) as backup:
        sweep = backup.sweeper("{reward} + {weight} * v", [])
        plans = []
        values_df = backup.spread(backup.states().selectExpr("*", "0D AS v"))
        for _ in range(3):
            values_df = sweep(values_df).selectExpr(*backup.keys, "best_q AS v")
            plans.append(get_executed_plan(values_df))
    assert bool(backup.hubs) == ("DIV" in next_state)
    assert [plan.count("ENSURE_REQUIREMENTS") - len(backup.hubs) for plan in plans] == [
        2,
        3,
        4,
    ]
    assert [plan.count("InMemoryTableScan") for plan in plans] == [2, 3, 4]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (loans.total_origination, {"client_uuid", "start_date", "current_principal"}),
        (loans.new_vs_existing, {"client_uuid", "start_date"}),
        (
            experience.step_counter,
            {"step_id", "episode_id", "done", "_position", "step_count", "ends_so_far"},
        ),
        (
            experience.replay_sample,
            {"run_id", "frame_no", "episode_id", "action_no", "newest"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_data_dir, query, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(query(spark, small_data_dir))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


def test_loan_client_join_avoids_sort(spark, frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    loans_df = frame("fact_repayment", [(n, "a", *[None] * 10) for n in range(5)])
    enriched_df = book.enrich_loans(
        book.parse_dates(loans_df), frame("dim_client", [("a", None, None, None)] * 2)
    )
    assert len(enriched_df.collect()) == 10
    assert "Sort" not in get_executed_plan(enriched_df)


@pytest.mark.parametrize(
    "query", [loans.loan_terms, matrix.pca_individual_diagnostics, matrix.biplot_table]
)
def test_row_level_queries_avoid_shuffle(spark, small_data_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, small_data_dir))


@pytest.mark.parametrize("query", [matrix.rank_individuals, experience.replay_sample])
def test_top_k_applies_partial_limit_before_shuffle(spark, small_data_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, small_data_dir))
    )
