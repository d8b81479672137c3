import math
import random

import pytest

from tests import brute_force
from tests.compare import assert_same_rows, connect
from tests.costs import parquet_writes, shuffled_bytes
from trivane.jobs import decisions as jobs
from trivane.operators.decisions import model, solvers
from trivane.operators.decisions.backup import BellmanBackup
from trivane.plans import decisions as plans
from trivane.sources.store import StoredTable

# States 1 and 2 form a cycle; state 3 terminates immediately.
CYCLIC_TRANSITIONS = [
    (1, 0, 2, 1.0, 1.0, False),
    (1, 1, 3, 0.5, None, False),
    (2, 0, 1, 1.0, 2.0, False),
    (3, 0, 1, 1.0, 4.0, True),
]


def random_transitions(actions, hub_fraction=0.0):
    """Generate transitions with zero or unnormalized probabilities, duplicates, null rewards, and null or unknown next states."""
    rng = random.Random(7)
    return [
        (
            state,
            action,
            0 if rng.random() < hub_fraction else rng.choice([None, *range(33)]),
            rng.choice([0.0, 0.2, 0.7]),
            rng.choice([None, -1.0, 0.5, 3.0]),
            rng.random() < 0.1,
        )
        for state in range(30)
        for action in rng.sample(actions, rng.randint(1, len(actions)))
        for _ in range(3)
    ]


def compute_expected_solution(rows, **solver_kwargs):
    values, q, sweeps = brute_force.solve(
        brute_force.build_process_from_transitions(rows), **solver_kwargs
    )
    return [
        (state, value, ",".join(map(str, brute_force.get_greedy_actions(q[state]))))
        for state, value in values.items()
    ], sweeps


@pytest.mark.parametrize(
    ("actions", "hub_share"),
    [([0, 1, 2], 0.6), ([-(2**31), *range(11), 2**31 - 1], 0.0)],
    ids=["a hub", "many actions"],
)
def test_solvers_match_brute_force_on_edge_case_mdps(frame, actions, hub_share):
    rows = random_transitions(actions, hub_share)
    mdp = model.normalize_transitions(frame("mdp_transitions", rows))
    solution = solvers.value_iteration(mdp, discount=0.2, tolerance=1e-4, partitions=4)
    expected, sweeps = compute_expected_solution(rows, discount=0.2, tolerance=1e-4)
    assert (solution.iterations, solution.converged) == (sweeps, True)
    assert_same_rows(solution.with_policy(), expected)
    policy_solution = solvers.policy_iteration(mdp, 0.2, 1e-4, partitions=4)
    assert policy_solution.converged
    assert_same_rows(policy_solution.values, solution.values, 1e-4)


def test_hub_links_do_not_skew_partitions(spark):
    transitions = spark.range(3000).selectExpr(
        "id DIV 2 AS state_id",
        "0 AS action_no",
        "id % 2 * (id DIV 2) AS next_state_id",
        "0.5D AS prob",
        "1D AS reward",
    )
    with BellmanBackup(transitions, 0.9, partitions=16) as backup:
        partition_sizes = (
            backup.links.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .toPandas()["count"]
        )
    assert list(backup.hubs) == [0]
    assert partition_sizes.max() < 0.2 * partition_sizes.sum()


def test_value_iteration_resumes_and_reports_non_convergence_at_max_sweeps(
    frame, output, commits
):
    transitions = frame("mdp_transitions", CYCLIC_TRANSITIONS)
    commits.stop_at("progress", after=1)
    with pytest.raises(InterruptedError):
        jobs.solve_by_values(transitions, output, max_sweeps=solvers.SWEEPS_PER_JOB + 2)
    result = jobs.solve_by_values(
        transitions, output, max_sweeps=solvers.SWEEPS_PER_JOB + 2
    )
    expected, sweeps = compute_expected_solution(
        CYCLIC_TRANSITIONS, max_sweeps=solvers.SWEEPS_PER_JOB + 2
    )
    assert_same_rows(result, [(*row, sweeps, False) for row in expected])
    assert [len(metadata["changes"]) for metadata in commits.to("progress")] == [
        sweeps - 2,
        sweeps,
    ]


def test_value_iteration_recovers_from_cache_and_shuffle_data_loss(
    spark, frame, monkeypatch
):
    original_draft = StoredTable.draft
    spark_env = spark._jsc.sc().env()
    evicted_rdd_ids = []

    def draft_after_data_loss(table, df):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return original_draft(table, df)

    monkeypatch.setattr(StoredTable, "draft", draft_after_data_loss)
    sweeps = solvers.SWEEPS_PER_JOB + 2
    solution = solvers.value_iteration(
        model.normalize_transitions(frame("mdp_transitions", CYCLIC_TRANSITIONS)),
        max_sweeps=sweeps,
    )
    assert evicted_rdd_ids
    assert_same_rows(
        solution.with_policy(),
        compute_expected_solution(CYCLIC_TRANSITIONS, max_sweeps=sweeps)[0],
    )


def test_changed_inputs_restart_from_initial_values(frame, output):
    jobs.solve_by_values(
        frame("mdp_transitions", CYCLIC_TRANSITIONS), output, max_sweeps=2
    )
    start = {2: 50.0, 99: 1.0}
    initial_df = frame("state_values", list(start.items()))
    result = jobs.solve_by_values(
        frame("mdp_transitions", CYCLIC_TRANSITIONS),
        output,
        max_sweeps=2,
        initial_values=initial_df,
    )
    assert_same_rows(
        result,
        [
            (*row, 2, False)
            for row in compute_expected_solution(
                CYCLIC_TRANSITIONS, max_sweeps=2, start=start
            )[0]
        ],
    )


def test_value_trace_resumes_without_repeating_sweeps(spark, frame, output):
    jobs.trace_values(
        frame("mdp_transitions", CYCLIC_TRANSITIONS), output, max_sweeps=2
    )
    initial_paths = StoredTable(spark, f"{output}/trace").locations()
    trace = jobs.trace_values(
        frame("mdp_transitions", CYCLIC_TRANSITIONS), output, max_sweeps=4
    )
    expected = [
        (n, state, value)
        for n in range(1, 5)
        for state, value, _ in compute_expected_solution(
            CYCLIC_TRANSITIONS, max_sweeps=n
        )[0]
    ]
    assert_same_rows(trace.drop("max_change"), expected)
    assert StoredTable(spark, f"{output}/trace").locations()[:1] == initial_paths


def test_policy_iteration_resumes_and_finds_optimal_policy(
    spark, small_data_dir, output, commits
):
    transitions = plans.read_transitions(spark, small_data_dir)
    jobs.solve_by_policies(transitions, output, max_rounds=1)
    assert StoredTable(spark, f"{output}/policy").notes == {
        "rounds": 1,
        "settled": False,
    }
    rows = jobs.solve_by_policies(transitions, output).collect()
    rounds = [metadata["rounds"] for metadata in commits.to("progress")]
    assert StoredTable(spark, f"{output}/policy").notes == {
        "rounds": len(rounds),
        "settled": True,
    }

    mdp = brute_force.build_process_from_transitions(
        connect(small_data_dir).table("mdp_transitions").fetchall()
    )
    values, q, _ = brute_force.solve(mdp, tolerance=1e-9)
    assert_same_rows([row[:2] for row in rows], values.items(), 1e-4)
    for row in rows:
        assert set(map(int, row.best_actions.split(","))) <= set(
            brute_force.get_greedy_actions(q[row.state_id], 2e-4)
        )


def test_policy_iteration_writes_model_only_once(frame):
    mdp = model.normalize_transitions(
        frame("mdp_transitions", random_transitions([0, 1, 2]))
    )
    with parquet_writes() as writes:
        solution = solvers.policy_iteration(mdp, 0.1, 1e-3, partitions=3)
    assert solution.iterations > 1
    assert sum(write.rows > solution.values.count() for write in writes) == 1


def test_policy_trace_fully_evaluates_each_round_and_stops_when_stable(frame, output):
    rows = random_transitions([0, 1, 2])
    mdp = brute_force.build_process_from_transitions(rows)
    prev_policy, policy, expected = (
        None,
        {state: sorted(actions) for state, actions in mdp.items()},
        [],
    )
    while policy != prev_policy:
        values, q, _ = brute_force.solve(mdp, 0.5, 1e-12, policy=policy)
        prev_policy, policy, round_no = (
            policy,
            {s: brute_force.get_greedy_actions(q[s]) for s in q},
            len(expected) // len(q) + 1,
        )
        expected += [
            (round_no, state, values[state], policy[state] != prev_policy[state])
            for state in q
        ]
    assert_same_rows(
        jobs.trace_policies(frame("mdp_transitions", rows), output, discount=0.5),
        expected,
        1e-5,
    )


def test_policy_trace_writes_states_once_per_round_when_resumed(frame, output):
    # Synthetic state IDs too large for a double to represent exactly. The self-loop has reward 1 on every step;
    # the transition to an unknown state has reward 0.
    states = [sign * (2**62 + n) for sign in (-1, 1) for n in range(10)]
    rows = [
        row
        for s in states
        for row in ((s, 0, s, 1.0, 1.0, False), (s, 1, s + 99, 1.0, 0.0, False))
    ]
    transitions = frame("mdp_transitions", rows)
    with parquet_writes() as writes:
        jobs.trace_policies(transitions, output, discount=0.1, max_rounds=1)
        trace = jobs.trace_policies(transitions, output, discount=0.1)
    assert_same_rows(
        trace,
        [
            row
            for s in states
            for row in ((1, s, 0.5 / 0.95, True), (2, s, 1 / 0.9, False))
        ],
        1e-5,
    )
    # The resumed run adds one write for its initial values.
    assert sum("state_value" in write.columns for write in writes) == 3


def test_policy_trace_sweeps_do_not_shuffle_all_state_values(spark):
    states = 20_000
    ring_df = spark.range(states).selectExpr(
        "id AS state_id",
        "0 AS action_no",
        f"(id + 1) % {states} AS next_state_id",
        "1D AS prob",
        "sin(id) AS reward",
    )
    with shuffled_bytes(spark) as shuffles:
        trace = solvers.policy_iteration_trace(
            ring_df.selectExpr("*", "false AS done"), discount=0.6
        )
    # Sweep 24 is the first whose delta, 0.6 ** 23, is below the tolerance.
    expected = [
        sum(0.6**n * math.sin((state + n) % states) for n in range(24))
        for state in range(states)
    ]
    assert [row.state_value for row in sorted(trace.collect())] == pytest.approx(
        expected, rel=0, abs=1e-12
    )
    assert 0 < sum(size > 4 * states for size in shuffles.values()) < 8


def test_policy_improvement_and_regret_match_hand_computed_values(frame, output):
    transitions = frame("mdp_transitions", CYCLIC_TRANSITIONS)
    checkpoint = frame(
        "q_checkpoint",
        [(1, 0, 0.0, None), (1, 1, 1.0, None), (2, 0, 6.0, None), (3, 0, 4.0, None)],
    )
    improved_policy = model.policy_improvement(
        model.normalize_transitions(transitions), checkpoint
    )
    assert_same_rows(
        improved_policy,
        [(1, [1], [0], True), (2, [0], [0], False), (3, [0], [0], False)],
    )
    expected = [(1, 1.2 / 0.99, 0.4), (2, 2.1 / 0.99, 2.04), (3, 4.0, 4.0)]
    regret = jobs.measure_regret(transitions, checkpoint, output, discount=0.1)
    assert_same_rows(regret, [(*row, row[1] - row[2]) for row in expected], 1e-5)


def test_state_without_policy_averages_over_all_actions(frame):
    rows = random_transitions([0, 1, 2])
    mdp = brute_force.build_process_from_transitions(rows)
    policy = {
        state: list(actions)[: 2 if state % 2 else None]
        for state, actions in mdp.items()
    }
    policy_rows = [
        (state, action)
        for state, actions in policy.items()
        for action in actions
        if state % 2
    ]
    solution = solvers.policy_evaluation(
        frame("mdp_transitions", rows),
        frame("state_id bigint, action_no int", [*policy_rows, (0, 77)]),
        max_sweeps=3,
    )
    assert_same_rows(
        solution.values, brute_force.solve(mdp, max_sweeps=3, policy=policy)[0].items()
    )


def test_every_state_has_best_action_with_large_rewards(frame):
    rows = [
        (*row[:4], (row[4] or 0.1) * 1.234567e13, row[5])
        for row in random_transitions([0, 1, 2]) * 3
    ]
    mdp = model.normalize_transitions(frame("mdp_transitions", rows).repartition(5))
    policy = solvers.value_iteration(mdp, max_sweeps=2).with_policy().collect()
    assert {row.state_id for row in policy if row.best_actions} == set(
        brute_force.build_process_from_transitions(rows)
    )


def test_empty_mdp_returns_empty_solution(frame, output):
    assert (
        jobs.solve_by_values(
            frame("mdp_transitions", [(1, 0, 1, 0.0, 1.0, False)]), output
        ).collect()
        == []
    )


def test_rejects_invalid_solver_parameters(frame):
    with pytest.raises(ValueError, match="discount"):
        solvers.value_iteration(
            frame("mdp_transitions", CYCLIC_TRANSITIONS), discount=1.5
        )
    with pytest.raises(ValueError, match="max_rounds"):
        solvers.policy_iteration(
            frame("mdp_transitions", CYCLIC_TRANSITIONS), max_rounds=0
        )


def test_finds_invalid_transitions(frame):
    invalid_rows = [
        (4, 0, 1, -0.5, None, False),
        (4, 1, 9, 1.5, None, False),
        (4, 2, None, 1.0, None, False),
    ]
    expected = [
        (1, 1, 0.5, True, 0, 0),
        (4, 0, 0.0, True, 1, 0),
        (4, 1, 1.5, True, 1, 1),
        (4, 2, 1.0, False, 0, 1),
    ]
    assert_same_rows(
        model.find_invalid_transitions(
            frame("mdp_transitions", [*CYCLIC_TRANSITIONS, *invalid_rows])
        ),
        expected,
    )


def test_greedy_policy_keeps_ties_and_skips_terminal_states(frame):
    q = frame(
        "q_checkpoint",
        [
            (1, 10, 1.0, None),
            (1, 2, 1 - 1e-10, None),
            (1, 0, 0.99, None),
            (3, 0, 5.0, None),
        ],
    )
    terminal_states = model.find_terminal_states(
        frame("mdp_transitions", CYCLIC_TRANSITIONS)
    )
    assert_same_rows(
        model.greedy_policy(q, "q_online", terminal_states), [(1, 1.0, [2, 10])]
    )
