from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.compare import connect
from trivane.plans import experience as plans

VALID_STEPS_SQL = """
SELECT grid_id, count(DISTINCT step_id) FROM grid_walks
WHERE action_no BETWEEN 0 AND 3 AND (done OR next_x + next_y IS NOT NULL) GROUP BY grid_id"""


def test_dqn_beats_random_policy_and_policy_evaluation_is_exact(spark, data_dir):
    valid_step_counts = dict(connect(data_dir).sql(VALID_STEPS_SQL).fetchall())
    starts = {
        grid_id: (x, y)
        for grid_id, x, y in connect(data_dir).table("grid_starts").fetchall()
    }
    rows = plans.grid_dqn_train(spark, data_dir).collect()
    well_explored = []
    for grid_id, mdp in brute_force.build_grid_processes(
        connect(data_dir).table("grid_cells").fetchall()
    ).items():
        rows_by_state = {(row.x, row.y): row for row in rows if row.grid_id == grid_id}
        is_trained = valid_step_counts.get(grid_id, 0) > 100
        assert set(rows_by_state) == {
            state for state in mdp if is_trained and mdp[state][0][0][2] is not None
        }
        if not rows_by_state:
            continue
        learned_policy = {
            state: [rows_by_state[state].action_no] if state in rows_by_state else [0]
            for state in mdp
        }
        policies = None, learned_policy, dict.fromkeys(mdp, range(4))
        optimal, learned, baseline = (
            brute_force.solve(mdp, policy=policy)[0] for policy in policies
        )
        for state, row in rows_by_state.items():
            assert (row.tested_value, row.optimal_value) == pytest.approx(
                (learned[state], optimal[state])
            )
            assert row.is_start == (state == starts.get(grid_id, (0, 0)))
        if valid_step_counts[grid_id] >= 10 * len(rows_by_state):
            well_explored += [
                (baseline[state], learned[state], optimal[state])
                for state in rows_by_state
            ]
    baseline, learned, optimal = np.mean(well_explored, axis=0)
    assert (learned - baseline) / (optimal - baseline) > 0.5
