"""Jobs that solve Markov decision processes defined by floor grids or transition tables.

Interrupted jobs resume from the checkpoint in ``<output>/progress``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.functions.actions import format_actions, first_action_arrow
from trivane.operators.decisions import grid, grid_solvers, solvers
from trivane.operators.decisions.grid import CELL, NOISE
from trivane.operators.decisions.grid_solvers import EPISODE_ACTIONS, Scenario
from trivane.operators.decisions.model import (
    DISCOUNT,
    normalize_transitions,
    policy_from_checkpoint,
)
from trivane.operators.decisions.solvers import (
    MAX_EVALUATION_SWEEPS,
    MAX_ROUNDS,
    MAX_SWEEPS,
    TOLERANCE,
)
from trivane.session import run_concurrently
from trivane.sources.keyed import KeyedTable
from trivane.sources.progress import CheckpointConfig
from trivane.sources.store import publish, publish_all


def merge_grid_edits(edits: DataFrame, output: str) -> DataFrame:
    """Upsert cell edits, in any order, into ``<output>/cells`` and return the current states of all grids."""
    cells_table = KeyedTable(
        edits.sparkSession, f"{output}/cells", CELL, ids_per_range=1 << 16
    )
    cells_table.merge(edits, grid.current_cells)
    return grid.grid_states(cells_table.read())


def solve_grids_by_values(
    edits: DataFrame,
    output: str,
    noise: float = NOISE,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
    default_reward: float = 0.0,
) -> DataFrame:
    """Solve every grid by value iteration and return each cell's state value and policy arrow.

    Publishes the policy with rounded values to ``<output>/policy``, and the grids that did not converge
    within ``max_sweeps`` to ``<output>/unconverged``.
    """
    scenario = Scenario(noise, discount, default_reward)
    checkpoint_config = CheckpointConfig.of(f"{output}/progress", edits)
    solved_df = grid_solvers.solve_by_values(
        edits, [scenario], tolerance, max_sweeps, progress=checkpoint_config
    )
    unconverged_df = (
        solved_df.filter(~F.col("converged")).select("grid_id", "sweeps").distinct()
    )
    publish_all(output, policy=grid.policy_table(solved_df), unconverged=unconverged_df)
    return solved_df.select(
        *CELL,
        "state_value",
        first_action_arrow(F.col("best_actions")).alias("arrow"),
        "sweeps",
    )


def solve_grids_by_policies(
    edits: DataFrame,
    output: str,
    noise: float = NOISE,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
    default_reward: float = 0.0,
) -> DataFrame:
    """Solve every grid by policy iteration and publish state values and all best actions to ``<output>/policy``.

    ``<output>/grids`` records each grid's round count and whether its policy converged.
    """
    scenario = Scenario(noise, discount, default_reward)
    checkpoint_config = CheckpointConfig.of(f"{output}/progress", edits)
    solved_df = grid_solvers.solve_by_policies(
        edits, [scenario], tolerance, max_rounds, progress=checkpoint_config
    )
    return publish_all(
        output,
        policy=solved_df.select(
            *CELL, "kind", "state_value", format_actions("best_actions")
        ),
        grids=solved_df.selectExpr(
            "grid_id", "rounds", "converged AS settled"
        ).distinct(),
    )["policy"]


def replan_grids(
    edits: DataFrame,
    start_values: DataFrame,
    output: str,
    noise: float = NOISE,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Solve edited grids with a warm start from ``start_values``.

    Publishes state values, policy arrows and sweep counts to ``<output>/policy``. ``<output>/trace``
    records every cell's value after each sweep of its grid.
    """
    scenario = Scenario(noise, discount)
    checkpoint_config = CheckpointConfig.of(f"{output}/progress", edits, start_values)
    solution = grid_solvers.solve_from_values(
        edits, start_values, scenario, tolerance, max_sweeps, progress=checkpoint_config
    )
    policy_df = solution.cells().select(
        *CELL,
        "state_value",
        first_action_arrow(F.col("best_actions")).alias("arrow"),
        "sweeps",
    )
    return publish_all(
        output, policy=policy_df, trace=solution.trace().drop("variant_no")
    )["policy"]


def tabulate_grid_actions(
    edits: DataFrame,
    output: str,
    default_reward: float = 0.0,
    noise: float = NOISE,
    discount: float = DISCOUNT,
) -> DataFrame:
    """Publish the solved grids' Q-values to ``<output>/action_values``, with and without a default reward.

    For ``q_with_cost``, moving into a cell with no explicit reward yields ``default_reward``.
    """
    scenarios = {
        "q_value": Scenario(noise, discount),
        "q_with_cost": Scenario(noise, discount, default_reward),
    }
    return publish(
        grid_solvers.action_values(edits, scenarios),
        f"{output}/action_values",
        scenarios=scenarios,
    )


def evaluate_grid_policy(
    edits: DataFrame,
    policy: DataFrame,
    output: str,
    noise: float = NOISE,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_EVALUATION_SWEEPS,
) -> DataFrame:
    """Evaluate a stochastic policy and publish each unblocked cell's state value to ``<output>/evaluation``.

    ``best_actions`` holds the greedy actions for these values, i.e. one step of policy improvement.
    """
    scenario = Scenario(noise, discount)
    checkpoint_config = CheckpointConfig.of(f"{output}/progress", edits, policy)
    evaluated_df = grid_solvers.evaluate_policy(
        edits, policy, scenario, tolerance, max_sweeps, progress=checkpoint_config
    )
    improved_df = grid_solvers.improve_policy(evaluated_df, scenario).filter(
        F.col("kind") != "blocked"
    )
    result_df = improved_df.select(
        *CELL, "state_value", "converged", format_actions("best_actions")
    )
    return publish(result_df, f"{output}/evaluation")


def play_grid_policies(
    edits: DataFrame,
    starts: DataFrame,
    output: str,
    noise: float = NOISE,
    discount: float = DISCOUNT,
    max_actions: int = EPISODE_ACTIONS,
) -> DataFrame:
    """Solve every grid and publish the expected episode outcomes from its start cell to ``<output>/outcomes``."""
    solved_df = grid_solvers.solve_by_values(edits, [Scenario(noise, discount)])
    return publish(
        grid_solvers.policy_outcomes(solved_df, starts, noise, max_actions),
        f"{output}/outcomes",
    )


def score_route(
    edits: DataFrame, output: str, route: str, noise: float = NOISE
) -> DataFrame:
    """Score an action sequence, such as ``uurd``, from every cell and publish to ``<output>/route_scores``."""
    transitions = grid.grid_transitions(grid.current_cells(edits), noise)
    return publish(
        grid.route_scores(transitions, route),
        f"{output}/route_scores",
        route=route,
        noise=noise,
    )


def solve_by_values(
    transitions: DataFrame,
    output: str,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
    initial_values: DataFrame | None = None,
) -> DataFrame:
    """Solve a transition table by value iteration and publish values and best actions to ``<output>/policy``."""
    model = normalize_transitions(transitions)
    checkpoint_config = CheckpointConfig.of(
        f"{output}/progress", transitions, initial_values
    )
    solution = solvers.value_iteration(
        model, discount, tolerance, max_sweeps, initial_values, checkpoint_config
    )
    convergence_columns = {
        "sweeps": F.lit(solution.iterations),
        "converged": F.lit(solution.converged),
    }
    return publish(
        solution.with_policy().withColumns(convergence_columns), f"{output}/policy"
    )


def solve_by_policies(
    transitions: DataFrame,
    output: str,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Solve a transition table by policy iteration and publish values and best actions to ``<output>/policy``.

    The table metadata records the round count and whether the policy converged.
    """
    model = normalize_transitions(transitions)
    checkpoint_config = CheckpointConfig.of(f"{output}/progress", transitions)
    solution = solvers.policy_iteration(
        model, discount, tolerance, max_rounds, progress=checkpoint_config
    )
    return publish(
        solution.with_policy(),
        f"{output}/policy",
        rounds=solution.iterations,
        settled=solution.converged,
    )


def trace_values(
    transitions: DataFrame,
    output: str,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Checkpoint state values to ``<output>/trace`` after each value iteration sweep. Reruns resume from it."""
    model = normalize_transitions(transitions)
    checkpoint_config = CheckpointConfig.of(f"{output}/trace", transitions)
    return solvers.iteration_trace(
        model, discount, tolerance, max_sweeps, checkpoint_config
    )


def trace_policies(
    transitions: DataFrame,
    output: str,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Checkpoint state values to ``<output>/trace`` after each policy iteration round. Reruns resume from it."""
    model = normalize_transitions(transitions)
    checkpoint_config = CheckpointConfig.of(f"{output}/trace", transitions)
    return solvers.policy_iteration_trace(
        model, discount, tolerance, max_rounds, progress=checkpoint_config
    )


def measure_regret(
    transitions: DataFrame,
    checkpoint: DataFrame,
    output: str,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Compare an agent's saved policy with the optimal one and publish per-state regret to ``<output>/regret``."""
    solver_args = discount, tolerance, max_sweeps
    model = normalize_transitions(transitions)
    policy = policy_from_checkpoint(transitions, checkpoint)
    checkpoint_config = CheckpointConfig.of(
        f"{output}/progress", transitions, checkpoint
    )
    optimal_solution, policy_solution = run_concurrently(
        transitions.sparkSession,
        lambda: solvers.value_iteration(
            model, *solver_args, progress=checkpoint_config.within("optimal")
        ),
        lambda: solvers.policy_evaluation(
            transitions, policy, *solver_args, checkpoint_config.within("followed")
        ),
    )
    regret_df = (
        optimal_solution.values.withColumnRenamed("state_value", "optimal_value")
        .join(
            policy_solution.values.withColumnRenamed("state_value", "policy_value"),
            "state_id",
        )
        .withColumn("regret", F.col("optimal_value") - F.col("policy_value"))
    )
    return publish(regret_df, f"{output}/regret")
