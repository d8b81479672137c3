"""Markov decision process (MDP) queries over the floor grids, ``mdp_transitions`` and ``q_checkpoint``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.functions.actions import format_actions
from trivane.jobs import decisions as jobs
from trivane.operators.decisions import grid, grid_solvers, model, solvers
from trivane.session import materialize, new_scratch_dir
from trivane.sources.store import publish
from trivane.sources.tables import read_table

SCENARIOS = [
    grid_solvers.Scenario(noise, discount)
    for noise in (0.0, 0.2, 0.5)
    for discount in (0.5, 0.9)
]

# Fixed detour route: three cells up, four right and three down.
ROUTE = "uuurrrrddd"
STEP_REWARD = -0.04


def read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_cells")


def read_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mdp_transitions")


def read_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "q_checkpoint")


def grid_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid's current cells with their state numbers, kinds and rewards."""
    return jobs.merge_grid_edits(
        read_edits(spark, data_dir), new_scratch_dir(spark, "grid-states")
    )


def grid_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transition table for the floor grids, with probabilities and rewards."""
    return grid.grid_transitions(grid.current_cells(read_edits(spark, data_dir)))


def grid_solve_by_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's state value and policy arrow using value iteration."""
    return jobs.solve_grids_by_values(
        read_edits(spark, data_dir), new_scratch_dir(spark, "grids")
    )


def grid_solve_by_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's state value and all optimal actions using policy iteration."""
    return jobs.solve_grids_by_policies(
        read_edits(spark, data_dir), new_scratch_dir(spark, "grids")
    )


def grid_scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each grid's state values and policy to noise and the discount factor."""
    pct_cols = [
        F.round(100 * F.col(name)).cast("int").alias(f"{name}_pct")
        for name in ("noise", "discount")
    ]
    sweep_results = grid_solvers.scenario_sweep(read_edits(spark, data_dir), SCENARIOS)
    return sweep_results.select("grid_id", *pct_cols, "mean_value", "changed_cells")


def policy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the solved grids for display, with policy arrows and values rounded to two decimal places."""
    return grid.policy_table(grid_solvers.solve_by_values(read_edits(spark, data_dir)))


def grid_route_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected return of a fixed route from each cell, for comparison with the optimal value."""
    return jobs.score_route(
        read_edits(spark, data_dir), new_scratch_dir(spark, "route"), ROUTE
    )


def grid_q_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each solved grid's Q-values, with and without a step cost for cells that have no reward."""
    return jobs.tabulate_grid_actions(
        read_edits(spark, data_dir), new_scratch_dir(spark, "grids"), STEP_REWARD
    )


def grid_replan_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the original grids' values and policies with those from a warm-started replan after all edits."""
    edits = read_edits(spark, data_dir)
    output_dir = new_scratch_dir(spark, "replan")
    initial_solution = jobs.solve_grids_by_values(
        materialize(grid.original_cells(edits)), f"{output_dir}/old"
    )
    old_values = publish(initial_solution.drop("sweeps"), f"{output_dir}/old/values")
    new_values = jobs.replan_grids(edits, old_values, f"{output_dir}/new")
    comparison = old_values.toDF(*grid.CELL, "old_value", "old_arrow").join(
        new_values.withColumnsRenamed(
            {"state_value": "new_value", "arrow": "new_arrow"}
        ),
        grid.CELL,
    )
    return comparison.select(
        *grid.CELL, "old_value", "new_value", "old_arrow", "new_arrow", "sweeps"
    )


def grid_policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the behaviour policy from the logged walks in each cell and find the actions that would improve it."""
    policy = materialize(
        grid_solvers.logged_policy(read_table(spark, data_dir, "grid_walks"))
    )
    evaluation = jobs.evaluate_grid_policy(
        read_edits(spark, data_dir), policy, new_scratch_dir(spark, "evaluation")
    )
    with_visits = evaluation.join(
        policy.groupBy(*grid.CELL).agg(F.sum("share").alias("visits")),
        grid.CELL,
        "left",
    )
    return with_visits.fillna({"visits": 0}).select(
        *grid.CELL, "visits", "state_value", "converged", "best_actions"
    )


def grid_policy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected return, expected episode length and losing-exit probability of each solved grid's policy."""
    inputs = read_edits(spark, data_dir), read_table(spark, data_dir, "grid_starts")
    return jobs.play_grid_policies(*inputs, new_scratch_dir(spark, "outcomes"))


def transition_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid transitions to review before solving the MDP."""
    return model.find_invalid_transitions(read_transitions(spark, data_dir))


def q_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-values with one Bellman backup of the checkpoint's state values."""
    state_values = model.compute_state_values(
        read_checkpoint(spark, data_dir), "q_online"
    )
    return model.compute_q_values(
        model.normalize_transitions(read_transitions(spark, data_dir)), state_values
    )


def greedy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent's greedy policy for non-terminal states, including all tied best actions."""
    terminal_states = model.find_terminal_states(read_transitions(spark, data_dir))
    policy = model.greedy_policy(
        read_checkpoint(spark, data_dir), "q_online", terminal_states
    )
    first_action = F.array_min("best_actions").alias("first_action")
    return policy.select(
        "state_id", "best_q", format_actions("best_actions"), first_action
    )


def value_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimal state values and all optimal actions using value iteration."""
    return jobs.solve_by_values(
        read_transitions(spark, data_dir), new_scratch_dir(spark, "values")
    )


def iteration_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state values after each sweep, to show how they propagate and converge."""
    return jobs.trace_values(
        read_transitions(spark, data_dir), new_scratch_dir(spark, "trace")
    )


def policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the checkpoint policy in each state using the transition model."""
    transitions = read_transitions(spark, data_dir)
    solution = solvers.policy_evaluation(
        transitions,
        model.policy_from_checkpoint(transitions, read_checkpoint(spark, data_dir)),
    )
    return solution.values.withColumn("converged", F.lit(solution.converged))


def policy_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Improve the checkpoint policy with a one-step lookahead and flag the states whose actions change."""
    normalized = model.normalize_transitions(read_transitions(spark, data_dir))
    improved_policy = model.policy_improvement(
        normalized, read_checkpoint(spark, data_dir)
    )
    return improved_policy.select(
        "state_id",
        format_actions("old_actions"),
        format_actions("new_actions"),
        "changed",
    )


def policy_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimal state values and actions by alternating policy evaluation and improvement."""
    return jobs.solve_by_policies(
        read_transitions(spark, data_dir), new_scratch_dir(spark, "policies")
    )


def policy_iteration_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state values and action changes for each round of policy iteration."""
    return jobs.trace_policies(
        read_transitions(spark, data_dir), new_scratch_dir(spark, "trace")
    )


def policy_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-state regret of the checkpoint policy relative to the optimal policy."""
    inputs = read_transitions(spark, data_dir), read_checkpoint(spark, data_dir)
    return jobs.measure_regret(*inputs, new_scratch_dir(spark, "regret"))
