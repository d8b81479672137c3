"""Value iteration, policy evaluation and policy iteration on transition tables of any size.

Several sweeps are chained into one Spark job, whose result is checkpointed. This truncates the lineage,
tolerates executor loss and, if ``progress`` is set, lets an interrupted run resume. Each sweep reports its
maximum change as an observed metric, so convergence is detected at the exact sweep without an extra pass.
Policy iteration runs many more sweeps and delegates their caching and checkpointing to ``StateBlocks``.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trivane.functions.actions import format_actions
from trivane.operators.decisions.backup import BellmanBackup
from trivane.operators.decisions.blocks import StateBlocks
from trivane.operators.decisions.model import (
    DISCOUNT,
    build_policy_model,
    greedy_policy,
    compute_q_values,
)
from trivane.operators.relational import melt_long
from trivane.session import materialize
from trivane.sources.progress import CheckpointConfig, StateTable
from trivane.sources.store import StagedWrite, read_published_table

log = logging.getLogger(__name__)

TOLERANCE = 1e-5
MAX_SWEEPS = 1000
MAX_EVALUATION_SWEEPS = 100
MAX_ROUNDS = 100
SWEEPS_PER_JOB = 10

_BACKUP_SQL_TEMPLATE = "{reward} + {weight} * state_value"


@dataclass(frozen=True)
class Solution:
    """Solver result: ``values`` has a ``state_value`` per state, and ``q`` has the last sweep's action values."""

    values: DataFrame
    q: DataFrame
    iterations: int
    converged: bool

    def with_policy(self) -> DataFrame:
        """Return the values with each state's ``best_actions`` as a comma-separated string."""
        greedy = greedy_policy(materialize(self.q))
        return self.values.join(
            greedy.select("state_id", format_actions("best_actions")), "state_id"
        )


def value_iteration(
    model: DataFrame,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
    initial: DataFrame | None = None,
    progress: CheckpointConfig | None = None,
    partitions: int | None = None,
) -> Solution:
    """Run synchronous value iteration until no state value changes by ``tolerance`` or more.

    States are initialized to their ``state_value`` in ``initial``, defaulting to 0.
    """
    with BellmanBackup(model, discount, partitions) as backup:
        table = _sweep_until_converged(
            backup, tolerance, max_sweeps, initial, progress, keep_all=False
        )
    return _build_solution(backup, table)


def iteration_trace(
    model: DataFrame,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
    progress: CheckpointConfig | None = None,
) -> DataFrame:
    """Return the state values after each sweep of value iteration, with that sweep's maximum change.

    The trace is stored in the ``progress`` checkpoint table, with the changes in its metadata. A rerun
    appends only the missing sweeps.
    """
    with BellmanBackup(model, discount) as backup:
        table = _sweep_until_converged(
            backup, tolerance, max_sweeps, None, progress, keep_all=True
        )
    max_change = F.element_at(F.lit(table.notes["changes"]), F.col("sweep_no")).alias(
        "max_change"
    )
    return read_published_table(model.sparkSession, table.path).select(
        "sweep_no", "state_id", "state_value", max_change
    )


def policy_evaluation(
    transitions: DataFrame,
    policy: DataFrame,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_EVALUATION_SWEEPS,
    progress: CheckpointConfig | None = None,
) -> Solution:
    """Compute each state's value when choosing uniformly among the actions in ``policy``."""
    return value_iteration(
        build_policy_model(transitions, policy),
        discount,
        tolerance,
        max_sweeps,
        progress=progress,
    )


def policy_iteration(
    model: DataFrame,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
    progress: CheckpointConfig | None = None,
    partitions: int | None = None,
) -> Solution:
    """Alternate evaluation and improvement, starting from the uniform policy, until the policy is stable.

    Each round evaluates its policy to ``tolerance``, warm-starting from the previous round's values.
    """
    model = materialize(model)
    table = _run_policy_iteration(
        model, discount, tolerance, max_rounds, progress, partitions, keep_all=False
    )
    values = table.read().select("state_id", "state_value")
    return Solution(
        values,
        compute_q_values(model, values, discount),
        table.notes["rounds"],
        table.notes["settled"],
    )


def policy_iteration_trace(
    model: DataFrame,
    discount: float = DISCOUNT,
    tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
    progress: CheckpointConfig | None = None,
) -> DataFrame:
    """Return the state values of every round and whether policy improvement ``changed`` each state's actions."""
    return _run_policy_iteration(
        materialize(model),
        discount,
        tolerance,
        max_rounds,
        progress,
        None,
        keep_all=True,
    ).read()


def require_positive(**limits: int) -> None:
    for name, limit in limits.items():
        if limit < 1:
            raise ValueError(f"{name} must be at least 1, not {limit}")


def _build_solution(backup: BellmanBackup, table: StateTable) -> Solution:
    checkpoint = read_published_table(backup.model.sparkSession, table.path)
    q = compute_q_values(
        backup.model,
        checkpoint.selectExpr("state_id", "basis AS state_value"),
        backup.discount,
    )
    return Solution(
        checkpoint.select("state_id", "state_value"),
        q,
        table.notes["rounds"],
        table.notes["settled"],
    )


def _sweep_until_converged(
    backup: BellmanBackup,
    tolerance: float,
    max_sweeps: int,
    initial: DataFrame | None,
    progress: CheckpointConfig | None,
    keep_all: bool,
) -> StateTable:
    """Sweep until convergence or ``max_sweeps`` and return the checkpoint table.

    It holds the final values and the previous sweep's values (``basis``), or the full trace if ``keep_all`` is set.
    """
    require_positive(max_sweeps=max_sweeps)
    settings = {"discount": backup.discount, "tolerance": tolerance, "trace": keep_all}
    table = StateTable(backup.session, progress, limit=max_sweeps, **settings)
    changes = table.saved.get("changes", [])
    converged = table.saved.get("settled", False)
    while not converged and len(changes) < max_sweeps:
        completed_sweeps = len(changes)
        values = (
            table.read() if completed_sweeps else _init_state_values(backup, initial)
        )
        if completed_sweeps and keep_all:
            values = values.filter(F.col("sweep_no") == completed_sweeps)
        sweep_numbers = range(
            completed_sweeps + 1,
            min(
                completed_sweeps + _estimate_sweep_count(changes, tolerance), max_sweeps
            )
            + 1,
        )
        staged_write, new_changes = _stage_sweeps(
            backup, table, values, sweep_numbers, keep_all
        )
        sweeps_needed = next(
            (
                count
                for count, change in enumerate(new_changes, 1)
                if change < tolerance
            ),
            len(new_changes),
        )
        if sweeps_needed < len(new_changes):
            staged_write, new_changes = _stage_sweeps(
                backup, table, values, sweep_numbers[:sweeps_needed], keep_all
            )
        changes = [*changes, *new_changes]
        converged = new_changes[-1] < tolerance
        table.commit(
            staged_write,
            () if keep_all else table.parts,
            rounds=len(changes),
            settled=converged,
            changes=changes,
        )
    log.info("value iteration ran %d sweeps; converged: %s", len(changes), converged)
    return table


def _init_state_values(backup: BellmanBackup, initial: DataFrame | None) -> DataFrame:
    if initial is None:
        return backup.states().withColumn("state_value", F.lit(0.0))
    initial_values = materialize(
        initial.select("state_id", "state_value"), backup.session
    )
    return (
        backup.states()
        .join(initial_values, "state_id", "left")
        .withColumn("state_value", F.zeroifnull("state_value"))
    )


def _estimate_sweep_count(changes: list[float], tolerance: float) -> int:
    """Estimate how many sweeps the next job should run to avoid overshooting convergence.

    Changes decay geometrically, so the last two give the convergence rate.
    """
    if len(changes) < 2 or not 0 < tolerance <= changes[-1] < changes[-2]:
        return SWEEPS_PER_JOB
    return min(
        SWEEPS_PER_JOB,
        math.floor(math.log(tolerance / changes[-1], changes[-1] / changes[-2])) + 1,
    )


def _stage_sweeps(
    backup: BellmanBackup,
    table: StateTable,
    values: DataFrame,
    sweep_numbers: range,
    keep_all: bool,
) -> tuple[StagedWrite, list[float]]:
    """Run the given sweeps in one job and return the uncommitted write and each sweep's maximum change."""
    max_change = F.expr("coalesce(max(abs(state_value - basis)), 0D) AS change")
    observations = [Observation() for _ in sweep_numbers]
    history_cols = []
    values = backup.spread(values)
    sweep = backup.sweeper(_BACKUP_SQL_TEMPLATE, ["state_value"])
    for sweep_no, observation in zip(sweep_numbers, observations):
        values = sweep(values).selectExpr(
            *backup.keys, "best_q AS state_value", "state_value AS basis", *history_cols
        )
        values = values.observe(observation, max_change)
        if keep_all:
            history_cols.append(f"after_{sweep_no}")
            values = values.selectExpr("*", f"state_value AS {history_cols[-1]}")
            sweep = backup.sweeper(_BACKUP_SQL_TEMPLATE, ["state_value", *history_cols])
    values = backup.gather(values)
    if keep_all:
        values = melt_long(
            values,
            ["state_id"],
            dict(zip(history_cols, sweep_numbers)),
            "sweep_no",
            "state_value",
        )
    return table.draft(values), [
        observation.get["change"] for observation in observations
    ]


def _run_policy_iteration(
    model: DataFrame,
    discount: float,
    tolerance: float,
    max_rounds: int,
    progress: CheckpointConfig | None,
    partitions: int | None,
    keep_all: bool,
) -> StateTable:
    """Run policy iteration and return the checkpoint table.

    Each round sweeps the single-action model induced by its policy. The next policy is derived from the stored values.
    """
    require_positive(max_rounds=max_rounds)
    settings = {
        "discount": discount,
        "tolerance": tolerance,
        "trace": keep_all,
        "method": "policies",
    }
    table = StateTable(model.sparkSession, progress, limit=max_rounds, **settings)
    rounds = table.saved.get("rounds", 0)
    converged = table.saved.get("settled", False)
    if converged or rounds == max_rounds:
        return table
    with StateBlocks(model, discount, partitions) as blocks:
        blocks.start_from(
            table.read().filter(F.col("round_no") == rounds) if rounds else None
        )
        while not converged and rounds < max_rounds:
            blocks.follow(best_only=rounds > 0)
            _evaluate_until_converged(blocks, tolerance)
            rounds += 1
            round_values = blocks.values().selectExpr(f"{rounds} AS round_no", "*")
            observation = Observation()
            staged_write = table.draft(
                round_values.observe(
                    observation, F.count_if("changed").alias("changed")
                )
            )
            converged = observation.get["changed"] == 0
            table.commit(
                staged_write,
                () if keep_all else table.parts,
                rounds=rounds,
                settled=converged,
            )
    log.info("policy iteration ran %d rounds; settled: %s", rounds, converged)
    return table


def _evaluate_until_converged(blocks: StateBlocks, tolerance: float) -> None:
    """Sweep until the maximum change falls below ``tolerance`` or ``MAX_SWEEPS`` is reached."""
    # Later rounds need few sweeps, so start with two, which is enough to estimate how many remain.
    changes = blocks.sweep(2, tolerance)
    while len(changes) < MAX_SWEEPS and not changes[-1] < tolerance:
        changes += blocks.sweep(
            min(_estimate_sweep_count(changes, tolerance), MAX_SWEEPS - len(changes)),
            tolerance,
        )
