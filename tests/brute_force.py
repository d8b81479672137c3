"""Single-machine reference implementations of the numerical algorithms, used as test oracles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np

Process = dict[Hashable, dict[int, list[tuple[float, float, Hashable]]]]


def standardize(matrix: np.ndarray) -> np.ndarray:
    return (matrix - matrix.mean(axis=0)) / matrix.std(axis=0, ddof=1)


def components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return PCA eigenvalues and sign-normalized loadings from the SVD of the standardized matrix."""
    _, singular_values, axes = np.linalg.svd(standardize(matrix), full_matrices=False)
    loadings = [axis if axis[np.abs(axis).argmax()] > 0 else -axis for axis in axes]
    return singular_values**2 / (len(matrix) - 1), np.array(loadings).T


def impute(
    matrix: np.ndarray, rank: int, shrink: bool, max_rounds: int = 1000
) -> tuple[np.ndarray, float, int]:
    """Run iterative PCA and return the imputed matrix, final residual sum of squares and iteration count."""
    missing = ~np.isfinite(matrix)
    imputed = np.where(
        missing, np.nanmean(np.where(missing, np.nan, matrix), axis=0), matrix
    )
    rss_history = []
    while len(rss_history) < max_rounds:
        z, (eigenvalues, loadings) = standardize(imputed), components(imputed)
        weights = (
            1 - eigenvalues[rank:].mean() / eigenvalues[:rank]
            if shrink
            else np.ones(rank)
        )
        reconstructed = z @ loadings[:, :rank] * weights @ loadings[:, :rank].T
        rss_history.append(((z - reconstructed)[~missing] ** 2).sum())
        imputed = np.where(
            missing,
            reconstructed * imputed.std(axis=0, ddof=1) + imputed.mean(axis=0),
            matrix,
        )
        if (
            len(rss_history) > 1
            and abs(rss_history[-1] - rss_history[-2]) < 1e-6 * rss_history[-2]
        ):
            break
    return imputed, rss_history[-1], len(rss_history)


def compute_rank_scores(matrix: np.ndarray) -> list[tuple[int, float, float, bool]]:
    (n, p), m = matrix.shape, (~np.isfinite(matrix)).sum()
    rss = [
        impute(matrix, rank, shrink=True)[1] for rank in range(min(5, p - 1, n - 2) + 1)
    ]
    gcv = [
        (n * p - m) * value / ((n - 1) * p - m - q * (n + p - q - 1)) ** 2
        for q, value in enumerate(rss)
    ]
    candidate_ranks = [q for q in range(len(gcv) - 1) if gcv[q + 1] > gcv[q]]
    return [
        (q, rss[q], gcv[q], q == min(candidate_ranks, default=len(gcv) - 1))
        for q in range(len(gcv))
    ]


def build_process_from_transitions(transitions: Iterable[tuple]) -> Process:
    """Build a Markov decision process (MDP) as ``{state: {action: [(probability, reward, next state or None)]}}``."""
    process = defaultdict(lambda: defaultdict(list))
    for state, action, next_state, prob, reward, done in transitions:
        if prob > 0:
            process[state][action].append(
                (prob, reward or 0.0, None if done else next_state)
            )
    return process


def build_grid_processes(
    edits: Iterable[tuple], noise: float = 0.2
) -> dict[int, Process]:
    """Build one MDP per grid, with (x, y) coordinates as states."""
    cells = {
        (grid, x, y): rest
        for _, grid, x, y, *rest in sorted(edits, key=lambda edit: edit[0])
    }
    open_cells = {cell: rest for cell, (blocked, *rest) in cells.items() if not blocked}
    transitions = {grid: [] for grid, _, _ in cells}
    for (grid, x, y), (_, exit_reward) in open_cells.items():
        neighbors = [(x, y + 1), (x + 1, y), (x, y - 1), (x - 1, y)]
        for action in range(4):
            if exit_reward is not None:
                transitions[grid].append(((x, y), action, None, 1.0, exit_reward, True))
                continue
            for direction, prob in (
                (action, 1 - noise),
                (action - 1, noise / 2),
                (action - 3, noise / 2),
            ):
                next_state = (
                    neighbors[direction]
                    if (grid, *neighbors[direction]) in open_cells
                    else (x, y)
                )
                transitions[grid].append(
                    (
                        (x, y),
                        action,
                        next_state,
                        prob,
                        open_cells[grid, *next_state][0],
                        False,
                    )
                )
    return {
        grid: build_process_from_transitions(rows) for grid, rows in transitions.items()
    }


def action_values(
    process: Process, values: dict, discount: float = 0.9
) -> dict[Hashable, dict[int, float]]:
    return {
        state: {
            action: sum(
                p * (reward + discount * values.get(next_state, 0.0))
                for p, reward, next_state in outcomes
            )
            / sum(p for p, _, _ in outcomes)
            for action, outcomes in actions.items()
        }
        for state, actions in process.items()
    }


def solve(
    process: Process,
    discount: float = 0.9,
    tolerance: float = 1e-5,
    max_sweeps: int = 1000,
    policy: dict | None = None,
    start: dict | None = None,
) -> tuple[dict, dict, int]:
    """Run value iteration, or evaluate ``policy`` if given; return state values, final Q-values and sweep count."""
    values, sweeps, delta = (
        {state: (start or {}).get(state, 0.0) for state in process},
        0,
        np.inf,
    )
    while delta >= tolerance and sweeps < max_sweeps:
        q = action_values(process, values, discount)
        if policy is None:
            new_values = {state: max(q[state].values()) for state in q}
        else:
            new_values = {
                state: sum(q[state][action] for action in policy[state])
                / len(policy[state])
                for state in q
            }
        delta = max(
            (abs(new_values[state] - values[state]) for state in new_values), default=0
        )
        values, sweeps = new_values, sweeps + 1
    return values, q, sweeps


def get_greedy_actions(scores: dict[int, float], tolerance: float = 1e-9) -> list[int]:
    return sorted(
        action
        for action, score in scores.items()
        if score >= max(scores.values()) - tolerance
    )
