"""Column expressions for action selection and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action values within this tolerance are tied; exact equality would depend on summation order.
TIE_TOLERANCE = 1e-9

# (dx, dy) offsets, letters and arrows for grid actions 0 to 3: up, right, down and left.
MOVES = ((0, 1), (1, 0), (0, -1), (-1, 0))
ACTION_LETTERS = "urdl"
ARROWS = ("↑", "→", "↓", "←")
NO_ARROW = "."

# Epsilon decays linearly from EPSILON_START to EPSILON_END over EPSILON_FRAMES frames.
EPSILON_START = 0.5
EPSILON_END = 0.1
EPSILON_FRAMES = 100_000


def format_actions(col_name: str) -> Column:
    """Format an action array column as a comma-separated string, such as ``1,3``, keeping the column name."""
    return F.array_join(F.col(col_name).cast("array<string>"), ",").alias(col_name)


def first_action_arrow(actions: Column) -> Column:
    """Return the arrow for the lowest-numbered action in the array, or a dot if there is none."""
    return F.coalesce(F.get(F.lit(list(ARROWS)), F.array_min(actions)), F.lit(NO_ARROW))


def epsilon(frame_no: Column) -> Column:
    """Return the epsilon-greedy exploration probability at the given frame of a training run."""
    return F.greatest(
        F.lit(EPSILON_END),
        EPSILON_START - (EPSILON_START - EPSILON_END) * frame_no / EPSILON_FRAMES,
    )
