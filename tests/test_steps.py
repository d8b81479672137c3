import datetime as dt
import math

import numpy as np
import pytest
from tests.compare import assert_same_rows, connect
from trivane.operators.decisions.solvers import iteration_trace
from trivane.operators.experience import steps

START_TIME = dt.datetime(2021, 3, 14, 1, 45)


def make_step_row(
    step_id,
    episode_id,
    state=1,
    action=0,
    reward=1.0,
    following=2,
    done=False,
    seconds=0,
):
    return (
        step_id,
        START_TIME + dt.timedelta(seconds=seconds),
        episode_id,
        state,
        action,
        reward,
        following,
        done,
    )


# Synthetic log with a duplicate row, a step after the terminal step, an unfinished episode and a null next state.
STEP_ROWS = [
    make_step_row(10, 1),
    make_step_row(10, 1),
    make_step_row(2**40, 1, state=2, reward=None, following=7, done=True),
    make_step_row(2**50, 1, reward=3.0),
    make_step_row(11, 2, state=3, following=1),
    make_step_row(12, 2, state=4, following=None),
]
SAVED_ROWS = [(1, 0, 0.5, None), (2, 0, 4.0, 2.0), (2, 1, 1.0, 10.0)]


def test_step_numbering_handles_id_gaps_and_post_terminal_steps(frame):
    expected = [
        (10, 1, 1, False),
        (2**40, 1, 2, False),
        (2**50, 1, 3, True),
        (11, 2, 1, False),
        (12, 2, 2, False),
    ]
    assert_same_rows(
        steps.number_episode_steps(frame("agent_steps", STEP_ROWS)), expected
    )


def test_episode_returns_exclude_post_terminal_steps(frame):
    expected = [(1, 2, 1.0, True, 1, 2), (2, 2, 2.0, False, 3, 4)]
    assert_same_rows(steps.episode_returns(frame("agent_steps", STEP_ROWS)), expected)


def test_sessions_split_only_when_gap_is_exceeded_regardless_of_time_zone(
    frame, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    rows = [
        make_step_row(3, 1),
        make_step_row(1, 1, done=True, seconds=1800),
        make_step_row(4, 1, seconds=3600.000001),
        make_step_row(5, 1, seconds=5400),
    ]
    timestamps = [row[1] for row in rows]
    expected = [
        (1, timestamps[0], timestamps[1], 1, 1.0, True, False),
        (1, timestamps[2], timestamps[3], 2, 2.0, False, True),
    ]
    assert_same_rows(
        steps.sessionize_episodes(frame("agent_steps", rows), goal=1), expected
    )


def test_reports_mismatch_between_model_and_log(frame):
    transition_rows = [
        (1, 0, 2, 0.2, 0.0, False),
        (1, 0, None, 0.6, 0.0, False),
        (2, 0, 7, 1.0, 0.0, False),
    ]
    model = frame("mdp_transitions", transition_rows)
    expected = [(1, 0, 2, 0.75, 0), (2, 0, 1, 1.0, 1), (3, 0, 1, None, 1)]
    assert_same_rows(
        steps.model_log_mismatch(frame("agent_steps", STEP_ROWS), model), expected
    )
