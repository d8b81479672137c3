import datetime as dt
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from tests.compare import assert_same_rows, connect
from tests.costs import parquet_writes
from trivane.operators.experience import binned, dqn, regression
from trivane.plans.experience_sql import TRAINING_PROGRESS_SQL
from trivane.sources.progress import CheckpointConfig

HERE = [0.0, 0.0, 0.0, 0.0]
THERE = [0.0, 0.0, 0.2, 2.0]
FAST_SETTINGS = dqn.DqnSettings(
    sizes=(4, 16, 2),
    learning_rate=0.02,
    batch_frames=10,
    warm_up_frames=50,
    buffer_frames=100,
    minibatch_frames=32,
)


def make_frame_row(
    frame_no,
    state=HERE,
    next_state=HERE,
    done=False,
    steps=1,
    action=0,
    reward=1.0,
    episode=1,
    run=1,
):
    outcome = {
        "observation": next_state,
        "reward": reward,
        "done": done,
        "step_count": steps,
    }
    return run, frame_no, episode, dt.datetime(2021, 3, 1), state, action, outcome


@pytest.fixture(scope="module")
def guessing_game(frame):
    """Return synthetic one-step episodes that reward pushing towards the side the cart is on."""
    rng = np.random.default_rng(8)
    rows = []
    for frame_no, (observation, action) in enumerate(
        zip(rng.normal(size=(400, 4)), rng.integers(2, size=400))
    ):
        reward = float(action == (observation[0] > 0))
        rows.append(
            make_frame_row(
                frame_no,
                observation.tolist(),
                done=True,
                action=int(action),
                reward=reward,
            )
        )
    return frame(
        "pole_frames",
        [
            *rows,
            rows[7],
            make_frame_row(400, [math.nan] * 4),
            (*make_frame_row(60, run=-2)[:-1], None),
        ],
    )


def test_resumed_training_matches_uninterrupted_training(
    guessing_game, output, commits
):
    settings = replace(FAST_SETTINGS, buffer_frames=250)
    checkpoint = CheckpointConfig.of(output, guessing_game)
    commits.stop_at("output", after=1)
    with pytest.raises(InterruptedError):
        dqn.train_networks(guessing_game, settings, checkpoint)
    resumed = dqn.train_networks(guessing_game, settings, checkpoint)
    assert [metadata["stages"] for metadata in commits.to("output")] == [1, 2]
    columns = ["run_id", "network", "layer_no", "unit_no", "bias", "weights[0]"]
    uninterrupted = dqn.train_networks(guessing_game.repartition(3), settings)
    assert_same_rows(
        resumed.networks.selectExpr(*columns),
        uninterrupted.networks.selectExpr(*columns),
    )


def test_binned_q_values_and_losses_match_hand_calculation(frame):
    rows = [
        make_frame_row(0, HERE, THERE),
        make_frame_row(1, HERE, done=True),
        make_frame_row(2, THERE, done=True, action=1, reward=4.0),
    ]
    model, losses = binned.fit_binned_q(
        frame("pole_frames", rows), rounds=3, discount=0.5
    )
    expected = [
        (1, 0, 2.0, 0.0, 0, False),
        (1, 1, 2.0, 0.0, 0, True),
        (1, 2, 0.0, 4.0, 1, True),
    ]
    assert_same_rows(binned.score_frames(frame("pole_frames", rows), model), expected)
    assert_same_rows(losses, [(1, 0.0), (2, 2 / 3), (3, 2 / 3)])


def test_target_rate_controls_fitted_q_values_and_convergence(frame):
    rows = [
        make_frame_row(0, HERE, THERE),
        make_frame_row(1, HERE, done=True, action=1),
        make_frame_row(2, THERE, done=True, reward=2.0),
    ]
    frames_df = frame(
        "pole_frames",
        [
            *rows,
            make_frame_row(3, THERE, done=True, action=1, reward=4.0),
            rows[0],
            make_frame_row(4, None),
        ],
    )
    for target_rate, value, converged in ((0.5, 2.0, False), (1.0, 3.0, True)):
        fit = regression.fit_regressor_q(
            frames_df, DecisionTreeRegressor(), 0.5, target_rate, max_rounds=2
        )
        expected = [
            (1, 0, value, 1.0, 0),
            (1, 1, value, 1.0, 0),
            (1, 2, 2.0, 4.0, 1),
            (1, 3, 2.0, 4.0, 1),
        ]
        assert_same_rows(
            regression.score_with_regressor(frames_df, fit.model), expected
        )
        assert (fit.losses, fit.settled) == ([0.0, 0.0], converged)


def test_trees_with_shared_binning_match_separate_fits(frame):
    # Synthetic frames with random observations and rewards.
    rng = np.random.default_rng(5)
    rows = [
        make_frame_row(
            n,
            *observations.tolist(),
            done=n % 7 == 0,
            action=n % 2,
            reward=float(observations[0].sum())
        )
        for n, observations in enumerate(rng.normal(size=(600, 2, 4)))
    ]
    frames_df = frame("pole_frames", rows)
    tree = DecisionTreeRegressor(maxDepth=3, maxBins=8)
    with parquet_writes() as writes:
        shared = regression.fit_regressor_q(frames_df, tree, tolerance=0, max_rounds=6)
    # Setting any other param, even to its default, falls back to a separate MLlib fit per tree.
    separate = regression.fit_regressor_q(
        frames_df, tree.copy().setMinInfoGain(0.0), tolerance=0, max_rounds=6
    )
    assert shared.losses == pytest.approx(separate.losses, rel=1e-9)
    assert_same_rows(
        *(
            regression.score_with_regressor(frames_df, fit.model)
            for fit in (shared, separate)
        )
    )
    assert sum(write.rows >= len(rows) for write in writes) == 1
