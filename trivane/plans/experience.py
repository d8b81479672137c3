"""Queries over experience logs (``agent_steps``, ``pole_frames``, ``grid_walks``) and saved Q-values and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trivane.functions.actions import EPSILON_FRAMES
from trivane.jobs import experience as jobs
from trivane.operators.experience import frames, learning, networks, steps
from trivane.plans.decisions import read_checkpoint, read_transitions
from trivane.session import new_scratch_dir
from trivane.sources.tables import read_table


def read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_steps")


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pole_frames")


def step_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the steps within each logged episode."""
    return steps.number_episode_steps(read_steps(spark, data_dir))


def episode_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged episode's length, total reward and completion flag."""
    return steps.episode_returns(read_steps(spark, data_dir))


def estimate_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a transition table from the logged steps."""
    return steps.estimate_transitions(read_steps(spark, data_dir))


def model_log_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the logged transitions deviate from the transition table."""
    return steps.model_log_mismatch(
        read_steps(spark, data_dir), read_transitions(spark, data_dir)
    )


def plan_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimal state values and actions of the MDP estimated from the logged steps."""
    return jobs.plan_from_logs(
        read_steps(spark, data_dir), new_scratch_dir(spark, "plan")
    )


def td_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-step temporal-difference (TD) error of the checkpoint Q-values for each logged step."""
    inputs = read_steps(spark, data_dir), read_checkpoint(spark, data_dir)
    return jobs.measure_td_errors(*inputs, new_scratch_dir(spark, "td-errors"))


def fitted_q_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn Q-values offline from the logged steps, using soft updates of the target table."""
    return jobs.learn_action_values(
        read_steps(spark, data_dir), new_scratch_dir(spark, "action-values")
    )


def q_checkpoint_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkpoint Q-values after one more training iteration on the logged steps."""
    inputs = read_steps(spark, data_dir), read_checkpoint(spark, data_dir)
    return jobs.continue_training(*inputs, new_scratch_dir(spark, "checkpoint"))


def agent_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an agent on the logged steps only and evaluate its policy on the true MDP."""
    inputs = read_steps(spark, data_dir), read_transitions(spark, data_dir)
    return jobs.train_and_test(*inputs, new_scratch_dir(spark, "agent"))


def exploration_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute softmax and epsilon-greedy action probabilities, with epsilon halfway through its decay schedule."""
    return learning.exploration_probabilities(
        read_checkpoint(spark, data_dir), frame=EPSILON_FRAMES // 2
    )


def frame_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each run's frame log."""
    return frames.frame_log_checks(read_frames(spark, data_dir))


def training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's learning curve per collector batch and flag the early stopping point."""
    return frames.training_progress(read_frames(spark, data_dir))


def replay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample reproducible minibatches uniformly from each run's replay buffer."""
    return frames.replay_sample(read_frames(spark, data_dir))


def network_action_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved online network's greedy action with the logged action for each observation."""
    online_net = networks.load_network(
        read_table(spark, data_dir, "q_network"), "online"
    )
    return networks.score_actions(read_frames(spark, data_dir), online_net)


def network_td_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TD loss on each run's frames using the saved online and target networks."""
    network_params = read_table(spark, data_dir, "q_network")
    online_net, target_net = (
        networks.load_network(network_params, name) for name in ("online", "target")
    )
    return networks.td_loss(read_frames(spark, data_dir), online_net, target_net)


def pole_fitted_q(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pole-balancing policy offline on all valid frames and return their Q-values."""
    return jobs.fit_pole_policy(
        read_frames(spark, data_dir), new_scratch_dir(spark, "pole-policy")
    )


def pole_tree_q(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid frame's Q-values using fitted Q iteration with one regression tree per action."""
    return jobs.fit_pole_trees(
        read_frames(spark, data_dir), new_scratch_dir(spark, "pole-trees")
    )


def pole_dqn_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Q-network per run with experience replay and return the learning curves."""
    return jobs.train_pole_networks(
        read_frames(spark, data_dir), new_scratch_dir(spark, "pole-networks")
    )


def pole_run_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Q-network per run, score that run's frames and flag whether the greedy and logged actions match."""
    frame_log = read_frames(spark, data_dir)
    output_dir = new_scratch_dir(spark, "pole-networks")
    jobs.train_pole_networks(frame_log, output_dir)
    return jobs.score_pole_runs(frame_log, output_dir)


def grid_dqn_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Q-network per grid on its logged walks and compare the learned policy's true value with the optimum."""
    output_dir = new_scratch_dir(spark, "grid-networks")
    walks, edits, starts = (
        read_table(spark, data_dir, name)
        for name in ("grid_walks", "grid_cells", "grid_starts")
    )
    jobs.train_grid_networks(walks, output_dir)
    return jobs.evaluate_grid_networks(edits, starts, output_dir)
