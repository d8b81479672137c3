"""DuckDB SQL versions of the queries over logged steps and frames."""

from trivane.plans.decisions_sql import (
    MODEL_CTE,
    bellman_backup_sql,
    best_actions,
    value_sweep_ctes,
)

_STEPS_CTES = """
steps AS (SELECT DISTINCT * FROM agent_steps),
numbered AS (
    SELECT *, row_number() OVER own AS step_count, count(*) FILTER (done) OVER own > done::INT AS after_end
    FROM steps WINDOW own AS (PARTITION BY episode_id ORDER BY step_id)),
usable AS (
    SELECT * REPLACE (coalesce(reward, 0) AS reward, if(done, NULL, next_state_id) AS next_state_id)
    FROM steps WHERE done OR next_state_id IS NOT NULL),
weighted AS (SELECT *, 1 / count(*) OVER (PARTITION BY state_id, action_no) AS prob FROM usable),
targets AS (
    SELECT *, reward + 0.99 * coalesce((SELECT max(q_target) FROM q_checkpoint q WHERE q.state_id = next_state_id), 0)
              AS td_target
    FROM usable)"""


def _is_full_vector_sql(vector_col: str) -> str:
    return f"(len({vector_col}) = 4 AND {' AND '.join(f'isfinite({vector_col}[{i}])' for i in range(1, 5))})"


FRAMES_CTE = f"""
frames AS (
    SELECT *, coalesce({_is_full_vector_sql("observation")} AND action_no IN (0, 1), false) AS scorable,
           coalesce(scorable AND {_is_full_vector_sql("outcome.observation")}, false)
               AND outcome.reward IS NOT NULL AND outcome.done IS NOT NULL AS sound
    FROM (SELECT *, count(*) AS copies FROM pole_frames GROUP BY ALL))"""


def _network_outputs_sql(network_name: str, input_col: str, condition: str) -> str:
    """Build a subquery that computes a saved network's ``outputs`` list for each frame matching ``condition``."""
    subquery = f"(SELECT run_id, frame_no, {input_col}::DOUBLE[] AS outputs FROM frames WHERE {condition})"
    for layer_no, activation in enumerate(("tanh", "tanh", ""), 1):
        subquery = f"""(
        SELECT run_id, frame_no,
               [{activation}(unit.bias + list_dot_product(unit.weights, outputs)) FOR unit IN units] AS outputs
        FROM (SELECT *, (SELECT list({{'bias': bias, 'weights': weights}} ORDER BY unit_no) FROM q_network
                         WHERE network = '{network_name}' AND layer_no = {layer_no}) AS units
              FROM {subquery}))"""
    return subquery


STEP_COUNTER_SQL = f"WITH {_STEPS_CTES} SELECT step_id, episode_id, step_count, after_end FROM numbered"

EPISODE_RETURNS_SQL = f"""WITH {_STEPS_CTES}
SELECT episode_id, count(*) AS step_total, coalesce(sum(reward), 0) AS score, bool_or(done) AS finished,
       arg_min(state_id, step_id) AS first_state_id, arg_max(state_id, step_id) AS last_state_id
FROM numbered WHERE NOT after_end GROUP BY ALL"""

ESTIMATED_TRANSITIONS_SQL = f"""WITH {_STEPS_CTES}
SELECT state_id, action_no, next_state_id, done, count(*) AS visits, sum(prob) AS prob, avg(reward) AS mean_reward
FROM weighted GROUP BY ALL"""

MODEL_LOG_MISMATCH_SQL = f"""WITH {_STEPS_CTES}, {MODEL_CTE},
outcomes AS (
    SELECT state_id, action_no, next_state_id, done, sum(visits) AS visits, sum(share) AS share, sum(prob) AS prob
    FROM (SELECT state_id, action_no, next_state_id, done, 1 AS visits, prob AS share, 0 AS prob FROM weighted
          UNION ALL SELECT state_id, action_no, next_state_id, done, 0, 0, prob FROM model)
    GROUP BY ALL)
SELECT state_id, action_no, sum(visits)::BIGINT AS visits,
       if(sum(prob) > 0, sum(abs(share - prob)) / 2, NULL) AS distance,
       sum(if(prob = 0, visits, 0))::BIGINT AS impossible_steps
FROM outcomes GROUP BY state_id, action_no HAVING sum(share) > 0"""

PLAN_FROM_LOGS_SQL = f"""WITH RECURSIVE {_STEPS_CTES}, {value_sweep_ctes("planned", "weighted", 1000)}
SELECT state_id, visits, state_value, best_actions
FROM (SELECT state_id, count(*) AS visits FROM usable GROUP BY ALL)
JOIN planned_last USING (state_id) JOIN {best_actions(bellman_backup_sql("weighted", "planned_before"))} USING (state_id)"""

TD_ERRORS_SQL = f"""WITH {_STEPS_CTES}
SELECT step_id, coalesce(q_online, 0) AS q_taken, td_target, td_target - q_taken AS td_error
FROM targets LEFT JOIN q_checkpoint USING (state_id, action_no)"""

FITTED_Q_SQL = f"""WITH RECURSIVE {_STEPS_CTES},
learned(round_no, state_id, action_no, visits, q_online, q_target) AS (
    SELECT 0, state_id, action_no, count(*), 0::DOUBLE, 0::DOUBLE FROM usable GROUP BY state_id, action_no
    UNION ALL
    SELECT round_no + 1, state_id, action_no, visits, fitted, 0.95 * q_target + 0.05 * fitted
    FROM (SELECT state_id, action_no, avg(reward + 0.99 * coalesce(best, 0)) AS fitted
          FROM usable
          LEFT JOIN (SELECT state_id AS next_state_id, max(q_target) AS best FROM learned GROUP BY state_id)
              USING (next_state_id)
          GROUP BY state_id, action_no)
    JOIN learned USING (state_id, action_no) WHERE round_no < 100)
SELECT * EXCLUDE (round_no) FROM learned WHERE round_no = 100"""

UPDATED_CHECKPOINT_SQL = f"""WITH {_STEPS_CTES}
SELECT state_id, action_no, coalesce(fitted, q.q_online) AS q_online,
       0.99 * coalesce(q.q_target, 0) + 0.01 * coalesce(fitted, q.q_online) AS q_target,
       CASE WHEN fitted IS NULL THEN 'unvisited' WHEN q.q_online IS NULL THEN 'inserted' ELSE 'updated' END
           AS change_kind
FROM (SELECT state_id, action_no, avg(td_target) AS fitted FROM targets GROUP BY ALL)
FULL JOIN q_checkpoint q USING (state_id, action_no)"""

EXPLORATION_PROBABILITIES_SQL = """
SELECT state_id, action_no, exp(behind) / sum(exp(behind)) OVER own AS boltzmann_prob,
       0.3 / count(*) OVER own + if(behind >= -1e-9, 0.7 / count(*) FILTER (behind >= -1e-9) OVER own, 0)
           AS egreedy_prob
FROM (SELECT *, q_online - max(q_online) OVER (PARTITION BY state_id) AS behind FROM q_checkpoint)
WINDOW own AS (PARTITION BY state_id)"""

FRAME_LOG_CHECKS_SQL = f"""WITH {FRAMES_CTE}
SELECT f.run_id, count(*) AS frames, (sum(f.copies) - count(*))::BIGINT AS repeated_rows,
       max(f.frame_no) - min(f.frame_no) + 1 - count(*) AS lost_frames,
       count(*) FILTER (NOT f.sound) AS unsound_frames,
       count(*) FILTER (f.sound AND n.sound AND NOT f.outcome.done AND n.episode_id = f.episode_id
                        AND n.observation <> f.outcome.observation) AS broken_links,
       count(DISTINCT f.episode_id) - count(DISTINCT f.episode_id) FILTER (f.outcome.done) AS unfinished_episodes
FROM frames f LEFT JOIN frames n ON n.run_id = f.run_id AND n.frame_no = f.frame_no + 1 GROUP BY f.run_id"""

TRAINING_PROGRESS_SQL = f"""WITH {FRAMES_CTE},
batches AS (
    SELECT run_id, frame_no // 100 AS batch_no, count(*) AS frames, count(*) FILTER (outcome.done) AS episodes,
           max(outcome.step_count) AS steps
    FROM frames GROUP BY ALL),
curve AS (
    SELECT run_id, batch_no, (sum(frames) OVER own)::BIGINT AS frames_so_far,
           (sum(episodes) OVER own)::BIGINT AS episodes_so_far,
           max(steps) OVER (own RANGE BETWEEN 999 PRECEDING AND CURRENT ROW) AS best_steps
    FROM batches WINDOW own AS (PARTITION BY run_id ORDER BY batch_no))
SELECT *, coalesce(best_steps > 475, false) AS at_goal,
       coalesce(batch_no = min(batch_no) FILTER (best_steps > 475) OVER (PARTITION BY run_id), false) AS stop_here
FROM curve"""

NETWORK_ACTION_SCORES_SQL = f"""WITH {FRAMES_CTE}
SELECT run_id, frame_no, outputs[1] AS q_left, outputs[2] AS q_right, (q_right > q_left)::INT AS greedy_action,
       greatest(0.1, 0.5 - 0.4 * frame_no / 100000) AS epsilon,
       if(action_no = greedy_action, 1 - epsilon / 2, epsilon / 2) AS logged_prob
FROM frames JOIN {_network_outputs_sql("online", "observation", "scorable")} USING (run_id, frame_no)"""

NETWORK_TD_LOSS_SQL = f"""WITH {FRAMES_CTE}
SELECT run_id, count(*) AS frames, avg(q) AS mean_q, avg((target - q) ** 2) AS mean_squared_error,
       avg(abs(target - q)) AS mean_absolute_error
FROM (SELECT run_id, online.outputs[action_no + 1] AS q,
             outcome.reward + if(outcome.done, 0, 0.99 * list_max(ahead.outputs)) AS target
      FROM frames JOIN {_network_outputs_sql("online", "observation", "sound")} online USING (run_id, frame_no)
      JOIN {_network_outputs_sql("target", "outcome.observation", "sound")} ahead USING (run_id, frame_no))
GROUP BY ALL"""
