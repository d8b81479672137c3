"""DuckDB SQL versions of the MDP queries. Iterative algorithms use recursive CTEs."""

MODEL_CTE = """
model AS (
    SELECT state_id, action_no, if(done, NULL, next_state_id) AS next_state_id, coalesce(reward, 0) AS reward, done,
           prob / sum(prob) OVER (PARTITION BY state_id, action_no) AS prob
    FROM mdp_transitions WHERE prob > 0)"""

_SAVED_POLICY_CTES = f"""{MODEL_CTE},
policy AS (
    SELECT state_id, action_no
    FROM (SELECT DISTINCT state_id, action_no FROM model) LEFT JOIN q_checkpoint USING (state_id, action_no)
    WINDOW own AS (PARTITION BY state_id)
    QUALIFY count(q_online) OVER own = 0 OR q_online >= max(q_online) OVER own - 1e-9),
followed AS (
    SELECT state_id, 0 AS action_no, next_state_id, reward, prob / sum(prob) OVER (PARTITION BY state_id) AS prob
    FROM model SEMI JOIN policy USING (state_id, action_no)),
saved_values AS (SELECT state_id, max(q_online) AS state_value FROM q_checkpoint GROUP BY ALL)"""

_CELLS_CTE = """
cells AS (
    SELECT *, CASE WHEN blocked THEN 'blocked' WHEN exit_reward IS NOT NULL THEN 'exit' ELSE 'open' END AS kind
    FROM grid_cells QUALIFY row_number() OVER (PARTITION BY grid_id, x, y ORDER BY edit_id DESC) = 1)"""


def bellman_backup_sql(model_table: str, values_table: str) -> str:
    """Build a subquery that computes Q-values with one Bellman backup of ``values_table``."""
    return f"""(
    SELECT m.state_id, action_no, sum(prob * (reward + 0.9 * coalesce(state_value, 0))) AS q_value
    FROM {model_table} m LEFT JOIN {values_table} v ON v.state_id = m.next_state_id GROUP BY m.state_id, action_no)"""


def best_actions(q_table: str) -> str:
    """Build a subquery that lists each state's best actions in ``q_table``, including ties, as comma-separated text."""
    return f"""(
    SELECT state_id, string_agg(action_no, ',' ORDER BY action_no) AS best_actions
    FROM (SELECT * FROM {q_table} QUALIFY q_value >= max(q_value) OVER (PARTITION BY state_id) - 1e-9) GROUP BY ALL)"""


def value_sweep_ctes(name: str, model_table: str, max_sweeps: int) -> str:
    """Build value iteration CTEs: ``<name>`` (all sweeps), ``<name>_last`` and ``<name>_before`` (second to last)."""
    return f"""
{name}(sweep_no, state_id, state_value, max_change) AS (
    SELECT DISTINCT 0, state_id, 0::DOUBLE, 1::DOUBLE FROM {model_table}
    UNION ALL
    SELECT sweep_no + 1, state_id, best, max(abs(best - state_value)) OVER ()
    FROM (SELECT state_id, max(q_value) AS best FROM {bellman_backup_sql(model_table, name)} GROUP BY state_id)
    JOIN {name} USING (state_id) WHERE max_change >= 1e-5 AND sweep_no < {max_sweeps}),
{name}_last AS (SELECT * FROM {name} QUALIFY sweep_no = max(sweep_no) OVER ()),
{name}_before AS (SELECT * FROM {name} QUALIFY sweep_no = max(sweep_no) OVER () - 1)"""


GRID_STATES_SQL = f"""WITH {_CELLS_CTE}
SELECT grid_id, x, y, (max(x) OVER (PARTITION BY grid_id)::BIGINT + 1) * y + x AS state_no, kind,
       coalesce(reward, 0) AS reward, if(kind = 'exit', exit_reward, NULL) AS exit_reward
FROM cells"""

GRID_TRANSITIONS_SQL = f"""WITH {_CELLS_CTE},
acting AS (SELECT *, unnest([0, 1, 2, 3]) AS action_no FROM cells),
slipping AS (
    SELECT *, (action_no + unnest([0, 1, 3])) % 4 + 1 AS way, unnest([0.8, 0.1, 0.1]) AS prob
    FROM acting WHERE kind = 'open')
SELECT s.grid_id, s.x, s.y, action_no, coalesce(n.x, s.x) AS next_x, coalesce(n.y, s.y) AS next_y,
       sum(prob)::DOUBLE AS prob, coalesce(if(n.x IS NULL, s.reward, n.reward), 0) AS reward, false AS done
FROM slipping s LEFT JOIN (SELECT * FROM cells WHERE NOT blocked) n
    ON n.grid_id = s.grid_id AND n.x = s.x + [0, 1, 0, -1][way] AND n.y = s.y + [1, 0, -1, 0][way]
GROUP BY ALL
UNION ALL SELECT grid_id, x, y, action_no, NULL, NULL, 1, exit_reward, true FROM acting WHERE kind = 'exit'"""

TRANSITION_CHECKS_SQL = """
SELECT * FROM (
    SELECT state_id, action_no, coalesce(sum(prob) FILTER (prob > 0), 0) AS prob_sum,
           abs(prob_sum - 1) > 1e-6 AS bad_sum, count(*) FILTER (prob NOT BETWEEN 0 AND 1) AS bad_probs,
           count(*) FILTER (prob > 0 AND NOT done AND leads_nowhere) AS dangling
    FROM (SELECT *, coalesce(next_state_id NOT IN (SELECT state_id FROM mdp_transitions), true) AS leads_nowhere
          FROM mdp_transitions)
    GROUP BY state_id, action_no)
WHERE bad_sum OR bad_probs > 0 OR dangling > 0"""

Q_VALUES_SQL = f"WITH {_SAVED_POLICY_CTES} SELECT * FROM {bellman_backup_sql('model', 'saved_values')}"

GREEDY_POLICY_SQL = """
SELECT state_id, max(q_online) AS best_q, string_agg(action_no, ',' ORDER BY action_no) AS best_actions,
       min(action_no) AS first_action
FROM (SELECT * FROM q_checkpoint QUALIFY q_online >= max(q_online) OVER (PARTITION BY state_id) - 1e-9)
WHERE state_id NOT IN (SELECT state_id FROM mdp_transitions GROUP BY state_id HAVING bool_and(done)) GROUP BY ALL"""

POLICY_IMPROVEMENT_SQL = f"""WITH {_SAVED_POLICY_CTES}
SELECT state_id, old_actions, best_actions AS new_actions, old_actions <> best_actions AS changed
FROM (SELECT state_id, string_agg(action_no, ',' ORDER BY action_no) AS old_actions FROM policy GROUP BY ALL)
JOIN {best_actions(bellman_backup_sql("model", "saved_values"))} USING (state_id)"""

VALUE_ITERATION_SQL = f"""WITH RECURSIVE {MODEL_CTE}, {value_sweep_ctes("optimal", "model", 1000)}
SELECT state_id, state_value, best_actions, sweep_no AS sweeps, max_change < 1e-5 AS converged
FROM optimal_last JOIN {best_actions(bellman_backup_sql("model", "optimal_before"))} USING (state_id)"""

ITERATION_TRACE_SQL = f"""WITH RECURSIVE {MODEL_CTE}, {value_sweep_ctes("optimal", "model", 1000)}
SELECT * FROM optimal WHERE sweep_no > 0"""

POLICY_EVALUATION_SQL = f"""WITH RECURSIVE {_SAVED_POLICY_CTES}, {value_sweep_ctes("valued", "followed", 100)}
SELECT state_id, state_value, max_change < 1e-5 AS converged FROM valued_last"""

POLICY_REGRET_SQL = f"""
WITH RECURSIVE {_SAVED_POLICY_CTES}, {value_sweep_ctes("optimal", "model", 1000)}, {value_sweep_ctes("valued", "followed", 1000)}
SELECT state_id, o.state_value AS optimal_value, v.state_value AS policy_value, optimal_value - policy_value AS regret
FROM optimal_last o JOIN valued_last v USING (state_id)"""
