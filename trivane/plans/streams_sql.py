"""DuckDB SQL for the final results of the streaming jobs, where they differ from those of a batch query."""

from trivane.plans.experience_sql import FRAMES_CTE
from trivane.plans.loans_sql import (
    MONTHLY_INTEREST_RATE_SQL,
    TOTAL_ORIGINATION_SQL,
    UPDATED_LOANS_CTES,
)
from trivane.plans.matrix_sql import DISTRICTS

ORIGINATION_WITH_RATE_SQL = f"""
SELECT start_month, amount, loans, weighted_rate
FROM ({TOTAL_ORIGINATION_SQL}) JOIN ({MONTHLY_INTEREST_RATE_SQL}) USING (start_month)"""

CURRENT_LOAN_STATUS_SQL = f"""{UPDATED_LOANS_CTES}
SELECT loan_id, client_uuid, balance::DECIMAL(20,2) AS balance, account_status, update_id
FROM updated SEMI JOIN clients USING (client_uuid)"""

PAIRWISE_CORRELATION_SQL = f"""{DISTRICTS},
pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b,
           if(b.reading IS NULL, NULL, a.reading) AS x, if(a.reading IS NULL, NULL, b.reading) AS y
    FROM cells a JOIN cells b USING (district_name) WHERE a.variable < b.variable)
SELECT variable_a, variable_b, count(x) AS rows_used, covar_samp(x, y) AS covariance,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ALL"""

EPISODE_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY episode_id ORDER BY logged_at) > INTERVAL 30 MINUTE
              AS after_pause
    FROM (SELECT DISTINCT * FROM agent_steps)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY episode_id ORDER BY logged_at) AS session_no
    FROM paused),
sessions AS (
    SELECT *, min(logged_at) OVER own AS session_start, max(logged_at) OVER own AS session_end,
           min(step_id) FILTER (done) OVER own AS last_step_id
    FROM numbered WINDOW own AS (PARTITION BY episode_id, session_no))
SELECT episode_id, session_start, session_end, count(*) AS step_total, coalesce(sum(reward), 0) AS score,
       bool_or(done) AS finished, count(*) > 475 AS at_goal
FROM sessions WHERE last_step_id IS NULL OR step_id <= last_step_id GROUP BY ALL"""

REPLAY_BUFFER_STATUS_SQL = f"""WITH {FRAMES_CTE}
SELECT run_id, max(frame_no) AS newest_frame, min(frame_no) AS oldest_frame, count(*) AS buffer_frames,
       count(*) FILTER (outcome.done) AS episodes_ended, max(outcome.step_count) AS best_steps,
       count(*) > 5000 AS warmed_up, coalesce(max(outcome.step_count) > 475, false) AS at_goal
FROM (SELECT * FROM frames QUALIFY frame_no > max(frame_no) OVER (PARTITION BY run_id) - 100000) GROUP BY run_id"""
