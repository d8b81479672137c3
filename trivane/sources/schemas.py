"""Declared schemas of the input tables, as DDL."""

_LOAN_FIELDS = """
    loan_id bigint, client_uuid string,
    start_date string, original_due_date string, current_due_date string,
    paid_date string, deleted_date string,
    current_principal decimal(18,2), current_interest decimal(18,2),
    paid_principal decimal(18,2), paid_interest decimal(18,2),
    times_rescheduled int"""

SCHEMAS = {
    "dim_client": "client_uuid string, company_type string, company_size string, industry string",
    "fact_repayment": _LOAN_FIELDS,
    "repayment_updates": f"update_id bigint, changed_at timestamp_ntz, {_LOAN_FIELDS}",
    "country_meta": "country_code string, region string, special_notes string",
    "indicator_panel": """
        country_name string, country_code string, indicator_name string, indicator_code string,
        y2016 double, y2017 double, y2018 double, y2019 double, y2020 double""",
    "district_matrix": """
        district_name string, access double, gdp double, merchandise double, prevalence double,
        school double, secure double, statistical double, vulnerable double, women double""",
    "embeddings": "vec_id bigint, embedding array<float>",
    "grid_cells": """
        edit_id bigint, grid_id bigint, x int, y int, blocked boolean, reward double, exit_reward double""",
    "grid_starts": "grid_id bigint, x int, y int",
    "grid_walks": """
        step_id bigint, grid_id bigint, episode_id bigint, x int, y int, action_no int,
        reward double, next_x int, next_y int, done boolean""",
    "cell_values": "grid_id bigint, x int, y int, state_value double",
    "cell_policy": "grid_id bigint, x int, y int, action_no int, share double",
    "mdp_transitions": """
        state_id bigint, action_no int, next_state_id bigint, prob double, reward double, done boolean""",
    "agent_steps": """
        step_id bigint, logged_at timestamp_ntz, episode_id bigint, state_id bigint, action_no int,
        reward double, next_state_id bigint, done boolean""",
    "q_checkpoint": "state_id bigint, action_no int, q_online double, q_target double",
    "state_values": "state_id bigint, state_value double",
    "pole_frames": """
        run_id bigint, frame_no bigint, episode_id bigint, logged_at timestamp_ntz,
        observation array<float>, action_no int,
        outcome struct<observation: array<float>, reward: double, done: boolean, step_count: int>""",
    "q_network": "network string, layer_no int, unit_no int, bias double, weights array<double>",
}
