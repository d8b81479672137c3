"""Check that each query with reference SQL returns the same columns, types and rows as DuckDB."""

import pytest

from tests.compare import assert_matches_sql
from trivane.plans import (
    decisions,
    decisions_sql,
    experience,
    experience_sql,
    loans,
    loans_sql,
    matrix,
    matrix_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    loans.client_dimension_clean: loans_sql.CLEAN_CLIENTS_SQL,
    loans.loan_terms: loans_sql.LOAN_TERMS_SQL,
    loans.enrich_loans: loans_sql.ENRICHED_LOANS_SQL,
    loans.loan_input_checks: loans_sql.LOAN_INPUT_CHECKS_SQL,
    loans.portfolio_dashboard_refresh: loans_sql.DASHBOARD_FIGURES_SQL,
    loans.portfolio_report: loans_sql.INDUSTRY_STATUS_FIGURES_SQL,
    loans.total_origination: loans_sql.TOTAL_ORIGINATION_SQL,
    loans.origination_per_client: loans_sql.ORIGINATION_PER_CLIENT_SQL,
    loans.monthly_interest_rate: loans_sql.MONTHLY_INTEREST_RATE_SQL,
    loans.monthly_duration: loans_sql.MONTHLY_DURATION_SQL,
    loans.new_vs_existing: loans_sql.NEW_VS_EXISTING_SQL,
    loans.clients_by_reschedules: loans_sql.CLIENTS_BY_RESCHEDULES_SQL,
    loans.clients_by_segment: loans_sql.CLIENTS_BY_SEGMENT_SQL,
    loans.status_overall: loans_sql.STATUS_OVERALL_SQL,
    loans.status_by_segment: loans_sql.STATUS_BY_SEGMENT_SQL,
    loans.interest_rate_overall: loans_sql.INTEREST_RATE_OVERALL_SQL,
    loans.interest_rate_by_segment: loans_sql.INTEREST_RATE_BY_SEGMENT_SQL,
    loans.early_rule_impact: loans_sql.EARLY_RULE_IMPACT_SQL,
    loans.status_by_month_end: loans_sql.STATUS_BY_MONTH_END_SQL,
    loans.client_cohorts: loans_sql.CLIENT_COHORTS_SQL,
    loans.client_exposure: loans_sql.CLIENT_EXPOSURE_SQL,
    loans.loan_upsert: loans_sql.MERGED_LOANS_SQL,
    loans.origination_incremental_refresh: loans_sql.ORIGINATION_AFTER_UPDATES_SQL,
    loans.status_migration: loans_sql.STATUS_MIGRATION_SQL,
    matrix.indicator_pivot: matrix_sql.INDICATOR_PIVOT_SQL,
    matrix.panel_melt_years: matrix_sql.YEARLY_OBSERVATIONS_SQL,
    matrix.indicator_coverage: matrix_sql.INDICATOR_COVERAGE_SQL,
    matrix.matrix_csv_export: matrix_sql.FINITE_DISTRICTS_SQL,
    matrix.column_summary: matrix_sql.COLUMN_SUMMARY_SQL,
    matrix.column_moments: matrix_sql.COLUMN_MOMENTS_SQL,
    matrix.standardize: matrix_sql.STANDARDIZED_DISTRICTS_SQL,
    matrix.correlation_matrix: matrix_sql.CORRELATION_MATRIX_SQL,
    decisions.grid_states: decisions_sql.GRID_STATES_SQL,
    decisions.grid_transitions: decisions_sql.GRID_TRANSITIONS_SQL,
    decisions.transition_checks: decisions_sql.TRANSITION_CHECKS_SQL,
    decisions.q_values: decisions_sql.Q_VALUES_SQL,
    decisions.greedy_policy: decisions_sql.GREEDY_POLICY_SQL,
    decisions.value_iteration: decisions_sql.VALUE_ITERATION_SQL,
    decisions.iteration_trace: decisions_sql.ITERATION_TRACE_SQL,
    decisions.policy_evaluation: decisions_sql.POLICY_EVALUATION_SQL,
    decisions.policy_improvement: decisions_sql.POLICY_IMPROVEMENT_SQL,
    decisions.policy_regret: decisions_sql.POLICY_REGRET_SQL,
    experience.step_counter: experience_sql.STEP_COUNTER_SQL,
    experience.episode_returns: experience_sql.EPISODE_RETURNS_SQL,
    experience.estimate_transitions: experience_sql.ESTIMATED_TRANSITIONS_SQL,
    experience.model_log_mismatch: experience_sql.MODEL_LOG_MISMATCH_SQL,
    experience.plan_from_logs: experience_sql.PLAN_FROM_LOGS_SQL,
    experience.td_errors: experience_sql.TD_ERRORS_SQL,
    experience.fitted_q_iteration: experience_sql.FITTED_Q_SQL,
    experience.q_checkpoint_update: experience_sql.UPDATED_CHECKPOINT_SQL,
    experience.exploration_probabilities: experience_sql.EXPLORATION_PROBABILITIES_SQL,
    experience.frame_log_checks: experience_sql.FRAME_LOG_CHECKS_SQL,
    experience.training_progress: experience_sql.TRAINING_PROGRESS_SQL,
    experience.network_action_scoring: experience_sql.NETWORK_ACTION_SCORES_SQL,
    experience.network_td_loss: experience_sql.NETWORK_TD_LOSS_SQL,
    streams.stream_origination: streams_sql.ORIGINATION_WITH_RATE_SQL,
    streams.stream_new_clients: loans_sql.NEW_VS_EXISTING_SQL,
    streams.stream_loan_status: streams_sql.CURRENT_LOAN_STATUS_SQL,
    streams.stream_correlation: streams_sql.PAIRWISE_CORRELATION_SQL,
    streams.stream_episode_monitor: streams_sql.EPISODE_SESSIONS_SQL,
    streams.stream_transition_model: experience_sql.ESTIMATED_TRANSITIONS_SQL,
    streams.stream_replay_buffer: streams_sql.REPLAY_BUFFER_STATUS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
