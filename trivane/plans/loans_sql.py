"""The loan-portfolio queries in DuckDB SQL, built on the row-level join of loans and clients."""


def _parse_date_sql(name: str) -> str:
    is_valid = f"regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {name} >= '0001'"
    return f"CASE WHEN {is_valid} THEN try_cast({name} AS DATE) END"


_DATE_COLUMNS = (
    "start_date",
    "original_due_date",
    "current_due_date",
    "paid_date",
    "deleted_date",
)

PARSED_DATES = ", ".join(f"{_parse_date_sql(name)} AS {name}" for name in _DATE_COLUMNS)

BAD_FIELDS = "nullif(concat_ws(',', {}), '')".format(
    ", ".join(
        f"CASE WHEN {name} NOT IN ('', 'NA') AND {_parse_date_sql(name)} IS NULL THEN '{name}' END"
        for name in _DATE_COLUMNS
    )
)


def assess_loans_sql(source_table: str, as_of: str) -> str:
    """Build a subquery that adds balance, status, month, term and rate to the loans in ``source_table``."""
    return f"""(
    SELECT *,
           CASE WHEN balance IS NULL OR (balance = 0 AND NOT is_due) THEN 'Early'
                WHEN is_due AND (balance > 0 OR is_late) THEN 'Late' ELSE 'On time' END AS account_status,
           coalesce(36500 * current_interest::DOUBLE / nullif(current_principal::DOUBLE * term, 0), 0) AS rate
    FROM (SELECT *, outstanding_principal + outstanding_interest AS balance FROM (
        SELECT *,
               current_principal::DECIMAL(20,2) - if(deleted_date IS NULL, coalesce(paid_principal, 0), 0)
                   AS outstanding_principal,
               current_interest::DECIMAL(20,2) - if(deleted_date IS NULL, coalesce(paid_interest, 0), 0)
                   AS outstanding_interest,
               coalesce(current_due_date <= {as_of}, false) AS is_due,
               coalesce(current_due_date < paid_date, false) AS is_late,
               date_trunc('month', start_date)::DATE AS start_month,
               coalesce(current_principal, 0) AS principal,
               current_due_date - start_date AS term
        FROM {source_table})))"""


LOANS_CTES = f"""
WITH sizes(company_size, size_order) AS (
    VALUES ('1 - 10', 1), ('10 - 49', 2), ('50 - 99', 3), ('100 - 199', 4), ('more than 200', 5), ('NA', 6)),
clean_clients AS (
    SELECT client_uuid, coalesce(nullif(company_type, ''), 'NA') AS company_type, s.company_size, size_order,
           nullif(nullif(industry, ''), 'NA') AS industry
    FROM dim_client c LEFT JOIN sizes s ON s.company_size = CASE coalesce(c.company_size, '')
        WHEN '' THEN 'NA' WHEN '1-10' THEN '1 - 10' WHEN 'less than 10' THEN '1 - 10' WHEN '21-30' THEN '10 - 49'
        ELSE c.company_size END),
clients AS (SELECT * FROM clean_clients WHERE client_uuid NOT IN ('', 'NA')),
parsed AS (SELECT * REPLACE ({PARSED_DATES}) FROM fact_repayment),
book AS (SELECT * FROM {assess_loans_sql("parsed", "DATE '2020-05-23'")} JOIN clients USING (client_uuid)),
dated AS (SELECT * FROM book WHERE start_month IS NOT NULL),
segments AS (
    SELECT 'company_type' AS dimension, company_type AS segment, * FROM book
    UNION ALL SELECT 'industry', industry, * FROM book WHERE industry IS NOT NULL
    UNION ALL SELECT 'company_size', company_size, * FROM book WHERE company_size IS NOT NULL
    UNION ALL SELECT 'times_rescheduled', times_rescheduled::VARCHAR, * FROM book WHERE times_rescheduled IS NOT NULL)
"""

UPDATED_LOANS_CTES = f"""{LOANS_CTES},
winners AS (
    SELECT * FROM repayment_updates
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, update_id DESC) = 1),
merged AS (
    SELECT * EXCLUDE (update_id, changed_at), update_id,
           if(loan_id IN (SELECT loan_id FROM fact_repayment), 'updated', 'inserted') AS change_kind
    FROM winners
    UNION ALL
    SELECT DISTINCT *, NULL, 'kept' FROM fact_repayment WHERE loan_id NOT IN (SELECT loan_id FROM winners)),
merged_parsed AS (SELECT * REPLACE ({PARSED_DATES}) FROM merged),
updated AS (SELECT * FROM {assess_loans_sql("merged_parsed", "DATE '2020-06-22'")}),
exported AS (SELECT DISTINCT * FROM {assess_loans_sql("parsed", "DATE '2020-05-23'")})
"""

_AMOUNT_AGGREGATE = "coalesce(sum(principal), 0)::DECIMAL(38,2) AS amount"
_RATE_AGGREGATES = "avg(rate) AS standard_rate, sum(principal * rate) / nullif(sum(principal), 0) AS weighted_rate"

CLEAN_CLIENTS_SQL = f"{LOANS_CTES} SELECT * FROM clean_clients"

LOAN_TERMS_SQL = f"""{LOANS_CTES}
SELECT loan_id, (current_due_date - start_date)::INT AS duration_days, duration_days / 365 AS duration_years,
       if(duration_days = 0, 0, current_interest::DOUBLE / nullif(current_principal * duration_years, 0)) AS annual_rate
FROM parsed"""

ENRICHED_LOANS_SQL = f"""{LOANS_CTES}
SELECT client_uuid, loan_id, {", ".join(_DATE_COLUMNS)}, current_principal, current_interest,
       if(deleted_date IS NULL, coalesce(paid_principal, 0), 0) AS paid_principal,
       if(deleted_date IS NULL, coalesce(paid_interest, 0), 0) AS paid_interest, times_rescheduled, is_due, is_late,
       outstanding_principal::DECIMAL(20,2) AS outstanding_principal,
       outstanding_interest::DECIMAL(20,2) AS outstanding_interest, balance::DECIMAL(20,2) AS total_outstanding,
       account_status, start_month, company_type, company_size, size_order, industry
FROM book"""

LOAN_INPUT_CHECKS_SQL = f"""{LOANS_CTES},
described AS (
    SELECT *, count(*) OVER (PARTITION BY loan_id) AS copies, {BAD_FIELDS} AS bad_fields,
           {_parse_date_sql("current_due_date")} - {_parse_date_sql("start_date")} AS term,
           (SELECT count(*) FROM clients c WHERE c.client_uuid = f.client_uuid) AS matches,
           (SELECT count(*) FROM clients c WHERE c.client_uuid = f.client_uuid AND company_size IS NULL) AS unsized
    FROM fact_repayment f)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS failed_rows,
               coalesce(sum(current_principal), 0)::DECIMAL(38,2) AS amount FROM described WHERE {condition}"""
    for name, condition in {
        "repeated_loan": "copies > 1",
        "no_client": "matches = 0",
        "repeated_client": "matches > 1",
        "unknown_size": "unsized > 0",
        "unreadable_date": "bad_fields IS NOT NULL",
        "no_term": "term IS NULL OR term <= 0",
        "missing_amount": "current_principal IS NULL OR current_interest IS NULL",
        "nonpositive_principal": "current_principal <= 0",
    }.items()
)

TOTAL_ORIGINATION_SQL = f"{LOANS_CTES} SELECT start_month, {_AMOUNT_AGGREGATE}, count(*) AS loans FROM dated GROUP BY ALL"

ORIGINATION_PER_CLIENT_SQL = f"""{LOANS_CTES}
SELECT start_month, count(*) AS client_count, avg(amount::DOUBLE) AS mean_amount, avg(loans) AS mean_loans
FROM (SELECT start_month, client_uuid, {_AMOUNT_AGGREGATE}, count(*) AS loans FROM dated GROUP BY ALL) GROUP BY ALL"""

MONTHLY_INTEREST_RATE_SQL = (
    f"{LOANS_CTES} SELECT start_month, {_RATE_AGGREGATES} FROM dated GROUP BY ALL"
)

MONTHLY_DURATION_SQL = f"""{LOANS_CTES}
SELECT start_month, avg(coalesce(term, 0)) AS standard_days,
       sum(principal::DOUBLE * coalesce(term, 0)) / nullif(sum(principal), 0) AS weighted_days
FROM dated GROUP BY ALL"""

NEW_VS_EXISTING_SQL = f"""{LOANS_CTES},
months AS (
    SELECT start_month, count(DISTINCT client_uuid) AS everyone,
           count(DISTINCT client_uuid) FILTER (start_month = first_month) AS newcomers
    FROM (SELECT *, min(start_month) OVER (PARTITION BY client_uuid) AS first_month FROM dated) GROUP BY ALL)
SELECT start_month, 'New' AS client_type, newcomers AS client_count, 100 * newcomers / everyone AS client_pct
FROM months
UNION ALL SELECT start_month, 'Existing', everyone - newcomers, 100 * (everyone - newcomers) / everyone FROM months"""

CLIENTS_BY_RESCHEDULES_SQL = f"""{LOANS_CTES}
SELECT start_month, bucket AS times_rescheduled, count(*) AS client_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY start_month) AS client_pct
FROM (SELECT start_month, client_uuid, max(times_rescheduled) AS bucket FROM dated GROUP BY ALL)
WHERE bucket IS NOT NULL GROUP BY start_month, bucket"""

CLIENTS_BY_SEGMENT_SQL = f"""{LOANS_CTES},
counts AS (
    SELECT dimension, start_month, segment, count(DISTINCT client_uuid) AS client_count
    FROM (SELECT dimension, start_month, segment, client_uuid FROM segments
          WHERE dimension <> 'times_rescheduled' AND start_month IS NOT NULL
          UNION ALL SELECT 'company_size', start_month, unnest((SELECT list(company_size) FROM sizes)), NULL
          FROM (SELECT DISTINCT start_month FROM dated))
    GROUP BY ALL)
SELECT *, 100 * client_count / nullif(sum(client_count) OVER (PARTITION BY dimension, start_month), 0) AS client_pct
FROM counts"""

STATUS_OVERALL_SQL = f"""{LOANS_CTES}
SELECT *, 100 * amount::DOUBLE / nullif(sum(amount) OVER (), 0) AS amount_pct,
       100 * loans / sum(loans) OVER () AS loans_pct
FROM (SELECT account_status, {_AMOUNT_AGGREGATE}, count(*) AS loans FROM book GROUP BY ALL)"""

STATUS_BY_SEGMENT_SQL = f"""{LOANS_CTES},
totals AS (
    SELECT dimension, segment, account_status, {_AMOUNT_AGGREGATE}, count(principal) AS loans
    FROM (SELECT dimension, segment, account_status, principal FROM segments
          UNION ALL SELECT 'company_size', unnest((SELECT list(company_size) FROM sizes)), account_status, NULL
          FROM (SELECT DISTINCT account_status FROM book))
    GROUP BY ALL)
SELECT *, 100 * amount::DOUBLE / nullif(sum(amount) OVER own, 0) AS amount_pct,
       100 * loans / nullif(sum(loans) OVER own, 0) AS loans_pct,
       (row_number() OVER (PARTITION BY dimension ORDER BY account_status, amount, segment))::INT AS sort_no
FROM totals WINDOW own AS (PARTITION BY dimension, segment)"""

INTEREST_RATE_OVERALL_SQL = (
    f"{LOANS_CTES} SELECT count(*) AS loans, {_RATE_AGGREGATES} FROM book"
)

INTEREST_RATE_BY_SEGMENT_SQL = f"""{LOANS_CTES},
rates AS (
    SELECT dimension, segment, {_RATE_AGGREGATES}
    FROM (SELECT dimension, segment, rate, principal FROM segments
          UNION ALL SELECT 'company_size', company_size, NULL, NULL FROM sizes)
    GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY round(weighted_rate, 6) NULLS LAST, segment))::INT
       AS sort_no
FROM rates"""


def _figures_sql(
    view: str,
    graph: str,
    report_sql: str,
    measures: str,
    month="NULL",
    segment="NULL",
    status="NULL",
) -> str:
    measure_names = measures.split()
    return f"""
    SELECT '{view}' AS view_name, {graph} AS graph, unnest({measure_names}) AS measure, {month}::DATE AS start_month,
           {segment}::VARCHAR AS segment, {status}::VARCHAR AS account_status,
           unnest([{", ".join(f"{name}::DOUBLE" for name in measure_names)}]) AS figure
    FROM ({report_sql})"""


_RATE_MEASURES = "standard_rate weighted_rate"
_CLIENT_MEASURES = "client_count client_pct"
_STATUS_MEASURES = "amount loans amount_pct loans_pct"

DASHBOARD_FIGURES_SQL = " UNION ALL ".join(
    [
        _figures_sql(
            "sales",
            "'total_origination'",
            TOTAL_ORIGINATION_SQL,
            "amount loans",
            "start_month",
        ),
        _figures_sql(
            "sales",
            "'origination_per_client'",
            ORIGINATION_PER_CLIENT_SQL,
            "mean_amount mean_loans",
            "start_month",
        ),
        _figures_sql(
            "sales",
            "'monthly_interest_rate'",
            MONTHLY_INTEREST_RATE_SQL,
            _RATE_MEASURES,
            "start_month",
        ),
        _figures_sql(
            "sales",
            "'monthly_duration'",
            MONTHLY_DURATION_SQL,
            "standard_days weighted_days",
            "start_month",
        ),
        _figures_sql(
            "clients",
            "dimension",
            CLIENTS_BY_SEGMENT_SQL,
            _CLIENT_MEASURES,
            "start_month",
            "segment",
        ),
        _figures_sql(
            "clients",
            "'times_rescheduled'",
            CLIENTS_BY_RESCHEDULES_SQL,
            _CLIENT_MEASURES,
            "start_month",
            "times_rescheduled",
        ),
        _figures_sql(
            "clients",
            "'new_vs_existing'",
            NEW_VS_EXISTING_SQL,
            _CLIENT_MEASURES,
            "start_month",
            "client_type",
        ),
        _figures_sql(
            "status",
            "'overall'",
            STATUS_OVERALL_SQL,
            _STATUS_MEASURES,
            status="account_status",
        ),
        _figures_sql(
            "status",
            "dimension",
            STATUS_BY_SEGMENT_SQL,
            _STATUS_MEASURES,
            segment="segment",
            status="account_status",
        ),
        _figures_sql(
            "interest", "'overall'", INTEREST_RATE_OVERALL_SQL, _RATE_MEASURES
        ),
        _figures_sql(
            "interest",
            "dimension",
            INTEREST_RATE_BY_SEGMENT_SQL,
            _RATE_MEASURES,
            segment="segment",
        ),
    ]
)

INDUSTRY_STATUS_FIGURES_SQL = f"""
SELECT * FROM ({DASHBOARD_FIGURES_SQL}) WHERE view_name = 'status' AND graph = 'industry' AND measure = 'amount_pct'
"""

EARLY_RULE_IMPACT_SQL = f"""{LOANS_CTES}
SELECT account_status,
       CASE WHEN NOT is_due AND balance <= 0 THEN 'Early' WHEN account_status = 'Late' THEN 'Late' ELSE 'On time' END
           AS intended_status,
       count(*) AS loans, {_AMOUNT_AGGREGATE}
FROM book GROUP BY ALL"""

STATUS_BY_MONTH_END_SQL = f"""{LOANS_CTES},
month_ends AS (
    SELECT last_day(first_day) AS as_of
    FROM generate_series(DATE '2017-01-01', DATE '2020-04-01', INTERVAL 1 MONTH) AS months(first_day)),
known AS (
    SELECT * REPLACE (
        if(deleted_date > as_of, NULL, deleted_date) AS deleted_date,
        if(paid_date > as_of, NULL, paid_date) AS paid_date,
        if(paid_date > as_of, NULL, paid_principal) AS paid_principal,
        if(paid_date > as_of, NULL, paid_interest) AS paid_interest)
    FROM parsed JOIN clients USING (client_uuid) JOIN month_ends ON start_date <= as_of)
SELECT as_of, account_status, count(*) AS loans, {_AMOUNT_AGGREGATE} FROM {assess_loans_sql("known", "as_of")} GROUP BY ALL"""

CLIENT_COHORTS_SQL = f"""{LOANS_CTES},
firsts AS (SELECT client_uuid, min(start_month) AS cohort_month FROM dated GROUP BY ALL),
cohorts AS (SELECT cohort_month, count(*) AS members FROM firsts GROUP BY ALL)
SELECT cohort_month, start_month, count(DISTINCT client_uuid) AS client_count, {_AMOUNT_AGGREGATE},
       100 * count(DISTINCT client_uuid) / max(members) AS retained_pct
FROM dated JOIN firsts USING (client_uuid) JOIN cohorts USING (cohort_month) GROUP BY ALL"""

CLIENT_EXPOSURE_SQL = f"""{LOANS_CTES}
SELECT *, row_number() OVER ranking AS rank_no, 100 * outstanding::DOUBLE / sum(outstanding) OVER () AS share_pct,
       100 * (sum(outstanding) OVER ranking)::DOUBLE / sum(outstanding) OVER () AS cumulative_pct
FROM (SELECT client_uuid, count(*) AS open_loans, sum(balance) AS outstanding FROM book WHERE balance > 0 GROUP BY ALL)
WINDOW ranking AS (ORDER BY outstanding DESC, client_uuid)"""

MERGED_LOANS_SQL = f"{UPDATED_LOANS_CTES} SELECT * FROM merged"

ORIGINATION_AFTER_UPDATES_SQL = f"""{UPDATED_LOANS_CTES},
sides AS (
    SELECT 1 AS later, start_month, principal FROM updated JOIN clients USING (client_uuid)
    UNION ALL SELECT 0, start_month, principal FROM exported JOIN clients USING (client_uuid))
SELECT start_month, sum(if(later = 1, principal, 0))::DECIMAL(38,2) AS amount, sum(later)::BIGINT AS loans,
       sum(if(later = 1, principal, -principal))::DECIMAL(38,2) AS amount_change,
       sum(2 * later - 1)::BIGINT AS loans_change
FROM sides WHERE start_month IS NOT NULL GROUP BY ALL"""

STATUS_MIGRATION_SQL = f"""{UPDATED_LOANS_CTES},
pairs AS (
    SELECT coalesce(o.account_status, 'Absent') AS old_status, coalesce(n.account_status, 'Absent') AS new_status,
           count(*) AS loans
    FROM (SELECT * FROM exported SEMI JOIN clients USING (client_uuid)) o
    FULL JOIN (SELECT * FROM updated SEMI JOIN clients USING (client_uuid)) n USING (loan_id)
    GROUP BY ALL)
SELECT *, 100 * loans / sum(loans) OVER (PARTITION BY old_status) AS loans_pct FROM pairs"""
