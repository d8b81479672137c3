import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, connect
from trivane.jobs import loans as jobs
from trivane.operators.loans import book, dashboard, reports, risk, sketches, updates
from trivane.operators.loans.portfolio import Portfolio
from trivane.plans import loans as plans
from trivane.plans.loans_sql import LOANS_CTES
from trivane.sources.store import StoredTable, read_published_table

JANUARY = dt.date(2019, 1, 1)
MAY = dt.date(2020, 5, 1)


def make_loan_row(
    loan_id,
    client,
    start,
    due,
    paid=None,
    deleted=None,
    owed=(500, 5),
    repaid=(None, None),
    rescheduled=0,
):
    amounts = [
        None if amount is None else Decimal(amount) for amount in (*owed, *repaid)
    ]
    return loan_id, client, start, due, due, paid, deleted, *amounts, rescheduled


def update(update_id, day, row):
    return update_id, dt.datetime(2020, 6, day), *row


# Synthetic portfolio with one loan for each branch of the status rules.
LOAN_ROWS = [
    make_loan_row(
        1,
        "a",
        "2019-01-01",
        "2020-01-01",
        "2020-01-01",
        owed=(1000, 100),
        repaid=(1000, 100),
    ),
    make_loan_row(
        2,
        "a",
        "2019-01-15",
        "2019-03-29",
        "2019-04-01",
        owed=(3000, 120),
        repaid=(3000, 120),
        rescheduled=2,
    ),
    make_loan_row(
        3, "b", "2019-01-20", "2019-01-20", owed=(1000, 10), rescheduled=None
    ),
    make_loan_row(
        4, "b", "2020-05-01", "2020-05-23", "2020-05-20", "2020-05-21", repaid=(500, 5)
    ),
    make_loan_row(5, "a", "2020-05-01", "2020-06-30", "2020-05-10", repaid=(500, 5)),
    make_loan_row(6, "c", "2020-05-01", "2020-06-30", "2020-05-10", repaid=(510, 5)),
    make_loan_row(7, "c", "2020-05-01", "2020-06-30"),
    make_loan_row(8, "c", "2020-05-01", "2020-05-10", "2020-05-11", owed=(500, None)),
    make_loan_row(9, "z", "2020-05-01", "2020-06-30"),
    make_loan_row(10, "NA", "2020-05-01", "2020-06-30"),
]
CLIENT_ROWS = [
    ("a", "Corporation", "1-10", "Retail"),
    ("b", "", None, "NA"),
    ("c", None, "31-40", "retail"),
    ("NA", "Corporation", "21-30", "Retail"),
]
CSV_HEADER = (
    "loan_id,client_uuid,start_date,original_due_date,current_due_date,paid_date,deleted_date,"
    "current_principal,current_interest,paid_principal,paid_interest,times_rescheduled\n"
)
# Synthetic CSV records: a valid loan, one with two malformed dates, and one with no matching client.
CSV_LINES = (
    "1,a,2019-01-01,2020-01-01,2020-01-01,NA,,9999999999999999.99,0.01,NA,,0\n"
    "2,a,2019-02-30,2020-01-01,2020-01-01,pending,NA,10.00,1.00,,,NA\n"
    "3, a,2019-01-01,2020-01-01,2020-01-01,,,10.00,1.00,,,0\n"
)


@pytest.fixture(scope="module")
def exports(frame):
    return frame("fact_repayment", LOAN_ROWS), frame("dim_client", CLIENT_ROWS)


@pytest.fixture(scope="module")
def portfolio(exports):
    return Portfolio.from_exports(*exports)


@pytest.mark.parametrize(
    ("rule", "statuses"),
    [
        (
            "literal",
            ["On time", "Late", "Late", "Late", "Early", "On time", "On time", "Early"],
        ),
        (
            "intended",
            ["On time", "Late", "Late", "Late", "Early", "Early", "On time", "On time"],
        ),
    ],
)
def test_account_status(exports, rule, statuses):
    enriched_df = book.enrich_loans(
        book.parse_dates(exports[0]), exports[1], early_rule=rule
    )
    assert_same_rows(
        enriched_df.select("loan_id", "account_status"), enumerate(statuses, 1)
    )


def test_unknown_rules_and_dimensions_are_rejected(exports, portfolio):
    with pytest.raises(ValueError, match="early_rule"):
        Portfolio.from_exports(*exports, early_rule="lenient")
    with pytest.raises(ValueError, match="colour"):
        reports.status_by_segment(portfolio, ["colour"])
    with pytest.raises(ValueError, match="times_rescheduled"):
        reports.clients_by_segment(portfolio, ["times_rescheduled"])


def test_missing_dates_are_not_flagged_as_malformed(frame):
    rows = [
        make_loan_row(1, "a", "", "NA", None, "2020-02-29"),
        make_loan_row(2, "a", "na", "2020-01-01", "2019-02-29", " "),
    ]
    checked_df = book.parse_and_check_dates(frame("fact_repayment", rows))
    assert_same_rows(
        checked_df.select("loan_id", "bad_fields"),
        [(1, None), (2, "start_date,paid_date,deleted_date")],
    )


def test_clients_are_cleaned(exports):
    expected = [
        ("a", "Corporation", "1 - 10", 1, "Retail"),
        ("b", "NA", "NA", 6, None),
        ("c", "NA", None, None, "retail"),
        ("NA", "Corporation", "10 - 49", 2, "Retail"),
    ]
    assert_same_rows(book.clean_clients(exports[1]), expected)


def test_monthly_sales_metrics(portfolio):
    january_df = reports.monthly_sales(portfolio).filter(
        F.col("start_month") == JANUARY
    )
    assert_same_rows(
        january_df,
        [(JANUARY, Decimal(5000), 3, 2, 2500.0, 1.5, 10.0, 14.0, 146.0, 116.8)],
    )


def test_new_and_returning_clients(portfolio):
    expected = [
        (JANUARY, "New", 2, 100.0),
        (JANUARY, "Existing", 0, 0.0),
        (MAY, "New", 1, 100 / 3),
        (MAY, "Existing", 2, 200 / 3),
    ]
    assert_same_rows(reports.new_vs_existing(portfolio), expected)


def test_clients_are_bucketed_by_max_reschedule_count(portfolio):
    assert_same_rows(
        reports.clients_by_reschedules(portfolio),
        [(JANUARY, 2, 1, 100.0), (MAY, 0, 3, 100.0)],
    )


def test_month_with_only_unknown_sizes_includes_all_size_levels(frame, exports):
    unknown_size_portfolio = Portfolio.from_exports(
        frame("fact_repayment", [LOAN_ROWS[6]]), exports[1]
    )
    expected = [("company_size", MAY, level, 0, None) for level in book.SIZE_LEVELS]
    assert_same_rows(
        reports.clients_by_segment(unknown_size_portfolio, ["company_size"]), expected
    )


def test_empty_portfolio_has_null_rates(frame, exports):
    empty_portfolio = Portfolio.from_exports(frame("fact_repayment", []), exports[1])
    assert_same_rows(reports.interest_rate_overall(empty_portfolio), [(0, None, None)])
    expected = [
        ("company_size", level, None, None, rank)
        for rank, level in enumerate(sorted(book.SIZE_LEVELS), 1)
    ]
    assert_same_rows(reports.interest_rate_by_segment(empty_portfolio), expected)


def test_duplicate_join_keys_multiply_totals_without_row_explosion(spark, frame):
    def replicate_rows(df):
        return df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
        ).drop("copy")

    skewed_dfs = replicate_rows(frame("fact_repayment", LOAN_ROWS[:1])), replicate_rows(
        frame("dim_client", CLIENT_ROWS[:1])
    )
    assert_same_rows(
        reports.total_origination(Portfolio.from_exports(*skewed_dfs)),
        [(JANUARY, Decimal(10**13), 10**10)],
    )


def test_month_end_status_tracks_loan_lifecycle(frame, exports):
    late_loan = make_loan_row(
        1, "a", "2018-06-10", "2019-02-28", "2019-04-01", "2019-06-30", repaid=(500, 5)
    )
    prepaid_loan = make_loan_row(
        2, "a", "2019-03-31", "2019-06-01", "2019-04-30", "2019-07-01", repaid=(500, 5)
    )
    loans_df = frame(
        "fact_repayment",
        [late_loan, prepaid_loan, make_loan_row(3, "a", "soon", "2019-02-28")],
    )
    history_df = risk.status_by_month_end(
        loans_df, exports[1], JANUARY, dt.date(2019, 7, 1)
    )
    expected = [
        (1, "On time", 1),
        (2, "Late", 1),
        (3, "Late", 1),
        (3, "On time", 1),
        (4, "Late", 1),
        (4, "Early", 1),
    ]
    expected += [
        (5, "Late", 1),
        (5, "Early", 1),
        (6, "Late", 1),
        (6, "On time", 1),
        (7, "Late", 2),
    ]
    assert_same_rows(
        history_df.select(F.month("as_of"), "account_status", "loans"), expected
    )


def test_status_migration_treats_unmatched_loans_as_absent(frame, exports):
    update_rows = [
        update(1, 1, make_loan_row(7, "z", "2020-05-01", "2020-06-30")),
        update(2, 1, make_loan_row(9, "a", "2020-05-01", "2020-06-01")),
        update(3, 1, make_loan_row(11, None, "2020-06-01", "2020-06-30")),
    ]
    snapshot_df = frame("fact_repayment", [LOAN_ROWS[6], LOAN_ROWS[6], LOAN_ROWS[8]])
    dates = book.EXPORT_DATE, plans.UPDATES_END
    migration_df = updates.status_migration(
        snapshot_df, frame("repayment_updates", update_rows), exports[1], *dates
    )
    assert_same_rows(
        migration_df, [("On time", "Absent", 1, 100.0), ("Absent", "Late", 1, 100.0)]
    )


def test_dashboard_supports_48_requests_and_rejects_others(spark, portfolio, output):
    assert len(set(dashboard.REQUESTS)) == 48
    with pytest.raises(ValueError, match="no 'overall'"):
        dashboard.portfolio_report(portfolio, "sales", "overall", "amount")
    with pytest.raises(ValueError, match="no 'amount'"):
        jobs.serve_request(spark, output, "interest", "overall", "amount")


def test_each_report_matches_its_dashboard_rows(portfolio):
    dashboard_rows = dashboard.dashboard_figures(portfolio).collect()
    for request in dashboard.REQUESTS:
        expected = [row for row in dashboard_rows if row[:3] == request]
        assert expected
        assert_same_rows(dashboard.portfolio_report(portfolio, *request), expected)


def test_status_and_risk_reports_match_hand_computed_values(portfolio):
    status_mix = [("Early", 1000, 2), ("On time", 2000, 3), ("Late", 4500, 3)]
    assert_same_rows(
        reports.status_overall(portfolio),
        [(*row, row[1] / 75, row[2] / 0.08) for row in status_mix],
    )
    rule_impact = [
        ("Early", "Early", 1, 500),
        ("Early", "On time", 1, 500),
        ("Late", "Late", 3, 4500),
        ("On time", "Early", 1, 500),
        ("On time", "On time", 2, 1500),
    ]
    assert_same_rows(risk.early_rule_impact(portfolio), rule_impact)
    cohorts = [
        (JANUARY, JANUARY, 2, 5000, 100.0),
        (JANUARY, MAY, 2, 1000, 100.0),
        (MAY, MAY, 1, 1500, 100.0),
    ]
    assert_same_rows(risk.client_cohorts(portfolio), cohorts)
    assert_same_rows(
        risk.client_exposure(portfolio),
        [("b", 2, 1515, 1, 75.0, 75.0), ("c", 1, 505, 2, 25.0, 100.0)],
    )


def test_published_dashboard_serves_requests_after_interrupted_refresh(
    spark, exports, portfolio, output, commits
):
    dashboard_df = jobs.refresh_dashboard(*exports, output)
    assert_same_rows(
        dashboard_df.select(*dashboard.Request._fields).distinct(), dashboard.REQUESTS
    )
    commits.stop_at("figures")
    with pytest.raises(InterruptedError):
        jobs.refresh_dashboard(exports[0].limit(0), exports[1], output)
    for request in [
        ("sales", "monthly_duration", "weighted_days"),
        ("clients", "company_size", "client_pct"),
        ("status", "times_rescheduled", "loans_pct"),
        ("interest", "company_size", "standard_rate"),
    ]:
        served_rows = jobs.serve_request(spark, output, *request).collect()
        assert_same_rows(served_rows, dashboard.portfolio_report(portfolio, *request))
    assert [row.segment for row in served_rows[:2]] == ["NA", "1 - 10"]
    assert {row.figure for row in served_rows[2:]} == {None}


def test_failing_rows_are_published_with_check_names(spark, frame, exports, output):
    rows = [
        LOAN_ROWS[0],
        LOAN_ROWS[7],
        LOAN_ROWS[7],
        make_loan_row(11, None, "soon", "NA", owed=(0, 1)),
    ]
    summary_df = jobs.check_loan_inputs(
        frame("fact_repayment", rows), exports[1], output
    )
    assert {row.check_name: row.failed_rows for row in summary_df.collect()}[
        "repeated_client"
    ] == 0
    expected = [
        (8, "2020-05-01", name)
        for name in ("repeated_loan", "unknown_size", "missing_amount")
    ] * 2
    expected += [
        (11, "soon", name)
        for name in ("no_client", "unreadable_date", "no_term", "nonpositive_principal")
    ]
    failing_df = read_published_table(spark, f"{output}/failing_loans")
    assert_same_rows(failing_df.select("loan_id", "start_date", "check_name"), expected)


def test_ingest_quarantines_malformed_dates_with_raw_text(spark, tmp_path, output):
    (tmp_path / "loans.csv").write_text(CSV_HEADER + CSV_LINES)
    for _ in range(2):
        jobs.ingest_repayments(spark, str(tmp_path / "loans.csv"), output)
    table = StoredTable(spark, f"{output}/repayments")
    accepted_df = table.read(["accepted"]).select(
        "loan_id", "client_uuid", "current_principal", "original_text"
    )
    assert_same_rows(
        accepted_df,
        [
            (1, "a", Decimal("9999999999999999.99"), None),
            (3, " a", Decimal("10.00"), None),
        ],
    )
    (bad_row,) = table.read(["quarantined"]).collect()
    assert (bad_row.bad_fields, bad_row.start_date, bad_row.times_rescheduled) == (
        "start_date,paid_date",
        None,
        None,
    )
    assert (
        ",".join(field or "" for field in bad_row.original_text)
        == CSV_LINES.splitlines()[1]
    )


def test_loan_book_reports_malformed_and_unmatched_rows(spark, tmp_path, output):
    loans_csv = tmp_path / "loans.csv"
    clients_csv = tmp_path / "clients.csv"
    loans_csv.write_text(CSV_HEADER + CSV_LINES)
    clients_csv.write_text(
        'client_uuid,company_type,company_size,industry\na,,1-10,"Food,\nDrink"\na,NA,NA,NA\n'
    )
    jobs.build_loan_book(spark, str(loans_csv), str(clients_csv), output)
    rebuilt_df = jobs.build_loan_book(
        spark, str(loans_csv), str(clients_csv), output, as_of=dt.date(2019, 6, 1)
    )
    expected = [
        (loan_id, industry, "On time")
        for loan_id in (1, 2)
        for industry in ("Food,\nDrink", None)
    ]
    assert_same_rows(
        rebuilt_df.select("loan_id", "industry", "account_status"), expected
    )
    assert_same_rows(
        rebuilt_df.select("loan_id", "bad_fields").dropna(),
        [(2, "start_date,paid_date")] * 2,
    )
    expected_metadata = {
        "as_of": "2019-06-01",
        "rows_with_unreadable_dates": 2,
        "rows_without_client": 1,
    }
    assert StoredTable(spark, f"{output}/loan_book").notes == expected_metadata
    assert_same_rows(
        read_published_table(spark, f"{output}/loans_without_client").select(
            "loan_id", "client_uuid"
        ),
        [(3, " a")],
    )

    clients_csv.write_text("client_uuid,company_type,industry\na,,Food\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.build_loan_book(spark, str(loans_csv), str(clients_csv), output)
    assert read_published_table(spark, f"{output}/loan_book").count() == 4


def test_upsert_is_order_independent_and_recovers_from_interruption(
    spark, frame, output, commits
):
    newer_batch = [
        update(5, 9, make_loan_row(1, None, "soon", "2020-01-01")),
        update(4, 9, make_loan_row(1, "b", "2019-01-01", "2020-01-01")),
        update(6, 2, make_loan_row(20, "a", "2020-06-02", "2020-07-01")),
    ]
    older_batch = [update(7, 1, make_loan_row(1, "c", "2019-01-01", "2020-01-01"))]
    jobs.store_export(frame("fact_repayment", [*LOAN_ROWS[:2], LOAN_ROWS[1]]), output)
    commits.stop_at("loans")
    with pytest.raises(InterruptedError):
        jobs.merge_updates(frame("repayment_updates", newer_batch), output)
    assert_same_rows(
        read_published_table(spark, f"{output}/loans").select("loan_id", "client_uuid"),
        [(1, "a"), (2, "a")],
    )
    for batch in (newer_batch, older_batch, newer_batch):
        merged_df = jobs.merge_updates(frame("repayment_updates", batch), output)
        expected = [
            (1, None, 5, "updated"),
            (2, "a", None, "kept"),
            (20, "a", 6, "inserted"),
        ]
        assert_same_rows(
            merged_df.select("loan_id", "client_uuid", "update_id", "change_kind"),
            expected,
        )


def test_origination_refresh_applies_updates_exactly_once(
    frame, exports, output, commits
):
    jobs.store_export(frame("fact_repayment", [LOAN_ROWS[0], LOAN_ROWS[4]]), output)
    update_df = frame(
        "repayment_updates",
        [
            update(
                1, 1, make_loan_row(1, "a", "2020-05-02", "2020-07-01", owed=(900, 9))
            )
        ],
    )
    refreshed_df = jobs.refresh_origination(update_df, exports[1], output)
    assert_same_rows(refreshed_df, [(JANUARY, 0, 0, -1000, -1), (MAY, 1400, 2, 900, 1)])
    assert_same_rows(
        jobs.refresh_origination(update_df, exports[1], output),
        [(JANUARY, 0, 0, 0, 0), (MAY, 1400, 2, 0, 0)],
    )

    insert_df = frame(
        "repayment_updates",
        [update(2, 2, make_loan_row(30, "b", "2020-05-30", "2020-07-01"))],
    )
    commits.stop_at("origination")
    with pytest.raises(InterruptedError):
        jobs.refresh_origination(insert_df, exports[1], output)
    assert_same_rows(
        jobs.refresh_origination(insert_df, exports[1], output), [(MAY, 1900, 3, 0, 0)]
    )


def test_client_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_sql = f"""{LOANS_CTES} SELECT period, count(*), count(DISTINCT client_uuid) FROM (
        SELECT client_uuid, unnest([strftime(start_date, '%Y-%m'), strftime(start_date, '%Y'), 'all']) AS period
        FROM dated) GROUP BY ALL"""
    assert_same_rows(
        plans.approx_active_clients(spark, data_dir),
        connect(data_dir).sql(exact_sql).fetchall(),
    )


def test_client_sketches_have_bounded_size_and_ignore_duplicates(spark):
    clients_df = spark.range(60_000).selectExpr("string(id) AS client_uuid", "id")
    loans_df = clients_df.selectExpr(
        "client_uuid", "make_date(2019, 1 + id % 2, 1) AS start_month", "1 AS loans"
    )
    estimates = set()
    for input_df in (loans_df, loans_df.union(loans_df).repartition(5)):
        sketches_df = sketches.monthly_client_sketches(Portfolio(input_df, clients_df))
        estimates.add(
            sketches.active_clients(sketches_df)
            .filter("period = 'all'")
            .first()
            .client_estimate
        )
    assert sketches_df.agg(F.max(F.length("clients"))).first()[0] < 132_000
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(60_000, rel=0.05)


def test_rate_quartiles_are_within_rank_error(spark, data_dir):
    has_rate = "industry IS NOT NULL AND current_interest IS NOT NULL AND principal > 0 AND term > 0"
    relation = connect(data_dir).sql(
        f"{LOANS_CTES} SELECT industry, list(rate) FROM book WHERE {has_rate} GROUP BY industry"
    )
    industry_rates = dict(relation.fetchall())
    actual = plans.approx_rate_quantiles(spark, data_dir).collect()
    assert {row.industry: row.loans for row in actual} == {
        industry: len(rates) for industry, rates in industry_rates.items()
    }
    for row in actual:
        rates = np.array(industry_rates[row.industry])
        for name, probability in sketches.QUARTILES.items():
            assert (rates < row[name] * (1 - 1e-9)).sum() <= (
                probability + 0.003
            ) * len(rates) + 1
            assert (rates <= row[name] * (1 + 1e-9)).sum() >= (
                probability - 0.003
            ) * len(rates) - 1


def test_rate_quartiles_are_weighted_by_duplicate_client_rows(frame):
    loans = [
        make_loan_row(n, client, "2019-01-01", "2020-01-01", owed=(100, n))
        for n, client in enumerate("abbb", 1)
    ]
    clients = [("a", None, None, "Retail")] * 7 + [("b", None, None, "Retail")]
    portfolio_with_duplicates = Portfolio.from_exports(
        frame("fact_repayment", loans), frame("dim_client", clients)
    )
    assert_same_rows(
        sketches.rate_quartiles(portfolio_with_duplicates),
        [("Retail", 10, 1.0, 1.0, 2.0)],
    )
