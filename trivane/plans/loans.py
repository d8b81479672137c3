"""Loan-portfolio queries over ``fact_repayment``, ``repayment_updates`` and ``dim_client``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trivane.jobs import loans as jobs
from trivane.operators.loans import book, dashboard, reports, risk, sketches, updates
from trivane.operators.loans.portfolio import Portfolio
from trivane.session import new_scratch_dir
from trivane.sources.tables import read_table

FIRST_MONTH_END = dt.date(2017, 1, 31)
LAST_MONTH_END = dt.date(2020, 4, 30)
UPDATES_END = book.EXPORT_DATE + dt.timedelta(days=30)


def read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fact_repayment"), read_table(
        spark, data_dir, "dim_client"
    )


def read_portfolio(spark: SparkSession, data_dir: str) -> Portfolio:
    return Portfolio.from_exports(*read_exports(spark, data_dir))


def client_dimension_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the client dimension by labelling missing types and recoding sizes to six ordered levels."""
    return book.clean_clients(read_table(spark, data_dir, "dim_client"))


def loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's duration and annual interest rate for pricing analysis."""
    return book.loan_terms(read_table(spark, data_dir, "fact_repayment"))


def enrich_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full loan book, with dates and amounts, directly from the source tables."""
    repayments, clients = read_exports(spark, data_dir)
    return book.enrich_loans(book.parse_dates(repayments), clients)


def loan_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total principal of rows that the reports would drop, duplicate or misinterpret."""
    return jobs.check_loan_inputs(
        *read_exports(spark, data_dir), new_scratch_dir(spark, "loan-checks")
    )


def portfolio_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the metrics for all 48 sales and risk dashboard requests."""
    return jobs.refresh_dashboard(
        *read_exports(spark, data_dir), new_scratch_dir(spark, "dashboard")
    )


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one dashboard request on demand: each industry's status distribution by amount, in chart order."""
    return dashboard.portfolio_report(
        read_portfolio(spark, data_dir), "status", "industry", "amount_pct"
    )


def total_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount and number of loans originated per month."""
    return reports.total_origination(read_portfolio(spark, data_dir))


def origination_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average origination amount and loan count per borrower for each month."""
    return reports.origination_per_client(read_portfolio(spark, data_dir))


def monthly_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple and principal-weighted average annual interest rate per origination month."""
    return reports.monthly_interest_rate(read_portfolio(spark, data_dir))


def monthly_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple and principal-weighted average loan duration per origination month."""
    return reports.monthly_duration(read_portfolio(spark, data_dir))


def new_vs_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-time and returning borrowers per month."""
    return reports.new_vs_existing(read_portfolio(spark, data_dir))


def clients_by_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrowers per month by the maximum reschedule count across their loans."""
    return reports.clients_by_reschedules(read_portfolio(spark, data_dir))


def clients_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct borrowers per month by company type, industry and company size."""
    return reports.clients_by_segment(read_portfolio(spark, data_dir))


def status_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report early, on-time and late loans with their shares of the portfolio."""
    return reports.status_overall(read_portfolio(spark, data_dir))


def status_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account status distribution within each company type, industry, size and reschedule count."""
    return reports.status_by_segment(read_portfolio(spark, data_dir))


def interest_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio-wide average annual interest rate."""
    return reports.interest_rate_overall(read_portfolio(spark, data_dir))


def interest_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average annual interest rate per segment, ordered by ascending rate."""
    return reports.interest_rate_by_segment(read_portfolio(spark, data_dir))


def early_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans whose status differs between the literal and intended early repayment rules."""
    return risk.early_rule_impact(read_portfolio(spark, data_dir))


def status_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the status report for each month end before the export date."""
    return risk.status_by_month_end(
        *read_exports(spark, data_dir), FIRST_MONTH_END, LAST_MONTH_END
    )


def client_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat borrower counts and loan amounts for each monthly cohort of new clients."""
    return risk.client_cohorts(read_portfolio(spark, data_dir))


def client_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by outstanding balance to show portfolio concentration."""
    return risk.client_exposure(read_portfolio(spark, data_dir))


def loan_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge payments, reschedules, deletions and new loans into the stored repayment table and return it."""
    output_dir = new_scratch_dir(spark, "loan-upsert")
    jobs.store_export(read_table(spark, data_dir, "fact_repayment"), output_dir)
    return jobs.merge_updates(
        read_table(spark, data_dir, "repayment_updates"), output_dir
    )


def origination_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored monthly origination report and return it with the resulting changes."""
    output_dir = new_scratch_dir(spark, "origination")
    repayments, clients = read_exports(spark, data_dir)
    jobs.store_export(repayments, output_dir)
    return jobs.refresh_origination(
        read_table(spark, data_dir, "repayment_updates"), clients, output_dir
    )


def status_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loan migration between account statuses in the 30 days after the export."""
    repayments, clients = read_exports(spark, data_dir)
    changes = read_table(spark, data_dir, "repayment_updates")
    return updates.status_migration(
        repayments, changes, clients, book.EXPORT_DATE, UPDATES_END
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrower counts per month, per year and overall from stored monthly sketches."""
    return jobs.summarise_active_clients(
        *read_exports(spark, data_dir), new_scratch_dir(spark, "active-clients")
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual interest rate quartiles per industry, since averages do not capture the spread."""
    return sketches.rate_quartiles(read_portfolio(spark, data_dir))
