"""Risk and retention analyses that supplement the dashboard reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trivane.functions.cleaning import null_as_false, percent, safe_divide
from trivane.functions.loans import LATE, account_status
from trivane.operators.loans.book import (
    assess_loans,
    count_client_listings,
    parse_dates,
)
from trivane.operators.loans.portfolio import (
    VOLUME_MEASURES,
    Portfolio,
    weight_by_listings,
    with_measures,
)
from trivane.operators.ordered import sorted_running_sums
from trivane.operators.relational import with_first_period, grouped_total, lookup_join

PROFILE_VARIABLES = (
    "loans",
    "mean_principal",
    "mean_days",
    "mean_reschedules",
    "late_share",
)

_STATUS_EVENTS = ("start", "current_due", "paid", "deleted")


def early_rule_impact(portfolio: Portfolio) -> DataFrame:
    """Return loan count and amount by the portfolio's account status and the status under the intended rule."""
    loans = portfolio.loans.withColumn("intended_status", account_status("intended"))
    return portfolio.with_loans(loans).totals(
        ["account_status", "intended_status"], ["loans", "amount"]
    )


def status_by_month_end(
    repayments: DataFrame, clients: DataFrame, from_date: dt.date, to_date: dt.date
) -> DataFrame:
    """Return month-end snapshots of the status report for the months of ``from_date`` through ``to_date``.

    A loan's status can only change in the months in which it starts, falls due, is paid or is
    deleted. It is assessed once per interval between those months, at most four times regardless of
    history length. The intervals are aggregated before being exploded into months.
    """
    first_month, last_month = (
        _month_number(F.lit(day)) for day in (from_date, to_date)
    )
    matched_loans = lookup_join(
        with_measures(parse_dates(repayments)),
        count_client_listings(clients),
        ["client_uuid"],
        "inner",
    )
    event_months = {
        f"{name}_month_no": _month_number(F.col(f"{name}_date"))
        for name in _STATUS_EVENTS
    }
    change_months = F.array_distinct(
        F.array(
            *[
                F.greatest(event, "start_month_no", first_month)
                for event in event_months
            ]
        )
    )
    candidate_ends = [
        F.when(F.col(event) > F.col("from_month"), F.col(event) - 1)
        for event in event_months
    ]
    intervals = (
        weight_by_listings(matched_loans, VOLUME_MEASURES)
        .withColumns(event_months)
        .withColumn(
            "from_month",
            F.explode(F.when(F.col("start_month_no").isNotNull(), change_months)),
        )
        .filter(F.col("from_month") <= last_month)
        .withColumns(
            {
                "to_month": F.least(*candidate_ends, last_month),
                "as_of": _month_end(F.col("from_month")),
            }
        )
    )
    assessed = assess_loans(
        _mask_events_after(intervals, F.col("as_of")), F.col("as_of")
    )
    monthly_df = (
        grouped_total(
            assessed, ["from_month", "to_month", "account_status"], VOLUME_MEASURES
        )
        .withColumn("month_no", F.explode(F.sequence("from_month", "to_month")))
        .withColumn("as_of", _month_end(F.col("month_no")))
    )
    return grouped_total(monthly_df, ["as_of", "account_status"], ["loans", "amount"])


def client_cohorts(portfolio: Portfolio) -> DataFrame:
    """Return monthly client count, amount and retention for each cohort, defined by the month of the first loan."""
    activity = with_first_period(
        portfolio.dated().per_client(["start_month"], ["amount"]),
        "client_uuid",
        "start_month",
    )
    cohort_activity = activity.withColumnRenamed("first_period", "cohort_month")
    cohorts = grouped_total(
        cohort_activity,
        ["cohort_month", "start_month"],
        ["amount"],
        count="client_count",
    )
    cohort_size = F.max("client_count").over(Window.partitionBy("cohort_month"))
    retained_pct = percent(F.col("client_count"), cohort_size).alias("retained_pct")
    return cohorts.select(
        "cohort_month", "start_month", "client_count", "amount", retained_pct
    )


def client_exposure(portfolio: Portfolio) -> DataFrame:
    """Rank clients with open loans by outstanding balance, with their cumulative share of the total."""
    balance = F.col("total_outstanding")
    open_loans = portfolio.loans.filter(balance > 0).withColumns(
        {"open_loans": F.col("loans"), "outstanding": balance}
    )
    client_balances = portfolio.with_loans(open_loans).per_client(
        [], ["open_loans", "outstanding"]
    )
    order_by = [F.desc("outstanding"), F.asc("client_uuid")]
    return sorted_running_sums(
        client_balances, [], order_by, rank_no=F.lit(1), owed=F.col("outstanding")
    ).select(
        "client_uuid",
        "open_loans",
        "outstanding",
        "rank_no",
        percent(F.col("outstanding"), F.col("owed_total")).alias("share_pct"),
        percent(F.col("owed"), F.col("owed_total")).alias("cumulative_pct"),
    )


def client_profiles(portfolio: Portfolio) -> DataFrame:
    """Compute the borrowing and repayment features in ``PROFILE_VARIABLES`` for each client."""
    loans = portfolio.loans.withColumns(
        {
            "reschedules": F.zeroifnull("times_rescheduled"),
            "late_loans": (F.col("account_status") == LATE).cast("int"),
        }
    )
    sum_cols = ["amount", "day_sum", "reschedules", "late_loans"]
    means = [
        safe_divide(F.col(sum_col), F.col("loans")).alias(name)
        for sum_col, name in zip(sum_cols, PROFILE_VARIABLES[1:])
    ]
    return (
        portfolio.with_loans(loans)
        .per_client([], ["loans", *sum_cols])
        .select("client_uuid", "loans", *means)
    )


def _mask_events_after(loans: DataFrame, as_of: Column) -> DataFrame:
    """Null out payments and deletions dated after ``as_of``."""
    not_paid_later = ~null_as_false(F.col("paid_date") > as_of)
    payment_cols = {
        name: F.when(not_paid_later, F.col(name))
        for name in ("paid_date", "paid_principal", "paid_interest")
    }
    return loans.withColumns(
        {
            **payment_cols,
            "deleted_date": F.when(
                F.col("deleted_date") <= as_of, F.col("deleted_date")
            ),
        }
    )


def _month_number(date_col: Column) -> Column:
    return 12 * F.year(date_col) + F.month(date_col) - 1


def _month_end(month_number: Column) -> Column:
    return F.last_day(
        F.make_date(
            F.floor(month_number / 12).cast("int"), month_number % 12 + 1, F.lit(1)
        )
    )
