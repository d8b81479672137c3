"""Sales, client, status and interest reports. Monthly reports exclude loans without a start date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import percent, safe_divide
from trivane.operators.loans.book import SIZE_LEVELS
from trivane.operators.loans.portfolio import (
    CLIENT_DIMENSIONS,
    DIMENSIONS,
    MEASURES,
    RATE_SUMS,
    VOLUME_MEASURES,
    Portfolio,
)
from trivane.operators.relational import (
    complete_levels,
    with_first_period,
    grouped_total,
    melt_long,
    share_of_group,
    with_share_of_total,
    with_sort_order,
)

_SIZE_SEGMENTS = [
    {"dimension": "company_size", "segment": level} for level in SIZE_LEVELS
]


def monthly_sales(portfolio: Portfolio) -> DataFrame:
    """Compute all sales metrics per start month; Spark prunes the columns a report does not select."""
    per_client = portfolio.dated().per_client(["start_month"], MEASURES)
    return grouped_total(
        per_client, ["start_month"], MEASURES, count="client_count"
    ).select(
        "start_month",
        *VOLUME_MEASURES,
        "client_count",
        safe_divide(F.col("amount"), F.col("client_count")).alias("mean_amount"),
        safe_divide(F.col("loans"), F.col("client_count")).alias("mean_loans"),
        *_average_columns("rate_sum", "rate"),
        *_average_columns("day_sum", "days"),
    )


def total_origination(portfolio: Portfolio) -> DataFrame:
    """Return the amount and number of loans originated per month."""
    return monthly_sales(portfolio).select("start_month", "amount", "loans")


def origination_per_client(portfolio: Portfolio) -> DataFrame:
    """Return the average amount and loan count per borrowing client for each month."""
    return monthly_sales(portfolio).select(
        "start_month", "client_count", "mean_amount", "mean_loans"
    )


def monthly_interest_rate(portfolio: Portfolio) -> DataFrame:
    """Return the simple and principal-weighted average annual rate in percent, per start month."""
    return monthly_sales(portfolio).select(
        "start_month", "standard_rate", "weighted_rate"
    )


def monthly_duration(portfolio: Portfolio) -> DataFrame:
    """Return the simple and principal-weighted average duration in days, per start month."""
    return monthly_sales(portfolio).select(
        "start_month", "standard_days", "weighted_days"
    )


def active_months(portfolio: Portfolio) -> DataFrame:
    """Return one row for each client and month in which they start a loan."""
    return (
        portfolio.dated()
        .per_client(["start_month"], ["loans"])
        .select("client_uuid", "start_month")
    )


def count_new_and_existing_clients(activity: DataFrame) -> DataFrame:
    """Count ``new_clients`` and ``existing_clients`` per month from the output of :func:`active_months`."""
    by_month = with_first_period(activity, "client_uuid", "start_month").groupBy(
        "start_month"
    )
    is_first = F.col("is_first")
    return by_month.agg(
        F.count_if(is_first).alias("new_clients"),
        F.count_if(~is_first).alias("existing_clients"),
    )


def unpivot_client_types(counts: DataFrame) -> DataFrame:
    """Unpivot :func:`count_new_and_existing_clients` to one row per month and client type, including zero counts."""
    with_totals = counts.withColumn(
        "clients", F.col("new_clients") + F.col("existing_clients")
    )
    labels = {"new_clients": "New", "existing_clients": "Existing"}
    report = melt_long(
        with_totals, ["start_month", "clients"], labels, "client_type", "client_count"
    )
    return report.withColumn(
        "client_pct", percent(F.col("client_count"), F.col("clients"))
    ).drop("clients")


def new_vs_existing(portfolio: Portfolio) -> DataFrame:
    """Return the count and percentage of first-time and returning borrowers per month."""
    return unpivot_client_types(
        count_new_and_existing_clients(active_months(portfolio))
    )


def clients_by_reschedules(portfolio: Portfolio) -> DataFrame:
    """Count borrowers per month by the maximum reschedule count among their loans started that month."""
    per_client = portfolio.dated().per_client(
        ["start_month"], [], times_rescheduled=F.max("times_rescheduled")
    )
    non_null_df = per_client.filter(F.col("times_rescheduled").isNotNull())
    counts = grouped_total(
        non_null_df, ["start_month", "times_rescheduled"], [], count="client_count"
    )
    return counts.withColumn(
        "client_pct", share_of_group("client_count", ["start_month"])
    )


def clients_by_segment(
    portfolio: Portfolio, dimensions: Sequence[str] = CLIENT_DIMENSIONS
) -> DataFrame:
    """Count distinct borrowers per month and segment; a client listed in two segments counts in both."""
    counts = portfolio.dated().segment_clients(dimensions, ["start_month"])
    return _complete_segments(
        counts, dimensions, ["start_month"], ["client_count"]
    ).select(
        "dimension",
        "start_month",
        "segment",
        "client_count",
        share_of_group("client_count", ["dimension", "start_month"]).alias(
            "client_pct"
        ),
    )


def status_overall(portfolio: Portfolio) -> DataFrame:
    """Return the amount and number of early, on-time and late loans, with their shares of the portfolio."""
    return with_share_of_total(
        portfolio.totals(["account_status"], VOLUME_MEASURES), VOLUME_MEASURES
    )


def status_by_segment(
    portfolio: Portfolio, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return the account status distribution within each segment, with a sort order by status and then amount."""
    totals = portfolio.segment_totals(dimensions, ["account_status"], VOLUME_MEASURES)
    report = _complete_segments(
        totals, dimensions, ["account_status"], VOLUME_MEASURES
    ).select(
        "dimension",
        "segment",
        "account_status",
        *VOLUME_MEASURES,
        *[
            share_of_group(name, ["dimension", "segment"]).alias(f"{name}_pct")
            for name in VOLUME_MEASURES
        ],
    )
    return with_sort_order(
        report,
        ["dimension"],
        [F.col("account_status"), F.col("amount"), F.col("segment")],
    )


def interest_rate_overall(portfolio: Portfolio) -> DataFrame:
    """Return one row with the portfolio's simple and principal-weighted average annual rate in percent."""
    return portfolio.totals([], [*VOLUME_MEASURES, *RATE_SUMS]).select(
        "loans", *_average_columns("rate_sum", "rate")
    )


def interest_rate_by_segment(
    portfolio: Portfolio, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return the average annual rates per segment, with a sort order by ascending weighted rate."""
    measures = [*VOLUME_MEASURES, *RATE_SUMS]
    totals = _complete_segments(
        portfolio.segment_totals(dimensions, [], measures), dimensions, [], measures
    )
    report = totals.select(
        "dimension", "segment", *_average_columns("rate_sum", "rate")
    )
    # Round so that the order of equal rates does not depend on floating-point summation order.
    return with_sort_order(
        report, ["dimension"], [F.round("weighted_rate", 6), F.col("segment")]
    )


def _average_columns(sum_col: str, suffix: str) -> list[Column]:
    return [
        safe_divide(F.col(sum_col), F.col("loans")).alias(f"standard_{suffix}"),
        safe_divide(F.col(f"weighted_{sum_col}"), F.col("amount")).alias(
            f"weighted_{suffix}"
        ),
    ]


def _complete_segments(
    totals: DataFrame,
    dimensions: Sequence[str],
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add rows for company sizes without loans, if that dimension is requested, and drop null segments."""
    if "company_size" in dimensions:
        totals = complete_levels(totals, keys, _SIZE_SEGMENTS, measures)
    return totals.filter(F.col("segment").isNotNull())
