"""Transform the raw client and repayment exports into assessed loans."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import (
    fill_category,
    null_as_false,
    is_present,
    level_order,
    missing_as_null,
    parse_date,
    recode_category,
)
from trivane.functions.loans import (
    DAYS_PER_YEAR,
    account_status,
    annual_rate,
    loan_duration,
    start_month,
)

EXPORT_DATE = dt.date(2020, 5, 23)
DATE_COLUMNS = (
    "start_date",
    "original_due_date",
    "current_due_date",
    "paid_date",
    "deleted_date",
)

# Company size levels in report order, and the legacy labels that map to them.
SIZE_LEVELS = ("1 - 10", "10 - 49", "50 - 99", "100 - 199", "more than 200", "NA")
SIZE_ALIASES = {"1-10": "1 - 10", "less than 10": "1 - 10", "21-30": "10 - 49"}

BALANCE_TYPE = "decimal(20,2)"
AMOUNT_TYPE = "decimal(38,2)"


def clean_clients(clients: DataFrame) -> DataFrame:
    """Fill missing company types and sizes with ``NA`` and normalize size labels. Duplicate clients are kept."""
    return clients.select(
        "client_uuid",
        fill_category(F.col("company_type")).alias("company_type"),
        recode_category(
            fill_category(F.col("company_size")), SIZE_ALIASES, SIZE_LEVELS
        ).alias("company_size"),
        missing_as_null(F.col("industry")).alias("industry"),
    ).select(
        "client_uuid",
        "company_type",
        "company_size",
        level_order(F.col("company_size"), SIZE_LEVELS).alias("size_order"),
        "industry",
    )


def filter_valid_client_ids(clients: DataFrame) -> DataFrame:
    """Keep client rows with a valid join key, so that an empty or ``NA`` identifier never matches a loan."""
    return clients.filter(is_present(F.col("client_uuid")))


def count_client_listings(clients: DataFrame) -> DataFrame:
    """Count the rows per client, which is the join fan-out for each of that client's loans."""
    return (
        filter_valid_client_ids(clients)
        .groupBy("client_uuid")
        .agg(F.count("*").alias("listings"))
    )


def parse_dates(
    repayments: DataFrame, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    return repayments.withColumns({name: parse_date(F.col(name)) for name in columns})


def parse_and_check_dates(repayments: DataFrame) -> DataFrame:
    """Parse the date columns and list in ``bad_fields`` those with a non-missing value that failed to parse."""
    presence_flags = {f"_has_{name}": is_present(F.col(name)) for name in DATE_COLUMNS}
    parse_errors = [
        F.when(F.col(flag) & F.col(name).isNull(), name)
        for flag, name in zip(presence_flags, DATE_COLUMNS)
    ]
    parsed_df = parse_dates(repayments.withColumns(presence_flags))
    return parsed_df.withColumn(
        "bad_fields", F.nullif(F.concat_ws(",", *parse_errors), F.lit(""))
    ).drop(*presence_flags)


def with_due_late_flags(loans: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Add ``is_due`` (due by ``as_of``) and ``is_late`` (paid after the due date). Null dates yield false."""
    due = F.col("current_due_date")
    return loans.withColumns(
        {
            "is_due": null_as_false(due <= F.lit(as_of)),
            "is_late": null_as_false(due < F.col("paid_date")),
        }
    )


def with_effective_payments(loans: DataFrame) -> DataFrame:
    """Set null payments and payments on soft-deleted records to 0."""
    not_deleted = F.col("deleted_date").isNull()
    payment_cols = ("paid_principal", "paid_interest")
    return loans.withColumns(
        {name: F.zeroifnull(F.when(not_deleted, F.col(name))) for name in payment_cols}
    )


def with_outstanding_balance(loans: DataFrame) -> DataFrame:
    """Add the outstanding balances, rounded to the cent. Overpayments yield negative balances."""
    principal = F.col("current_principal") - F.col("paid_principal")
    interest = F.col("current_interest") - F.col("paid_interest")
    return loans.withColumns(
        {
            "outstanding_principal": principal.cast(BALANCE_TYPE),
            "outstanding_interest": interest.cast(BALANCE_TYPE),
            "total_outstanding": (principal + interest).cast(BALANCE_TYPE),
        }
    )


def assess_loans(
    loans: DataFrame, as_of: dt.date | Column, early_rule: str = "literal"
) -> DataFrame:
    """Add balances, due and late flags, account status and start month. Dates must already be parsed."""
    balances_df = with_outstanding_balance(
        with_effective_payments(with_due_late_flags(loans, as_of))
    )
    return balances_df.withColumns(
        {"account_status": account_status(early_rule), "start_month": start_month()}
    )


def enrich_loans(
    loans: DataFrame,
    clients: DataFrame,
    as_of: dt.date = EXPORT_DATE,
    early_rule: str = "literal",
    how: str = "inner",
) -> DataFrame:
    """Build the loan book, with one assessed row per matching loan and client row. Dates must already be parsed.

    Neither side is shuffled before the join, so adaptive query execution can split a skewed client key. Clients are
    the build side of the hash join and loans are streamed, so tasks never buffer loans, however many a client has.
    """
    valid_clients = filter_valid_client_ids(clean_clients(clients)).hint("shuffle_hash")
    return assess_loans(loans, as_of, early_rule).join(
        valid_clients, "client_uuid", how
    )


def loan_terms(repayments: DataFrame) -> DataFrame:
    """Return each loan's duration and annual interest rate."""
    return parse_dates(repayments, ["start_date", "current_due_date"]).select(
        "loan_id",
        loan_duration().alias("duration_days"),
        (loan_duration() / DAYS_PER_YEAR).alias("duration_years"),
        annual_rate().alias("annual_rate"),
    )
