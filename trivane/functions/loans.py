"""Loan-level column expressions for a repayment table with parsed dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trivane.functions.cleaning import case_when, safe_divide

EARLY, ON_TIME, LATE = "Early", "On time", "Late"
EARLY_RULES = ("literal", "intended")
DAYS_PER_YEAR = 365


def start_month() -> Column:
    return F.trunc("start_date", "month")


def loan_duration() -> Column:
    """Return the days from the start date to the current due date; negative if the due date is earlier."""
    return F.datediff("current_due_date", "start_date")


def annual_rate() -> Column:
    """Return the simple annual interest rate as a fraction.

    The rate is 0 for a zero-day term. Otherwise it is null if the principal is zero or null.
    """
    days = loan_duration()
    principal_years = F.col("current_principal").cast("double") * days / DAYS_PER_YEAR
    return F.when(days == 0, 0.0).otherwise(
        safe_divide(F.col("current_interest"), principal_years)
    )


def account_status(early_rule: str = "literal") -> Column:
    """Classify a loan by ``total_outstanding``, ``is_due`` and ``is_late``.

    A due loan is late if it has an outstanding balance or was paid after its due date. ``early_rule``
    determines which loans are early. ``literal``, used by the published reports, matches a balance of
    exactly 0 before the due date and any null balance. ``intended`` matches every loan paid off before
    it is due, including overpaid loans, and excludes null balances.
    """
    if early_rule not in EARLY_RULES:
        raise ValueError(f"early_rule must be one of {EARLY_RULES}, not {early_rule!r}")
    balance = F.col("total_outstanding")
    is_due = F.col("is_due")
    if early_rule == "literal":
        early = balance.isNull() | (~is_due & (balance == 0))
    else:
        early = ~is_due & (balance <= 0)
    late = is_due & balance.isNotNull() & ((balance > 0) | F.col("is_late"))
    return case_when([(early, EARLY), (late, LATE)], ON_TIME)
