"""Data quality checks for rows that the loan reports would silently drop, duplicate or misinterpret."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import null_as_false
from trivane.operators.loans.book import (
    AMOUNT_TYPE,
    clean_clients,
    filter_valid_client_ids,
    parse_and_check_dates,
)
from trivane.operators.relational import complete_levels, grouped_total, lookup_join
from trivane.session import materialize

CHECKS = (
    "repeated_loan",
    "no_client",
    "repeated_client",
    "unknown_size",
    "unreadable_date",
    "no_term",
    "missing_amount",
    "nonpositive_principal",
)


def find_failing_loans(repayments: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each original repayment row once per failed check, identified by ``check_name``."""
    duplicates = materialize(
        grouped_total(repayments, ["loan_id"], [], count="copies").filter(
            F.col("copies") > 1
        )
    )
    by_client = filter_valid_client_ids(clean_clients(clients)).groupBy("client_uuid")
    client_counts = by_client.agg(
        F.count("*").alias("listings"), F.count("company_size").alias("sized_listings")
    )
    principal = F.col("current_principal")
    failure_conditions = {
        "repeated_loan": F.col("copies").isNotNull(),
        "no_client": F.col("listings").isNull(),
        "repeated_client": F.col("listings") > 1,
        "unknown_size": F.col("sized_listings") < F.col("listings"),
        "unreadable_date": F.col("bad_fields").isNotNull(),
        "no_term": ~null_as_false(F.col("current_due_date") > F.col("start_date")),
        "missing_amount": principal.isNull() | F.col("current_interest").isNull(),
        "nonpositive_principal": principal <= 0,
    }
    failed_checks = F.array_compact(
        F.array(*[F.when(failure_conditions[name], name) for name in CHECKS])
    )
    joined_df = lookup_join(
        lookup_join(repayments, duplicates, ["loan_id"]), client_counts, ["client_uuid"]
    )
    parsed_df = parse_and_check_dates(
        joined_df.withColumn("given", F.struct(*repayments.columns))
    )
    return parsed_df.select("given.*", F.explode(failed_checks).alias("check_name"))


def summarize_checks(failures_df: DataFrame) -> DataFrame:
    """Count rows and sum principal per check from :func:`find_failing_loans`, including checks with no failures."""
    amount = F.zeroifnull("current_principal").cast(AMOUNT_TYPE)
    measures_df = failures_df.select(
        "check_name", F.lit(1).alias("failed_rows"), amount.alias("amount")
    )
    return complete_levels(
        measures_df,
        [],
        [{"check_name": name} for name in CHECKS],
        ["failed_rows", "amount"],
    )
