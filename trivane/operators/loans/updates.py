"""Upsert full-row loan updates into the repayment export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.operators.loans.book import (
    assess_loans,
    count_client_listings,
    parse_dates,
)
from trivane.operators.loans.portfolio import VOLUME_MEASURES, Portfolio
from trivane.operators.relational import (
    grouped_total,
    latest_rows,
    lookup_join,
    share_of_group,
)

ABSENT = "Absent"
VERSION_ORDER = ("changed_at", "update_id")


def export_to_versions(repayments: DataFrame) -> DataFrame:
    """Convert export rows to baseline loan versions that any update supersedes."""
    null_version_cols = {
        "update_id": F.lit(None).cast("bigint"),
        "changed_at": F.lit(None).cast("timestamp_ntz"),
    }
    return repayments.withColumns({**null_version_cols, "in_export": F.lit(True)})


def updates_to_versions(updates: DataFrame) -> DataFrame:
    return updates.withColumn("in_export", F.lit(False))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each loan. The operation is associative, commutative and idempotent."""
    return latest_rows(
        versions, ["loan_id"], VERSION_ORDER, in_export=F.bool_or("in_export")
    )


def with_change_kind(loans: DataFrame) -> DataFrame:
    """Label each loan's latest version as ``kept``, ``updated`` or ``inserted``."""
    change_kind = (
        F.when(F.col("update_id").isNull(), "kept")
        .when(F.col("in_export"), "updated")
        .otherwise("inserted")
    )
    data_cols = [
        name for name in loans.columns if name not in (*VERSION_ORDER, "in_export")
    ]
    return loans.select(*data_cols, "update_id", change_kind.alias("change_kind"))


def origination_changes(
    before: DataFrame, after: DataFrame, clients: DataFrame
) -> DataFrame:
    """Compute the monthly deltas in amount and loan count when ``after`` replaces ``before``."""
    changes = after.withColumn("sign", F.lit(1)).unionByName(
        before.withColumn("sign", F.lit(-1))
    )
    portfolio = Portfolio.from_exports(changes, clients).dated()
    deltas = portfolio.loans.withColumns(
        {name: F.col(name) * F.col("sign") for name in VOLUME_MEASURES}
    )
    return portfolio.with_loans(deltas).totals(["start_month"], VOLUME_MEASURES)


def status_migration(
    repayments: DataFrame,
    updates: DataFrame,
    clients: DataFrame,
    old_date: dt.date,
    new_date: dt.date,
) -> DataFrame:
    """Count loans by their status in the export on ``old_date`` and after the updates on ``new_date``.

    The old or new status is ``Absent`` if the loan does not exist or has no matching client in that snapshot.
    """
    versions = parse_dates(
        export_to_versions(repayments).unionByName(updates_to_versions(updates))
    )
    in_export = F.col("in_export")
    with_old_status = assess_loans(versions, old_date).withColumn(
        "old_status", F.when(in_export, F.col("account_status"))
    )
    with_statuses = assess_loans(with_old_status, new_date).select(
        "loan_id",
        *VERSION_ORDER,
        F.when(in_export, F.col("client_uuid")).alias("old_client"),
        "old_status",
        F.col("client_uuid").alias("new_client"),
        F.col("account_status").alias("new_status"),
    )
    export_aggs = {name: F.max(name) for name in ("old_client", "old_status")}
    loans = latest_rows(with_statuses, ["loan_id"], VERSION_ORDER, **export_aggs)
    transitions = grouped_total(
        loans,
        ["old_client", "old_status", "new_client", "new_status"],
        [],
        count="loans",
    )
    for prefix in ("old", "new"):
        client_lookup = count_client_listings(clients).withColumnRenamed(
            "client_uuid", f"{prefix}_client"
        )
        status = F.coalesce(
            F.when(F.col("listings").isNotNull(), F.col(f"{prefix}_status")),
            F.lit(ABSENT),
        )
        transitions = (
            lookup_join(transitions, client_lookup, [f"{prefix}_client"])
            .withColumn(f"{prefix}_status", status)
            .drop("listings")
        )
    valid_transitions = transitions.filter(
        (F.col("old_status") != ABSENT) | (F.col("new_status") != ABSENT)
    )
    transition_counts = grouped_total(
        valid_transitions, ["old_status", "new_status"], ["loans"]
    )
    return transition_counts.withColumn(
        "loans_pct", share_of_group("loans", ["old_status"])
    )
