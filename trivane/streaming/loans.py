"""Streaming jobs that incrementally update loan reports.

The client table is static. Superseded files remain readable for ``retention_seconds``.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trivane.functions.cleaning import safe_divide
from trivane.functions.loans import start_month
from trivane.operators.loans import reports, updates
from trivane.operators.loans.book import (
    assess_loans,
    count_client_listings,
    filter_valid_client_ids,
    parse_dates,
)
from trivane.operators.loans.portfolio import VOLUME_MEASURES, Portfolio
from trivane.operators.relational import grouped_total, latest_rows, lookup_join
from trivane.session import materialize
from trivane.sources.changelog import ChangeLog
from trivane.sources.store import RETENTION_SECONDS, StoredTable, read_published_table
from trivane.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    BatchContext,
    start_foreach_batch,
    with_settings,
)

_MONTH_KEY = ["start_month"]
_CLIENT_COUNT_COLUMNS = ("new_clients", "existing_clients")


def track_origination(
    arriving_repayments: DataFrame,
    clients: DataFrame,
    output: str,
    interval: str | None = None,
    retention_seconds: float = RETENTION_SECONDS,
) -> StreamingQuery:
    """Add arriving loans to their months in ``<output>/origination``; see :func:`origination_report`."""
    measures = [*VOLUME_MEASURES, "weighted_rate_sum"]
    origination_table = StoredTable(
        clients.sparkSession,
        f"{output}/origination",
        retention_seconds=retention_seconds,
    )

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        if context.is_new_to(origination_table):
            monthly_totals_df = (
                Portfolio.from_exports(batch_df, clients)
                .dated()
                .totals(_MONTH_KEY, measures)
            )
            origination_table.merge(
                monthly_totals_df,
                lambda df: grouped_total(df, _MONTH_KEY, measures),
                **context.notes,
            )

    return start_foreach_batch(arriving_repayments, process_batch, output, interval)


def origination_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the amount, loan count and principal-weighted annual rate per month, as of the latest batch."""
    weighted_rate = safe_divide(F.col("weighted_rate_sum"), F.col("amount")).alias(
        "weighted_rate"
    )
    return read_published_table(spark, f"{output}/origination").select(
        *_MONTH_KEY, *VOLUME_MEASURES, weighted_rate
    )


def track_new_clients(
    arriving_repayments: DataFrame,
    clients: DataFrame,
    output: str,
    interval: str | None = None,
    retention_seconds: float = RETENTION_SECONDS,
) -> StreamingQuery:
    """Maintain counts of new and returning clients in ``<output>/counts``; see :func:`new_clients_report`.

    The state store tracks each client's loan start months and the batch in which each was first seen. Each batch
    retracts its clients' previous contributions to the counts and adds the recomputed ones. This also corrects
    the counts when a late-arriving loan changes a client's first month.
    """
    counts_table = StoredTable(
        clients.sparkSession, f"{output}/counts", retention_seconds=retention_seconds
    )
    client_months_df = parse_dates(arriving_repayments, ["start_date"]).select(
        "client_uuid", start_month().alias("month")
    )
    # Each loan updates two state keys: (client, month) and (client, null), which collects all the client's months.
    keyed_df = client_months_df.dropna().withColumn(
        "start_month", F.explode(F.array("month", F.lit(None)))
    )
    # current_timestamp() is constant within a batch and keeps its value on replay.
    grouped = keyed_df.withColumn("batch_time", F.current_timestamp()).groupBy(
        "client_uuid", *_MONTH_KEY
    )
    state_df = grouped.agg(
        F.collect_set("month").alias("months"),
        F.min("batch_time").alias("first_arrival"),
    )
    state_df = state_df.withColumn(
        "is_fresh", F.col("first_arrival") == F.current_timestamp()
    )

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        # The state store is only updated when the batch is evaluated, so materialize replayed batches too.
        batch_df = materialize(batch_df)
        if not context.is_new_to(counts_table):
            return
        history_df = batch_df.filter(F.col("start_month").isNull()).join(
            filter_valid_client_ids(clients), "client_uuid", "left_semi"
        )
        current_months_df = history_df.select(
            "client_uuid", F.explode("months").alias("start_month")
        )
        previous_months_df = current_months_df.join(
            batch_df.filter("is_fresh"), current_months_df.columns, "left_anti"
        )
        retractions_df = reports.count_new_and_existing_clients(
            previous_months_df
        ).withColumns({name: -F.col(name) for name in _CLIENT_COUNT_COLUMNS})
        deltas_df = reports.count_new_and_existing_clients(
            current_months_df
        ).unionByName(retractions_df)
        counts_table.merge(
            deltas_df,
            lambda df: grouped_total(df, _MONTH_KEY, _CLIENT_COUNT_COLUMNS),
            **context.notes,
        )

    return start_foreach_batch(
        with_settings(state_df, ROCKSDB_STATE_SETTINGS),
        process_batch,
        output,
        interval,
        output_mode="update",
    )


def new_clients_report(spark: SparkSession, output: str) -> DataFrame:
    """Return first-time and returning borrower counts per month, as of the latest batch."""
    return reports.unpivot_client_types(read_published_table(spark, f"{output}/counts"))


def track_loan_status(
    arriving_updates: DataFrame,
    repayments: DataFrame,
    clients: DataFrame,
    output: str,
    as_of: dt.date,
    interval: str | None = None,
    retention_seconds: float = RETENTION_SECONDS,
) -> StreamingQuery:
    """Initialize ``<output>/status`` from the export and upsert incoming updates; see :func:`loan_status_report`.

    Only the latest version of each loan is used, so late and replayed updates are safe. Loans without a known
    client stay in the table as soft deletes, so that an older update cannot restore them.
    """
    status_log = _open_status_log(clients.sparkSession, output, retention_seconds)
    if status_log.exists and status_log.notes["as_of"] != as_of.isoformat():
        raise ValueError(
            f"the statuses in {status_log.path} are as of {status_log.notes['as_of']}, not {as_of}"
        )

    def compute_statuses(versions_df: DataFrame) -> DataFrame:
        assessed_df = assess_loans(parse_dates(versions_df), as_of)
        return lookup_join(
            assessed_df, count_client_listings(clients), ["client_uuid"]
        ).select(
            "loan_id",
            "client_uuid",
            F.col("total_outstanding").alias("balance"),
            "account_status",
            *updates.VERSION_ORDER,
            F.col("listings").isNotNull().alias("has_client"),
        )

    def process_batch(batch_df: DataFrame, context: BatchContext) -> None:
        if context.is_new_to(status_log):
            status_log.add(
                compute_statuses(batch_df), as_of=as_of.isoformat(), **context.notes
            )

    if not status_log.exists:
        status_log.add(
            compute_statuses(updates.export_to_versions(repayments)),
            as_of=as_of.isoformat(),
        )
    return start_foreach_batch(arriving_updates, process_batch, output, interval)


def loan_status_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the balance and account status of each loan with a known client, as of the latest batch."""
    return (
        _open_status_log(spark, output)
        .current()
        .filter("has_client")
        .drop("changed_at", "has_client")
    )


def _open_status_log(
    spark: SparkSession, output: str, retention_seconds: float = RETENTION_SECONDS
) -> ChangeLog:
    keep_latest = partial(latest_rows, keys=["loan_id"], order=updates.VERSION_ORDER)
    return ChangeLog(
        spark, f"{output}/status", "loan_id", keep_latest, retention_seconds
    )
