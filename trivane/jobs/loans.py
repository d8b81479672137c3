"""Jobs that ingest, validate, update and publish the loan portfolio."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trivane.operators.loans import checks, dashboard, reports, sketches, updates
from trivane.operators.loans.book import (
    EXPORT_DATE,
    enrich_loans,
    parse_and_check_dates,
)
from trivane.operators.loans.portfolio import VOLUME_MEASURES, Portfolio
from trivane.operators.relational import grouped_total
from trivane.session import materialize, clone_session
from trivane.sources.csv import cast_text, csv_scan, csv_scan_text
from trivane.sources.keyed import KeyedTable
from trivane.sources.schemas import SCHEMAS
from trivane.sources.store import StoredTable, publish, read_published_table

log = logging.getLogger(__name__)

# Keep one writer open per table partition so tasks do not have to buffer and sort their rows by partition.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def ingest_repayments(
    spark: SparkSession, repayments_csv: str, output: str, multi_line: bool = False
) -> DataFrame:
    """Load the repayment export into a typed table and quarantine rows with unparseable dates.

    Publishes ``<output>/repayments`` in a single pass, with ``accepted`` and ``quarantined`` partitions.
    Quarantined rows list their invalid fields in ``bad_fields`` and keep the raw values in ``original_text``.
    A line break inside a field fails the job unless ``multi_line`` is set, which reads each file in one task.
    """
    schema = SCHEMAS["fact_repayment"]
    raw_df = csv_scan_text(
        clone_session(spark, _CONCURRENT_WRITER_CONF),
        repayments_csv,
        schema,
        multi_line,
    )
    typed_df = parse_and_check_dates(
        cast_text(raw_df.withColumn("text", F.struct(*raw_df.columns)), schema)
    )
    is_invalid = F.col("bad_fields").isNotNull()
    table = StoredTable(
        spark,
        f"{output}/repayments",
        F.when(is_invalid, "quarantined").otherwise("accepted"),
    )
    return table.replace(
        typed_df.withColumn("original_text", F.when(is_invalid, F.col("text"))).drop(
            "text"
        )
    )


def build_loan_book(
    spark: SparkSession,
    repayments_csv: str,
    clients_csv: str,
    output: str,
    as_of: dt.date = EXPORT_DATE,
    early_rule: str = "literal",
    multi_line_repayments: bool = False,
    multi_line_clients: bool = True,
) -> DataFrame:
    """Clean and join the two exports, compute loan status as of the report date and publish the loan book.

    Rows in ``<output>/loan_book`` list their unparseable date fields in ``bad_fields``. Loans with no matching
    client go to ``<output>/loans_without_client``. The loan book's metadata records the count of each. By default,
    multiline parsing is enabled only for clients, so a large repayment file can be split across tasks.
    """
    session = clone_session(spark, _CONCURRENT_WRITER_CONF)
    repayments = csv_scan(
        session, repayments_csv, SCHEMAS["fact_repayment"], multi_line_repayments
    )
    clients = csv_scan(session, clients_csv, SCHEMAS["dim_client"], multi_line_clients)
    loans = enrich_loans(
        parse_and_check_dates(repayments), clients, as_of, early_rule, how="left"
    )
    has_client = F.col("company_type").isNotNull()
    quality_metrics = Observation()
    observed_df = loans.observe(
        quality_metrics,
        F.count("bad_fields").alias("rows_with_unreadable_dates"),
        F.count_if(~has_client).alias("rows_without_client"),
    )
    table = StoredTable(
        spark,
        f"{output}/loan_book",
        F.when(has_client, "booked").otherwise("unmatched"),
    )
    draft = table.draft(observed_df)
    unmatched_df = table.read_draft(draft.only("unmatched")).drop(
        "company_type", "company_size", "size_order", "industry"
    )
    publish(unmatched_df, f"{output}/loans_without_client", as_of=as_of.isoformat())
    table.commit(
        draft.only("booked"),
        table.parts,
        as_of=as_of.isoformat(),
        **quality_metrics.get,
    )
    log.info("published the loan book: %s", table.notes)
    return table.read()


def check_loan_inputs(
    repayments: DataFrame, clients: DataFrame, output: str
) -> DataFrame:
    """Publish the rows that fail a check as ``<output>/failing_loans`` and return the count per check."""
    return checks.summarize_checks(
        publish(
            checks.find_failing_loans(repayments, clients), f"{output}/failing_loans"
        )
    )


def refresh_dashboard(
    repayments: DataFrame,
    clients: DataFrame,
    output: str,
    as_of: dt.date = EXPORT_DATE,
    early_rule: str = "literal",
) -> DataFrame:
    """Precompute the metrics for all dashboard requests and publish them to ``<output>/figures``."""
    metrics_df = dashboard.dashboard_figures(
        Portfolio.from_exports(repayments, clients, as_of, early_rule)
    )
    return publish(metrics_df, f"{output}/figures", as_of=as_of.isoformat())


def serve_request(
    spark: SparkSession, output: str, view_name: str, graph: str, measure: str
) -> DataFrame:
    """Serve a dashboard request from the latest metrics published under ``output``."""
    request = dashboard.validate_request(view_name, graph, measure)
    metrics_df = read_published_table(spark, f"{output}/figures")
    for name, value in request._asdict().items():
        metrics_df = metrics_df.filter(F.col(name) == value)
    return dashboard.sort_for_chart(metrics_df, request)


def summarise_active_clients(
    repayments: DataFrame, clients: DataFrame, output: str
) -> DataFrame:
    """Publish monthly sketches to ``<output>/client_sketches`` and use them to estimate active clients per period."""
    monthly_sketches = sketches.monthly_client_sketches(
        Portfolio.from_exports(repayments, clients)
    )
    return sketches.active_clients(
        publish(monthly_sketches, f"{output}/client_sketches")
    )


def store_export(repayments: DataFrame, output: str) -> DataFrame:
    """Initialize ``<output>/loans``, the merge target for updates, from the deduplicated export."""
    return _get_loans_table(repayments.sparkSession, output).replace(
        updates.export_to_versions(repayments.distinct())
    )


def merge_updates(delivery: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of updates into ``<output>/loans``. Safe for late-arriving and duplicate updates."""
    loans_table = _get_loans_table(delivery.sparkSession, output)
    loans_table.merge(updates.updates_to_versions(delivery), updates.newest_versions)
    return updates.with_change_kind(loans_table.read())


def refresh_origination(
    delivery: DataFrame, clients: DataFrame, output: str
) -> DataFrame:
    """Merge a delivery into ``<output>/loans`` and carry the change over to ``<output>/origination``.

    Only the delivered loans are assessed, and only their old and new months are replaced. The report
    notes which version of the loans it describes. If that is not the current one, as on the first call
    or after a stop between the two commits, it is first rebuilt from the stored loans.
    """
    spark = delivery.sparkSession
    loans_table = _get_loans_table(spark, output)
    report_table = KeyedTable(
        spark, f"{output}/origination", ["start_month"], ids_per_range=None
    )
    if report_table.notes.get("loans_version") != loans_table.version:
        rebuilt_df = reports.total_origination(
            Portfolio.from_exports(loans_table.read(), clients)
        )
        report_table.replace(rebuilt_df, loans_version=loans_table.version)

    incoming_df = updates.updates_to_versions(delivery)
    before_df = loans_table.read_matching(incoming_df)
    after_df = updates.newest_versions(before_df.unionByName(incoming_df))
    changes_df = materialize(updates.origination_changes(before_df, after_df, clients))
    loans_table.merge(incoming_df, updates.newest_versions)
    report_table.merge(
        changes_df,
        lambda df: grouped_total(df, report_table.keys, VOLUME_MEASURES),
        loans_version=loans_table.version,
    )

    rename_map = {name: f"{name}_change" for name in VOLUME_MEASURES}
    result_df = report_table.read().join(
        changes_df.withColumnsRenamed(rename_map), "start_month", "left"
    )
    return result_df.withColumns(
        {name: F.zeroifnull(name) for name in rename_map.values()}
    )


def _get_loans_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/loans", ["loan_id"])
