"""Aggregates over loans and clients, computed without a row-level join.

Every report derives from a few additive measures. Loans are pre-aggregated per client, which reduces
even a skewed client with a third of all loans to a few rows before the shuffle. Client rows are reduced
to a row count, ``listings``. The join then has a bounded number of rows per key, and multiplying by
``listings`` gives exactly the totals of the row-level join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import case_when
from trivane.functions.loans import annual_rate, loan_duration
from trivane.operators.loans.book import (
    EXPORT_DATE,
    assess_loans,
    clean_clients,
    count_client_listings,
    filter_valid_client_ids,
    parse_dates,
)
from trivane.operators.relational import grouped_total, alias_columns
from trivane.session import materialize

CLIENT_DIMENSIONS = ("company_type", "industry", "company_size")
DIMENSIONS = (*CLIENT_DIMENSIONS, "times_rescheduled")

VOLUME_MEASURES = ("amount", "loans")
RATE_SUMS = ("rate_sum", "weighted_rate_sum")
DAY_SUMS = ("day_sum", "weighted_day_sum")
MEASURES = (*VOLUME_MEASURES, *RATE_SUMS, *DAY_SUMS)

_SEGMENT_KEYS = ("dimension", "segment")


def with_measures(loans: DataFrame) -> DataFrame:
    """Add the ``MEASURES`` columns to each loan. A null rate or duration counts as 0 and keeps its weight."""
    amount, rate, days = map(
        F.zeroifnull, (F.col("current_principal"), 100 * annual_rate(), loan_duration())
    )
    weight = F.col("amount").cast("double")
    unweighted_df = loans.withColumns(
        {"amount": amount, "loans": F.lit(1), "rate_sum": rate, "day_sum": days}
    )
    return unweighted_df.withColumns(
        {f"weighted_{name}": weight * F.col(name) for name in ("rate_sum", "day_sum")}
    )


@dataclass(frozen=True)
class Portfolio:
    """A loan portfolio: ``loans`` has a client key and additive measures per row; ``clients`` is the cleaned client table."""

    loans: DataFrame
    clients: DataFrame

    @classmethod
    def from_exports(
        cls,
        repayments: DataFrame,
        clients: DataFrame,
        as_of: dt.date = EXPORT_DATE,
        early_rule: str = "literal",
    ) -> Portfolio:
        return cls(
            with_measures(assess_loans(parse_dates(repayments), as_of, early_rule)),
            clean_clients(clients),
        )

    def with_loans(self, loans: DataFrame) -> Portfolio:
        return replace(self, loans=loans)

    def dated(self) -> Portfolio:
        """Return the portfolio filtered to loans with a non-null start month."""
        return self.with_loans(self.loans.filter(F.col("start_month").isNotNull()))

    def per_client(
        self, keys: Sequence[str], measures: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Sum measures per matched client and ``keys``. Extra ``aggregates`` are unaffected by duplicate client rows."""
        client_totals = _aggregate_per_client(self.loans, keys, measures, aggregates)
        return weight_by_listings(
            client_totals.join(count_client_listings(self.clients), "client_uuid"),
            measures,
        )

    def totals(self, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
        return grouped_total(self.per_client(keys, measures), keys, measures)

    def segment_totals(
        self, dimensions: Sequence[str], keys: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Sum measures per ``dimension``, ``segment`` and ``keys`` for all dimensions at once, keeping null segments."""
        _validate_dimensions(dimensions, DIMENSIONS)
        loan_dimensions = [name for name in dimensions if name not in CLIENT_DIMENSIONS]
        client_totals = grouped_total(
            self.loans, ["client_uuid", *keys, *loan_dimensions], measures
        )
        joined_df = weight_by_listings(
            client_totals.join(self._segment_listings(dimensions), "client_uuid"),
            measures,
        )
        if loan_dimensions:
            cases = [
                (F.col("dimension") == name, F.col(name).cast("string"))
                for name in loan_dimensions
            ]
            joined_df = joined_df.withColumn(
                "segment", case_when(cases, F.col("segment"))
            )
        return grouped_total(joined_df, [*_SEGMENT_KEYS, *keys], measures)

    def segment_clients(
        self, dimensions: Sequence[str], keys: Sequence[str]
    ) -> DataFrame:
        """Count distinct clients as ``client_count`` per ``dimension``, ``segment`` and ``keys``."""
        _validate_dimensions(dimensions, CLIENT_DIMENSIONS)
        active_clients = self.loans.select("client_uuid", *keys).distinct()
        client_segments = active_clients.join(
            self._segment_listings(dimensions), "client_uuid"
        )
        return grouped_total(
            client_segments, [*_SEGMENT_KEYS, *keys], [], count="client_count"
        )

    def snapshot(self) -> Portfolio:
        """Join and materialize the portfolio once for reports by month, status and segment.

        Reports then read this summary instead of the exports, so they stay consistent with each other
        even if the exports change in the meantime.
        """
        clients = materialize(self.clients)
        client_counts = grouped_total(
            filter_valid_client_ids(clients),
            ["client_uuid", *CLIENT_DIMENSIONS],
            [],
            count="listings",
        )
        client_totals = grouped_total(
            self.loans,
            ["client_uuid", "start_month", "account_status", "times_rescheduled"],
            MEASURES,
        )
        return _Snapshot(
            materialize(
                weight_by_listings(
                    client_totals.join(client_counts, "client_uuid"), MEASURES
                )
            ),
            clients,
        )

    def _segment_listings(self, dimensions: Sequence[str]) -> DataFrame:
        """Count client rows per client, dimension and segment. The segment is null for loan-level dimensions."""
        segments = {
            name: F.col(name) if name in CLIENT_DIMENSIONS else F.lit(None)
            for name in dimensions
        }
        segment_structs = [
            F.struct(
                F.lit(name).alias("dimension"), segment.cast("string").alias("segment")
            )
            for name, segment in segments.items()
        ]
        client_segments = filter_valid_client_ids(self.clients).select(
            "client_uuid", F.inline(F.array(*segment_structs))
        )
        return grouped_total(
            client_segments, ["client_uuid", *_SEGMENT_KEYS], [], count="listings"
        )


class _Snapshot(Portfolio):
    """A portfolio whose ``loans`` are already joined to client segments and weighted by ``listings``."""

    def per_client(
        self, keys: Sequence[str], measures: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        return _aggregate_per_client(self.loans, keys, measures, aggregates)

    def totals(self, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
        return grouped_total(self.loans, keys, measures)

    def segment_totals(
        self, dimensions: Sequence[str], keys: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        _validate_dimensions(dimensions, DIMENSIONS)
        string_casts = {name: F.col(name).cast("string") for name in dimensions}
        wide_df = self.totals([*dimensions, *keys], measures).withColumns(string_casts)
        long_df = wide_df.unpivot([*keys, *measures], list(dimensions), *_SEGMENT_KEYS)
        return grouped_total(long_df, [*_SEGMENT_KEYS, *keys], measures)


def weight_by_listings(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: F.col(name) * F.col("listings") for name in measures}
    ).drop("listings")


def _aggregate_per_client(
    loans: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    return loans.groupBy("client_uuid", *keys).agg(
        *alias_columns({name: F.sum(name) for name in measures} | aggs)
    )


def _validate_dimensions(dimensions: Sequence[str], choices: Sequence[str]) -> None:
    unknown = sorted(set(dimensions) - set(choices))
    if unknown:
        raise ValueError(f"cannot segment this by {unknown}; choose from {choices}")
