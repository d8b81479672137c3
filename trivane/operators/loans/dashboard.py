"""Supported requests for the sales and risk dashboard, and the queries that compute their chart data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import level_order
from trivane.operators.loans import reports
from trivane.operators.loans.book import SIZE_LEVELS
from trivane.operators.loans.portfolio import CLIENT_DIMENSIONS, DIMENSIONS, Portfolio


class Request(NamedTuple):
    view_name: str
    graph: str
    measure: str


@dataclass(frozen=True)
class _ReportSource:
    """A report function, the graphs and measures it provides, and its segment column."""

    view_name: str
    report: Callable[..., DataFrame]
    graphs: dict[str, Sequence[str]]
    segment: str | None = None

    @property
    def by_dimension(self) -> bool:
        return self.segment == "segment"

    @property
    def requests(self) -> list[Request]:
        return [
            Request(self.view_name, graph, name)
            for graph, measures in self.graphs.items()
            for name in measures
        ]


_RATE_MEASURES = ("standard_rate", "weighted_rate")
_CLIENT_MEASURES = ("client_count", "client_pct")
_STATUS_MEASURES = ("amount", "loans", "amount_pct", "loans_pct")
_SALES_MEASURES_BY_GRAPH = {
    "total_origination": ("amount", "loans"),
    "origination_per_client": ("mean_amount", "mean_loans"),
    "monthly_interest_rate": _RATE_MEASURES,
    "monthly_duration": ("standard_days", "weighted_days"),
}
_REPORT_SOURCES = (
    _ReportSource("sales", reports.monthly_sales, _SALES_MEASURES_BY_GRAPH),
    _ReportSource(
        "clients",
        reports.clients_by_segment,
        dict.fromkeys(CLIENT_DIMENSIONS, _CLIENT_MEASURES),
        "segment",
    ),
    _ReportSource(
        "clients",
        reports.clients_by_reschedules,
        {"times_rescheduled": _CLIENT_MEASURES},
        "times_rescheduled",
    ),
    _ReportSource(
        "clients",
        reports.new_vs_existing,
        {"new_vs_existing": _CLIENT_MEASURES},
        "client_type",
    ),
    _ReportSource("status", reports.status_overall, {"overall": _STATUS_MEASURES}),
    _ReportSource(
        "status",
        reports.status_by_segment,
        dict.fromkeys(DIMENSIONS, _STATUS_MEASURES),
        "segment",
    ),
    _ReportSource(
        "interest", reports.interest_rate_overall, {"overall": _RATE_MEASURES}
    ),
    _ReportSource(
        "interest",
        reports.interest_rate_by_segment,
        dict.fromkeys(DIMENSIONS, _RATE_MEASURES),
        "segment",
    ),
)

REQUESTS = tuple(request for source in _REPORT_SOURCES for request in source.requests)


def list_graphs(view_name: str) -> list[str]:
    """Return the graphs available in a view."""
    return list(
        dict.fromkeys(
            request.graph for request in REQUESTS if request.view_name == view_name
        )
    )


def list_measures(view_name: str, graph: str) -> list[str]:
    """Return the measures available for a graph."""
    return [
        request.measure for request in REQUESTS if request[:2] == (view_name, graph)
    ]


def validate_request(view_name: str, graph: str, measure: str) -> Request:
    """Return the validated request, or raise ``ValueError`` listing the choices for the first invalid argument."""
    views = list(dict.fromkeys(request.view_name for request in REQUESTS))
    for value, choices in (
        (view_name, views),
        (graph, list_graphs(view_name)),
        (measure, list_measures(view_name, graph)),
    ):
        if value not in choices:
            raise ValueError(f"the dashboard has no {value!r}; choose from {choices}")
    return Request(view_name, graph, measure)


def portfolio_report(
    portfolio: Portfolio, view_name: str, graph: str, measure: str
) -> DataFrame:
    """Compute the chart data for one request directly from the portfolio."""
    request = validate_request(view_name, graph, measure)
    source = next(source for source in _REPORT_SOURCES if request in source.requests)
    return sort_for_chart(_compute_figures(portfolio, source, [request]), request)


def dashboard_figures(portfolio: Portfolio) -> DataFrame:
    """Compute the chart data for all requests from a single portfolio snapshot."""
    snapshot = portfolio.snapshot()
    return reduce(
        DataFrame.unionByName,
        [
            _compute_figures(snapshot, source, source.requests)
            for source in _REPORT_SOURCES
        ],
    )


def sort_for_chart(figures: DataFrame, request: Request) -> DataFrame:
    """Sort one request's chart data in display order: chronologically, or by account status and ascending value."""
    segment = F.col("segment")
    if request.view_name in ("status", "interest"):
        return figures.orderBy("account_status", F.asc_nulls_last("figure"), segment)
    if request.graph == "company_size":
        segment = level_order(segment, SIZE_LEVELS)
    elif request.graph == "times_rescheduled":
        segment = segment.cast("int")
    return figures.orderBy("start_month", segment)


def _compute_figures(
    portfolio: Portfolio, source: _ReportSource, requests: Sequence[Request]
) -> DataFrame:
    """Run a report once and unpivot the requested measures into long format."""
    if source.by_dimension:
        report_df = source.report(
            portfolio, list(dict.fromkeys(request.graph for request in requests))
        )
        graph_measures = dict.fromkeys(
            ("dimension", request.measure) for request in requests
        )
    else:
        report_df = source.report(portfolio)
        graph_measures = dict.fromkeys(
            (f"'{request.graph}'", request.measure) for request in requests
        )
    month, segment, status = (
        name if name in report_df.columns else "NULL"
        for name in ("start_month", source.segment, "account_status")
    )
    stack_args = ", ".join(
        f"{graph}, '{measure}', double({measure})" for graph, measure in graph_measures
    )
    return report_df.selectExpr(
        f"'{source.view_name}' AS view_name",
        f"date({month}) AS start_month",
        f"string({segment}) AS segment",
        f"string({status}) AS account_status",
        f"stack({len(graph_measures)}, {stack_args}) AS (graph, measure, figure)",
    ).select(*Request._fields, "start_month", "segment", "account_status", "figure")
