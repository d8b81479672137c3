"""Approximate portfolio metrics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.functions.loans import annual_rate, loan_duration
from trivane.operators.loans.book import filter_valid_client_ids
from trivane.operators.loans.portfolio import Portfolio
from trivane.operators.quantiles import approx_quantiles, sketch_salt_key
from trivane.operators.relational import grouped_total, nested_aggregate

# A theta sketch keeps the 2**14 smallest hashes (128 KiB). It is exact up to that many clients and has a
# standard error of 0.8% beyond. Unlike HyperLogLog's running estimate, it does not depend on row order.
SKETCH_BITS = 14

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def monthly_client_sketches(portfolio: Portfolio) -> DataFrame:
    """Return the exact loan count and a mergeable theta sketch of client IDs per start month."""
    return nested_aggregate(
        portfolio.dated()
        .per_client(["start_month"], ["loans"])
        .withColumn("branch", sketch_salt_key()),
        ["start_month"],
        ["branch"],
        {
            "loans": F.sum("loans"),
            "clients": F.theta_sketch_agg("client_uuid", SKETCH_BITS),
        },
        {"loans": F.sum("loans"), "clients": F.theta_union_agg("clients", SKETCH_BITS)},
    )


def active_clients(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into loan counts and estimated distinct clients per month, per year and overall."""
    periods = F.array(
        F.date_format("start_month", "yyyy-MM"),
        F.date_format("start_month", "yyyy"),
        F.lit("all"),
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("clients", SKETCH_BITS))
    by_period = sketches.withColumn("period", F.explode(periods)).groupBy("period")
    return by_period.agg(
        F.sum("loans").alias("loans"), estimate.alias("client_estimate")
    )


def rate_quartiles(portfolio: Portfolio, relative_error: float = 0.003) -> DataFrame:
    """Compute approximate quartiles of the annual rate in percent per industry.

    ``relative_error`` bounds the rank error as a fraction of the loans. A loan counts once per listing of its client.
    """
    has_valid_rate = (
        (F.col("current_principal") > 0)
        & (loan_duration() > 0)
        & F.col("current_interest").isNotNull()
    )
    rates = portfolio.loans.filter(has_valid_rate).select(
        "client_uuid", (100 * annual_rate()).alias("rate")
    )
    with_industry = filter_valid_client_ids(portfolio.clients).filter(
        F.col("industry").isNotNull()
    )
    industries = grouped_total(
        with_industry, ["client_uuid", "industry"], [], count="listings"
    )
    industry_rates = rates.join(industries, "client_uuid")
    quartiles = approx_quantiles(
        industry_rates,
        ["industry"],
        "rate",
        QUARTILES,
        relative_error,
        copies="listings",
    )
    return quartiles.select("industry", F.col("observed").alias("loans"), *QUARTILES)
