"""Reshape an indicator panel (one row per country and indicator, one column per year) into matrices."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trivane.functions.cleaning import (
    column,
    finite_or_null,
    first_word,
    null_as_false,
    is_finite,
    percent,
)
from trivane.operators.relational import (
    distinct_count,
    grouped_total,
    melt_long,
    pivot_wide,
    with_sort_order,
)

STUDY_REGION = "East Asia & Pacific"
STUDY_YEAR = 2019

# The nine indicators in the study, each identified by the first word of its name.
STUDY_INDICATORS = (
    "Access",
    "GDP",
    "Merchandise",
    "Prevalence",
    "School",
    "Secure",
    "Statistical",
    "Vulnerable",
    "Women",
)


def short_names(names: Sequence[str]) -> list[str]:
    """Return the lowercased first word of each name, raising ``ValueError`` on collisions."""
    words = [name.split(" ")[0].lower() for name in names]
    duplicates = [word for word, count in Counter(words).items() if count > 1]
    if duplicates:
        raise ValueError(f"several names shorten to {duplicates}")
    return words


def shorten_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed(dict(zip(names, short_names(names))))


def year_columns(panel_df: DataFrame) -> dict[str, int]:
    """Map column names such as ``y2019`` or ``2019`` to their year."""
    return {
        name: int(name[-4:])
        for name in panel_df.columns
        if re.fullmatch(r"y?\d{4}", name)
    }


def join_country_metadata(panel_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Left join each country's ``region``; ``in_meta`` distinguishes unmatched codes from those with a null region."""
    regions_df = countries_df.select(
        "country_code", "region", F.lit(True).alias("in_meta")
    )
    return panel_df.join(regions_df, "country_code", "left").withColumn(
        "in_meta", null_as_false(F.col("in_meta"))
    )


def filter_panel(
    panel_df: DataFrame, region: str | None, indicators: Sequence[str]
) -> DataFrame:
    """Filter to the given indicators and region, or to any non-null region if ``region`` is None.

    Indicators match on their full name or its first word; the matching entry is added as ``indicator``.
    """
    name = F.col("indicator_name")
    allowed = list(indicators)
    in_region = (
        F.col("region").isNotNull() if region is None else F.col("region") == region
    )
    filtered_df = panel_df.filter(
        in_region & (name.isin(allowed) | first_word(name).isin(allowed))
    )
    return filtered_df.withColumn(
        "indicator", F.when(name.isin(allowed), name).otherwise(first_word(name))
    )


def select_period(panel_df: DataFrame, year: int) -> DataFrame:
    """Replace the year columns with the given year's ``reading``, setting non-finite values to null."""
    year_cols = year_columns(panel_df)
    col_by_year = {col_year: name for name, col_year in year_cols.items()}
    if year not in col_by_year:
        raise ValueError(f"the panel has the years {sorted(col_by_year)}, not {year}")
    return panel_df.withColumn(
        "reading", finite_or_null(column(col_by_year[year]))
    ).drop(*year_cols)


def melt_years(panel_df: DataFrame) -> DataFrame:
    """Unpivot the year columns into ``year_no`` and ``reading``, keeping only finite values."""
    years = year_columns(panel_df)
    long_df = melt_long(
        panel_df,
        [name for name in panel_df.columns if name not in years],
        years,
        "year_no",
        "reading",
    )
    return long_df.filter(is_finite(F.col("reading")))


def pivot_indicators(
    readings_df: DataFrame, keys: Sequence[str], indicators: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key and one short-named column per indicator; missing or conflicting values are null."""
    return shorten_column_names(
        pivot_wide(readings_df, keys, "indicator", "reading", indicators), indicators
    )


def find_conflicting_cells(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key and indicator that has conflicting readings, with their minimum and maximum."""
    min_max_aggs = F.min("reading").alias("lowest"), F.max("reading").alias("highest")
    return (
        readings_df.groupBy(*keys, "indicator")
        .agg(*min_max_aggs)
        .filter(F.col("lowest") < F.col("highest"))
    )


def find_name_collisions(readings_df: DataFrame) -> DataFrame:
    """Return distinct indicator names that match the same first word and therefore map to the same variable."""
    names_df = readings_df.select("indicator", "indicator_name").distinct()
    collisions_df = distinct_count(
        names_df, ["indicator"], "indicator_name", "names"
    ).filter(F.col("names") > 1)
    return names_df.join(collisions_df, "indicator", "left_semi")


def indicator_coverage(panel_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Count the countries reporting each indicator per region and year, ranked by descending coverage."""
    year_cols = year_columns(panel_df)
    # The country-only grouping set yields one row per country, which is used to count each region's countries.
    code = F.col("country_code")
    name = F.col("indicator_name")
    reported_flags_df = panel_df.groupingSets([[code, name], [code]], code, name).agg(
        *[F.max(is_finite(column(year)).cast("int")).alias(year) for year in year_cols]
    )
    with_region_df = join_country_metadata(reported_flags_df, countries_df).filter(
        F.col("region").isNotNull()
    )
    totals_df = grouped_total(
        with_region_df, ["region", "indicator_name"], list(year_cols), count="countries"
    )
    # After aggregation each region has one row per indicator, so the window partitions are small.
    counts_df = totals_df.withColumn(
        "countries", F.max("countries").over(Window.partitionBy("region"))
    )
    indicators_df = counts_df.filter(name.isNotNull())
    long_df = melt_long(
        indicators_df,
        ["region", "indicator_name", "countries"],
        year_cols,
        "year_no",
        "reported",
    )
    missing_pct = percent(
        F.col("countries") - F.col("reported"), F.col("countries")
    ).alias("missing_pct")
    report_df = long_df.select(
        "region", "indicator_name", "year_no", "countries", "reported", missing_pct
    )
    return with_sort_order(
        report_df, ["region", "year_no"], [-F.col("reported"), name], "rank_no"
    )
