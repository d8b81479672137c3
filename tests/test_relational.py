import datetime as dt
import math
import random
from itertools import accumulate, groupby

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trivane.functions import cleaning
from trivane.functions.vectors import is_valid_vector
from trivane.operators import ordered, relational


def evaluate(frame, data_type, expression, values):
    df = frame(f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def test_parse_date_accepts_only_valid_iso_dates(frame):
    invalid = [
        "2019-02-29",
        "2019-1-01",
        " 2019-01-01",
        "2019-01-01\n",
        "2019-01-01 10:00",
        "2019-01",
        "0000-01-01",
    ]
    date_strings = ["2020-02-29", "", "NA", None, *invalid]
    assert evaluate(frame, "string", cleaning.parse_date, date_strings) == [
        dt.date(2020, 2, 29),
        *[None] * 10,
    ]


def test_case_when_returns_first_matching_branch(frame):
    def classify_size(value):
        return cleaning.case_when(
            [(value > 10, "large"), (value > 1, "medium")], F.lit("other")
        )

    assert evaluate(frame, "int", classify_size, [20, 5, 0, None]) == [
        "large",
        "medium",
        "other",
        "other",
    ]


def test_is_valid_vector_requires_expected_length_and_finite_values(frame):
    vectors = [
        [1.0, 2.0],
        [1.0],
        [1.0, 2.0, 3.0],
        None,
        *[[1.0, invalid] for invalid in (None, math.nan, -math.inf, math.inf)],
    ]
    assert (
        evaluate(
            frame, "array<float>", lambda value: is_valid_vector(value, 2), vectors
        )
        == [True] + [False] * 7
    )


def test_weighted_mean_includes_weights_of_null_values(frame):
    df = frame(
        "g int, x double, w double",
        [(1, 10.0, 1.0), (1, None, 3.0), (2, 5.0, 2.0), (2, 7.0, -2.0)],
    )
    assert_same_rows(
        df.groupBy("g").agg(relational.weighted_mean(F.col("x"), F.col("w"))),
        [(1, 2.5), (2, None)],
    )


def test_row_count_includes_nulls_and_distinct_count_excludes_them(frame):
    df = frame("g int, x int", [(1, 2), (1, 2), (1, None), (2, None)])
    assert_same_rows(
        relational.grouped_total(df, ["g"], ["x"], count="n"), [(1, 4, 3), (2, 0, 1)]
    )
    assert_same_rows(relational.distinct_count(df, ["g"], "x", "n"), [(1, 1), (2, 0)])


def test_latest_rows_returns_entire_row_including_nulls(frame):
    df = frame(
        "id int, version int, x int",
        [(1, None, 5), (1, 2, None), (1, 1, 7), (2, None, 9)],
    )
    assert_same_rows(
        relational.latest_rows(df, ["id"], ["version"]), [(1, 2, None), (2, None, 9)]
    )


def test_group_aggregates_include_null_keys(frame):
    df = frame("g int, x int", [(None, 1), (None, 2), (1, 5)])
    expected = [(None, 1, 3), (None, 2, 3), (1, 5, 5)]
    assert_same_rows(
        relational.with_group_aggregates(df, ["g"], total=F.sum("x")), expected
    )


def test_missing_levels_are_zero_filled_per_key_and_for_empty_input(frame):
    schema = "month int, size string, n bigint"
    levels = [{"size": "small"}, {"size": "large"}]
    report_df = frame(schema, [(1, "small", 4), (2, None, 1)])
    expected = [
        (1, "small", 4),
        (1, "large", 0),
        (2, None, 1),
        (2, "small", 0),
        (2, "large", 0),
    ]
    assert_same_rows(
        relational.complete_levels(report_df, ["month"], levels, ["n"]), expected
    )
    assert_same_rows(
        relational.complete_levels(frame(schema, []), [], levels, ["n"]),
        [("small", 0), ("large", 0)],
    )


def test_melt_and_pivot_round_trip(frame):
    value_cols = ["a.b (x)", "2019"]
    wide_df = frame(
        "id int, `a.b (x)` double, `2019` double", [(1, 1.5, None), (2, None, None)]
    )
    long_df = relational.melt_long(
        wide_df, ["id"], {name: name for name in value_cols}, "name", "value"
    )
    assert_same_rows(
        relational.pivot_wide(
            long_df.union(long_df), ["id"], "name", "value", value_cols
        ),
        wide_df,
    )


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark, configure):
    df = spark.range(0, 60, numPartitions=4).withColumn("g", F.col("id") % 2)
    expected = [(58 + g - 2 * i, g, i + 1) for g in (0, 1) for i in range(3)]
    assert_same_rows(relational.top_k(df, ["g"], [F.desc("id")], 3), expected)
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert_same_rows(relational.top_k(df, ["g"], [F.desc("id")], 3), expected)


def test_running_sums_accumulate_across_all_block_levels(frame):
    rng = random.Random(1)
    range_starts = (-(2**63), -5, 2**21 - 3, 2**42 - 3, 2**63 - 9)
    rows = [
        (g, start + offset, rng.randrange(9))
        for g in (1, 2)
        for start in range_starts
        for offset in range(g, 8)
    ]
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group)
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(x for _, _, x in group_rows))
        ]
    rng.shuffle(rows)
    assert_same_rows(
        ordered.running_sums(
            frame("g int, at bigint, x int", rows), ["g"], "at", s=F.col("x")
        ),
        expected,
    )


def test_sorted_running_sums_accumulate_across_partitions(frame, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(g, x) for g, size in ((1, 90), (2, 1), (3, 20)) for x in range(size)]
    expected = [
        (
            g,
            x,
            sum(y for h, y in rows if h == g and y >= x),
            sum(y for h, y in rows if h == g),
        )
        for g, x in rows
    ]
    actual_df = ordered.sorted_running_sums(
        frame("g int, x int", rows), ["g"], [F.desc("x")], s=F.col("x")
    )
    assert_same_rows(actual_df.select("g", "x", "s", "s_total"), expected)


def test_rolling_aggregates_span_block_boundaries_and_gaps(frame):
    rng = random.Random(2)
    rows = [(1, pos, rng.randrange(100)) for pos in rng.sample(range(-60, 60), 80)]
    expected = [
        (g, pos, x, max(y for _, other_pos, y in rows if pos - 3 < other_pos <= pos))
        for g, pos, x in rows
    ]
    actual_df = ordered.rolling_aggregates(
        frame("g int, at bigint, x int", rows), ["g"], "at", 3, top=F.max("x")
    )
    assert_same_rows(actual_df, expected)
