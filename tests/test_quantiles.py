import numpy as np
import pytest

from tests.compare import assert_same_rows
from trivane.operators import quantiles

QUANTILE_PROBABILITIES = {"low": 0.1, "middle": 0.5, "high": 0.99}


def test_weighted_sketches_of_disjoint_ranges_merge_within_rank_error(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "TASKS_PER_SKETCH", 2)
    df = spark.range(0, 60_000, numPartitions=7).selectExpr(
        "'key' AS key", "sqrt(id) AS value", "1 + id % 3 AS n"
    )
    actual = quantiles.approx_quantiles(
        df, ["key"], "value", QUANTILE_PROBABILITIES, 0.005, copies="n"
    ).first()
    values = np.repeat(np.sqrt(np.arange(60_000)), 1 + np.arange(60_000) % 3)
    assert actual[1:5] == pytest.approx((len(values), 0, values.mean(), values.max()))
    assert {
        name: np.mean(values <= actual[name]) for name in QUANTILE_PROBABILITIES
    } == pytest.approx(QUANTILE_PROBABILITIES, abs=0.005)


def test_ignores_null_values_but_keeps_their_groups(frame):
    df = frame("key string, value double", [("a", None), (None, 2.0), (None, None)])
    actual_df = quantiles.approx_quantiles(df, ["key"], "value", {"median": 0.5}, 0.1)
    assert_same_rows(
        actual_df, [("a", 0, None, None, None, None), (None, 1, 2.0, 2.0, 2.0, 2.0)]
    )
