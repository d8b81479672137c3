import math

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from trivane.llm.pivot_search import build_index, quantize, scan_page, search
from trivane.llm.queries import top_inner_products
from trivane.llm.queries_sql import TOP_INNER_PRODUCTS_SQL

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return expected


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        top_inner_products(spark, data_dir), TOP_INNER_PRODUCTS_SQL, data_dir
    )


def test_multi_page_search_handles_clusters_ties_and_skew(frame):
    rng = np.random.default_rng(6)
    centroids = rng.integers(-60, 60, (12, 4))
    vectors = (
        centroids[rng.integers(12, size=1400)] + rng.integers(-3, 4, (1400, 4))
    ).tolist()
    rows = list(
        zip(
            rng.permutation(2102).tolist(),
            [*vectors, *[[50, 50, -50, 9]] * 700, [0] * 4, [1, 0, 0, 0]],
        )
    )
    queries = [*rows[:-2:30], *rows[-2:], (-1, [-5, 2, 0, 1, 99])]
    index = build_index(frame(VECTOR_SCHEMA, rows), page_rows=100)
    assert index.directory.page_counts.max() >= 7
    queries_with_duplicate = frame(VECTOR_SCHEMA, queries + queries[:1])
    expected = brute_force_top_k(rows, queries, 7)
    assert_same_rows(search(index, queries_with_duplicate, k=7), expected)
    # This small task budget puts each page in its own group and splits the queries into several batches.
    assert_same_rows(
        search(index, queries_with_duplicate, k=7, task_bytes=1500), expected
    )


def test_page_scan_terminates_early(frame):
    angles = np.linspace(0, 3, 8000)
    rows = list(
        enumerate(
            (1e6 * np.column_stack([np.cos(angles), np.sin(angles)]))
            .astype(int)
            .tolist()
        )
    )
    index = build_index(frame(VECTOR_SCHEMA, rows), page_rows=10_000, max_pivots=1)
    page = np.frombuffer(index.pages.first().vectors, index.directory.geometry.record)
    queries = page[::1000].copy()
    queries["floor"] = -(2**63)
    top_k, num_products = scan_page(index.directory.geometry, page, queries, 3)
    expected = brute_force_top_k(rows, [rows[n] for n in queries["id"]], 3)
    assert top_k[:, 1:].tolist() == [
        [vec_id, score] for _, _, vec_id, score in expected
    ]
    assert num_products < 0.1 * len(queries) * len(page)


def test_handles_edge_case_embeddings(frame):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    valid_rows = [
        (5, [0.5, -0.001]),
        (5, [0.5, -0.001]),
        (6, []),
        (7, [1.0, 1.0, 1.0]),
        (7, [0.0]),
    ]
    vectors = quantize(
        frame("embeddings", invalid_rows + valid_rows).selectExpr(
            "*", "'x' AS vector", "'y' AS pivot"
        )
    )
    expected = [(5, [128, -1]), (6, []), (7, [256, 256, 256])]
    assert_same_rows(vectors, expected)
    assert_same_rows(
        search(build_index(vectors), vectors), brute_force_top_k(expected, expected, 5)
    )


def test_scores_are_exact_beyond_double_precision(frame):
    rows = [(n, [2**30 + 1, n]) for n in range(1, 5)]
    vectors = frame(VECTOR_SCHEMA, rows)
    assert_same_rows(
        search(build_index(vectors), vectors, k=2), brute_force_top_k(rows, rows, 2)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]], ids=["empty", "only the query"])
def test_search_without_candidates_returns_no_rows(frame, rows):
    assert (
        search(
            build_index(frame(VECTOR_SCHEMA, rows)), frame(VECTOR_SCHEMA, [(0, [1, 2])])
        ).collect()
        == []
    )
