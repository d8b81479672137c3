import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    generate_text,
    tokens,
    words,
)
from trivane.llm.components import merge_labels
from trivane.llm.near_dedup import (
    SimilaritySettings,
    _merge_bucket_clusters,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from trivane.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from trivane.llm.queries import read_corpus_table, near_duplicates


def weights(text, size=5):
    text_tokens = tokens(text)
    return Counter(
        tuple(text_tokens[start : start + size])
        for start in range(max(len(text_tokens) - size + 1, 1))
    )


def brute_force_similarity(x, y):
    pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count / sum(n * max(u / a, v / b) for (u, v), n in pairs.items())
        for (a, b), count in pairs.items()
        if a and b
    )


def brute_force_clusters(rows):
    shingles = {doc_id: weights(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in combinations(shingles, 2):
        if (
            not shingles[a].keys().isdisjoint(shingles[b])
            and brute_force_similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(members)) for doc_id, members in clusters.items()]


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = rng.choice(["the", "of", "and"])
    return " ".join(edited)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("a a a b", "a b b b"),
        ("a b c d", "c d e"),
        ("a", "a a a"),
        ("a " * 500 + generate_text(3000, 1), generate_text(3000, 1)),
    ],
    ids=["other weights", "unweighted", "scaled", "one heavy shingle"],
)
def test_signature_match_rate_approximates_exact_similarity(left, right):
    shingles = Shingles.of([left.encode(), b"", right.encode()], 1)
    expected = brute_force_similarity(weights(left, 1), weights(right, 1))
    assert probability_jaccard(shingles[0], shingles[2]) == pytest.approx(expected)
    signatures = np.hstack(
        [compute_signatures(shingles, 120, seed) for seed in range(40)]
    )
    assert np.mean(signatures[0] == signatures[2]) == pytest.approx(expected, abs=0.025)


def test_signature_is_independent_of_other_texts_in_chunk():
    texts = [generate_text(count, count).encode() for count in (1, 4, 0, 5, 2000, 3)]
    batched = compute_signatures(Shingles.of(texts, 5), 120, 0)
    np.testing.assert_array_equal(
        batched,
        np.vstack(
            [compute_signatures(Shingles.of([text], 5), 120, 0) for text in texts]
        ),
    )


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_of_path_and_star_graphs(frame, links_per_task):
    path = random.Random(3).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(150, leaf) for leaf in range(100, 150)]]
    labels = frame(
        "node bigint, label bigint",
        [(node, node) for node in [*path, 99, *range(100, 151)]],
    )
    expected = [
        *[(node, 0) for node in path],
        (99, 99),
        *[(node, 100) for node in range(100, 151)],
    ]
    assert_same_rows(
        merge_labels(labels, frame("left bigint, right bigint", edges), links_per_task),
        expected,
    )


def test_dense_clusters_near_threshold_match_brute_force(frame):
    rng = random.Random(4)
    base = words(90, "base")
    passage = generate_text(70, "passage")
    sliding_words = words(200, "drift")
    texts = [apply_random_edits(base, rng.randint(1, 3), rng) for _ in range(120)]
    texts += [
        f"{passage} {generate_text(rng.randint(6, 25), n % 50)}" for n in range(70)
    ]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 100, 9)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)) + [passage] * 100))
    expected = brute_force_clusters(rows)
    assert 20 < len({cluster_id for _, cluster_id in expected}) < 180
    assert_same_rows(cluster_near_duplicates(frame(TEXT_SCHEMA, rows)), expected)


def test_finds_duplicate_pair_at_end_of_bucket(frame):
    texts = [*[generate_text(60, n) for n in range(6)], generate_text(60, 5) + " more"]
    labels = frame("node bigint, label bigint", [(node, node) for node in range(7)])
    bucket_exprs = (
        "0L AS bucket",
        "56D AS total",
        "56 AS shareable",
        "0L AS repeats",
        "node / 100 AS slack",
    )
    texts_df = frame("node bigint, text string", list(enumerate(texts)))
    merged_labels = _merge_bucket_clusters(
        labels.selectExpr("node", *bucket_exprs), labels, texts_df, SimilaritySettings()
    )
    assert_same_rows(merged_labels, [(node, min(node, 5)) for node in range(7)])


def test_threshold_is_inclusive_and_similarity_is_weighted(frame):
    at_threshold = words(14, "exact")
    below_threshold = words(23, "below")
    phrase = generate_text(5, "refrain")
    texts = [
        at_threshold,
        at_threshold[:12],
        below_threshold,
        below_threshold[:19],
        [phrase] * 2 + words(60, 0),
        [phrase] * 30 + words(60, 0),
    ]
    actual = cluster_near_duplicates(
        frame(TEXT_SCHEMA, list(enumerate(map(" ".join, texts))))
    )
    assert_same_rows(actual, [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4), (5, 5)])


def test_query_matches_brute_force(spark, small_data_dir):
    expected = brute_force_clusters(
        read_corpus_table(spark, small_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        near_duplicates(spark, small_data_dir), [(a, b, a != b) for a, b in expected]
    )


def test_handles_edge_case_rows(odd_docs):
    min_long = -(2**63)
    expected = [
        (None, 1),
        (None, None),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (5, 5),
        (6, 6),
        (6, 6),
        (min_long, min_long),
    ]
    assert_same_rows(cluster_near_duplicates(odd_docs), expected)
    deduplicated = assert_extra_columns_preserved(drop_near_duplicates(odd_docs))
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [None, 1, 4, 5, 6, 6, min_long]
    )


def test_handles_empty_table(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []
