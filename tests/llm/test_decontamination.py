import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_documents,
    generate_text,
    words,
)
from trivane.llm.cgk import find_best_match, calibrate_hashes
from trivane.llm.decontamination import LeakDetectionSettings, decontaminate, find_leaks
from trivane.llm.queries import benchmark_leaks, read_corpus_table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (word != pattern_word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(original, num_edits, rng):
    """Return a copy of ``original`` with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + 1] = rng.choice(
            [["other"], ["other", edited[position]], []]
        )
    return edited


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match(pattern, text) == brute_force_best_match(pattern, text)


def test_embedding_is_robust_to_insertion():
    hashes = calibrate_hashes(55, 60, 12, 0.99, 0)
    original, unrelated = np.random.default_rng(7).integers(
        1, 1 << 64, (2, 55), np.uint64
    )
    sequences = np.concatenate(
        [original, np.insert(original, 3, unrelated[0])[:55], unrelated]
    )
    starts = np.arange(3) * 55
    embeddings = hashes.embed(sequences, starts, starts + 55)
    assert np.mean(embeddings[..., 0] == embeddings[..., 1]) > 0.6
    assert np.mean(embeddings[..., 0] == embeddings[..., 2]) < 0.01


def test_recall_and_exact_distances_at_max_edits(frame):
    rng = random.Random(8)
    items = [words(length, length) for length in range(5, 65, 2)]
    texts, expected = [], set()
    for doc_id in range(900):
        item_id = doc_id % len(items)
        max_edits = len(items[doc_id % len(items)]) // 5
        edited = apply_random_edits(
            items[item_id], max_edits if doc_id < 750 else max_edits + 3, rng
        )
        texts.append(
            words(rng.choice([0, 30]), -doc_id, "bb")
            + edited
            + words(rng.choice([0, 30]), doc_id, "bb")
        )
        distance, end = brute_force_best_match(items[item_id], texts[-1])
        expected |= (
            {(doc_id, item_id, distance, end)} if distance <= max_edits else set()
        )
    docs, benchmark = (
        frame(s, list(enumerate(map(" ".join, rows))))
        for s, rows in ((TEXT_SCHEMA, texts), (BENCHMARK_SCHEMA, items))
    )
    actual = set(map(tuple, find_leaks(docs, benchmark).collect()))
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_recall_for_left_truncated_item_at_document_start(frame):
    items = [words(5 + n % 60, n) for n in range(300)]
    texts = [
        item[len(item) // 5 :] + words(30 * (n % 2), n, "bb")
        for n, item in enumerate(items)
    ]
    expected = {
        (n, n, *brute_force_best_match(*pair))
        for n, pair in enumerate(zip(items, texts))
    }
    docs, benchmark = (
        frame(s, list(enumerate(map(" ".join, rows))))
        for s, rows in ((TEXT_SCHEMA, texts), (BENCHMARK_SCHEMA, items))
    )
    actual = set(map(tuple, find_leaks(docs, benchmark).collect()))
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)


@pytest.mark.parametrize(
    "bytes_per_pass", [1 << 20, 700], ids=["one pass", "several passes"]
)
def test_leak_matching_criteria(frame, bytes_per_pass):
    item = words(20, "item", "cc")
    long_item = words(200, "long")
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, " ".join(long_item)),
        (3, "kaka tu"),
        (4, None),
        (5, ""),
    ]
    texts = [
        "“" + ",\n".join(item).upper() + "!”",
        f"{generate_text(120_000, 'before')} {' '.join(item)}",
        " ".join(long_item[100:150]),
        " ".join(item[:10]),
        " ".join(item[10:]),
        " ".join(reversed(item)),
        "kaka tu",
    ]
    args = (
        frame(TEXT_SCHEMA, list(enumerate(texts))),
        frame(BENCHMARK_SCHEMA, items),
        LeakDetectionSettings(bytes_per_pass=bytes_per_pass),
    )
    assert_same_rows(
        find_leaks(*args), [(0, 1, 0, 20), (1, 1, 0, 120_020), (2, 2, 0, 50)]
    )
    assert sorted(row.doc_id for row in decontaminate(*args).collect()) == [3, 4, 5, 6]


def test_query_flags_exactly_the_contaminated_documents(spark, data_dir):
    def read_normalized_texts(table_name):
        rows = read_corpus_table(spark, data_dir, table_name).collect()
        return {
            row[0]: f" {' '.join(re.findall(r'[^\W_]+', row.text.casefold()))} "
            for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, sum(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    assert any(count for _, count in expected)
    actual = benchmark_leaks(spark, data_dir).select(
        "doc_id", "items_found", "contaminated"
    )
    assert_same_rows(actual, [(doc_id, count, count > 0) for doc_id, count in expected])


def test_edge_case_rows(frame, odd_docs):
    benchmark = frame(
        BENCHMARK_SCHEMA,
        [(None, generate_text(40, "repeated")), (1, generate_text(30, "no id"))],
    )
    assert_same_rows(
        find_leaks(odd_docs, benchmark),
        [(5, None, 0, 40), (5, None, 0, 40), (None, 1, 0, 30)],
    )
    assert (
        len(assert_extra_columns_preserved(decontaminate(odd_docs, benchmark)))
        == len(make_edge_case_documents()) - 3
    )


def test_empty_tables_and_invalid_settings(frame, odd_docs, no_docs):
    assert decontaminate(odd_docs, frame(BENCHMARK_SCHEMA, [])).count() == len(
        make_edge_case_documents()
    )
    assert (
        find_leaks(
            no_docs, frame(BENCHMARK_SCHEMA, [(1, generate_text(9, 1))])
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="max_edit_share"):
        LeakDetectionSettings(max_edit_share=0.5)
