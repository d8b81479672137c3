import os
import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_documents,
)
from trivane.llm.line_dedup import dedup_lines
from trivane.llm.queries import read_corpus_table, deduplicated_lines
from trivane.llm.suffix_array import rank_suffixes, suffix_array


def brute_force_dedup_lines(rows, min_chars):
    """Deduplicate boilerplate lines and the shortest run of at least ``min_chars`` characters starting at each line."""
    line_counts = Counter(line for _, text in rows for line in text.split("\n"))
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        for start in range(len(lines)):
            if line_counts[lines[start]] >= 10 and len(lines[start].split()) > 1:
                deleted |= {start} if lines[start] in seen else set()
                seen.add(lines[start])
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(len(line) + 1 for line in run) >= min_chars:
                    deleted |= set(range(start, end)) if run in seen else set()
                    seen.add(run)
                    break
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in deleted),
                len(deleted),
            )
        )
    return result


def test_suffix_array_and_lcp_match_naive_sort(frame):
    rng = random.Random(1)
    strings = [
        "banana",
        "a" * 12,
        "banana",
        "b",
        *("".join(rng.choices("ab", k=15)) for _ in range(4)),
    ]
    suffixes = {
        100 * n + start: text[start:]
        for n, text in enumerate(strings)
        for start in range(len(text))
    }
    rows = [(position, suffix[0], len(suffix)) for position, suffix in suffixes.items()]
    sorted_suffixes = sorted(set(suffixes.values()))
    expected = [
        (
            index,
            min(p for p in suffixes if suffixes[p] == suffix),
            len(os.path.commonprefix([prev_suffix, suffix])),
        )
        for index, (prev_suffix, suffix) in enumerate(
            zip(["", *sorted_suffixes], sorted_suffixes), 1
        )
    ]
    actual = suffix_array(
        rank_suffixes(frame("position bigint, symbol string, length int", rows))
    )
    assert_same_rows(actual.select("index", "position", "lcp"), expected)


def test_overlapping_runs_of_short_lines_match_brute_force(frame):
    rng = random.Random(2)
    rows = [
        (
            n,
            "\n".join(
                rng.choices(["a", "bb", "", "ccc", f"own{n}"], k=rng.randint(1, 12))
            ),
        )
        for n in range(60)
    ]
    actual = dedup_lines(frame(TEXT_SCHEMA, rows[::-1]), min_chars=7)
    assert_same_rows(actual.drop("removed_runs"), brute_force_dedup_lines(rows, 7))


def test_removes_maximal_duplicate_runs(frame):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\ny\nd\nz\nc\nd", "a\nb\nc\nd", "q\nq\nq\nq"]
    rows = [*enumerate(texts), (None, "b\nc\nlast")]
    actual = {
        row.doc_id: (row.text, row.removed_runs)
        for row in dedup_lines(frame(TEXT_SCHEMA, rows), 4).collect()
    }
    assert actual == {
        0: (texts[0], []),
        1: ("x\ny\nd\nz", [(1, 3), (7, 8)]),
        2: ("", [(0, 3)]),
        3: ("q", [(1, 3)]),
        None: ("last", [(0, 1)]),
    }


def test_removes_short_boilerplate_and_keeps_incidental_duplicates(frame):
    # The footer is synthetic test data.
    body_lines = [
        [f"own{n}", "As.", f"more{n}", *(["Not often."] if n else []), f"last{n}"]
        for n in range(10)
    ]
    rows = [
        (n, "\n".join([*lines, "All rights reserved."]))
        for n, lines in enumerate(body_lines)
    ]
    expected = [
        (*rows[0], 0),
        *((n, "\n".join(body_lines[n]), 1) for n in range(1, 10)),
    ]
    assert_same_rows(
        dedup_lines(frame(TEXT_SCHEMA, rows[::-1])).drop("removed_runs"), expected
    )


def test_query_matches_brute_force(spark, small_data_dir):
    expected = brute_force_dedup_lines(
        read_corpus_table(spark, small_data_dir, "documents")
        .select("doc_id", "text")
        .collect(),
        30,
    )
    assert any(removed for _, _, removed in expected)
    assert_same_rows(
        deduplicated_lines(spark, small_data_dir).drop("removed_runs"), expected
    )


def test_edge_case_rows_without_duplicate_runs_are_unchanged(odd_docs):
    rows = assert_extra_columns_preserved(dedup_lines(odd_docs))
    assert_same_rows([row[:5] for row in rows], make_edge_case_documents())
    assert {row.removed_lines for row in rows} == {0}


def test_empty_table_and_invalid_threshold(no_docs):
    assert dedup_lines(no_docs).collect() == []
    with pytest.raises(ValueError, match="min_chars"):
        dedup_lines(no_docs, 0)
