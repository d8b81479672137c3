from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    assert_extra_columns_preserved,
    generate_text,
)
from trivane.session import materialize
from trivane.sources.store import read_published_table

BENCHMARK_TEXT = generate_text(30, "item")


@pytest.fixture
def tables(frame, tmp_path):
    """Provide a function that writes documents and a one-item benchmark to Parquet and returns their directory."""

    def write_tables(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        frame("item_id bigint, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_its_target_rows(spark, frame, tables):
    languages = list(SYLLABLES)
    clean_rows = [
        (n, generate_text(120, n, languages[n % 3]), languages[n % 3], f"s{n % 4}", 0)
        for n in range(60)
    ]
    bad_rows = [
        (100, "1234 5678", "aa", "s0", 0),
        (101, clean_rows[0][1], "aa", "s1", 0),
        (102, clean_rows[1][1] + " heit", "bb", "s2", 0),
        (
            103,
            f"{generate_text(90, 'before')} {BENCHMARK_TEXT} {generate_text(90, 'after')}",
            "aa",
            "s3",
            0,
        ),
    ]
    docs = frame(DOCUMENT_SCHEMA, clean_rows + bad_rows)
    input_dir = tables(docs)
    columns = docs.columns
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, input_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
    assert id_counts["language_id"] == Counter([*range(60), 101, 102, 103])
    assert id_counts["near_dedup"] == Counter([*range(60), 103])
    assert id_counts["decontamination"] == Counter(range(60))
    assert id_counts["mixing"].total() == pytest.approx(90, abs=4)
    assert max(id_counts["mixing"].values()) == 2
    assert id_counts["sharding"] == id_counts["mixing"]


def test_handles_edge_case_rows(spark, tables, odd_docs):
    rows = assert_extra_columns_preserved(corpus_pipeline.run(spark, tables(odd_docs)))
    assert {row.doc_id for row in rows} == {None, 4, 5, 6}


def test_handles_empty_table(spark, tables, no_docs):
    result = corpus_pipeline.run(spark, tables(no_docs))
    assert (result.columns, result.collect()) == (
        [*no_docs.columns, "shard", "slot"],
        [],
    )


def test_interrupted_build_resumes_unless_input_changed(
    spark, tables, odd_docs, output, commits, monkeypatch
):
    stages = [
        ("with_text", lambda spark, docs, input_dir: docs.filter("text IS NOT NULL")),
        ("with_id", lambda spark, docs, input_dir: docs.filter("doc_id IS NOT NULL")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    input_dir = tables(odd_docs)
    commits.stop_at("with_id")
    with pytest.raises(InterruptedError):
        corpus_pipeline.build_corpus(spark, input_dir, output)
    assert corpus_pipeline.build_corpus(spark, input_dir, output).collect() == [
        ("with_text", 9),
        ("with_id", 8),
    ]
    assert len(commits.to("with_text")) == 1

    odd_docs.write.parquet(f"{input_dir}/documents.parquet", mode="append")
    corpus_pipeline.build_corpus(spark, input_dir, output)
    assert read_published_table(spark, f"{output}/with_id").count() == 16
