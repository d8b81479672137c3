import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    tokens,
)
from trivane.llm.mixing import (
    MixSettings,
    fixed_weights,
    mix_sources,
    plan_mix,
    cyclic_weights,
    compute_source_targets,
)
from trivane.llm.queries import read_corpus_table, source_mix


def compute_expected_targets(sizes):
    """Compute per-source token targets, redistributing the excess until no source exceeds its cap."""
    weights = {
        source: (5, 2, 1)[n % 3]
        for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def test_targets_follow_code_point_order_and_redistribute_excess(frame):
    sizes = {
        "a": 900,
        "B": 10,
        None: 700,
        "é": 300,
        "": 0,
        "😀": 50,
        "\uff5e": 2000,
        "z": 1,
    }
    sources = frame("source string, source_size bigint", sizes.items())
    actual = compute_source_targets(
        sources, MixSettings(cyclic_weights([5, 2, 1]), budget=1.5)
    )
    assert_same_rows(
        actual.select("source", "target"),
        [(s, float(t)) for s, t in compute_expected_targets(sizes).items()],
    )


def test_every_source_is_within_one_document_of_its_target(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents").toPandas()
    docs["size"] = [len(tokens(text)) for text in docs.text]
    sizes = docs.groupby("source")["size"].sum().to_dict()
    actual = source_mix(spark, data_dir).toPandas()
    assert dict(zip(actual.doc_id, actual["size"])) == dict(
        zip(docs.doc_id, docs["size"])
    )
    for source, group in actual.groupby("source"):
        target = compute_expected_targets(sizes)[source]
        assert set(group.source_size) == {sizes[source]}
        assert group.target.tolist() == pytest.approx([target] * len(group))
        assert abs(group.taken.sum() - target) < group["size"].max()
        assert (abs(group.copies - target / sizes[source]) < 1).all()


def test_mix_matches_plan_regardless_of_partitioning(frame):
    rng = random.Random(5)
    rows = [
        (n, "w " * rng.randint(1, 9), rng.choice(["hot"] * 8 + ["small", "unlisted"]))
        for n in range(600)
    ]
    docs = frame("doc_id bigint, text string, source string", rows)
    weighting = fixed_weights({"hot": 3, "small": 1})
    settings = MixSettings(weighting, budget=0.6)
    planned_copies = Counter(
        dict(plan_mix(docs, settings).select("doc_id", "copies").collect())
    )
    mixed = mix_sources(docs.repartition(5), settings).collect()
    assert Counter(row.doc_id for row in mixed) == +planned_copies
    token_counts = Counter(row.source for row in mixed for _ in tokens(row.text))
    total = sum(len(tokens(text)) for _, text, _ in rows)
    assert token_counts == {
        "hot": pytest.approx(0.45 * total, abs=9),
        "small": pytest.approx(0.15 * total, abs=9),
    }
    assert (
        dict(
            plan_mix(docs, MixSettings(weighting, 0.6, seed=1))
            .select("doc_id", "copies")
            .collect()
        )
        != planned_copies
    )


def test_budget_above_all_caps_samples_each_non_blank_row_twice(odd_docs):
    rows = assert_extra_columns_preserved(
        mix_sources(odd_docs, MixSettings(cyclic_weights([1]), budget=3))
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [row for row in make_edge_case_documents() if tokens(row[1])] * 2,
    )


def test_empty_table(no_docs):
    assert plan_mix(no_docs, MixSettings(cyclic_weights([1]))).collect() == []
