import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.costs import shuffled_bytes
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_documents,
    tokens,
)
from trivane.llm.hmm import HiddenMarkovModel, PackedSequences
from trivane.llm.lm_scoring import (
    _serialize_sequences,
    _deserialize_sequences,
    score_texts,
    train_language_model,
)
from trivane.llm.queries import read_corpus_table, language_model_scores


def compute_unigram_scores(train_texts, texts):
    """Yield (token count, in-vocabulary count, log10 probability) per text. None is the end-of-sequence token."""
    counts = Counter(token for text in train_texts for token in [*tokens(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*tokens(text), None]]
        yield len(freqs), sum(map(bool, freqs)), sum(
            math.log10((count + 0.5) / smoothed_total) for count in freqs
        )


def test_likelihoods_and_expected_counts_match_sum_over_all_paths():
    rng = np.random.default_rng(9)
    hmm = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    sequences = [rng.integers(4, size=length) for length in (5, 3, 3, 2, 1)]
    likelihoods = []
    counts = np.zeros(hmm.counts_shape)
    for observations in sequences:
        path_probs = {
            path: hmm.first[path[0]]
            * hmm.moves[path[:-1], path[1:]].prod()
            * hmm.emissions[path, observations].prod()
            for path in product(range(3), repeat=len(observations))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            for cell in [
                (0, path[0]),
                *[(1 + a, b) for a, b in pairwise(path)],
                *zip(4 + observations, path),
            ]:
                counts[cell] += prob / likelihoods[-1]
    np.testing.assert_allclose(
        hmm.log10_likelihoods(PackedSequences(sequences)), np.log10(likelihoods)
    )
    np.testing.assert_allclose(hmm.expected_counts(PackedSequences(sequences)), counts)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {n: zlib.crc32(str(n).encode()) % 5 == 1 for n in texts}
    train_texts = [text for n, text in texts.items() if not held_out[n]]
    total = sum(len(tokens(text)) + 1 for text in train_texts)
    scores = zip(texts, compute_unigram_scores(train_texts, texts.values()))
    rows = language_model_scores(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(n, held_out[n], a, b, total, base) for n, (a, b, base) in scores],
    )
    unseen = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in unseen) > 0.15 * sum(
        row.n_tokens for row in unseen
    )


def test_joined_and_broadcast_counts_give_same_scores(frame):
    texts = ["a a a a b b B c c d", "a a b e\te", None]
    docs = frame(TEXT_SCHEMA, list(enumerate(texts)))
    eval_texts = [*texts, "d z z a"]
    expected = [
        (n, *scores)
        for n, scores in enumerate(compute_unigram_scores(texts, eval_texts))
    ]
    results = []
    for limit, train_docs in ((2, docs), (100, docs.repartition(3))):
        model = train_language_model(
            train_docs, states=2, rounds=2, max_symbols=2, max_common_tokens=limit
        )
        assert len(model.common.counts) == min(limit, 6)
        assert model.unigram.sum() == pytest.approx(1)
        results.append(
            score_texts(
                frame(TEXT_SCHEMA, list(enumerate(eval_texts))), model
            ).collect()
        )
        assert_same_rows([row[:4] for row in results[-1]], expected)
    assert_same_rows(*results)


@pytest.mark.parametrize("max_symbols", [0, 2])
def test_joined_and_broadcast_symbols_give_same_scores(frame, max_symbols):
    texts = ["a b " * 20, "c d e " * 5 + "once", "f g " * 4 + "a twice twice", None]
    docs = frame(TEXT_SCHEMA, list(enumerate(texts)))
    eval_docs = frame(TEXT_SCHEMA, list(enumerate([*texts, "c new f once a"])))
    settings = {"states": 3, "rounds": 2, "piece_tokens": 7}
    broadcast_model = train_language_model(docs, **settings)
    join_model = train_language_model(
        docs.repartition(3), max_symbols=max_symbols, **settings
    )
    assert_same_rows(
        score_texts(eval_docs.repartition(5), join_model),
        score_texts(eval_docs, broadcast_model).collect(),
    )
    joined_emissions = np.array(
        [row.emissions for row in join_model.other_symbols.collect()]
    )
    # Seven words and the end-of-sequence token occur at least four times.
    assert (join_model.common.symbols, len(joined_emissions)) == (
        max_symbols,
        8 - max_symbols,
    )
    np.testing.assert_allclose(
        join_model.chain.emissions.sum(axis=1) + joined_emissions.sum(axis=0), 1
    )


def test_training_with_joined_symbols_does_not_shuffle_texts(spark, frame, monkeypatch):
    # Shuffle files must stay on disk to be measured.
    monkeypatch.setattr("trivane.llm.lm_scoring._RELEASE_SHUFFLES", {})
    word_ids = np.random.default_rng(4).integers(50, size=(100, 2000))
    docs = frame(
        TEXT_SCHEMA,
        [(n, " ".join(f"w{word}" for word in text)) for n, text in enumerate(word_ids)],
    )
    tables_before = spark.catalog.listTables()
    with shuffled_bytes(spark) as bytes_by_shuffle:
        model = train_language_model(docs, states=2, rounds=2, max_symbols=0)
    assert model.other_symbols.count() == 51
    assert 0 < bytes_by_shuffle.total() < word_ids.size
    assert spark.catalog.listTables() == tables_before


def test_serialized_symbols_round_trip_and_compress_better_than_raw_integers():
    rng = np.random.default_rng(2)
    sequences = [
        np.array([2**32 - 2], np.uint32),
        *rng.integers(1 << 16, size=(100, 256), dtype=np.uint32),
    ]
    encoded = _serialize_sequences(sequences)
    assert list(
        map(list, _deserialize_sequences(pa.table({"symbols": encoded})))
    ) == list(map(list, sequences))
    encoded_size, raw_size = (
        len(pa.compress(b"".join(parts), "lz4"))
        for parts in (encoded.to_pylist(), sequences)
    )
    assert encoded_size < 0.7 * raw_size


def test_large_vocabulary_has_one_symbol_per_word(frame):
    docs = frame(
        TEXT_SCHEMA,
        [
            (n, " ".join(f"w{n % 70}x{word}" for word in range(1000)))
            for n in range(280)
        ],
    )
    model = train_language_model(docs, states=1, rounds=1)
    assert model.common.symbols == 70_001
    np.testing.assert_allclose(
        model.chain.emissions[0, 1:-1], 4 / model.train_tokens, rtol=1e-3
    )


def test_edge_case_rows(odd_docs):
    texts = [row[1] for row in make_edge_case_documents()]
    rows = assert_extra_columns_preserved(
        score_texts(odd_docs, train_language_model(odd_docs, rounds=1))
    )
    expected = [
        (row[0], *scores)
        for row, scores in zip(
            make_edge_case_documents(), compute_unigram_scores(texts, texts)
        )
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows],
        expected,
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_empty_tables(frame, no_docs):
    model = train_language_model(no_docs, rounds=1)
    assert_same_rows(
        score_texts(frame("text string", [("two words",)]), model), [(3, 0, 0.0, 0.0)]
    )
    assert score_texts(no_docs, model).collect() == []
