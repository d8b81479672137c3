import random
import string
import zlib

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    assert_extra_columns_preserved,
    generate_text,
)
from trivane.llm.language_id import (
    MAX_LANGUAGES,
    fit_dictionaries,
    identify_language,
    filter_identified,
)
from trivane.llm.queries import read_corpus_table, predicted_languages

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def labelled(frame):
    rows = [
        (lang, generate_text(80, n, lang))
        for lang in SYLLABLES
        for n in range(61 if lang == "bb" else 60)
    ]
    return frame(
        LABELLED_SCHEMA, [*rows, (None, "unlabelled"), ("dd", None), ("dd", "123")]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_dictionaries(labelled)


def test_held_out_accuracy(spark, data_dir):
    labels = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = predicted_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.accepted and row.lang_pred == labels[row.doc_id] for row in held_out
    ) > 0.95 * len(held_out)


def test_dictionaries_are_size_bounded_and_independent_of_partitioning(labelled, model):
    assert model.languages == ["bb", "aa", "cc"]
    assert fit_dictionaries(labelled.repartition(5)) == model
    assert {
        len(content)
        for content in fit_dictionaries(labelled, dictionary_bytes=2000).contents
    } == {2000}


def test_prediction_uses_full_text_and_rejects_low_margins(frame, model):
    misleading_start = (
        f"{generate_text(3000, 'start')} {generate_text(30_000, 'rest', 'cc')}"
    )
    texts = [
        misleading_start,
        "k",
        "你好世界",
        "12 + 3 = 15!",
        generate_text(30, "x").upper(),
    ]
    actual = identify_language(
        frame(TEXT_SCHEMA, list(enumerate(texts))), model
    ).select("doc_id", "lang_pred", "accepted")
    assert_same_rows(
        actual,
        [
            (0, "cc", True),
            (1, "bb", False),
            (2, "bb", False),
            (3, "und", False),
            (4, "aa", True),
        ],
    )


@pytest.mark.parametrize("repeats", [1, 500])
def test_identifies_two_word_texts_regardless_of_repetition(frame, model, repeats):
    rows = [
        (lang, f"{generate_text(2, -n, lang)} " * repeats)
        for lang in SYLLABLES
        for n in range(1, 41)
    ]
    predictions = identify_language(frame(LABELLED_SCHEMA, rows), model).collect()
    assert sum(
        row.accepted and row.lang_pred == row.lang for row in predictions
    ) > 0.95 * len(rows)


def test_random_letters_are_rejected(spark, frame, data_dir):
    # These words are synthetic and do not belong to any language.
    rng = random.Random(0)
    texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(50))
        for _ in range(200)
    ]
    model = fit_dictionaries(read_corpus_table(spark, data_dir, "documents"))
    assert filter_identified(
        frame(TEXT_SCHEMA, list(enumerate(texts))), model
    ).count() < 0.05 * len(texts)


def test_edge_case_rows(odd_docs, model):
    rows = assert_extra_columns_preserved(identify_language(odd_docs, model))
    assert [
        (row.lang_pred, row.score) for row in rows if not (row.text or "").strip()
    ] == [("und", 0.0)] * 4
    accepted_rows = assert_extra_columns_preserved(
        filter_identified(odd_docs.selectExpr("*", "'own' AS score"), model)
    )
    assert sorted((row.lang, row.score) for row in accepted_rows) == [
        (lang, "own") for lang in "aa aa aa bb cc cc".split()
    ]


def test_models_with_zero_one_and_too_many_languages(spark, frame, no_docs, model):
    docs = frame(TEXT_SCHEMA, [(1, "some text")])
    for rows, expected in (
        ([], ("und", 0.0, False)),
        ([("aa", "k")], ("aa", 1.0, True)),
    ):
        assert (
            identify_language(
                docs, fit_dictionaries(frame(LABELLED_SCHEMA, rows))
            ).first()[2:]
            == expected
        )
    assert identify_language(no_docs, model).collect() == []
    with pytest.raises(ValueError, match="more than"):
        fit_dictionaries(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "string(id) AS lang", "'text' AS text"
            )
        )
