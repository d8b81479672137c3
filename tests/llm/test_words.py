import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import tokens
from trivane.llm.rows import bounded_sample
from trivane.llm.words import (
    PUNCTUATION_TRANSLATION,
    CHUNK_BYTES,
    chunks,
    normalize_unicode,
    split_words,
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a", "A", "é", "\x00", "abcdefgh", " ", "\n", "\x0b", "\xa0"]
            )
        ).map("".join)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = split_words([text.encode() for text in texts])
    expected = [word for text in texts for word in tokens(text)]
    assert (tokenized.bounds[1:] - tokenized.bounds[:-1]).tolist() == [
        len(tokens(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, tokenized.hashes, strict=True)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )


def test_case_and_punctuation_can_be_ignored():
    texts = ["«Große» Straße—l’été, n°1!", "GROSSE STRASSE - L'ÉTÉ N 1"]
    tokenized = split_words(
        [normalize_unicode(text.encode()) for text in texts], PUNCTUATION_TRANSLATION
    )
    assert tokenized.hashes[:6].tolist() == tokenized.hashes[6:].tolist()


def test_chunks_are_bounded_and_do_not_split_texts():
    texts = ["skipped", None, "x" * 3 * CHUNK_BYTES, *["y"] * 5000]
    text_chunks = list(chunks(pa.array(texts)[1:]))
    assert [text for chunk in text_chunks for text in chunk] == [
        (text or "").encode() for text in texts[1:]
    ]
    assert max(map(len, text_chunks)) <= 2048


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id % 1000 AS id", "id % 1000 < 5 AS rare")
    population = F.when(F.col("rare"), 15).otherwise(2985)
    sample = bounded_sample(df, 20, population, 0, ["rare"]).collect()
    assert sum(row.rare for row in sample) == 5
    assert 10 < len({row.id for row in sample if not row.rare}) == len(sample) - 5 <= 20
    assert_same_rows(
        bounded_sample(df.repartition(7), 20, population, 0, ["rare"]), sample
    )
