"""Synthetic words, texts and edge-case rows for testing the corpus operators."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka ki ko ku ta ti to tu na ni no nu".split(),
    "bb": "sch ber ung ver lich heit ach ö ü rg".split(),
    "cc": "да не ско ли про ва чт жи ры ще".split(),
}

# Names that collide with the operators' internal columns, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key digest node label bucket position count size copies text_hash deleted verdict_ part draw features "
    "_slice _lookup_doc_id a.b c`d"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(count: int, seed: object, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(count: int, seed: object, lang: str = "aa") -> str:
    return " ".join(words(count, seed, lang))


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and a duplicate ID."""
    duplicate_row = (5, generate_text(40, "repeated"), "aa", "web", 1)
    return [
        (None, None, None, None, None),
        (None, generate_text(30, "no id"), "aa", "web", 1),
        (1, None, "aa", "web", 0),
        (2, "", None, "", 0),
        (3, " \t\r\n", "bb", None, 4),
        (
            4,
            "\n".join(generate_text(100, line, "bb") for line in range(900)),
            "bb",
            "books",
            None,
        ),
        duplicate_row,
        duplicate_row,
        (6, generate_text(25, "first", "cc"), "cc", None, 1),
        (6, generate_text(25, "second", "cc") + " \x00😀", "cc", None, 1),
        (-(2**63), "x" * 100_000, None, "web", 1),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.array(F.lit(1))).alias("tags")
    )


def assert_extra_columns_preserved(result: DataFrame) -> list:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged and return the collected rows."""
    rows = result.collect()
    assert rows
    for row in rows:
        assert [
            row[name] for name in CONFLICTING_COLUMN_NAMES
        ] == CONFLICTING_COLUMN_NAMES
        assert row["tags"] == {"k": [1]}
    return rows
