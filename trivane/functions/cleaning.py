"""Column expressions for cleaning raw string and numeric values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "NA"

# Spark's cast also accepts partial dates, trailing times and year zero; this pattern rejects them.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so it can contain dots, spaces and brackets."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.col(quoted(name))


def case_when(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Null conditions count as false."""
    result = F.when(*branches[0])
    for condition, value in branches[1:]:
        result = result.when(condition, value)
    return result.otherwise(default)


def null_as_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return condition.eqNullSafe(True)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    return 100 * safe_divide(part, total)


def is_finite(value: Column) -> Column:
    """Check that a value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return F.when(is_finite(value), value.cast("double"))


def is_present(text: Column) -> Column:
    """Check that a string is neither empty nor ``NA``, without trimming or case folding. Null stays null."""
    return ~text.isin("", MISSING_TEXT)


def missing_as_null(text: Column) -> Column:
    return F.when(is_present(text), text)


def fill_category(text: Column, label: str = MISSING_TEXT) -> Column:
    """Fill missing categorical values with ``label``."""
    return F.coalesce(missing_as_null(text), F.lit(label))


def recode_category(
    text: Column, aliases: Mapping[str, str], levels: Sequence[str]
) -> Column:
    """Keep valid ``levels``, map ``aliases`` to their canonical level and set other values to null."""
    return case_when(
        [
            (text.isin(*levels), text),
            *[(text == alias, level) for alias, level in aliases.items()],
        ]
    )


def level_order(text: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based position of a category in ``levels``, or null if it is not listed."""
    return case_when(
        [(text == level, position) for position, level in enumerate(levels, 1)]
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null for invalid input."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def first_word(text: Column) -> Column:
    return F.substring_index(text, " ", 1)
