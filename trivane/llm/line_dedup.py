"""Deduplicate runs of lines across a corpus using a suffix array over its sequence of line IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trivane.llm.rows import pack_and_join, digest, unpack_rows
from trivane.llm.suffix_array import rank_suffixes, suffix_array
from trivane.operators.ordered import sorted_running_sums
from trivane.operators.relational import (
    lookup_join,
    alias_columns,
    with_group_aggregates,
)
from trivane.session import materialize


def dedup_lines(
    docs: DataFrame, min_chars: int = 30, min_copies: int = 10
) -> DataFrame:
    """Remove runs of whole lines from ``text`` that span at least ``min_chars`` and also start earlier in the corpus.

    Shorter multi-word lines that occur at least ``min_copies`` times are treated as boilerplate and deduplicated
    too. Other short lines may repeat by chance, so they are only removed as part of a longer duplicate run.

    Lines are split on line feeds, which count toward their length, and compared exactly. The first occurrence of a
    line is always kept. The corpus is ordered by ``doc_id``, nulls last, and duplicates within a document also count.

    All rows are returned, with a ``removed_lines`` count and the maximal ``removed_runs`` (zero-based, inclusive line
    ranges). Null texts stay null, and fully removed texts become empty. Rows with the same ID and text are treated as
    one document and get the same result; different texts with the same ID are ordered by hash.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    if min_copies < 2:
        raise ValueError("min_copies must be at least 2")
    lines = _find_duplicate_lines(docs, min_chars, min_copies)
    boilerplate = lines.filter("is_later_boilerplate").withColumn("run_lines", F.lit(1))
    duplicate_runs = lines.join(
        _find_repeated_run_starts(lines), "position"
    ).unionByName(boilerplate)
    run_line_nos = F.sequence("line_no", F.col("line_no") + F.col("run_lines") - 1)
    deletions = duplicate_runs.groupBy(*_document_key_columns()).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(run_line_nos)))).alias(
            "deleted"
        )
    )

    deleted_line_nos = F.col("deleted")
    line_list = F.col("line_list")
    joined_df = pack_and_join(
        docs, materialize(deletions), _document_key_columns()
    ).select(
        "row",
        F.coalesce(deleted_line_nos, F.array().cast("array<int>")).alias("deleted"),
        F.when(deleted_line_nos.isNotNull(), F.split("row.text", "\n")).alias(
            "line_list"
        ),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(line_list) - 1), deleted_line_nos
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: line_list[line_no]), "\n"
    )
    return unpack_rows(
        joined_df,
        text=F.when(line_list.isNotNull(), deduped_text).otherwise(F.col("row.text")),
        removed_lines=F.size(deleted_line_nos),
        removed_runs=_to_line_ranges(deleted_line_nos),
    )


def _document_key_columns() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def _find_duplicate_lines(
    docs: DataFrame, min_chars: int, min_copies: int
) -> DataFrame:
    """Return lines that occur more than once, with their corpus ``position``. No duplicate run can span a unique line.

    ``length`` is the number of consecutive duplicate lines starting at this one. ``run_lines`` is how many of them
    are needed to reach ``min_chars``, or null if they are too short. ``is_later_boilerplate`` flags boilerplate
    lines after their first occurrence, which are removed even outside a duplicate run.
    """

    def build_line_struct(line: Column) -> Column:
        chars = F.length(line) + 1
        is_short_phrase = (chars < min_chars) & line.rlike(r"(?U)\S\s+\S")
        return F.struct(
            digest(line).alias("symbol"),
            chars.alias("chars"),
            is_short_phrase.alias("is_short_phrase"),
        )

    line_structs = F.transform(F.split("text", "\n"), build_line_struct)
    sequences = (
        docs.filter(F.col("text").isNotNull())
        .select(*alias_columns({**_document_key_columns(), "lines": line_structs}))
        .distinct()
    )
    # Reserve one position after each document as a separator.
    num_positions = F.size("lines") + 1
    offsets_df = sorted_running_sums(
        sequences,
        [],
        [F.asc_nulls_last("doc_id"), F.col("text_hash")],
        end=num_positions,
    )
    offsets_df = materialize(
        offsets_df.select(
            *_document_key_columns(),
            (F.col("end") - num_positions).alias("start"),
            "lines",
        )
    )
    lines = offsets_df.select(
        *_document_key_columns(),
        "start",
        F.posexplode("lines").alias("line_no", "line"),
    )
    lines = lines.select(*_document_key_columns(), "start", "line_no", "line.*")
    position = F.col("start") + F.col("line_no")
    first_phrase_position = F.min(F.when(F.col("is_short_phrase"), position)).alias(
        "first_phrase"
    )
    counts = lines.groupBy("symbol").agg(
        F.count("*").alias("count"), first_phrase_position
    )
    duplicate_lines = lookup_join(
        lines.drop("is_short_phrase"),
        counts.filter(F.col("count") > 1),
        ["symbol"],
        "inner",
    )

    doc_window = Window.partitionBy("start").orderBy("line_no")
    spans = duplicate_lines.withColumns(
        {
            "stretch": F.col("line_no") - F.row_number().over(doc_window),
            "offset": F.sum("chars").over(doc_window) - F.col("chars"),
        }
    )
    span_window = Window.partitionBy("start", "stretch")
    run_window = span_window.orderBy("offset").rangeBetween(
        Window.currentRow, min_chars - 1
    )
    derived_columns = {
        "position": position,
        "is_later_boilerplate": (F.col("count") >= min_copies)
        & (position > F.col("first_phrase")),
        "length": F.max("line_no").over(span_window) - F.col("line_no") + 1,
        "run_lines": F.when(
            F.sum("chars").over(run_window) >= min_chars,
            F.count("*").over(run_window).cast("int"),
        ),
    }
    return materialize(
        spans.select(
            *_document_key_columns(),
            "line_no",
            "symbol",
            *alias_columns(derived_columns),
        )
    )


def _find_repeated_run_starts(lines: DataFrame) -> DataFrame:
    """Return the start positions of runs that meet the minimum length and also start earlier in the corpus.

    All occurrences of a run are adjacent in the suffix array, forming an interval in which the longest common
    prefix (LCP) is at least the run length.
    """
    suffixes = rank_suffixes(lines)
    entries = suffix_array(suffixes).join(
        lines.select("position", "run_lines").dropna(), "position"
    )
    is_interval_start = (F.col("lcp") < F.col("run_lines")).cast("int")
    intervals = sorted_running_sums(
        entries, [], [F.col("index")], interval=is_interval_start
    )
    first_occurrences = with_group_aggregates(
        intervals, ["interval"], original=F.min("position")
    )
    joined_df = lookup_join(
        suffixes, first_occurrences.select("ranks", "original"), ["ranks"], "inner"
    )
    return joined_df.filter(F.col("position") != F.col("original")).select("position")


def _to_line_ranges(line_nos: Column) -> Column:
    starts = F.array_except(
        line_nos, F.transform(line_nos, lambda line_no: line_no + 1)
    )
    ends = F.array_except(line_nos, F.transform(line_nos, lambda line_no: line_no - 1))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("first_line"), end.alias("last_line")),
    )
