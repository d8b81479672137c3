"""Distributed suffix array construction by prefix doubling, with the longest common prefix (LCP) array.

The input is a table of symbols, one per ``position``. Consecutive positions form a string and a gap ends it;
``length`` is the number of symbols from a position to the end of its string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.operators.ordered import sorted_running_sums
from trivane.operators.relational import lookup_join
from trivane.session import materialize


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Compute a ``ranks`` array for each ``position`` that sorts in the same order as the suffix starting there.

    Entry k ranks the suffix's first 2**k symbols. It is computed by sorting on the previous entry and then on the ranks
    of the suffix 2**(k-1) positions ahead. A suffix is resolved once only identical suffixes share its rank, so later
    iterations process fewer rows, and the iteration count is logarithmic in the length of the longest repeat.
    """
    empty_ranks = F.array().cast("array<bigint>")
    levels = [
        _refine_ranks(
            symbols.select(
                "position",
                "length",
                empty_ranks.alias("ranks"),
                F.col("symbol").alias("ahead"),
            ),
            1,
        )
    ]
    while not (tied := levels[-1].filter("tied")).isEmpty():
        prefix_len = 1 << (len(levels) - 1)
        current = _union_resolved_suffixes(levels).unionByName(tied)
        lookahead = current.select(
            (F.col("position") - prefix_len).alias("position"),
            F.col("ranks").alias("ahead"),
        )
        joined = tied.drop("tied").join(lookahead, "position", "left")
        levels.append(
            _refine_ranks(
                joined.withColumn(
                    "ahead", F.when(F.col("length") > prefix_len, F.col("ahead"))
                ),
                2 * prefix_len,
            )
        )
    return _union_resolved_suffixes(levels).select("position", "ranks")


def suffix_array(suffixes: DataFrame) -> DataFrame:
    """Build the suffix array from the output of ``rank_suffixes``, with one row per distinct suffix.

    The columns are ``index`` (1-based sort order), ``ranks``, ``position`` (first occurrence) and ``lcp``
    (the length of the longest common prefix with the preceding suffix).
    """
    distinct_suffixes = suffixes.groupBy("ranks").agg(
        F.min("position").alias("position")
    )
    entries = materialize(
        sorted_running_sums(
            distinct_suffixes, [], [F.col("ranks")], index=F.lit(1)
        ).drop("index_total")
    )
    previous = entries.select((F.col("index") + 1).alias("index"), "position", "ranks")
    adjacent_pairs = entries.join(
        previous.toDF("index", "other", "other_ranks"), "index"
    )
    return entries.join(_compute_lcp(adjacent_pairs, suffixes), "index", "left").fillna(
        {"lcp": 0}
    )


def _refine_ranks(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Rank each suffix by its (last rank, ``ahead``) pair and append the result. Only distinct pairs are sorted."""
    keyed = suffixes.withColumn("rank", F.try_element_at("ranks", F.lit(-1)))
    is_tied = (F.count("*") > 1) & (F.max("length") > prefix_len)
    pairs = (
        keyed.groupBy("rank", "ahead")
        .agg(is_tied.alias("tied"))
        .orderBy("rank", "ahead")
    )
    ranked = lookup_join(
        keyed,
        pairs.withColumn("new_rank", F.monotonically_increasing_id()),
        ["rank", "ahead"],
    )
    return materialize(
        ranked.select(
            "position",
            "length",
            F.array_append("ranks", F.col("new_rank")).alias("ranks"),
            "tied",
        )
    )


def _union_resolved_suffixes(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels).filter(~F.col("tied"))


def _compute_lcp(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute ``lcp`` per ``index`` for pairs of distinct suffixes, omitting pairs where it is 0.

    Two suffixes with k matching ranks share at least 2**(k-1) but fewer than 2**k leading symbols. Skipping 2**(k-1)
    symbols and comparing again yields the bits of the LCP length, most significant first.
    """
    num_matching = F.size(
        F.array_remove(
            F.array_compact(F.zip_with("ranks", "other_ranks", lambda a, b: a == b)),
            False,
        )
    )
    other_suffixes = suffixes.toDF("other", "other_ranks")
    skips = []
    while True:
        matched = pairs.withColumn("agreeing", num_matching).filter(
            F.col("agreeing") > 0
        )
        skip = F.expr("shiftleft(1L, agreeing - 1)")
        skips.append(
            materialize(
                matched.select("index", "position", "other", skip.alias("skip"))
            )
        )
        unresolved = skips[-1].filter(F.col("skip") > 1)
        if unresolved.isEmpty():
            return (
                reduce(DataFrame.unionByName, skips)
                .groupBy("index")
                .agg(F.sum("skip").alias("lcp"))
            )
        advanced = unresolved.withColumns(
            {name: F.col(name) + F.col("skip") for name in ("position", "other")}
        )
        pairs = lookup_join(
            lookup_join(advanced, suffixes, ["position"], "inner"),
            other_suffixes,
            ["other"],
            "inner",
        )
