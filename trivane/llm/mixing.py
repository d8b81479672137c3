"""Mix sources to target weights using systematic sampling.

Sizes and targets are word counts; a null text has zero words. A null ``source`` is treated as a regular source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivane.llm.rows import pack_and_join, unpack_rows
from trivane.operators.ordered import sorted_running_sums
from trivane.operators.relational import lookup_join, alias_columns
from trivane.session import materialize
from trivane.sources.tables import create_local_dataframe

# Expected copy counts are fixed-point so that prefix sums are exact regardless of summation order.
_FRACTION_BITS = 24

# Takes one row per ``source`` with its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    ``budget`` times the corpus size is allocated by weight. Each source is capped at ``max_epochs`` times its own size.
    """

    weighting: Weighting
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that assigns the given weights. Sources not in ``weights`` are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return lookup_join(sources, weights_df, ["source"])

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``pattern`` round-robin to sources in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = sorted_running_sums(
            sources, [], [F.asc_nulls_last("source")], number=F.lit(1)
        )
        index = F.pmod(F.col("number") - 1, F.lit(len(pattern))).cast("int")
        return numbered.select(
            *sources.columns,
            F.lit([float(weight) for weight in pattern])[index].alias("weight"),
        )

    return add_weights


def compute_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target``, redistributing any allocation above its cap to the other sources by weight.

    This is water-filling: each target is ``min(cap, level * weight)`` for one shared level. Sources reach their caps
    in ascending order of ``size / weight``, so the level is the maximum obtained by capping a prefix of that order.
    """
    weighted = materialize(
        settings.weighting(sources).withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    uncapped = sorted_running_sums(
        weighted.filter(weight > 0),
        [],
        [(size / weight).desc(), F.col("source")],
        sizes=size,
        weights=weight,
    )
    budget = settings.budget * (weighted.agg(F.sum(size)).first()[0] or 0)
    remaining_budget = budget - settings.max_epochs * (
        F.col("sizes_total") - F.col("sizes")
    )
    level = uncapped.agg(F.max(remaining_budget / F.col("weights"))).first()[0] or 0.0
    return weighted.withColumn(
        "target", F.least(settings.max_epochs * size, level * weight)
    )


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute how many times each document is sampled.

    Every document in a source has ``target / source_size`` expected copies. The running sum of these, shifted by one
    random offset per source, gives each document an interval, and it is sampled once per integer in that interval.
    Documents are sorted by size, so the sampled word count differs from the target by less than the size of the
    source's largest document. Ties are broken by a seeded hash.

    Rows with the same source, ID and text are grouped into one document, with the row count in ``listings``. Each row
    counts towards the size and is sampled ``copies`` times. Documents with no words are never sampled. The other
    output columns are ``source``, ``doc_id``, ``text_hash``, ``size``, ``source_size`` and ``target``.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")
    doc_sizes = docs.select(
        *alias_columns({**_document_key_columns(), "size": word_count})
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("listings"))
    )
    total_words = F.col("size") * F.col("listings")
    targets = compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum(total_words).alias("source_size")),
        settings,
    )

    sampling_rate = F.round(
        F.try_divide("target", "source_size") * 2**_FRACTION_BITS
    ).cast("bigint")
    with_expected = lookup_join(doc_sizes, targets, ["source"]).withColumns(
        {
            "expected": F.when(F.col("size") > 0, sampling_rate).otherwise(0),
            "line": F.struct("source"),
        }
    )
    sort_keys = [total_words, F.xxhash64(F.lit(settings.seed), "doc_id", "text_hash")]
    cumulative = sorted_running_sums(
        with_expected, ["line"], sort_keys, reach=F.col("expected")
    )
    end = F.col("reach") + F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), "source"), 64 - _FRACTION_BITS
    )
    copies = F.shiftright(end, _FRACTION_BITS) - F.shiftright(
        end - F.col("expected"), _FRACTION_BITS
    )
    return cumulative.select(
        *doc_sizes.columns, "source_size", "target", copies.cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each row, unchanged, as many times as ``plan_mix`` specifies. Texts are shuffled at most once."""
    plan = materialize(
        plan_mix(docs, settings)
        .filter(F.col("copies") > 0)
        .select(*_document_key_columns(), "copies")
    )
    sampled = pack_and_join(docs, plan, _document_key_columns(), "inner")
    return unpack_rows(sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))))


def _document_key_columns() -> dict[str, Column]:
    return {
        "source": F.col("source"),
        "doc_id": F.col("doc_id"),
        "text_hash": F.xxhash64("text"),
    }
