"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns. See each operator for its handling of nulls, duplicate rows and empty tables; in
short, the first stage drops texts with no letters and the second drops duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trivane.cli import main
from trivane.llm.decontamination import decontaminate
from trivane.llm.language_id import fit_dictionaries, filter_identified
from trivane.llm.mixing import mix_sources
from trivane.llm.near_dedup import drop_near_duplicates
from trivane.llm.queries import MIX_SETTINGS, NUM_SHARDS, read_corpus_table
from trivane.llm.rows import row_hash
from trivane.llm.sharding import read_shards, write_shards
from trivane.session import materialize, new_scratch_dir
from trivane.sources.progress import CheckpointConfig, StateTable
from trivane.sources.tables import create_local_dataframe


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents it cannot confidently classify."""
    return filter_identified(docs, fit_dictionaries(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source contributes its target share of the words."""
    return mix_sources(docs, MIX_SETTINGS)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shards to the shared scratch directory and return their rows with ``shard`` and ``slot`` columns."""
    path = new_scratch_dir(spark, "shards")
    write_shards(docs, path, NUM_SHARDS)
    return read_shards(spark, path)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build_corpus(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Publish each stage's output to ``<output>/<stage>`` and return the row count per stage.

    ``tables`` is the input table directory. A rerun skips completed stages as long as the inputs are unchanged.
    """
    docs, benchmark = read_corpus_table(spark, tables, "documents"), read_corpus_table(
        spark, tables, "benchmark"
    )
    checkpoint = CheckpointConfig.of(
        output, *[df.select(row_hash(df).alias("row")) for df in (docs, benchmark)]
    )
    row_counts, upstream_locations = [], []
    for name, stage in STAGES:
        table = StateTable(
            spark,
            checkpoint.within(name),
            columns=docs.columns,
            basis=upstream_locations,
        )
        if not table.saved:
            table.replace(stage(spark, docs, tables), stage=name)
        docs, upstream_locations = table.read(), table.locations()
        row_counts.append((name, docs.count()))
    return create_local_dataframe(spark, row_counts, "stage string, rows bigint")


if __name__ == "__main__":
    main(jobs=[build_corpus], program="corpus_pipeline.py")
