"""Predefined queries, each applying one operator with standard settings to a whole table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.llm.decontamination import find_leaks
from trivane.llm.language_id import fit_dictionaries, identify_language
from trivane.llm.line_dedup import dedup_lines
from trivane.llm.lm_scoring import score_texts, train_language_model
from trivane.llm.mixing import MixSettings, plan_mix, cyclic_weights
from trivane.llm.near_dedup import cluster_near_duplicates
from trivane.llm.pivot_search import build_index, quantize, search
from trivane.llm.sharding import read_shards, assign_shard, write_shards
from trivane.llm.url_filter import ALLOW, BLOCK, UrlRule
from trivane.llm.warc import read_warc, resolve_revisits, write_warc
from trivane.operators.relational import lookup_join
from trivane.session import materialize, new_scratch_dir

NUM_SHARDS = 16
MIX_SETTINGS = MixSettings(cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, returning each cleaned text and the removed runs' positions."""
    cleaned = dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("removed_runs", F.to_json("removed_runs"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag documents whose cluster is represented by an earlier document."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "is_duplicate", ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus, with source weights 5, 2 and 1."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_SETTINGS)
    exploded = plan.withColumn("listing", F.explode(F.sequence(F.lit(1), "listings")))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back shuffled shards, returning each document's location and its shard if one more were added."""
    path = new_scratch_dir(spark, "shards")
    write_shards(read_corpus_table(spark, data_dir, "documents"), path, NUM_SHARDS)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches among all embeddings for each embedding whose id is divisible by 50."""
    vectors = materialize(quantize(read_corpus_table(spark, data_dir, "embeddings")))
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and minimum word edit distance.

    Rows with the same id are treated as one document.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).groupBy(
        "doc_id"
    )
    items_found = F.size(F.collect_set(F.struct("item_id"))).cast("bigint")
    leaks = leaks.agg(
        items_found.alias("items_found"), F.min("edit_distance").alias("edit_distance")
    )
    return lookup_join(docs.select("doc_id"), leaks, ["doc_id"]).select(
        "doc_id",
        F.col("items_found").isNotNull().alias("contaminated"),
        F.zeroifnull("items_found").alias("items_found"),
        "edit_distance",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning record metadata and resolved payload sizes and digests."""
    path = new_scratch_dir(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    pages = resolve_revisits(
        read_warc(spark, path),
        payload_bytes=F.length("payload").cast("bigint"),
        payload_digest=F.sha1("payload"),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using dictionaries fitted with a quarter of the corpus held out."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_dictionaries(docs.filter(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a language model and a unigram baseline.

    A fifth of the corpus is held out from training.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(1, 5).alias("held_out"), "text"
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    scores = score_texts(docs, model).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("bigint")
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
