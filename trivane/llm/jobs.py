"""Corpus processing jobs, each also available as a subcommand of ``python -m trivane.llm``.

Each job publishes its result to the ``output`` table, which downstream jobs can read. Shards and archives are
written to plain directories instead because they are consumed outside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivane.llm import models
from trivane.llm.decontamination import LeakDetectionSettings, decontaminate
from trivane.llm.language_id import MIN_MARGIN, fit_dictionaries, identify_language
from trivane.llm.line_dedup import dedup_lines
from trivane.llm.lm_scoring import score_texts, train_language_model
from trivane.llm.mixing import MixSettings, fixed_weights, mix_sources
from trivane.llm.near_dedup import SimilaritySettings, drop_near_duplicates
from trivane.llm.pivot_search import build_index, quantize, search
from trivane.llm.sharding import read_shards, write_shards
from trivane.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_classifier,
)
from trivane.llm.warc import write_warc
from trivane.session import materialize
from trivane.sources.store import publish


def fit_languages(
    labelled: DataFrame, output: str, sample_rows: int = 1000, seed: int = 0
) -> DataFrame:
    """Fit and save a compression dictionary for each ``lang`` label, and return the dictionary sizes."""
    model = fit_dictionaries(labelled, sample_rows=sample_rows, seed=seed)
    dictionaries_df = models.save_dictionaries(labelled.sparkSession, model, output)
    return dictionaries_df.select("lang", F.length("content").alias("bytes"))


def label_languages(
    documents: DataFrame, model: str, output: str, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each document's language with the saved dictionaries and flag predictions that meet ``min_margin``."""
    dictionaries = models.load_dictionaries(documents.sparkSession, model)
    return publish(identify_language(documents, dictionaries, min_margin), output)


def fit_url_filter(
    labelled: DataFrame, output: str, rows_per_label: int = 1000, passes: int = 20
) -> DataFrame:
    """Train and save a URL classifier from a table with ``url`` and ``blocked`` columns."""
    model = train_url_classifier(labelled, rows_per_label, passes=passes)
    return models.save_url_classifier(labelled.sparkSession, model, output)


def judge_pages(
    pages: DataFrame,
    model: str,
    output: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Label each page as allowed or blocked by the longest matching rule, falling back to the saved classifier.

    A rule is a host with an optional path, such as ``example.org/docs/``. If a rule is in both lists, ``block``
    takes precedence.
    """
    rules = [
        UrlRule.parse(action, pattern)
        for action, patterns in ((BLOCK, block), (ALLOW, allow))
        for pattern in patterns
    ]
    return publish(
        classify_urls(
            pages,
            models.load_url_classifier(pages.sparkSession, model),
            rules,
            threshold,
        ),
        output,
    )


def fit_language_model(
    documents: DataFrame, output: str, states: int = 8, rounds: int = 6, seed: int = 0
) -> DataFrame:
    """Train a hidden Markov language model on all documents and save it."""
    model = train_language_model(documents, states, rounds, seed=seed)
    return models.save_language_model(documents.sparkSession, model, output)


def score_documents(documents: DataFrame, model: str, output: str) -> DataFrame:
    """Replace each document's text with its log probability under the saved language model."""
    return publish(
        score_texts(
            documents, models.load_language_model(documents.sparkSession, model)
        ),
        output,
    )


def remove_repeated_lines(
    documents: DataFrame, output: str, min_chars: int = 30, min_copies: int = 10
) -> DataFrame:
    """Deduplicate runs of lines and short boilerplate lines across the corpus, keeping the first occurrence."""
    return publish(dedup_lines(documents, min_chars, min_copies), output)


def remove_near_duplicates(
    documents: DataFrame,
    output: str,
    threshold: float = SimilaritySettings.threshold,
    shingle_words: int = SimilaritySettings.shingle_words,
    bands: int = SimilaritySettings.bands,
) -> DataFrame:
    """Keep one document per cluster of exact and near-duplicates. A lower threshold needs more bands."""
    return publish(
        drop_near_duplicates(
            documents, SimilaritySettings(threshold, shingle_words, bands)
        ),
        output,
    )


def remove_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    output: str,
    max_edit_share: float = LeakDetectionSettings.max_edit_share,
) -> DataFrame:
    """Drop documents that contain an exact or approximate match of a benchmark item."""
    return publish(
        decontaminate(documents, benchmark, LeakDetectionSettings(max_edit_share)),
        output,
    )


def mix_documents(
    documents: DataFrame,
    weights: Sequence[str],
    output: str,
    budget: float = MixSettings.budget,
    max_epochs: float = MixSettings.max_epochs,
    seed: int = 0,
) -> DataFrame:
    """Downsample or upsample documents to match weights such as ``web=3 books=1``, excluding unlisted sources."""
    source_weights = {
        source: float(weight)
        for source, weight in (entry.rsplit("=", 1) for entry in weights)
    }
    return publish(
        mix_sources(
            documents,
            MixSettings(fixed_weights(source_weights), budget, max_epochs, seed),
        ),
        output,
    )


def shard_documents(
    documents: DataFrame, output: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Write documents to a new directory as shuffled shards and return the row count per shard."""
    write_shards(documents, output, shards, seed)
    return (
        read_shards(documents.sparkSession, output)
        .groupBy("shard")
        .count()
        .orderBy("shard")
    )


def archive_pages(pages: DataFrame, output: str, level: int = 3) -> DataFrame:
    """Write pages to a new directory as dictionary-compressed WARC files and return the file listing."""
    return write_warc(pages, output, level=level)


def find_neighbours(
    embeddings: DataFrame, queries: DataFrame, output: str, k: int = 5
) -> DataFrame:
    """Find the top ``k`` embeddings by inner product for each query. Both tables have the same columns."""
    return publish(
        search(build_index(materialize(quantize(embeddings))), quantize(queries), k),
        output,
    )


JOBS = (
    fit_languages,
    label_languages,
    fit_url_filter,
    judge_pages,
    fit_language_model,
    score_documents,
    remove_repeated_lines,
    remove_near_duplicates,
    remove_leaks,
    mix_documents,
    shard_documents,
    archive_pages,
    find_neighbours,
)
