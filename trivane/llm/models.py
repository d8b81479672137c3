"""Save and load fitted models as published tables so they can be reused across corpora."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivane.llm.hmm import HiddenMarkovModel
from trivane.llm.language_id import LanguageDictionaries
from trivane.llm.lm_scoring import CommonTokens, LanguageModel, compute_unigram_probs
from trivane.llm.url_filter import UrlClassifier
from trivane.sources.store import StoredTable, publish, read_published_table
from trivane.sources.tables import create_local_dataframe


def save_dictionaries(
    spark: SparkSession, model: LanguageDictionaries, path: str
) -> DataFrame:
    """Publish one row per language with its frequency ``rank``, ``lang`` and dictionary ``content``."""
    rows = zip(range(len(model.languages)), model.languages, model.contents)
    return publish(
        create_local_dataframe(spark, rows, "rank int, lang string, content binary"),
        path,
    )


def load_dictionaries(spark: SparkSession, path: str) -> LanguageDictionaries:
    rows = read_published_table(spark, path).toArrow().sort_by("rank")
    return LanguageDictionaries(rows["lang"].to_pylist(), rows["content"].to_pylist())


def save_url_classifier(
    spark: SparkSession, model: UrlClassifier, path: str
) -> DataFrame:
    """Publish the ``weight`` of each ``slot``; the last slot holds the bias."""
    return publish(
        create_local_dataframe(
            spark, enumerate(model.weights.tolist()), "slot int, weight double"
        ),
        path,
    )


def load_url_classifier(spark: SparkSession, path: str) -> UrlClassifier:
    return UrlClassifier(
        np.array(
            [
                weight
                for _, weight in sorted(read_published_table(spark, path).collect())
            ]
        )
    )


def save_language_model(
    spark: SparkSession, model: LanguageModel, path: str
) -> DataFrame:
    """Publish each ``token`` and its ``count``, with ``rank`` for common tokens and per-state ``emissions`` for symbols."""
    common, hmm = model.common, model.chain
    *common_emissions, rare_emissions = hmm.emissions.T.tolist()
    emissions = pa.array(
        common_emissions + [None] * (len(common.counts) - common.symbols),
        pa.list_(pa.float64()),
    )
    columns = [
        common.tokens.to_numpy(),
        common.counts,
        np.arange(len(common.counts)),
        emissions,
    ]
    common_tokens = spark.createDataFrame(
        pa.table(columns, ["token", "count", "rank", "emissions"])
    )
    other_tokens = model.other_counts
    if model.other_symbols is not None:
        other_tokens = other_tokens.join(
            model.other_symbols.drop("count"), "token", "left"
        )
    return publish(
        common_tokens.unionByName(other_tokens, allowMissingColumns=True),
        path,
        train_tokens=model.train_tokens,
        mass=model.mass,
        first=hmm.first.tolist(),
        moves=hmm.moves.tolist(),
        rare_emissions=rare_emissions,
        rare_unigram=float(model.unigram[-1]),
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a saved language model.

    Only the common tokens, whose number is capped in training, are collected to the driver; the rest stay a DataFrame.
    """
    table = StoredTable(spark, path)
    tokens, metadata = table.read(), table.notes
    common_table = tokens.filter(F.col("rank").isNotNull()).toArrow().sort_by("rank")
    emissions = [
        *common_table["emissions"].drop_null().to_pylist(),
        metadata["rare_emissions"],
    ]
    common = CommonTokens(
        pd.Index(common_table["token"].to_numpy()),
        common_table["count"].to_numpy(),
        len(emissions) - 1,
    )
    other_tokens = tokens.filter(F.col("rank").isNull())
    other_symbols = other_tokens.filter(F.col("emissions").isNotNull()).select(
        "token", "count", "emissions"
    )
    return LanguageModel(
        common,
        other_tokens.select("token", "count"),
        metadata["train_tokens"],
        metadata["mass"],
        compute_unigram_probs(common, metadata["mass"], metadata.get("rare_unigram")),
        HiddenMarkovModel(
            np.array(metadata["first"]),
            np.array(metadata["moves"]),
            np.column_stack(emissions),
        ),
        None if other_symbols.isEmpty() else other_symbols,
    )
