"""URL filtering with rules, falling back to logistic regression on hashed character n-grams.

Parsing, features, gradients and scores are all SQL expressions; no Python runs on the executors.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivane.functions.cleaning import case_when
from trivane.llm.lbfgs import minimize
from trivane.llm.rows import bounded_sample, pack_rows, unpack_rows
from trivane.session import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: str, name: str) -> UrlRule:
        """Parse a rule from a ``name`` such as ``example.org/docs/`` or a bare host."""
        host, _, path = name.partition("/")
        return cls(verdict, host.lower(), f"/{path}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    """A logistic regression model. ``weights`` holds one weight per n-gram hash bucket, followed by the bias."""

    weights: np.ndarray

    def log_odds(self, features: Column) -> Column:
        """Return the log odds that a URL should be blocked, scaling features by 1 / sqrt(n-gram count)."""
        # A single JSON literal, parsed at planning time, is much cheaper to build than one literal per weight.
        weights = F.from_json(
            F.lit(json.dumps(self.weights[:-1].round(9).tolist())), "array<double>"
        )

        def sum_weights(weight_array: Column) -> Column:
            return F.aggregate(
                features, F.lit(0.0), lambda acc, feature: acc + weight_array[feature]
            )

        # Spark evaluates local relations before constant folding; the lambda binding avoids parsing JSON per n-gram.
        return F.transform(F.array(weights), sum_weights)[0] * _feature_value(
            features
        ) + float(self.weights[-1])


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing A-Z; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def train_url_classifier(
    labelled_df: DataFrame,
    rows_per_label: int = 1000,
    num_features: int = 1 << 14,
    l2_penalty: float = 0.01,
    passes: int = 20,
    seed: int = 0,
) -> UrlClassifier:
    """Train the classifier on ``url`` and boolean ``blocked`` columns, with L2 regularization of the summed loss.

    Samples at most ``rows_per_label`` distinct URLs per label and ignores rows with nulls. If no rows remain, all
    weights are 0. Each of at most ``passes`` Spark jobs returns the loss and a gradient over ``num_features`` features.
    """
    valid_df = labelled_df.select("url", "blocked").dropna()
    label_counts = valid_df.agg(
        F.count_if("blocked"), F.count_if(~F.col("blocked"))
    ).first()
    population = F.when(F.col("blocked"), label_counts[0]).otherwise(label_counts[1])
    sample = bounded_sample(valid_df, rows_per_label, population, seed, ["blocked"])
    train_df = _with_features(sample, num_features).select(
        F.col("row.blocked").cast("double").alias("label"), "features"
    )
    # The sample is bounded, so use a single partition to avoid a shuffle on each pass.
    train_df = materialize(train_df).coalesce(1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _loss_and_gradient(train_df, UrlClassifier(weights))
        return (
            loss + l2_penalty / 2 * (weights @ weights),
            gradient + l2_penalty * weights,
        )

    return UrlClassifier(minimize(objective, np.zeros(num_features + 1), passes))


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` based on ``url``, without a shuffle.

    The longest matching rule takes precedence, with ties broken by list order. If none matches, ``rule`` is null and
    the URL is blocked if its probability exceeds ``threshold``. A URL that is null or has no ``://`` gets an empty
    host and path, and is scored using only the bias. Duplicate rows are preserved.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        (rule.fits(host, path), rule)
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    probability = _sigmoid(classifier.log_odds(F.col("features")))
    scored_df = _with_features(pages, len(classifier.weights) - 1).withColumn(
        "probability", probability
    )
    verdicts = [
        *[(cond, rule.verdict) for cond, rule in rule_matches],
        (F.col("probability") > threshold, BLOCK),
    ]
    return unpack_rows(
        scored_df,
        host=host,
        path=path,
        rule=F.coalesce(
            *[F.when(cond, rule.name) for cond, rule in rule_matches],
            F.lit(None).cast("string"),
        ),
        verdict=case_when(verdicts, ALLOW),
        block_probability=F.col("probability"),
    )


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Pack the rows and add ``host``, ``path`` and the hashed n-grams of both as ``features``."""
    parsed_df = pack_rows(df, host=url_host(F.col("url")), path=url_path(F.col("url")))
    # UTF-32 is fixed-width, so n-grams can be sliced by byte offset without scanning from the start of a long URL.
    utf32_cols = {
        f"wide_{name}": F.encode(
            F.concat(F.lit("^"), F.lower(F.make_valid_utf8(name)), F.lit("$")), "UTF-32"
        )
        for name in ("host", "path")
    }
    ngrams = [
        _hashed_ngrams(name, size, num_features)
        for name in utf32_cols
        for size in NGRAM_SIZES
    ]
    return parsed_df.withColumns(utf32_cols).select(
        "row", "host", "path", F.concat(*ngrams).alias("features")
    )


def _hashed_ngrams(col_name: str, size: int, num_features: int) -> Column:
    def hash_ngram(start: Column) -> Column:
        return F.pmod(
            F.hash(F.lit(col_name), F.substring(col_name, start, 4 * size)),
            F.lit(num_features),
        )

    last_start = F.length(col_name) - 4 * size + 1
    hashes = F.transform(F.sequence(F.lit(1), last_start, F.lit(4)), hash_ngram)
    return F.when(last_start > 0, hashes).otherwise(F.array().cast("array<int>"))


def _feature_value(features: Column) -> Column:
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _loss_and_gradient(
    train_df: DataFrame, classifier: UrlClassifier
) -> tuple[float, np.ndarray]:
    """Compute the loss and gradient in one aggregation by feature, with extra slots for the bias gradient and loss."""
    bias_slot = len(classifier.weights) - 1
    loss_slot = len(classifier.weights)
    features = F.col("features")
    logit = F.col("log_odds")
    slot = F.col("slot")
    error = _sigmoid(logit) - F.col("label")
    scored_df = train_df.withColumn("log_odds", classifier.log_odds(features)).select(
        F.concat(features, F.lit([bias_slot, loss_slot])).alias("slots"),
        error.alias("error"),
        (error * _feature_value(features)).alias("slope"),
        (
            F.greatest(logit, F.lit(0.0))
            + F.log1p(F.exp(-F.abs(logit)))
            - F.col("label") * logit
        ).alias("loss"),
    )
    term = case_when(
        [(slot == loss_slot, F.col("loss")), (slot == bias_slot, F.col("error"))],
        F.col("slope"),
    )
    sums = np.zeros(loss_slot + 1)
    for index, total in (
        scored_df.withColumn("slot", F.explode("slots"))
        .groupBy("slot")
        .agg(F.sum(term))
        .collect()
    ):
        sums[index] = total
    return sums[loss_slot], sums[:loss_slot]
