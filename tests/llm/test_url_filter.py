import random
import re

import numpy as np

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    with_conflicting_columns,
    words,
)
from trivane.llm.lbfgs import minimize
from trivane.llm.queries import URL_RULES, read_corpus_table
from trivane.llm.url_filter import UrlClassifier, classify_urls, train_url_classifier

PAGE_SCHEMA = "page_id bigint, url string"
LABELLED_SCHEMA = "url string, blocked boolean"
BLOCK_ALL_CLASSIFIER = UrlClassifier(np.array([0.0, 0.0, 3.0]))


def generate_urls(count, seed):
    """Generate labelled synthetic URLs, about a third of which have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for name, page in zip(words(count, seed), words(count, -seed)):
        blocked = rng.random() < 1 / 3
        keyword = rng.choice(
            ["casino", "pillz", "jackpot"] if blocked else ["news", "wiki", "garden"]
        )
        rows.append(
            (
                rng.choice(
                    [
                        f"http://{name}{keyword}.test/{page}",
                        f"https://{name}.test/{keyword}{page}",
                    ]
                ),
                blocked,
            )
        )
    return rows


def test_parses_host_and_path_and_applies_longest_matching_rule(frame):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/A?x=/de/",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://org/fr/#top", "org", "/fr/", "org/fr/", "allow"),
        (
            "http://example.com/de/a://b.org/fr/",
            "example.com",
            "/de/a://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        ("http://example.net?q=/en/", "example.net", "", None, "block"),
        ("x://ÉA.org:80/fr/\nb", "Éa.org:80", "/fr/\nb", None, "block"),
        (
            "http://a.org/fr/" + "é" * 200_000,
            "a.org",
            "/fr/" + "é" * 200_000,
            "org/fr/",
            "allow",
        ),
        ("example.org/fr/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages = with_conflicting_columns(
        frame("url string, host int", [(case[0], 1) for case in cases])
    )
    rows = assert_extra_columns_preserved(
        classify_urls(pages, BLOCK_ALL_CLASSIFIER, URL_RULES)
    )
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows], cases
    )


def test_classifier_generalizes_to_unseen_urls(frame):
    train_df = frame(
        LABELLED_SCHEMA,
        [*generate_urls(500, 1), (None, True), ("http://a.test/", None)],
    )
    classifier = train_url_classifier(train_df, rows_per_label=150, passes=12)
    predictions = classify_urls(
        frame(LABELLED_SCHEMA, generate_urls(300, 2)), classifier
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in predictions]) > 0.97
    )


def test_classification_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    predictions = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), BLOCK_ALL_CLASSIFIER, URL_RULES
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        predictions._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_training_set_allows_all_urls(frame):
    classifier = train_url_classifier(frame(LABELLED_SCHEMA, []))
    predictions = classify_urls(
        frame(PAGE_SCHEMA, [(None, "http://casino.test/")]), classifier
    )
    assert_same_rows(
        predictions.select("verdict", "block_probability"), [("allow", 0.5)]
    )
    assert classify_urls(frame(PAGE_SCHEMA, []), classifier).collect() == []


def test_lbfgs_minimizes_ill_conditioned_quadratic():
    curvature = np.logspace(0, 2, 6)
    optimum = np.arange(6.0)
    solution = minimize(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        np.zeros(6),
        40,
    )
    np.testing.assert_allclose(solution, optimum, atol=1e-3)
