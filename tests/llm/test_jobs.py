from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, SYLLABLES, TEXT_SCHEMA, generate_text
from trivane import cli
from trivane.llm import models
from trivane.llm.jobs import JOBS
from trivane.llm.lm_scoring import score_texts, train_language_model
from trivane.llm.sharding import read_shards
from trivane.sources.store import read_published_table

ROWS = [
    (n, generate_text(60, n, lang), lang, f"from={lang}", 0)
    for n, lang in enumerate([*SYLLABLES] * 10)
]


@pytest.fixture
def command(spark, tmp_path):
    """Write the given tables to ``tmp_path``, then run a CLI command with ``@`` expanded to that directory."""

    def run_command(command_line, **tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / name))
        argv = [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        cli.run(spark, cli.build_parser(JOBS).parse_args(argv))
        return argv[argv.index("--output") + 1]

    return run_command


@pytest.mark.parametrize("job", JOBS)
def test_job_help_lists_options(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser(JOBS).parse_args([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out


def test_saved_dictionaries_label_unseen_texts(spark, frame, command):
    command(
        "fit-languages --labelled @docs --output @model",
        docs=frame(DOCUMENT_SCHEMA, ROWS),
    )
    texts = frame(
        TEXT_SCHEMA,
        [
            (1, generate_text(30, "new", "cc")),
            (2, generate_text(30, "new", "bb")),
            (3, None),
        ],
    )
    output = command(
        "label-languages --documents @texts --model @model --output @labels",
        texts=texts,
    )
    assert_same_rows(
        read_published_table(spark, output).select("doc_id", "lang_pred"),
        [(1, "cc"), (2, "bb"), (3, "und")],
    )


def test_url_filter_falls_back_to_saved_classifier_when_no_rule_matches(
    spark, frame, command
):
    # These domains are synthetic test data.
    labelled = frame(
        "url string, blocked boolean",
        [("http://casino.test/", True), ("http://garden.test/", False)],
    )
    command(
        "fit-url-filter --labelled @labelled --output @model --passes 2",
        labelled=labelled,
    )
    expected = [
        ("http://casino.test/a", None, "block"),
        ("http://garden.test/a", None, "allow"),
        ("http://casino.test/help/a", "casino.test/help/", "allow"),
        ("http://old.garden.test/a", "old.garden.test/", "block"),
    ]
    command_line = "judge-pages --pages @pages --model @model --output @out --allow casino.test/help/ --block OLD.garden.test"
    output = command(
        command_line, pages=frame("url string", [row[:1] for row in expected])
    )
    assert_same_rows(
        read_published_table(spark, output).select("url", "rule", "verdict"), expected
    )


def test_saved_language_model_reproduces_scores(spark, frame, command, tmp_path):
    texts = frame(
        TEXT_SCHEMA, list(enumerate(["a a a a b b B c c d", "a a b e\te", None]))
    )
    model = train_language_model(
        texts, states=2, rounds=1, max_symbols=1, max_common_tokens=2
    )
    models.save_language_model(spark, model, str(tmp_path / "model"))
    output = command(
        "score-documents --documents @texts --model @model --output @scores",
        texts=texts,
    )
    assert_same_rows(
        read_published_table(spark, output), score_texts(texts, model).collect()
    )


def test_chained_jobs_read_upstream_output(spark, frame, command):
    tables = {
        "docs": frame(DOCUMENT_SCHEMA, ROWS),
        "items": frame("item_id bigint, text string", [(1, generate_text(12, 0))]),
    }
    command(
        "remove-leaks --documents @docs --benchmark @items --output @clean", **tables
    )
    command("mix-documents --documents @clean --weights from=aa=1 --output @mix")
    output = command("shard-documents --documents @mix --shards 2 --output @shards")
    assert Counter(
        row.doc_id for row in read_shards(spark, output).collect()
    ) == dict.fromkeys(range(3, 30, 3), 2)
