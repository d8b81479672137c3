import pytest

from trivane import cli
from trivane.sources.store import publish, read_published_table


def run_cli(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(args))


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_lists_options(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out


def test_batch_job_reads_csv_and_accepts_parameters(spark, tmp_path, output, capsys):
    edits_path = tmp_path / "edits.csv"
    edits_path.write_text(
        "edit_id,grid_id,x,y,blocked,reward,exit_reward\n1,1,0,0,false,,NA\n2,1,1,0,false,,8\n"
    )
    options = "--format", "csv", "--noise", "0", "--discount", "0.5"
    run_cli(
        spark,
        "solve-grids-by-values",
        "--edits",
        str(edits_path),
        "--output",
        output,
        *options,
    )
    assert "|4.0        |→" in capsys.readouterr().out


def test_job_reads_published_table(spark, frame, tmp_path, output):
    publish(
        frame("grid_cells", [(1, 1, 0, 0, False, None, 8.0)]), str(tmp_path / "edits")
    )
    run_cli(
        spark,
        "merge-grid-edits",
        "--edits",
        str(tmp_path / "edits"),
        "--output",
        output,
    )
    assert read_published_table(spark, f"{output}/cells").count() == 1
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        run_cli(
            spark,
            "plan-from-logs",
            "--steps",
            str(tmp_path / "edits"),
            "--output",
            output,
        )


def test_rejects_input_with_missing_columns(spark, small_data_dir, output):
    with pytest.raises(ValueError, match="lacks the columns"):
        run_cli(
            spark,
            "plan-from-logs",
            "--steps",
            f"{small_data_dir}/mdp_transitions.parquet",
            "--output",
            output,
        )


def test_streaming_job_processes_available_data_and_stops(
    spark, small_data_dir, output
):
    run_cli(
        spark,
        "track-correlations",
        "--arriving-matrix",
        f"{small_data_dir}/district_matrix.*",
        "--output",
        output,
    )
    assert read_published_table(spark, f"{output}/correlations").count() == 36
