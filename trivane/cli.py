"""Command-line interface with one subcommand per job and options derived from the job function's signature."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trivane.jobs import decisions, experience, loans, matrix
from trivane.session import build_session, cleanup_scratch_dirs
from trivane.sources.csv import csv_scan
from trivane.sources.schemas import SCHEMAS
from trivane.sources.store import StoredTable
from trivane.sources.tables import parquet_scan, read_parquet_stream
from trivane.streaming import experience as experience_streams
from trivane.streaming import loans as loan_streams
from trivane.streaming import matrix as matrix_streams

JOBS: tuple[Callable, ...] = (
    loans.ingest_repayments,
    loans.build_loan_book,
    loans.check_loan_inputs,
    loans.refresh_dashboard,
    loans.serve_request,
    loans.summarise_active_clients,
    loans.store_export,
    loans.merge_updates,
    loans.refresh_origination,
    matrix.standardize_matrix,
    matrix.impute_matrix,
    matrix.fit_components,
    matrix.reduce_vectors,
    matrix.publish_observations,
    matrix.pivot_study,
    matrix.prepare_study,
    matrix.report_study,
    matrix.project_years,
    decisions.merge_grid_edits,
    decisions.solve_grids_by_values,
    decisions.solve_grids_by_policies,
    decisions.replan_grids,
    decisions.tabulate_grid_actions,
    decisions.evaluate_grid_policy,
    decisions.play_grid_policies,
    decisions.score_route,
    decisions.solve_by_values,
    decisions.solve_by_policies,
    decisions.trace_values,
    decisions.trace_policies,
    decisions.measure_regret,
    experience.plan_from_logs,
    experience.measure_td_errors,
    experience.learn_action_values,
    experience.continue_training,
    experience.evaluate_agent,
    experience.train_and_test,
    experience.fit_pole_policy,
    experience.fit_pole_trees,
    experience.train_pole_networks,
    experience.score_pole_runs,
    experience.train_grid_networks,
    experience.evaluate_grid_networks,
    loan_streams.track_origination,
    loan_streams.track_new_clients,
    loan_streams.track_loan_status,
    matrix_streams.score_arrivals,
    matrix_streams.track_correlations,
    experience_streams.monitor_episodes,
    experience_streams.track_transitions,
    experience_streams.collect_frames,
)

# Maps each input parameter to its schema name. The batch ``matrix`` input has no fixed schema.
_INPUT_TABLES = {
    "repayments": "fact_repayment",
    "clients": "dim_client",
    "delivery": "repayment_updates",
    "panel": "indicator_panel",
    "countries": "country_meta",
    "embeddings": "embeddings",
    "edits": "grid_cells",
    "starts": "grid_starts",
    "walks": "grid_walks",
    "start_values": "cell_values",
    "policy": "cell_policy",
    "transitions": "mdp_transitions",
    "initial_values": "state_values",
    "checkpoint": "q_checkpoint",
    "steps": "agent_steps",
    "frames": "pole_frames",
    "arriving_repayments": "fact_repayment",
    "arriving_updates": "repayment_updates",
    "arriving_matrix": "district_matrix",
    "arriving_steps": "agent_steps",
    "arriving_frames": "pole_frames",
}

# Inputs whose fields may contain newlines and need multiline CSV parsing. Other CSV inputs remain splittable.
_FREE_TEXT_INPUTS = ("clients", "panel", "countries", "matrix")

_ARGPARSE_KWARGS_BY_TYPE = {
    "DataFrame": {"metavar": "PATH"},
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "dt.date": {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
}


def build_parser(
    jobs: Sequence[Callable] = JOBS, program: str = "trivane"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of the library's jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = re.sub(r":func:|`", "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="of the stored inputs",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how much of the result to print",
        )
        for name, parameter in _get_job_parameters(job).items():
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            arg_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else optional_kwargs
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                **_ARGPARSE_KWARGS_BY_TYPE[_get_type_name(parameter)],
                **arg_kwargs,
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then await termination (streaming) or print the first result rows (batch)."""
    job_kwargs = (
        {"spark": spark} if "spark" in inspect.signature(args.job).parameters else {}
    )
    for name, parameter in _get_job_parameters(args.job).items():
        value = getattr(args, name)
        is_input = _get_type_name(parameter) == "DataFrame" and value is not None
        job_kwargs[name] = (
            _read_input(spark, name, value, args.format) if is_input else value
        )
    result = args.job(**job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(args.show, truncate=False)


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable] = JOBS,
    program: str = "trivane",
) -> None:
    args = build_parser(jobs, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trivane").setLevel(logging.INFO)
    spark = build_session(f"{program} {args.job.__name__}")
    try:
        run(spark, args)
    finally:
        cleanup_scratch_dirs(spark)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _get_type_name(parameter: inspect.Parameter) -> str:
    return parameter.annotation.removesuffix(" | None")


def _read_input(
    spark: SparkSession, name: str, path: str, file_format: str
) -> DataFrame:
    if name.startswith("arriving_"):
        return read_parquet_stream(spark, path, _INPUT_TABLES[name])
    schema = SCHEMAS[_INPUT_TABLES[name]] if name in _INPUT_TABLES else None
    if (table := StoredTable(spark, path)).exists:
        return (
            table.read()
            if schema is None
            else _conform_to_schema(table.read(), StructType.fromDDL(schema))
        )
    if file_format == "csv":
        return csv_scan(spark, path, schema, multi_line=name in _FREE_TEXT_INPUTS)
    return parquet_scan(spark, path, schema)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``. Select first so missing columns raise; ``to`` alone would fill them with nulls."""
    return df.select(*schema.names).to(schema)
