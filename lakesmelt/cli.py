"""Command-line interface for schedulers. Results are reported as JSON on stdout and through the exit code."""

from __future__ import annotations

import argparse
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from lakesmelt import config
from lakesmelt.errors import LakesmeltError
from lakesmelt.jobs.listing import discover_jobs, get_job_description
from lakesmelt.plans.launch import launch, launch_from_record
from lakesmelt.plans.trial import trial_run
from lakesmelt.sources.folder import discover

# Exit codes. An unhandled exception exits with Python's default code 1 and a traceback.
EXIT_SUCCESS = 0
EXIT_REJECTED = 2
EXIT_CHECKS_FAILED = 3

_CommandResult = tuple[dict[str, Any], int]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command on the SparkSession configured by the environment and return the exit code."""
    options = vars(_parser().parse_args(arguments))
    command = options.pop("command")
    if "column_types" in options:
        options["column_types"] = dict(options["column_types"])
    try:
        result, exit_code = command(**options)
    except LakesmeltError as error:
        print(f"lakesmelt: {error}", file=sys.stderr)
        return EXIT_REJECTED
    print(json.dumps(result, indent=2))
    return exit_code


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _run_discovery(source_path: str) -> _CommandResult:
    record = discover(_get_spark_session(), source_path)
    return asdict(record), EXIT_SUCCESS if record.files_found else EXIT_REJECTED


def _run_trial(expect: str = "", **parameters: Any) -> _CommandResult:
    report = trial_run(
        _get_spark_session(), config.RunConfig(**parameters), config.parse_keys(expect)
    )
    return asdict(report), EXIT_CHECKS_FAILED if report.failed_checks else EXIT_SUCCESS


def _run(
    source_path: str = "", discovery_json: str = "", **parameters: Any
) -> _CommandResult:
    launch_fn = launch_from_record if discovery_json else launch
    return (
        asdict(
            launch_fn(_get_spark_session(), discovery_json or source_path, **parameters)
        ),
        EXIT_SUCCESS,
    )


def _list_jobs() -> _CommandResult:
    return {
        name: get_job_description(job) for name, job in discover_jobs().items()
    }, EXIT_SUCCESS


def _run_job(name: str, data_dir: str, output: str) -> _CommandResult:
    result_df = discover_jobs()[name](_get_spark_session(), data_dir)
    result_df.write.parquet(output)
    return {"job": name, "output": output, "columns": result_df.columns}, EXIT_SUCCESS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lakesmelt", description="Load a folder into Bronze, Silver and Gold tables."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[..., _CommandResult], summary: str
    ) -> argparse.ArgumentParser:
        # Suppress omitted options so that the RunConfig defaults apply.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(command=handler)
        return subparser

    discover_parser = add_command(
        "discover", _run_discovery, "count a folder's files and list their extensions"
    )
    discover_parser.add_argument("source_path", help="the folder to look at")

    trial_parser = add_command(
        "trial",
        _run_trial,
        "apply a run's rules and check the outcome, without creating tables",
    )
    trial_parser.add_argument("source_path", help="the folder to try")
    trial_parser.add_argument(
        "--expect", metavar="A,B", help="columns that discovery has to find"
    )
    _add_rule_options(trial_parser)

    run_parser = add_command(
        "run", _run, "write all three layers, unless the folder has no files"
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("source_path", nargs="?", help="the folder to load")
    source_group.add_argument(
        "--discovery-json",
        metavar="FILE",
        help="a saved discovery record that names the folder",
    )
    _add_rule_options(run_parser)
    _add_target_options(run_parser)

    add_command("jobs", _list_jobs, "list the ready-made jobs and what they do")

    job_parser = add_command(
        "job", _run_job, "run a ready-made job and save its result"
    )
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="a name that 'jobs' lists"
    )
    job_parser.add_argument("data_dir", help="the folder that holds the lake's tables")
    job_parser.add_argument("output", help="a new folder for the result, as Parquet")
    return parser


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--source-format", help="a Spark file format; by default the file names decide")
    add(
        "--primary-keys",
        metavar="A,B",
        help="columns that identify a Silver row; by default the whole row",
    )
    add(
        "--column-type",
        dest="column_types",
        action="append",
        type=_parse_typed_column,
        metavar="NAME=TYPE",
    )
    add(
        "--fail-on-unfit-values",
        action="store_true",
        help="refuse values that don't fit their column's type",
    )
    add(
        "--keep-incomplete-keys",
        action="store_true",
        help="keep every row that has a null key column",
    )
    add(
        "--drop-null-columns",
        action="store_true",
        help="leave columns without a value out of Silver",
    )
    add(
        "--all-numeric-types",
        action="store_true",
        help="summarise tinyint, smallint and decimal columns too",
    )


def _add_target_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--catalog",
        help=f"default: {config.DEFAULT_CATALOG} if there is one, else the current catalog",
    )
    add("--schema-prefix", help=f"default: {config.DEFAULT_SCHEMA_PREFIX}")
    add("--table-name", help=f"default: {config.DEFAULT_TABLE_NAME}")
    add(
        "--storage-root",
        help="folder for schemas that are missing; by default the catalog's warehouse",
    )
    add("--checkpoint-root", help=f"default: SOURCE_PATH/{config.CHECKPOINT_FOLDER}")
    add(
        "--discovery-engine",
        choices=config.ENGINES,
        help="read each file once (default), or all in every run",
    )
    add(
        "--write-mode",
        choices=config.WRITE_MODES,
        help="append to Bronze (default), or replace it",
    )
    add(
        "--max-files-per-batch",
        type=int,
        help="files that the streaming engine commits at a time",
    )
    add(
        "--merge-silver",
        action="store_true",
        help="merge only new loads into Silver instead of rebuilding it",
    )
    add(
        "--mart",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="builds Gold from Silver",
    )


def _parse_typed_column(argument: str) -> tuple[str, str]:
    name, _, sql_type = argument.rpartition("=")
    if not name or not sql_type:
        raise argparse.ArgumentTypeError(f"expected NAME=TYPE, not {argument!r}")
    return name, sql_type
