"""Command-line interface. Run as ``python -m showtally COMMAND`` or with ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from showtally.commands import JOBS
from showtally.plans.publishing import BackfillResult
from showtally.quality.checks import QualityError
from showtally.quality.suite import read_check_specs
from showtally.registry import discover_queries
from showtally.settings import build_session
from showtally.sinks.whole import replace_table
from showtally.sources.schemas import CATALOG, PROFILES, SESSIONS
from showtally.sources.tables import ViewingTables, table_path

log = logging.getLogger(__name__)

_INPUT_TABLES = {"sessions": SESSIONS, "profiles": PROFILES, "catalog": CATALOG}
_DATA_HELP = "folder with one <table>.parquet per input"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code.

    The exit code is 2 for an invalid parameter and 3 for a failed data quality gate.
    """
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("showtally").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{_docstring_summary(query)}")
        return 0

    job = _run_query if command == "query" else JOBS[command]
    spark = build_session(f"showtally {command}")
    try:
        source = (
            _pop_viewing_tables(spark, options) if _reads_viewing_tables(job) else spark
        )
        if checks_path := options.pop("declared", None):
            options["declared"] = read_check_specs(spark, checks_path).get(command, ())
        result = job(source, **options)
    except QualityError as error:
        log.error("gate failed: %s", error)
        return 3
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        log.error("refused: %s", error)
        return 2
    (result.rows if isinstance(result, BackfillResult) else result).show(truncate=60)
    return 0


def _run_query(
    spark: SparkSession, name: str, data: str, target: str | None, **options: str | None
) -> DataFrame:
    query = discover_queries()[name]
    query_kwargs = {option: value for option, value in options.items() if value}
    if unknown := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{name} takes no {' or '.join(sorted(unknown))}")
    result_df = query(spark, data, **query_kwargs)
    return replace_table(result_df, target) if target else result_df


def _reads_viewing_tables(job: Callable) -> bool:
    return "tables" in inspect.signature(job).parameters


def _pop_viewing_tables(spark: SparkSession, options: dict) -> ViewingTables:
    """Pop the input table locations from ``options`` and build ``ViewingTables`` from them."""
    data = options.pop("data")
    locations = [
        options.pop(option) or (table_path(data, table) if data else table)
        for option, table in _INPUT_TABLES.items()
    ]
    return ViewingTables(spark, *locations)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="showtally")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("--data", required=True, help=_DATA_HELP)
    query_parser.add_argument(
        "--target", help="path or table name to store the result in"
    )
    query_parser.add_argument(
        "--folder", help="where the query keeps its tables or model, and resumes"
    )
    query_parser.add_argument(
        "--model-dir", help="folder with model.onnx and tokenizer.json"
    )

    for name, job in JOBS.items():
        description = job.__doc__.replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=description
        )
        if _reads_viewing_tables(job):
            job_parser.add_argument("--data", help=_DATA_HELP)
            for option, table in _INPUT_TABLES.items():
                job_parser.add_argument(
                    f"--{option}", help=f"path or table name (default: {table})"
                )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(job_parser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = int if parameter.annotation.startswith("int") else str
    if parameter.name == "declared":
        parser.add_argument(
            "--checks", dest="declared", help="JSON file of checks per report"
        )
    elif parameter.annotation == "bool":
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )


def _docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "")
