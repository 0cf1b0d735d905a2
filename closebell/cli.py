"""CLI to ``pull`` bars, ``combine`` pulls, ``validate`` a table, or ``run`` a job."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from closebell.plans import (
    audit,
    browse,
    derive,
    fetch,
    ingest,
    learn,
    maintain,
    validate,
)
from closebell.quality.suites import STANDARD_SUITE_NAME, build_bar_suite
from closebell.schemas import (
    DEFAULT_END,
    DEFAULT_PAGE_LIMIT,
    DEFAULT_START,
    DEFAULT_SYMBOLS,
)
from closebell.session import session_builder, settings
from closebell.sources.parquet import read_with_inferred_schema
from closebell.sources.service import HttpTransport, Pager
from closebell.streaming import bar_streams, quality_streams, service_health
from closebell.workspace import WORKDIR_SETTING, Workspace

SERVICE_URL_ENV_VAR = "CLOSEBELL_SERVICE_URL"

_BATCH_MODULES = (ingest, fetch, validate, maintain, browse, audit, derive, learn)
_STREAM_MODULES = (bar_streams, quality_streams, service_health)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (*_BATCH_MODULES, *_STREAM_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_params(function) == ["spark", "data_dir"]
    }


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    options.command(session_builder().getOrCreate(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebell", description="End-of-day price bars on Spark"
    )
    subparsers = parser.add_subparsers(required=True)

    pull_parser = subparsers.add_parser(
        "pull", help="fetch bars from the service and save them"
    )
    pull_parser.set_defaults(command=_handle_pull)
    default_url = os.environ.get(SERVICE_URL_ENV_VAR)
    pull_parser.add_argument(
        "--service-url", default=default_url, required=not default_url
    )
    pull_parser.add_argument("--symbols", nargs="+", default=DEFAULT_SYMBOLS)
    pull_parser.add_argument(
        "--start", default=DEFAULT_START, help="first day, as yyyy-MM-dd"
    )
    pull_parser.add_argument(
        "--end", default=DEFAULT_END, help="last day, as yyyy-MM-dd"
    )
    pull_parser.add_argument(
        "--limit", type=int, default=DEFAULT_PAGE_LIMIT, help="records per page"
    )
    pull_parser.add_argument("--offset", type=int, default=0, help="records to skip")
    pull_parser.add_argument(
        "--single-page", action="store_true", help="do not fetch further pages"
    )
    pull_parser.add_argument(
        "--output", default=ingest.DEFAULT_OUTPUT, help="name under data/raw"
    )
    pull_parser.add_argument("--workdir", default=".")

    validate_parser = subparsers.add_parser(
        "validate", help="check a table against the standard suite"
    )
    validate_parser.set_defaults(command=_handle_validate)
    validate_parser.add_argument(
        "--input", help="a Parquet table; by default the one that pull writes"
    )
    validate_parser.add_argument("--suite-name", default=STANDARD_SUITE_NAME)
    validate_parser.add_argument(
        "--symbols", nargs="+", default=DEFAULT_SYMBOLS, help="allowed symbols"
    )
    validate_parser.add_argument("--workdir", default=".")

    combine_parser = subparsers.add_parser(
        "combine", help="make one checked table of a folder of pulls"
    )
    combine_parser.set_defaults(command=_handle_combine)
    combine_parser.add_argument("folder")
    combine_parser.add_argument(
        "--output", default=ingest.COMBINED_OUTPUT, help="name under data/raw"
    )
    combine_parser.add_argument(
        "--tickers", help="a Parquet table of the allowed symbols"
    )
    combine_parser.add_argument("--workdir", default=".")

    run_parser = subparsers.add_parser(
        "run", help="run a job or report on a folder of tables"
    )
    run_parser.set_defaults(command=_handle_run)
    run_parser.add_argument(
        "name", choices=sorted(get_entry_points()), metavar="name", help="%(choices)s"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "settings", nargs="*", type=_parse_key_value, metavar="parameter=value"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    run_parser.add_argument("--workdir", default=".")
    return parser


def _parse_key_value(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` pair, decoding the value as JSON or falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _handle_pull(spark: SparkSession, options: argparse.Namespace) -> None:
    pager = Pager(HttpTransport(options.service_url), all_pages=not options.single_page)
    option_names = ("workdir", "symbols", "start", "end", "output", "limit", "offset")
    fetch.pull_from_service(
        spark, pager, **{name: getattr(options, name) for name in option_names}
    )


def _handle_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace(spark, options.workdir)
    path = options.input or workspace.raw(ingest.DEFAULT_OUTPUT)
    suite = build_bar_suite(options.suite_name, symbols=options.symbols)
    validate.validate_table(spark, path, suite, workspace, tables={})


def _handle_combine(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = (
        {"tickers": read_with_inferred_schema(spark, options.tickers)}
        if options.tickers
        else None
    )
    ingest.combine_saved_pulls(
        spark, options.folder, options.output, options.workdir, tables
    )


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> None:
    with settings(spark, {WORKDIR_SETTING: options.workdir}):
        result_df = get_entry_points()[options.name](
            spark, options.data_dir, **dict(options.settings)
        )
    result_df.show(options.show, truncate=60)
