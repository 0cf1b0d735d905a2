"""Jobs that ingest responses and records into a stored bar table."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.bars import (
    IngestError,
    records_to_bars_between,
    filter_by_symbols,
    latest_deliveries,
    sort_bars,
    to_bars,
)
from closebell.operators.intake import LINEAGE_COLUMNS, ParsedResponses
from closebell.operators.loading import ResponseLoader
from closebell.operators.ordering import paginate
from closebell.operators.profiles import log_profile
from closebell.operators.responses import filter_to_known_requests
from closebell.plans.validate import validate_table
from closebell.quality.rules import Tables
from closebell.quality.suites import build_bar_suite
from closebell.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    DEFAULT_END,
    DEFAULT_PAGE_LIMIT,
    DEFAULT_START,
    DEFAULT_SYMBOLS,
)
from closebell.sources.json_files import read_records, read_saved_pages
from closebell.sources.parquet import (
    existing_tables,
    materialize,
    read_with_inferred_schema,
    read_table,
    scratch_scope,
    table_path,
)
from closebell.sources.publishing import publish
from closebell.sources.saved_pulls import LAYOUTS, read_saved_pulls
from closebell.workspace import Workspace

logger = logging.getLogger(__name__)

DEFAULT_OUTPUT = "eod_data.parquet"
COMBINED_OUTPUT = "combined_pulls.parquet"
LOADED_FOLDER = "loaded"

# Maximum number of list items to log. The full list is always written as a table.
_MAX_LOGGED_ITEMS = 20


@contextmanager
def errors_logged(job: str) -> Iterator[None]:
    """Log and re-raise any exception from a job."""
    try:
        yield
    except Exception as error:
        logger.error("%s failed: %s", job, error)
        raise


@scratch_scope()
def ingest_eod_job(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    output: str = DEFAULT_OUTPUT,
    strict: bool = False,
) -> DataFrame:
    """Build the sorted, typed bar table from the landed responses to all known requests."""
    requests = read_table(spark, data_dir, "eod_requests")
    responses = filter_to_known_requests(
        requests, read_table(spark, data_dir, "eod_responses")
    )
    first_pages = requests.selectExpr("request_id", "0 AS page_offset")
    return ingest_responses(
        responses, first_pages, Workspace(spark, workdir), output, strict
    )


@errors_logged("Ingest")
@scratch_scope()
def ingest_responses(
    responses: DataFrame,
    first_pages: DataFrame,
    workspace: Workspace,
    output: str,
    strict: bool,
) -> DataFrame:
    """Write the bars from each page's first usable response and return the stored table.

    Failed responses and records with unparseable dates are quarantined. With ``strict``, the job
    fails on an unparseable date, or if an attempted page or one of ``first_pages`` has no usable
    response. It always fails if there are no records or a bar field is missing from all of them.
    A failed job leaves the existing table and its quarantine unchanged.
    """
    path = workspace.raw(output)
    with _ingest_with_quarantine(responses, workspace, output) as parsed:
        if strict:
            parsed.require_no_losses(first_pages)
        parsed.require_bar_fields()
        return publish(sort_bars(parsed.bars().drop(*LINEAGE_COLUMNS)), path)


@errors_logged("Ingest")
@scratch_scope()
def ingest_trade_dates_job(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    output: str = "stock_data.parquet",
) -> DataFrame:
    """Write and profile all landed bars, using the calendar date as written in each record."""
    workspace = Workspace(spark, workdir)
    with _ingest_with_quarantine(
        read_table(spark, data_dir, "eod_responses"), workspace, output
    ) as parsed:
        bars = publish(
            parsed.bars(calendar_dates=True).drop(*LINEAGE_COLUMNS),
            workspace.raw(output),
        )
    log_profile(bars)
    symbols = publish(
        bars.select("symbol").distinct(), workspace.path("reports", "symbols")
    )
    first_symbols = [
        row.symbol for row in symbols.orderBy("symbol").take(_MAX_LOGGED_ITEMS)
    ]
    logger.info("The symbols begin with %s", first_symbols)
    return bars


@errors_logged("Ingest and validation")
@scratch_scope()
def ingest_and_validate_job(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    output: str = DEFAULT_OUTPUT,
    examples: bool = True,
) -> DataFrame:
    """Write all landed bars, then validate the stored table against the standard suite."""
    workspace = Workspace(spark, workdir)
    path = workspace.raw(output)
    with _ingest_with_quarantine(
        read_table(spark, data_dir, "eod_responses"), workspace, output
    ) as parsed:
        publish(sort_bars(parsed.bars().drop(*LINEAGE_COLUMNS)), path)
    tables = existing_tables(spark, data_dir, "tickers")
    results = validate_table(
        spark, path, build_bar_suite(), workspace, tables, examples
    )
    return results.select("ordinal", "success", "unexpected_count")


@scratch_scope()
def incremental_ingest_job(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Load bars from new responses and return a summary of the stored data per response.

    The job can be interrupted at any point and rerun without losing or duplicating bars.
    """
    loader = ResponseLoader(spark, Workspace(spark, workdir).path(LOADED_FOLDER))
    loader.load(read_table(spark, data_dir, "eod_responses"))
    return loader.summary()


@errors_logged("Pull")
@scratch_scope()
def pull_symbols_job(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    symbols: Iterable[str] = DEFAULT_SYMBOLS,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    output: str = DEFAULT_OUTPUT,
    limit: int = DEFAULT_PAGE_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Write one page of the latest delivered bars for the given symbols and UTC date range."""
    records = filter_by_symbols(read_table(spark, data_dir, "eod_records"), symbols)
    latest_bars = latest_deliveries(records_to_bars_between(records, start, end))
    page = paginate(latest_bars.select(*BAR_COLUMNS), BAR_KEY, limit, offset)
    bars = publish(
        sort_bars(page.drop("row_index")), Workspace(spark, workdir).raw(output)
    )
    logger.info("Fetched %d records", bars.count())
    return bars


@errors_logged("Normalising")
def normalize_records(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    output: str = "delivered_bars.parquet",
    strict: bool = False,
) -> DataFrame:
    """Write all delivered records as sorted bars, without dropping rows or filling nulls."""
    bars = to_bars(
        read_with_inferred_schema(spark, table_path(data_dir, "eod_records")),
        strict=strict,
    )
    return publish(sort_bars(bars), Workspace(spark, workdir).raw(output))


@errors_logged("Ingest")
@scratch_scope()
def ingest_json_records(
    spark: SparkSession,
    path: str,
    workdir: str | None = None,
    output: str = DEFAULT_OUTPUT,
    strict: bool = False,
) -> DataFrame:
    """Ingest JSON Lines records into a sorted bar table, ignoring any extra fields."""
    bars = to_bars(read_records(spark, path, BAR_COLUMNS), strict=strict)
    return publish(sort_bars(bars), Workspace(spark, workdir).raw(output))


def ingest_saved_pages(
    spark: SparkSession,
    path: str,
    workdir: str | None = None,
    output: str = DEFAULT_OUTPUT,
    strict: bool = False,
) -> DataFrame:
    """Ingest response bodies that were saved as one file each."""
    pages = read_saved_pages(spark, path)
    return ingest_responses(pages, pages, Workspace(spark, workdir), output, strict)


@errors_logged("Combining")
def combine_saved_pulls(
    spark: SparkSession,
    folder: str,
    output: str = COMBINED_OUTPUT,
    workdir: str | None = None,
    tables: Tables | None = None,
) -> DataFrame:
    """Combine a folder of Parquet pulls into one deduplicated, sorted table and validate it.

    The date and volume types may differ between files. Returns each bar with counts of its source
    rows that had timezone-aware, timezone-naive and calendar dates. Allowed symbols come from
    ``tickers`` in ``tables``, or from the defaults if ``tables`` is omitted. The default
    ``workdir`` is the same across runs.
    """
    workspace = Workspace.lasting(spark, workdir)
    path = workspace.raw(output)
    layout_counts = (
        F.expr(f"count_if(layout = '{name}') AS {name}_rows")
        for name in LAYOUTS.values()
    )
    bars = materialize(
        read_saved_pulls(spark, folder).groupBy(*BAR_COLUMNS).agg(*layout_counts)
    )
    publish(sort_bars(bars.select(*BAR_COLUMNS)), path)
    suite = build_bar_suite(symbols=DEFAULT_SYMBOLS if tables is None else None)
    validate_table(spark, path, suite, workspace, tables or {})
    return bars


@contextmanager
def _ingest_with_quarantine(
    responses: DataFrame, workspace: Workspace, output: str
) -> Iterator[ParsedResponses]:
    """Yield the parsed responses for the caller to write, then quarantine the rejected data.

    On ``IngestError``, rejected data goes to ``failed_run``, preserving the existing quarantine.
    """
    parsed = ParsedResponses(responses)
    logger.info(
        "Got %d records; %d responses failed", parsed.record_count, parsed.failure_count
    )
    try:
        yield parsed
    except IngestError:
        _quarantine(parsed, workspace.quarantine(output, "failed_run"))
        raise
    _quarantine(parsed, workspace.quarantine(output))


def _quarantine(parsed: ParsedResponses, folder: str) -> None:
    publish(parsed.quarantined_records(), f"{folder}/records")
    failed_responses = publish(parsed.failed_responses(), f"{folder}/responses")
    if parsed.failure_count:
        for row in failed_responses.select("response_id", "status", "body").take(
            _MAX_LOGGED_ITEMS
        ):
            logger.info("Response %d failed with status %s: %r", *row)
