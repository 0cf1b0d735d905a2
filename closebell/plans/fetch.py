"""Jobs that plan and execute price API requests and report on the responses."""

import time
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import as_date
from closebell.operators import calendars, pulls, response_reports
from closebell.operators.bars import normalize_symbols
from closebell.operators.responses import deduplicate_responses
from closebell.operators.skew import lookup_join
from closebell.plans.ingest import DEFAULT_OUTPUT, errors_logged, ingest_responses
from closebell.schemas import (
    DEFAULT_END,
    DEFAULT_PAGE_LIMIT,
    DEFAULT_START,
    DEFAULT_SYMBOLS,
    HISTORY_END,
    HISTORY_START,
)
from closebell.session import create_local_df
from closebell.sources.fetching import land_responses
from closebell.sources.files import FileSystem
from closebell.sources.parquet import (
    materialize,
    read_table,
    read_tables,
    table_path,
    write_parquet,
)
from closebell.sources.publishing import publish
from closebell.sources.service import Pager
from closebell.workspace import Workspace


def request_plan(
    spark: SparkSession,
    data_dir: str,
    start: date | str = HISTORY_START,
    end: date | str = HISTORY_END,
) -> DataFrame:
    """Plan requests for every ticker's full history, in batches of 100 symbols and one year."""
    return pulls.plan_full_history(read_table(spark, data_dir, "tickers"), start, end)


def catch_up_requests(
    spark: SparkSession,
    data_dir: str,
    start: date | str = HISTORY_START,
    end: date | str = HISTORY_END,
) -> DataFrame:
    """Plan incremental requests for the days after each ticker's latest stored bar."""
    return pulls.plan_incremental_requests(
        *read_tables(spark, data_dir, "tickers", "eod_bars"), start, end
    )


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan requests to backfill gaps in ticker history, batching gaps with the same date range."""
    tables = read_tables(spark, data_dir, "eod_bars", "tickers", "market_holidays")
    gaps = calendars.find_missing_ranges(*tables)
    return pulls.batch_requests(
        gaps.selectExpr("symbol", "first_day AS date_from", "last_day AS date_to")
    )


@errors_logged("Fetch")
def fetch_requests(
    requests: DataFrame,
    pager: Pager,
    workdir: str | None = None,
    connections: int | None = None,
    wave_size: int | None = None,
) -> DataFrame:
    """Fetch all pages of each request, land the raw responses, and return per-request progress.

    ``requests`` is the ``eod_requests`` table or a plan from this module. The ``eod_requests`` and
    ``eod_responses`` tables are written to ``workdir``, ready for ingestion. On a rerun,
    completed requests are skipped and incomplete ones resume at their missing page.
    """
    spark = requests.sparkSession
    landing_dir = Workspace(spark, workdir).root
    requests = pending = materialize(pulls.plan_to_requests(requests))
    _append_new_requests(requests, landing_dir)
    path = table_path(landing_dir, "eod_responses")
    if FileSystem(spark, path).exists(path):
        pending = pulls.find_incomplete_requests(
            requests, read_table(spark, landing_dir, "eod_responses")
        )
    land_responses(pending, pager, path, connections, wave_size)
    responses = read_table(spark, landing_dir, "eod_responses")
    return pulls.compute_pull_progress(
        requests, pulls.select_consumed_pages(requests, responses, as_granted=True)
    )


def _append_new_requests(requests: DataFrame, landing_dir: str) -> None:
    """Append requests that are not already in the landing table."""
    spark = requests.sparkSession
    path = table_path(landing_dir, "eod_requests")
    if FileSystem(spark, path).exists(path):
        existing_requests = read_table(spark, landing_dir, "eod_requests")
        requests = requests.join(existing_requests, "request_id", "left_anti")
        if requests.isEmpty():
            return
    write_parquet(requests, path, append=True)


def pull_from_service(
    spark: SparkSession,
    pager: Pager,
    workdir: str | None = None,
    symbols: Iterable[str] = DEFAULT_SYMBOLS,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    output: str = DEFAULT_OUTPUT,
    limit: int = DEFAULT_PAGE_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Pull bars from the API and write them as a sorted table. Any failed page fails the job.

    The pull is split by symbol and year into requests that run in parallel. An offset or a
    single-page limit applies to the whole pull, so with either it remains a single request.
    """
    workspace = Workspace(spark, workdir)
    symbols = normalize_symbols(symbols)
    if pager.all_pages and not offset:
        tickers = create_local_df(spark, zip(symbols), "symbol string")
        plan = pulls.plan_full_history(tickers, start, end, page_limit=limit)
    else:
        plan_rows = [(",".join(symbols), as_date(start), as_date(end), limit)]
        schema = "symbols string, date_from date, date_to date, page_limit int"
        plan = create_local_df(spark, plan_rows, schema)
    # Use new request IDs on each run so responses to a repeated pull are not treated as duplicates.
    unique_request_id = F.xxhash64("request_id", F.lit(time.time_ns()))
    overrides = {"request_id": unique_request_id, "page_offset": F.lit(offset)}
    requests = pulls.plan_to_requests(plan).withColumns(overrides)
    with errors_logged("Fetch"):
        responses = land_responses(
            requests, pager, table_path(workspace.root, "eod_responses")
        )
    return ingest_responses(responses, requests, workspace, output, strict=True)


def fetch_all_pages(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Replay pagination over the recorded responses and write the consumed pages, deduplicated.

    Return each request's progress, including the resume offset for incomplete requests.
    """
    requests, responses = read_tables(spark, data_dir, "eod_requests", "eod_responses")
    consumed_pages = materialize(pulls.select_consumed_pages(requests, responses))
    pages = lookup_join(
        responses, consumed_pages.select("response_id"), ["response_id"], "left_semi"
    )
    publish(
        deduplicate_responses(pages), Workspace(spark, workdir).path("pages.parquet")
    )
    return pulls.compute_pull_progress(requests, consumed_pages)


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unusable responses, the reason, and whether another attempt recovered the page."""
    return response_reports.report_failed_responses(
        read_table(spark, data_dir, "eod_responses")
    )


def fetched_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls and fetched records per day, to monitor quota usage and data volume."""
    return response_reports.count_daily_fetches(
        read_table(spark, data_dir, "eod_responses")
    )


def response_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records of all usable responses into wide, typed rows with lineage columns."""
    return response_reports.flatten_records(
        read_table(spark, data_dir, "eod_responses")
    )


def record_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types returned by the API, to detect schema drift."""
    return response_reports.profile_record_fields(
        read_table(spark, data_dir, "eod_responses")
    )


def refetched_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in refetched pages, to find corrections that ingestion skips."""
    return response_reports.diff_refetched_pages(
        read_table(spark, data_dir, "eod_responses")
    )


def response_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request returned the requested symbols and dates, and nothing else."""
    requests, responses = read_tables(spark, data_dir, "eod_requests", "eod_responses")
    return response_reports.audit_request_scope(requests, responses)
