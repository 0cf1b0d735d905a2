"""Plan API requests and track their pagination progress."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import as_date, utc_day
from closebell.operators.ordered_groups import OrderedGroups, running_sum
from closebell.operators.ordering import with_row_index
from closebell.operators.responses import PAGE_KEY, with_record_count
from closebell.operators.skew import lookup_join
from closebell.schemas import DEFAULT_PAGE_LIMIT
from closebell.sources.parquet import materialize

SYMBOLS_PER_REQUEST = 100


def plan_full_history(
    tickers: DataFrame,
    start: date | str,
    end: date | str,
    batch_size: int = SYMBOLS_PER_REQUEST,
    page_limit: int = DEFAULT_PAGE_LIMIT,
) -> DataFrame:
    """Plan one request per symbol batch and calendar year, covering each symbol and day once."""
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"The range {start} to {end} is reversed")
    batches = _group_symbols(
        with_row_index(tickers.select("symbol"), ["symbol"]), [], batch_size
    )
    yearly_batches = batches.selectExpr(
        "*", f"explode(sequence({start.year}, {end.year})) AS year"
    )
    return yearly_batches.selectExpr(
        "group_no",
        f"greatest(make_date(year, 1, 1), DATE '{start}') AS date_from",
        f"least(make_date(year, 12, 31), DATE '{end}') AS date_to",
        "symbols",
        "symbol_count",
        f"{page_limit:d} AS page_limit",
        "0 AS page_offset",
        "'ASC' AS sort_order",
    )


def plan_incremental_requests(
    tickers: DataFrame,
    bars: DataFrame,
    start: date | str,
    end: date | str,
    batch_size: int = SYMBOLS_PER_REQUEST,
) -> DataFrame:
    """Plan requests for the days after each symbol's latest bar, up to ``end`` or its delisting.

    A symbol without bars starts at its listing date, falling back to ``start``.
    """
    last_dates = bars.groupBy("symbol").agg(F.expr("max(date) AS last_date"))
    date_from = F.coalesce(
        F.date_add(utc_day("last_date"), 1), "listed_on", F.lit(as_date(start))
    )
    ranges = (
        tickers.join(last_dates, "symbol", "left")
        .select(
            "symbol",
            date_from.alias("date_from"),
            F.least("delisted_on", F.lit(as_date(end))).alias("date_to"),
        )
        .where("date_from <= date_to")
    )
    return batch_requests(ranges, batch_size)


def batch_requests(
    ranges: DataFrame, batch_size: int = SYMBOLS_PER_REQUEST
) -> DataFrame:
    """Batch symbols with the same ``date_from`` and ``date_to`` into shared requests."""
    date_columns = ["date_from", "date_to"]
    indexed = (
        OrderedGroups.of(materialize(ranges), date_columns, ["symbol"])
        .with_columns(place=running_sum(F.lit(1)))
        .rows()
        .withColumn("row_index", F.expr("place - 1"))
    )
    return _group_symbols(indexed, date_columns, batch_size)


def _group_symbols(
    indexed: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    return indexed.groupBy(
        *keys, F.expr(f"row_index DIV {batch_size:d} AS group_no")
    ).agg(
        F.expr("array_join(sort_array(collect_list(symbol)), ',') AS symbols"),
        F.expr("int(count(*)) AS symbol_count"),
    )


def plan_to_requests(plan: DataFrame) -> DataFrame:
    """Convert a plan to the ``eod_requests`` schema. The same symbols and dates give the same id."""
    if "request_id" in plan.columns:
        return plan.drop("page_offset")
    return plan.selectExpr(
        "xxhash64(symbols, date_from, date_to) AS request_id",
        "current_timestamp() AS requested_at",
        "split(symbols, ',') AS symbols",
        "date_from",
        "date_to",
        (
            "page_limit"
            if "page_limit" in plan.columns
            else f"{DEFAULT_PAGE_LIMIT} AS page_limit"
        ),
    )


def select_consumed_pages(
    requests: DataFrame, responses: DataFrame, as_granted: bool = False
) -> DataFrame:
    """Return the pages a client reads by paginating from offset 0 until one is partial or missing.

    A page is full when it reaches the requested limit or, with ``as_granted``, a lower limit
    reported in its body. No iteration is needed: every full page implies a next offset, and
    pagination stops at the lowest expected offset that has no full page.
    """
    limits = requests.select("request_id", "page_limit")
    granted_limit = (
        "get_json_object(body, '$.pagination.limit')" if as_granted else "NULL"
    )
    first_responses = materialize(
        with_record_count(responses.where("status = 200 AND page_offset >= 0"))
        .where("record_count IS NOT NULL")
        .groupBy(*PAGE_KEY)
        .agg(
            F.expr("min(response_id) AS response_id"),
            F.expr("min_by(record_count, response_id) AS record_count"),
            F.expr(f"min_by(try_cast({granted_limit} AS int), response_id) AS granted"),
        )
    )
    is_offset_aligned = "IF(page_limit < 1, page_offset, page_offset % page_limit) = 0"
    pages = (
        lookup_join(first_responses, limits, ["request_id"])
        .where(f"granted > 0 OR {is_offset_aligned}")
        .withColumn(
            "page_limit", F.expr("least(page_limit, IF(granted > 0, granted, NULL))")
        )
        .withColumn("is_full", F.expr("page_limit >= 1 AND record_count >= page_limit"))
    )
    full_pages = pages.where("is_full")
    stop_offsets = (
        full_pages.selectExpr(
            "request_id", "bigint(page_offset) + page_limit AS page_offset"
        )
        .unionByName(limits.selectExpr("request_id", "0L AS page_offset"))
        .join(full_pages, list(PAGE_KEY), "left_anti")
        .groupBy("request_id")
        .agg(F.expr("min(page_offset) AS stop_offset"))
    )
    return lookup_join(pages, stop_offsets, ["request_id"]).where(
        "page_offset <= stop_offset"
    )


def compute_pull_progress(requests: DataFrame, consumed_pages: DataFrame) -> DataFrame:
    """Count consumed pages and records per request, with the resume offset if it is incomplete."""
    totals = consumed_pages.groupBy("request_id").agg(
        F.expr("count(*) AS pages"),
        F.expr("sum(record_count) AS records"),
        F.expr("NOT bool_and(is_full) AS complete"),
        F.expr("max(stop_offset) AS stop_offset"),
    )
    return (
        requests.join(totals, "request_id", "left")
        .fillna({"pages": 0, "records": 0, "complete": False, "stop_offset": 0})
        .selectExpr(
            "request_id",
            "pages",
            "records",
            "complete",
            "IF(complete, NULL, stop_offset) AS resume_offset",
        )
    )


def find_incomplete_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests with incomplete pagination and the ``page_offset`` to resume from."""
    consumed_pages = select_consumed_pages(requests, responses, as_granted=True)
    incomplete = compute_pull_progress(requests, consumed_pages).where("NOT complete")
    offsets = incomplete.selectExpr("request_id", "resume_offset AS page_offset")
    return requests.join(offsets, "request_id")
