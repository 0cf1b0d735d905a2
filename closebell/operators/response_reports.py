"""Monitoring and data quality reports on API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import instant, utc_day, written_day
from closebell.functions.envelopes import error_code, json_type, string_struct_ddl
from closebell.functions.numbers import parse_number
from closebell.operators.responses import (
    MAP_RECORD_TYPE,
    PAGE_KEY,
    failure_reason,
    select_first_response_per_page,
    explode_records,
    parse_usable_responses,
    with_record_count,
)
from closebell.operators.skew import lookup_join
from closebell.operators.stacking import union_tables
from closebell.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES
from closebell.sources.parquet import materialize

_NUMBER_FIELDS = (*BAR_VALUES, "split_factor", "dividend")
_KNOWN_FIELDS = (*BAR_KEY, *_NUMBER_FIELDS, "exchange", "currency", "remark")


def report_failed_responses(responses: DataFrame) -> DataFrame:
    """List unusable responses, the reason, and whether another attempt ``recovered`` the page."""
    is_failed = F.isnull("record_count")
    outcomes = materialize(
        with_record_count(responses).select(
            "response_id",
            *PAGE_KEY,
            "status",
            F.when(is_failed, failure_reason()).alias("reason"),
            F.when(is_failed, error_code("body")).alias("error_code"),
        )
    )
    pages = outcomes.groupBy(*PAGE_KEY).agg(
        F.expr("bool_or(reason IS NULL) AS recovered")
    )
    return lookup_join(outcomes.where("reason IS NOT NULL").distinct(), pages, PAGE_KEY)


def count_daily_fetches(responses: DataFrame) -> DataFrame:
    """Count API calls and fetched records per UTC day, including retries."""
    return (
        with_record_count(responses)
        .selectExpr(
            "response_id", "fetched_at", "status", "coalesce(record_count, 0L) AS size"
        )
        .distinct()
        .groupBy(utc_day("fetched_at").alias("fetch_date"))
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(status = 200) AS ok_calls"),
            F.expr("count_if(status = 200 AND size = 0) AS empty_calls"),
            F.expr("sum(size) AS records"),
            F.expr("max(size) AS largest_page"),
        )
    )


def flatten_records(responses: DataFrame) -> DataFrame:
    """Flatten records into typed columns, listing unknown field names in ``other_fields``."""
    known_fields_sql = ", ".join(f"'{name}'" for name in _KNOWN_FIELDS)
    projection_sql = ", ".join(f"record['{name}'] AS {name}" for name in _KNOWN_FIELDS)
    other_fields_sql = (
        f"sort_array(array_except(map_keys(record), array({known_fields_sql})))"
    )
    return (
        explode_records(
            parse_usable_responses(responses, MAP_RECORD_TYPE), ["response_id"]
        )
        .selectExpr(
            "response_id",
            "record_no",
            f"inline(array(struct({projection_sql})))",
            f"array_join({other_fields_sql}, ',') AS other_fields",
        )
        .withColumns({name: parse_number(name) for name in _NUMBER_FIELDS})
    )


def profile_record_fields(responses: DataFrame) -> DataFrame:
    """Report the frequency and first and last seen times per record field and JSON type."""
    records = explode_records(
        parse_usable_responses(responses, "map<string, variant>"), ["fetched_at"]
    )
    # Also count each record at its first field to get the total record count in the same pass.
    counts = materialize(
        records.selectExpr(
            "fetched_at", "posexplode_outer(record) AS (place, field, value)"
        )
        .groupBy("field", json_type("value").alias("json_type"))
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(coalesce(place, 0) = 0) AS records_begun"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
    )
    share = F.col("records") / counts.agg(F.sum("records_begun")).scalar()
    return counts.where("field IS NOT NULL").select(
        "field", "json_type", "records", share.alias("share"), "first_seen", "last_seen"
    )


def diff_refetched_pages(responses: DataFrame) -> DataFrame:
    """Compare each later usable response for a page with the first, which ingestion keeps.

    Counts are of distinct bars, so a corrected bar counts as one removed and one added.
    Dates are compared as timestamps, falling back to strings if unparseable. Bodies are parsed
    only for pages with more than one response.
    """
    ok_responses = responses.where("status = 200")
    refetched = (
        ok_responses.groupBy(*PAGE_KEY)
        .agg(F.expr("min(response_id) < max(response_id) AS refetched"))
        .where("refetched")
    )
    pages = materialize(
        parse_usable_responses(
            lookup_join(ok_responses, refetched, PAGE_KEY, "left_semi")
        )
    )
    lineage_columns = ["response_id", *PAGE_KEY, "kept_response_id"]
    baseline_ids = pages.groupBy(*PAGE_KEY).agg(
        F.expr("min(response_id) AS kept_response_id")
    )
    pages = lookup_join(pages, baseline_ids, PAGE_KEY)
    bars = (
        explode_records(pages, lineage_columns)
        .select(*lineage_columns, "record.*")
        .withColumns({name: parse_number(name) for name in BAR_VALUES})
        .withColumn("instant", instant("date"))
        .withColumn(
            "date", F.expr("struct(instant, IF(instant IS NULL, date, NULL) AS text)")
        )
        .distinct()
    )
    is_refetch = "response_id != kept_response_id"
    join_keys = ["kept_response_id", *BAR_COLUMNS]
    baseline_bars = bars.where(f"NOT {is_refetch}").selectExpr(
        *join_keys, "true AS is_kept"
    )
    compared = lookup_join(
        bars.where(is_refetch), baseline_bars, join_keys, "left"
    ).fillna({"is_kept": False})
    counts = (
        union_tables([compared, pages.where(is_refetch).select(*lineage_columns)])
        .groupBy(*lineage_columns)
        .agg(
            F.expr("count_if(is_kept) AS same_bars"),
            F.expr("count_if(NOT is_kept) AS new_bars"),
        )
    )
    baseline_counts = baseline_bars.groupBy("kept_response_id").agg(
        F.expr("count(*) AS kept_bars")
    )
    return lookup_join(
        counts, baseline_counts, ["kept_response_id"], "left"
    ).selectExpr(*counts.columns, "coalesce(kept_bars, 0) - same_bars AS gone_bars")


def audit_request_scope(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count records outside each request's symbols or date range, and symbols with no records."""
    pages = select_first_response_per_page(responses, string_struct_ddl(BAR_KEY))
    ranges = requests.select("request_id", "date_from", "date_to")
    returned_records = (
        explode_records(
            lookup_join(pages, ranges, ["request_id"], keyed_like=responses),
            ranges.columns,
        )
        .select(*ranges.columns, "record.*")
        .withColumn("day", written_day("date"))
        .selectExpr(
            "request_id",
            "symbol",
            "true AS served",
            "day IS NULL AS undated",
            "day < date_from OR day > date_to AS out_of_range",
        )
    )
    requested_symbols = requests.selectExpr(
        "request_id", "explode_outer(symbols) AS symbol", "false AS served"
    )
    return (
        union_tables([returned_records, requested_symbols])
        .groupBy("request_id", "symbol")
        .agg(
            F.expr("bool_or(NOT served AND symbol IS NOT NULL) AS asked"),
            F.expr("count_if(served) AS records"),
            F.expr("count_if(undated) AS undated"),
            F.expr("count_if(out_of_range) AS out_of_range"),
        )
        .groupBy("request_id")
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(IF(asked, 0, records)) AS unrequested"),
            F.expr("sum(undated) AS undated"),
            F.expr("sum(out_of_range) AS out_of_range"),
            F.expr("count_if(asked AND records = 0) AS unserved_symbols"),
        )
    )
