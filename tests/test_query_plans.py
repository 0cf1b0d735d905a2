"""Tests for physical plan properties that determine performance at scale."""

import pytest

from closebell.operators.bars import (
    records_to_bars_between,
    records_to_bars,
    latest_deliveries,
)
from closebell.operators.responses import select_first_response_per_page
from closebell.plans import audit, browse, derive, fetch, validate
from closebell.quality.results import run_suite
from closebell.quality.rows import with_examples
from closebell.quality.rules import KeyRule
from closebell.quality.suites import Suite, build_bar_suite
from closebell.session import settings
from closebell.sources.parquet import read_table
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def get_pushed_filters(df) -> str:
    return (
        get_physical_plan(df).partition("PushedFilters: ")[2].partition("ReadSchema")[0]
    )


def test_symbol_and_date_filters_are_pushed_down(spark, odd_dir):
    assert "In(symbol" in get_pushed_filters(browse.bars_for_symbols(spark, odd_dir))
    records = read_table(spark, odd_dir, "eod_records")
    for df in (
        browse.bars_in_date_range(spark, odd_dir),
        records_to_bars_between(records, "2025-01-01", "2025-01-10"),
    ):
        assert "GreaterThanOrEqual(date" in get_pushed_filters(df)
        assert "LessThan(date" in get_pushed_filters(df)


def test_unused_columns_are_pruned(spark, odd_dir):
    read_schema = "ReadSchema: struct<date:timestamp,symbol:string,adj_close:double>"
    assert read_schema in get_physical_plan(derive.daily_returns(spark, odd_dir))


def test_non_key_rules_share_one_scan(spark, odd_dir):
    suite = Suite(
        "local",
        [rule for rule in build_bar_suite().rules if not isinstance(rule, KeyRule)],
    )
    assert (
        get_physical_plan(
            run_suite(read_table(spark, odd_dir, "eod_bars"), suite)
        ).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_standard_suite_with_examples_scans_bars_three_times(
    spark, odd_dir, broadcast_limit
):
    bars = read_table(spark, odd_dir, "eod_bars")
    suite = build_bar_suite()
    tables = {"tickers": read_table(spark, odd_dir, "tickers")}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        results = with_examples(run_suite(bars, suite, tables), bars, suite, tables)
        results.collect()
    final_plan = get_physical_plan(results).partition("== Initial Plan ==")[0]
    assert final_plan.count("eod_bars.parquet") == 3


def test_deduplication_parses_once_and_reduces_before_shuffle(spark, odd_dir):
    pages_plan = get_physical_plan(
        select_first_response_per_page(read_table(spark, odd_dir, "eod_responses"))
    )
    deliveries_plan = get_physical_plan(
        latest_deliveries(records_to_bars(read_table(spark, odd_dir, "eod_records")))
    )
    schema_fragment = "StructField(data,ArrayType(StructType"
    assert (pages_plan.count(schema_fragment), deliveries_plan.count("RLIKE")) == (1, 1)
    for plan in (pages_plan, deliveries_plan):
        assert plan.count("Exchange") == 1
        assert "Partial" in plan.partition("Exchange")[2]


def test_records_are_built_after_deduplication_shuffle(spark, odd_dir):
    post_shuffle, pre_shuffle = get_physical_plan(
        fetch.response_records_table(spark, odd_dir)
    ).split("Exchange")
    assert "MapType" in post_shuffle and "MapType" not in pre_shuffle
    assert "Partial" in pre_shuffle and pre_shuffle.count("FileScan") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "report",
    [
        audit.exchange_coverage,
        audit.missing_day_ranges,
        audit.known_bar_at_request,
        audit.reconcile_archive,
        derive.filled_daily_closes,
        fetch.request_plan,
        fetch.response_scope_audit,
        validate.daily_quality_trend,
        validate.failure_report,
    ],
)
def test_large_tables_are_not_broadcast_or_cross_joined(spark, odd_dir, report):
    plan = get_physical_plan(report(spark, odd_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert plan.count("BroadcastExchange") == (report is audit.known_bar_at_request)
