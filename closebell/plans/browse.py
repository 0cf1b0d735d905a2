"""Query and profile the stored tables."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import estimates, profiles
from closebell.operators.bars import is_in_date_range, filter_by_symbols
from closebell.operators.ordering import paginate
from closebell.operators.stacking import union_with_label
from closebell.schemas import (
    BAR_COLUMNS,
    BAR_TYPES,
    DEFAULT_END,
    DEFAULT_PAGE_LIMIT,
    DEFAULT_START,
    DEFAULT_SYMBOLS,
)
from closebell.sources.parquet import read_with_inferred_schema, read_table, table_path
from closebell.sources.publishing import publish
from closebell.workspace import Workspace

BAR_TABLES = ("eod_records", "eod_bars", "eod_archive")


def bars_for_symbols(
    spark: SparkSession, data_dir: str, symbols: Iterable[str] = DEFAULT_SYMBOLS
) -> DataFrame:
    """Return the full stored history of the given symbols."""
    return filter_by_symbols(read_table(spark, data_dir, "eod_bars"), symbols)


def bars_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """Return all stored bars between the UTC dates ``start`` and ``end``, inclusive."""
    return read_table(spark, data_dir, "eod_bars").where(is_in_date_range(start, end))


def page_of_bars(
    spark: SparkSession,
    data_dir: str,
    limit: int = DEFAULT_PAGE_LIMIT,
    offset: int = DEFAULT_PAGE_LIMIT,
) -> DataFrame:
    """Return one page of stored bars, sorted by all columns. Defaults to the second page."""
    return paginate(read_table(spark, data_dir, "eod_bars"), BAR_COLUMNS, limit, offset)


def preview_bars(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` stored bars."""
    return page_of_bars(spark, data_dir, limit, offset=0)


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct symbols in the stored bars with their date coverage."""
    return profiles.summarize_symbol_coverage(read_table(spark, data_dir, "eod_bars"))


def column_profile(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = BAR_TABLES
) -> DataFrame:
    """Report the stored type and populated value count of each column in the given tables."""
    return _report_per_table(spark, data_dir, tables, profiles.column_profile)


def schema_drift_report(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = BAR_TABLES
) -> DataFrame:
    """Report how the given tables' columns and types differ from the standard bar schema."""
    return _report_per_table(
        spark, data_dir, tables, lambda df: profiles.detect_schema_drift(df, BAR_TYPES)
    )


def _report_per_table(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = {
        name: report(read_with_inferred_schema(spark, table_path(data_dir, name)))
        for name in tables
    }
    return union_with_label(reports, "table_name")


def parse_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw date string parses as a timestamp and as a trading day."""
    return profiles.profile_date_strings(read_table(spark, data_dir, "eod_records"))


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Write monthly sketches of the feed and return approximate distinct symbol and bar counts.

    The row with a null ``month_start`` covers all months.
    """
    sketches = publish(
        estimates.build_monthly_sketches(read_table(spark, data_dir, "eod_records")),
        Workspace(spark, workdir).path("monthly_sketches.parquet"),
    )
    return estimates.estimate_distinct_counts(sketches, "month_start").unionByName(
        estimates.estimate_distinct_counts(sketches), allowMissingColumns=True
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric field per exchange, as a basis for range rules."""
    return estimates.estimate_quantiles(read_table(spark, data_dir, "eod_records"))


def frequent_record_symbols(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent symbols in the feed, with estimated row counts."""
    return estimates.find_frequent_symbols(
        read_table(spark, data_dir, "eod_records"), min_share
    )
