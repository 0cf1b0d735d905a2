"""Audit reports for data quality issues that the standard suite does not cover."""

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import (
    bar_audits,
    calendars,
    deliveries,
    identities,
    merges,
    series,
)
from closebell.operators.bars import to_bars
from closebell.sources.parquet import (
    read_with_inferred_schema,
    read_table,
    read_tables,
    table_path,
)

_CALENDAR_TABLES = ("eod_bars", "tickers", "market_holidays")


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, symbol) keys, distinguishing exact duplicates from conflicts."""
    return bar_audits.find_duplicate_keys(read_table(spark, data_dir, "eod_bars"))


def unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored symbols that are not allowed, suggesting tickers for likely misspellings."""
    return bar_audits.find_unknown_symbols(
        *read_tables(spark, data_dir, "eod_bars", "tickers")
    )


def price_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with inconsistent or out-of-range values."""
    return bar_audits.find_range_violations(read_table(spark, data_dir, "eod_bars"))


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history, as ranges of trading days to backfill."""
    return calendars.find_missing_ranges(
        *read_tables(spark, data_dir, *_CALENDAR_TABLES)
    )


def off_calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars dated outside their ticker's trading calendar."""
    return calendars.find_off_calendar_days(
        *read_tables(spark, data_dir, *_CALENDAR_TABLES)
    )


def exchange_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of listed tickers that have a bar, per exchange and trading day."""
    return calendars.compute_exchange_coverage(
        *read_tables(spark, data_dir, *_CALENDAR_TABLES)
    )


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that differ between the archive and the stored table."""
    archive = to_bars(
        read_with_inferred_schema(spark, table_path(data_dir, "eod_archive"))
    )
    return merges.reconcile(archive, read_table(spark, data_dir, "eod_bars"))


def stale_price_runs(
    spark: SparkSession, data_dir: str, min_length: int = 5
) -> DataFrame:
    """Find runs of unchanged closes, which can indicate a stale feed."""
    return series.find_stale_runs(read_table(spark, data_dir, "eod_bars"), min_length)


def price_spikes(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Find single-day spikes in the close, such as prices in the wrong unit."""
    return series.find_price_spikes(read_table(spark, data_dir, "eod_bars"), factor)


def volume_outliers(
    spark: SparkSession, data_dir: str, lookback: int = 20, factor: float = 8.0
) -> DataFrame:
    """Find volumes that are outliers relative to the symbol's trailing median."""
    return series.find_volume_outliers(
        read_table(spark, data_dir, "eod_bars"), lookback, factor
    )


def mirrored_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of symbols that share bars, which can indicate incorrect symbol mappings."""
    return identities.find_duplicate_symbol_groups(
        read_table(spark, data_dir, "eod_bars")
    )


def delivery_lateness(
    spark: SparkSession, data_dir: str, late_hours: float = 48.0
) -> DataFrame:
    """Report the latency from a bar's trading day to its first delivery, per exchange and month."""
    return deliveries.lateness(
        *read_tables(spark, data_dir, "eod_records", "tickers"), late_hours
    )


def known_bar_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest known bar as of request time, to identify redundant calls."""
    requests, records = read_tables(spark, data_dir, "eod_requests", "eod_records")
    return deliveries.newest_known_bars(requests, records)


def volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each exchange's distribution of delivered volumes."""
    return deliveries.volume_drift(read_table(spark, data_dir, "eod_records"))


def adjusted_close_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Compare the API's adjusted closes with those implied by its splits and dividends."""
    return deliveries.adjusted_close_audit(
        read_table(spark, data_dir, "eod_records"), tolerance
    )
