"""Convert records to the standard bar schema, and filter, deduplicate and sort bars."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import (
    as_date,
    assume_utc,
    instant,
    is_malformed_date,
    utc_start_of_day,
    written_day,
)
from closebell.functions.evaluation import evaluate_once
from closebell.functions.numbers import parse_number
from closebell.operators.ordering import first_per_key, sort_rows
from closebell.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES

HAS_KEY = "date IS NOT NULL AND symbol IS NOT NULL"


class IngestError(ValueError):
    """Raised when the input cannot be converted to the bar schema."""


def to_bars(
    records: DataFrame,
    keep: Sequence[str] = (),
    calendar_dates: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Select the eight bar columns cast to their standard types, followed by those in ``keep``.

    No rows are dropped, filled or deduplicated. ``date`` may be a string, date, timestamp or
    timestamp_ntz (assumed UTC). With ``calendar_dates``, strings are parsed to the calendar date as
    written rather than a timestamp. Malformed strings become null, except that a malformed date
    fails the job if ``strict``.
    """
    dtypes = dict(records.dtypes)
    if missing_cols := [name for name in BAR_COLUMNS if name not in dtypes]:
        raise IngestError(f"The records lack the columns {', '.join(missing_cols)}")
    return records.select(
        _cast_bar_date(dtypes["date"], calendar_dates, strict).alias("date"),
        F.expr("string(symbol) AS symbol"),
        *(_cast_bar_value(name, dtypes[name]) for name in BAR_VALUES),
        *keep,
    )


def _cast_bar_value(name: str, source_type: str) -> Column:
    if source_type == "string":
        return parse_number(name).alias(name)
    return F.expr(f"double({name}) AS {name}")


def _cast_bar_date(source_type: str, calendar_dates: bool, strict: bool) -> Column:
    if source_type == "string":
        parsed = written_day("date") if calendar_dates else instant("date")
        if not strict:
            return parsed
        parse_error = F.expr("raise_error('Unreadable date: ' || date)")
        return F.when(is_malformed_date("date"), parse_error).otherwise(parsed)
    if calendar_dates:
        raise IngestError(f"Calendar days are read from text, not from {source_type}")
    if source_type == "timestamp":
        return F.col("date")
    if source_type == "timestamp_ntz":
        return assume_utc("date")
    if source_type == "date":
        return F.expr("timestamp_seconds(unix_date(date) * 86400L)")
    raise IngestError(
        f"A column of type {source_type} cannot be read as the date of a bar"
    )


def has_bar_key() -> Column:
    """Return a predicate for raw records that have a non-null symbol and a parseable date."""
    return F.isnotnull("symbol") & F.isnotnull(written_day("date"))


def records_to_bars(records: DataFrame) -> DataFrame:
    """Convert records with a valid key to bars, keeping ``record_id`` and ``received_at``."""
    parsed = records.withColumn("date", evaluate_once(instant("date")))
    return to_bars(parsed.where(HAS_KEY), keep=["record_id", "received_at"])


def records_to_bars_between(
    records: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Return ``records_to_bars`` output for the UTC dates from ``start`` to ``end``, inclusive."""
    # A UTC offset shifts a timestamp by less than a day, so a padded filter on the raw date string
    # can be pushed down to the scan.
    scan_start = as_date(start) - timedelta(days=1)
    scan_end = as_date(end) + timedelta(days=2)
    candidates = records.where(f"date >= '{scan_start}' AND date < '{scan_end}'")
    return records_to_bars(candidates).where(is_in_date_range(start, end))


def latest_deliveries(
    deliveries: DataFrame, keys: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return the latest delivery for each key, breaking ties by highest ``record_id``."""
    return first_per_key(deliveries, keys, [F.desc("received_at"), F.desc("record_id")])


def sort_bars(bars: DataFrame) -> DataFrame:
    """Sort by date, then symbol, with nulls last."""
    return sort_rows(bars, BAR_KEY)


def normalize_symbols(symbols: Iterable[str]) -> list[str]:
    """Return the sorted distinct symbols, treating a single string as one symbol."""
    return [symbols] if isinstance(symbols, str) else sorted(set(symbols))


def filter_by_symbols(df: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """Return the rows whose symbol exactly matches one of ``symbols``."""
    return df.where(F.col("symbol").isin(normalize_symbols(symbols)))


def is_in_date_range(start: date | str, end: date | str) -> Column:
    """Return a predicate for ``date`` in the inclusive UTC date range. Supports filter pushdown."""
    timestamp = F.col("date")
    return (timestamp >= utc_start_of_day(start)) & (
        timestamp < utc_start_of_day(end) + timedelta(days=1)
    )
