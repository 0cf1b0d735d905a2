"""Check stored bars against the trading calendar.

An exchange trades from Monday to Friday, except on its holidays. A ticker without an exchange has
no holidays.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import is_weekday, utc_day
from closebell.operators.series import (
    symbol_date_window,
    build_daily_series,
    with_trade_date,
)
from closebell.operators.stacking import union_tables


def _with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` to rows that have an ``exchange`` and a ``trade_date``."""
    holiday_flags = holidays.groupBy("exchange", F.expr("holiday AS trade_date")).agg(
        F.expr("true AS is_holiday")
    )
    return df.join(holiday_flags, ["exchange", "trade_date"], "left").fillna(
        {"is_holiday": False}
    )


def _filter_trading_days(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Keep the rows whose ``trade_date`` is a trading day on their ``exchange``."""
    holiday_dates = holidays.selectExpr("exchange", "holiday AS trade_date")
    weekdays = df.where(is_weekday("trade_date"))
    return weekdays.join(holiday_dates, ["exchange", "trade_date"], "left_anti")


def _count_bars_per_ticker_day(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count bars per ticker and day as ``row_count``, and join the ticker's columns."""
    return (
        with_trade_date(bars)
        .groupBy("symbol", "trade_date")
        .agg(F.expr("count(*) AS row_count"))
        .join(tickers, "symbol")
    )


def find_missing_ranges(
    bars: DataFrame, tickers: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find ranges of consecutive missing trading days between each ticker's first and last bar.

    Only the gaps are exploded into days, which avoids building a full calendar for every ticker.
    """
    prev_date = F.lag("trade_date").over(symbol_date_window())
    next_date = F.lead("trade_date").over(symbol_date_window())
    is_endpoint = prev_date.isNull() | next_date.isNull()
    # A bar on a non-trading day does not split a gap, but it can start or end a ticker's history.
    boundary_days = (
        _with_holiday_flag(_count_bars_per_ticker_day(bars, tickers), holidays)
        .withColumns({"is_end": is_endpoint, "is_weekday": is_weekday("trade_date")})
        .where("is_end OR (is_weekday AND NOT is_holiday)")
    )
    gap_days = (
        boundary_days.withColumn("next_post", next_date)
        .where("datediff(next_post, trade_date) > 1")
        .selectExpr(
            "symbol",
            "exchange",
            "next_post",
            "explode(sequence(1, datediff(next_post, trade_date) - 1)) AS days_back",
        )
        .withColumn("trade_date", F.date_sub("next_post", "days_back"))
    )
    return (
        _filter_trading_days(gap_days, holidays)
        .groupBy("symbol", "next_post")
        .agg(
            F.expr("min(trade_date) AS first_day"),
            F.expr("max(trade_date) AS last_day"),
            F.expr("count(*) AS missing_days"),
        )
        .drop("next_post")
    )


def find_off_calendar_days(
    bars: DataFrame, tickers: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find days when a ticker has bars but could not trade, with the first matching reason."""
    reason = F.expr("""
        CASE WHEN trade_date < listed_on THEN 'before_listing'
             WHEN trade_date > delisted_on THEN 'after_delisting'
             WHEN NOT is_weekday THEN 'weekend'
             WHEN is_holiday THEN 'holiday'
        END""")
    return (
        _with_holiday_flag(_count_bars_per_ticker_day(bars, tickers), holidays)
        .withColumn("is_weekday", is_weekday("trade_date"))
        .select("symbol", "trade_date", reason.alias("reason"), "row_count")
        .where("reason IS NOT NULL")
    )


def compute_exchange_coverage(
    bars: DataFrame, tickers: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute the fraction of listed tickers with a bar, per exchange and trading day.

    Covers the date range of ``bars``. The listed count is a running sum of listings and
    delistings, which avoids a cross join of tickers and days.
    """
    listings = tickers.where(
        "exchange IS NOT NULL AND (listed_on <= delisted_on) IS NOT FALSE"
    )
    date_range = bars.agg(F.expr("min(date) AS first"), F.expr("max(date) AS last"))
    all_days = date_range.select(F.sequence(utc_day("first"), utc_day("last"))).scalar()
    calendar = (
        listings.select("exchange")
        .distinct()
        .withColumn("days", all_days)
        .selectExpr("exchange", "explode_outer(days) AS trade_date", "true AS in_span")
    )
    # Nulls sort first, so a ticker with no listing date counts as listed from the start.
    listing_events = listings.selectExpr(
        "exchange", "listed_on AS trade_date", "1 AS change"
    )
    delisting_events = listings.where("delisted_on IS NOT NULL").selectExpr(
        "exchange", "date_add(delisted_on, 1) AS trade_date", "-1 AS change"
    )
    observed_days = (
        _count_bars_per_ticker_day(bars, listings)
        .where("(trade_date < listed_on OR trade_date > delisted_on) IS NOT TRUE")
        .selectExpr("exchange", "trade_date", "true AS has_bar")
    )
    cumulative_window = Window.partitionBy("exchange").orderBy("trade_date")
    daily_counts = (
        union_tables([calendar, listing_events, delisting_events, observed_days])
        .groupBy("exchange", "trade_date")
        .agg(
            F.expr("sum(change) AS change"),
            F.expr("count(has_bar) AS present"),
            F.expr("bool_or(in_span) AS in_span"),
        )
        .withColumn("listed", F.sum("change").over(cumulative_window))
        .where("in_span AND listed > 0")
    )
    return _filter_trading_days(daily_counts, holidays).selectExpr(
        "exchange", "trade_date", "listed", "present", "present / listed AS coverage"
    )


def forward_fill_closes(
    bars: DataFrame, tickers: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Forward-fill each ticker's close over every trading day between its first and last close."""
    days_valid = F.datediff(
        F.lead("trade_date").over(symbol_date_window()), "trade_date"
    )
    filled = (
        build_daily_series(bars, "close")
        .join(tickers.select("symbol", "exchange"), "symbol")
        .withColumn("days_valid", F.coalesce(days_valid, F.lit(1)))
        .selectExpr(
            "symbol",
            "exchange",
            "close",
            "trade_date AS source_day",
            "explode(sequence(0, days_valid - 1)) AS age",
        )
        .withColumn("trade_date", F.date_add("source_day", "age"))
    )
    return _filter_trading_days(filled, holidays).selectExpr(
        "symbol", "trade_date", "close", "source_day", "age > 0 AS filled"
    )
