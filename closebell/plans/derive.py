"""Time series derived from the stored bars for analysis and modelling."""

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import calendars, indicators, series
from closebell.sources.parquet import read_table, read_tables
from closebell.sources.publishing import publish
from closebell.workspace import Workspace


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily returns from its adjusted close."""
    return series.daily_returns(read_table(spark, data_dir, "eod_bars"))


def price_indicators_job(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Write each symbol's daily moving averages, volatility, relative strength and drawdown."""
    daily_indicators = indicators.compute_price_indicators(
        read_table(spark, data_dir, "eod_bars")
    )
    return publish(
        daily_indicators, Workspace(spark, workdir).path("price_indicators.parquet")
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into one bar per symbol and month."""
    return series.aggregate_monthly_bars(read_table(spark, data_dir, "eod_bars"))


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for each ticker and trading day, forward-filling missing days."""
    tables = read_tables(spark, data_dir, "eod_bars", "tickers", "market_holidays")
    return calendars.forward_fill_closes(*tables)


def clipped_return_bounds(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute each symbol's daily return bounds, sigma-clipped so bad prices do not widen them."""
    return series.compute_clipped_return_bounds(
        read_table(spark, data_dir, "eod_bars"), deviations
    )
