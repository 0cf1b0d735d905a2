"""Unsupervised anomaly scoring for stored bars.

Scores are per-symbol robust z-scores, so normal bars score below about 4. A value is anomalous only
if it is far from both the preceding *and* the following days, which avoids flagging level shifts
such as splits. Prices are adjusted for the exchange's return, which avoids flagging market-wide
moves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import utc_day
from closebell.functions.numbers import binned_median, is_finite, log_if_positive
from closebell.operators.bar_audits import RANGE_CHECKS, with_range_violation_flags
from closebell.operators.series import symbol_date_window
from closebell.operators.skew import lookup_join
from closebell.schemas import BAR_COLUMNS
from closebell.sources.parquet import materialize

# Fixed scores for errors that can be detected from a single bar.
IMPOSSIBLE_SCORE = 100.0
INCOMPLETE_SCORE = 10.0

# Minimum deviation for each log metric, so a constant history does not cause false positives.
_MIN_DEVIATION = {"price": 0.005, "volume": 0.25, "range": 0.005}
# Converts a median absolute deviation to a standard deviation.
_MAD_TO_STDDEV = 1.4826
# With fewer symbols than this, an exchange's daily return is treated as zero.
_MIN_MARKET_SYMBOLS = 5


def compute_anomaly_scores(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return each bar with price, volume and range scores, an overall ``score`` and ``reason``."""
    log_bars = bars.withColumns(
        {
            "trade_date": utc_day("date"),
            "log_price": log_if_positive("close"),
            "log_volume": log_if_positive("volume"),
            "log_range": log_if_positive("high") - log_if_positive("low"),
        }
    )
    expected = _with_expected_values(_adjust_for_market(log_bars, tickers))
    z_scores = {f"{name}_score": F.expr(f"""
            least(abs(log_{name} - {name}_before), abs(log_{name} - {name}_after))
            / {name}_deviation""") for name in _MIN_DEVIATION}
    is_complete = is_finite("open", "high", "low", "close", "volume")
    incomplete_sql = "complete IS NOT TRUE OR date IS NULL OR symbol IS NULL"
    scores_by_reason = {
        **{name: f"{name}_score" for name in _MIN_DEVIATION},
        "impossible": f"IF({' OR '.join(RANGE_CHECKS)}, {IMPOSSIBLE_SCORE}D, NULL)",
        "incomplete": f"IF({incomplete_sql}, {INCOMPLETE_SCORE}D, NULL)",
    }
    when_clauses = " ".join(
        f"WHEN {expr} THEN '{reason}'" for reason, expr in scores_by_reason.items()
    )
    return (
        with_range_violation_flags(
            lookup_join(log_bars, expected, ["symbol", "trade_date"], "left")
        )
        .withColumns({**z_scores, "complete": is_complete})
        .withColumn(
            "score", F.expr(f"greatest(0D, {', '.join(scores_by_reason.values())})")
        )
        .selectExpr(
            *BAR_COLUMNS, *z_scores, "score", f"CASE score {when_clauses} END AS reason"
        )
    )


def _adjust_for_market(log_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Aggregate by symbol and day, and net out ``market``, the cumulative median exchange return."""
    daily_df = materialize(
        log_bars.where("symbol IS NOT NULL AND date IS NOT NULL")
        .groupBy("symbol", "trade_date")
        .agg(*(F.expr(f"max(log_{name}) AS {name}") for name in _MIN_DEVIATION))
        .withColumn("move", F.col("price") - F.lag("price").over(symbol_date_window()))
        .join(tickers.select("symbol", "exchange"), "symbol", "left")
    )
    median_return = F.when(
        F.count("move") >= _MIN_MARKET_SYMBOLS, binned_median("move", 0.0005)
    )
    cumulative_window = Window.partitionBy("exchange").orderBy("trade_date")
    market_df = (
        daily_df.groupBy("exchange", "trade_date")
        .agg(median_return.otherwise(0.0).alias("move"))
        .select(
            "exchange",
            "trade_date",
            F.sum("move").over(cumulative_window).alias("market"),
        )
    )
    joined = lookup_join(daily_df, market_df, ["exchange", "trade_date"])
    return joined.withColumn("price", F.expr("price - market"))


def _with_expected_values(daily_df: DataFrame) -> DataFrame:
    """Compute expected values from the preceding and following days, and robust deviations."""
    baselines, deviations = {}, {}
    for name, min_deviation in _MIN_DEVIATION.items():
        baselines[f"{name}_before"] = _median_of_three(name, direction=1)
        baselines[f"{name}_after"] = _median_of_three(name, direction=-1)
        mad = F.median(F.expr(f"abs({name} - {name}_before)")).over(
            Window.partitionBy("symbol")
        )
        deviations[f"{name}_deviation"] = F.greatest(
            mad * _MAD_TO_STDDEV, F.lit(min_deviation)
        )
    prices_with_market = {
        column: F.expr(f"{column} + market")
        for column in ("price_before", "price_after")
    }
    return (
        daily_df.withColumns(baselines)
        .withColumns(deviations)
        .withColumns(prices_with_market)
        .select("symbol", "trade_date", *baselines, *deviations)
    )


def _median_of_three(column: str, direction: int) -> Column:
    """Return the median of the three nearest values in one direction, or the nearest if fewer."""
    first, second, third = (
        F.lag(column, direction * offset).over(symbol_date_window())
        for offset in (1, 2, 3)
    )
    min_plus_max = F.least(first, second, third) + F.greatest(first, second, third)
    return F.coalesce(first + second + third - min_plus_max, first, second, third)
