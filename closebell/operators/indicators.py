"""Standard technical indicators for daily price series."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.series import symbol_date_window, build_daily_series

TREND_DAYS = 20
STRENGTH_DAYS = 14

_SMOOTHING_WEIGHTS = {
    "ema_20": 2 / (TREND_DAYS + 1),
    "gain": 1 / STRENGTH_DAYS,
    "loss": 1 / STRENGTH_DAYS,
}


def compute_price_indicators(bars: DataFrame) -> DataFrame:
    """Compute moving averages, volatility, RSI and drawdown per symbol and day.

    Exponential smoothing is recursive, which window functions cannot express, so it runs in pandas.
    Each symbol's group is bounded by the number of days and reuses the window functions' shuffle.
    """

    def apply_ewma(table: pa.Table) -> pa.Table:
        table = table.sort_by("day_no")
        for name, alpha in _SMOOTHING_WEIGHTS.items():
            smoothed = (
                pd.Series(table[name].to_numpy()).ewm(alpha=alpha, adjust=False).mean()
            )
            table = table.set_column(
                table.column_names.index(name), name, pa.array(smoothed)
            )
        return table

    def rolling_agg(aggregate: Column, min_days: int) -> Column:
        rolling_window = symbol_date_window().rowsBetween(
            1 - TREND_DAYS, Window.currentRow
        )
        return F.when(F.col("day_no") >= min_days, aggregate.over(rolling_window))

    running_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    daily_prices = (
        build_daily_series(bars, "adj_close")
        .withColumn("day_no", F.row_number().over(symbol_date_window()))
        .withColumn("previous", F.lag("adj_close").over(symbol_date_window()))
        .withColumns(
            {
                "mean_20": rolling_agg(F.avg("adj_close"), TREND_DAYS),
                "volatility_20": rolling_agg(
                    F.expr("std(ln(adj_close / previous))"), TREND_DAYS + 1
                ),
                "drawdown": 1
                - F.col("adj_close") / F.max("adj_close").over(running_window),
                "ema_20": F.col("adj_close"),
                "gain": F.expr("IF(adj_close < previous, 0, adj_close - previous)"),
                "loss": F.expr("IF(adj_close > previous, 0, previous - adj_close)"),
            }
        )
    )
    rsi_expr = f"IF(day_no > {STRENGTH_DAYS}, 100 * try_divide(gain, gain + loss), NULL) AS rsi_14"
    smoothed = daily_prices.groupBy("symbol").applyInArrow(
        apply_ewma, daily_prices.schema
    )
    return smoothed.selectExpr(
        *("symbol", "trade_date", "adj_close"),
        *("mean_20", "volatility_20", "ema_20", rsi_expr, "drawdown"),
    )
