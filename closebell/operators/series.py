"""Daily time series per symbol: returns, rollups and anomaly detection.

Bars are aggregated to one value per symbol and day before any window function runs. This bounds
each window partition by the number of calendar days, however many input rows a symbol has.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.dates import utc_day
from closebell.functions.evaluation import evaluate_once
from closebell.functions.numbers import is_finite, is_positive, median_of_sorted
from closebell.operators.bars import HAS_KEY
from closebell.operators.ordering import first_per_key


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_trade_date(bars: DataFrame) -> DataFrame:
    """Keep bars that have a date and a symbol, and add their UTC day as ``trade_date``."""
    return bars.where(HAS_KEY).withColumn("trade_date", utc_day("date"))


def build_daily_series(bars: DataFrame, column: str) -> DataFrame:
    """Return the maximum finite, positive value of ``column`` per symbol and UTC day."""
    return (
        with_trade_date(bars.where(is_positive(column)))
        .groupBy("symbol", "trade_date")
        .agg(F.max(column).alias(column))
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute the simple return of each adjusted close since the symbol's previous trade date."""
    return build_daily_series(bars, "adj_close").withColumns(
        {
            "previous_day": F.lag("trade_date").over(symbol_date_window()),
            "simple_return": F.col("adj_close")
            / F.lag("adj_close").over(symbol_date_window())
            - 1,
        }
    )


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and month, using each day's highest-volume complete bar."""
    sort_columns = ["volume", "close", "open", "high", "low"]
    complete_bars = with_trade_date(bars.where(is_finite(*sort_columns)))
    return (
        first_per_key(
            complete_bars,
            ["symbol", "trade_date"],
            [F.desc(name) for name in sort_columns],
        )
        .groupBy("symbol", F.expr("trunc(trade_date, 'month') AS month_start"))
        .agg(
            F.expr("min_by(open, trade_date) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, trade_date) AS close"),
            F.expr("sum(volume) AS volume"),
            F.expr("count(*) AS day_count"),
        )
    )


def find_stale_runs(bars: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive identical closes."""
    close_changed = (
        ~F.lag("close").over(symbol_date_window()).eqNullSafe(F.col("close"))
    )
    cumulative_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        build_daily_series(bars, "close")
        .withColumn("moved", close_changed)
        .withColumn("run_no", F.count_if("moved").over(cumulative_window))
        .groupBy("symbol", "run_no")
        .agg(
            F.expr("min(trade_date) AS first_day"),
            F.expr("max(trade_date) AS last_day"),
            F.expr("count(*) AS run_length"),
            F.expr("max(close) AS close"),
        )
        .where(F.col("run_length") >= min_length)
        .drop("run_no")
    )


def find_price_spikes(bars: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find closes more than ``factor`` times above or below both the previous and next close."""
    direction = F.expr(f"""
        CASE WHEN close > {factor}D * previous_close AND close > {factor}D * next_close THEN 'up'
             WHEN close < previous_close / {factor}D AND close < next_close / {factor}D THEN 'down'
        END""")
    adjacent_closes = {
        "previous_close": F.lag("close").over(symbol_date_window()),
        "next_close": F.lead("close").over(symbol_date_window()),
    }
    return (
        build_daily_series(bars, "close")
        .withColumns(adjacent_closes)
        .withColumn("direction", direction)
        .where("direction IS NOT NULL")
    )


def find_volume_outliers(
    bars: DataFrame, lookback: int = 20, factor: float = 8.0
) -> DataFrame:
    """Find volumes more than ``factor`` times above or below the trailing median."""
    trailing_volumes = F.collect_list("volume").over(
        symbol_date_window().rowsBetween(-lookback, -1)
    )
    return (
        build_daily_series(bars, "volume")
        .withColumn("recent", trailing_volumes)
        .where(F.size("recent") == lookback)
        .withColumn("ascending", evaluate_once(F.sort_array("recent")))
        .withColumn("usual_volume", median_of_sorted("ascending"))
        .where(
            f"volume > {factor}D * usual_volume OR volume < usual_volume / {factor}D"
        )
        .withColumn("ratio", F.expr("volume / usual_volume"))
        .drop("recent", "ascending")
    )


def compute_clipped_return_bounds(
    bars: DataFrame, deviations: float = 3.0, min_returns: int = 20
) -> DataFrame:
    """Compute lower and upper bounds on each symbol's log returns by sigma clipping.

    Returns more than ``deviations`` standard deviations from the mean are removed iteratively
    until convergence. Each symbol's daily returns are clipped as a single array, so additional
    iterations need no extra shuffle.
    """
    log_return = F.log(
        F.col("adj_close") / F.lag("adj_close").over(symbol_date_window())
    )
    threshold_sql = f"{deviations}D * sqrt(variance)"
    inliers_sql = _moments_sql(
        "now.kept", f"filter(now.kept, r -> abs(r - mean) <= {threshold_sql})"
    )
    # Every iteration but the last removes a return, so one iteration per return is always enough.
    clipped_sql = f"""
        aggregate(
            returns,
            struct(returns AS kept, 0 AS passes, false AS settled),
            (now, step) -> IF(now.settled, now, transform(array({inliers_sql}), rest -> struct(
                rest AS kept,
                now.passes + 1 AS passes,
                size(rest) = size(now.kept) AS settled))[0]))"""
    bounds_sql = f"array(struct(mean - {threshold_sql} AS lower_bound, mean + {threshold_sql} AS upper_bound))"
    return (
        build_daily_series(bars, "adj_close")
        .withColumn("log_return", log_return)
        .groupBy("symbol")
        .agg(F.expr("sort_array(collect_list(log_return)) AS returns"))
        .where(F.size("returns") >= min_returns)
        .withColumn("clipped", F.expr(clipped_sql))
        .selectExpr(
            "symbol",
            "bigint(size(clipped.kept)) AS kept",
            "bigint(size(returns) - size(clipped.kept)) AS removed",
            "clipped.passes - 1 AS rounds",
            f"inline({_moments_sql('clipped.kept', bounds_sql)})",
        )
    )


def _moments_sql(array_sql: str, result_sql: str) -> str:
    """Build SQL that evaluates ``result_sql`` with the array's ``mean`` and ``variance`` in scope."""
    return f"""
        aggregate({array_sql}, 0D, (total, x) -> total + x / size({array_sql}), mean ->
            aggregate({array_sql}, 0D,
                (total, x) -> total + (x - mean) * (x - mean) / greatest(size({array_sql}) - 1, 1),
                variance -> {result_sql}))"""
