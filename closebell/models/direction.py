"""Predicting whether a symbol's adjusted close will rise on its next trading day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import as_date
from closebell.models.linear import LinearModel, fit_logistic
from closebell.operators.series import symbol_date_window, build_daily_series

# Bound returns with tanh, so a price in the wrong unit has no more effect than a large real move.
FEATURES = {
    "move": "tanh(log_return / 0.03)",
    "relative_move": "tanh(log_return / (2 * usual_move + 0.002))",
    "earlier_move": "tanh(coalesce(earlier_return, 0) / 0.03)",
    "unchanged": "double(log_return = 0)",
}


def examples(bars: DataFrame) -> DataFrame:
    """Build ``FEATURES`` without lookahead for each symbol and day, excluding its first day.

    The ``actual_up`` label is whether the adjusted close is higher on ``next_day``; it is null on
    the last day.
    """
    adj_close = F.col("adj_close")
    return (
        build_daily_series(bars, "adj_close")
        .withColumns(
            {
                "log_return": F.log(adj_close)
                - F.log(F.lag(adj_close).over(symbol_date_window())),
                "actual_up": F.lead(adj_close).over(symbol_date_window()) > adj_close,
                "next_day": F.lead("trade_date").over(symbol_date_window()),
            }
        )
        .where("log_return IS NOT NULL")
        .withColumns(
            {
                "earlier_return": F.lag("log_return").over(symbol_date_window()),
                "usual_move": F.expr("avg(least(abs(log_return), 0.1))").over(
                    symbol_date_window().rowsBetween(-19, 0)
                ),
            }
        )
        .selectExpr(
            "symbol",
            "trade_date",
            "next_day",
            "actual_up",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def fit(examples_df: DataFrame, cutoff: date | str) -> LinearModel:
    """Fit a logistic regression on the ``examples`` whose label was known before ``cutoff``."""
    train_df = examples_df.where(F.col("next_day") < as_date(cutoff))
    return fit_logistic(train_df, list(FEATURES), "actual_up")


def score(examples_df: DataFrame, model: LinearModel) -> DataFrame:
    """Predict ``prob_up``, the probability of a rise, for each row from ``examples``."""
    return examples_df.select(
        "symbol", "trade_date", model.probability().alias("prob_up"), "actual_up"
    )
