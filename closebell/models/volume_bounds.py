"""Learn a prediction interval for a symbol's next daily volume.

The target is the excess: log volume minus its trailing median. The model regresses it on the
excess of the previous few days and derives the interval width from the quantiles of the
residuals.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import as_date
from closebell.functions.numbers import binned_quantile, median_of_sorted
from closebell.models.linear import LinearModel, fit_least_squares
from closebell.operators.series import symbol_date_window, build_daily_series
from closebell.operators.sizing import limit_fan_in

LOOKBACK_DAYS = 20
FEATURES = ("excess_1", "excess_2", "excess_3")

# An excess beyond this (a factor of about 12) is treated as bad data and left out of the regression.
_MAX_EXCESS = 2.5
# Fallback residual bounds for when there is no training data.
_DEFAULT_RESIDUAL_BOUNDS = (-0.9, 0.9)


@dataclass(frozen=True)
class VolumeModel(LinearModel):
    """A linear model of excess log volume, with residual bounds for the target coverage."""

    lower_error: float
    upper_error: float


def examples(bars: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each symbol and day that has ``LOOKBACK_DAYS`` prior volumes."""
    recent_log_volumes = F.collect_list(F.log("volume")).over(
        symbol_date_window().rowsBetween(-LOOKBACK_DAYS, -1)
    )
    lag_exprs = {
        name: f"try_element_at(recent, -{lag}) - level"
        for lag, name in enumerate(FEATURES, 1)
    }
    return (
        build_daily_series(bars, "volume")
        .withColumn("recent", recent_log_volumes)
        .where(F.size("recent") == LOOKBACK_DAYS)
        .withColumn("ascending", F.sort_array("recent"))
        .withColumn("level", median_of_sorted("ascending"))
        .selectExpr(
            "symbol",
            "trade_date",
            "volume",
            "level",
            "ln(volume) - level AS excess",
            *(
                f"IF(abs({expr}) < {_MAX_EXCESS}, {expr}, 0) AS {name}"
                for name, expr in lag_exprs.items()
            ),
        )
    )


def fit(df: DataFrame, cutoff: date | str, coverage: float = 0.95) -> VolumeModel:
    """Fit a prediction interval with the given ``coverage`` on the days before ``cutoff``."""
    training = df.where(F.col("trade_date") < as_date(cutoff))
    regression = fit_least_squares(
        training.where(f"abs(excess) < {_MAX_EXCESS}"), FEATURES, "excess"
    )
    tail_prob = (1 - coverage) / 2
    residuals = limit_fan_in(training).select(
        (F.col("excess") - regression.value()).alias("error")
    )
    quantiles = residuals.agg(
        *(binned_quantile("error", q, 0.001) for q in (tail_prob, 1 - tail_prob))
    ).first()
    lower, upper = _DEFAULT_RESIDUAL_BOUNDS if quantiles[0] is None else quantiles
    return VolumeModel(regression.intercept, regression.weights, lower, upper)


def check_volume_bounds(df: DataFrame, model: VolumeModel) -> DataFrame:
    """Compute bounds for the output of ``examples`` and flag volumes that fall ``outside`` them."""

    def bound_sql(residual: float) -> str:
        return f"exp(least(greatest(level + expected + {residual!r}D, -700), 700))"

    return (
        df.withColumn("expected", model.value())
        .selectExpr(
            "symbol",
            "trade_date",
            "volume",
            f"{bound_sql(model.lower_error)} AS lower_bound",
            f"{bound_sql(model.upper_error)} AS upper_bound",
        )
        .withColumn("outside", F.expr("volume < lower_bound OR volume > upper_bound"))
    )
