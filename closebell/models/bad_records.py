"""A classifier for deliveries with wrong or incomplete values, trained on manual review labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import utc_start_of_day
from closebell.functions.numbers import binned_median, is_finite, log_if_positive
from closebell.models.linear import LinearModel, fit_logistic
from closebell.operators.bar_audits import RANGE_CHECKS, with_range_violation_flags
from closebell.operators.skew import lookup_join
from closebell.schemas import BAR_VALUES


def _ratio_score_sql(log_ratio: str, low: int, high: int) -> str:
    """Build SQL scoring 0 up to a factor of ``low`` in either direction, rising to 1 at ``high``."""
    return f"least(greatest((abs({log_ratio}) - ln({low})) / ln({high} / {low}), 0), 1)"


# Every feature is bounded to [0, 1] for any input.
FEATURES = {
    "incomplete": "double(complete IS NOT TRUE)",
    "impossible": f"double({' OR '.join(RANGE_CHECKS)})",
    "unadjusted": "double(nanvl(adj_close, NULL) IS NULL)",
    "flat_but_traded": "double((high = low AND volume > 0) IS TRUE)",
    "price_unusual": _ratio_score_sql("log_price - usual_log_price", 3, 10),
    "price_wild": _ratio_score_sql("log_price - usual_log_price", 10, 50),
    "volume_unusual": _ratio_score_sql("log_volume - usual_log_volume", 5, 30),
    "volume_wild": _ratio_score_sql("log_volume - usual_log_volume", 30, 300),
    "range_wild": _ratio_score_sql("log_high - log_low", 2, 8),
}


def build_examples(records: DataFrame) -> DataFrame:
    """Return one row of ``FEATURES`` per ``record_id``, computed independently of review labels."""
    log_sources = {"price": "close", "volume": "volume", "high": "high", "low": "low"}
    log_records = records.select("record_id", "symbol", *BAR_VALUES).withColumns(
        {
            "symbol": F.expr("upper(trim(symbol))"),
            "complete": is_finite("open", "high", "low", "close")
            & F.isnotnull("volume"),
            **{
                f"log_{name}": log_if_positive(column)
                for name, column in log_sources.items()
            },
        }
    )
    symbol_medians = (
        log_records.where("symbol != ''")
        .groupBy("symbol")
        .agg(
            binned_median("log_price", 0.05).alias("usual_log_price"),
            binned_median("log_volume", 0.05).alias("usual_log_volume"),
        )
    )
    return (
        with_range_violation_flags(
            lookup_join(log_records, symbol_medians, ["symbol"], "left")
        )
        .selectExpr(
            "record_id", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        )
        .distinct()
    )


def with_review_labels(
    deliveries: DataFrame, reviews: DataFrame, cutoff: date | str
) -> DataFrame:
    """Add ``is_bad`` and ``review_set``: train before ``cutoff``, else test; none if unreviewed."""
    review_set = (
        F.when(F.isnull("reviewed_at"), "none")
        .when(F.col("reviewed_at") < utc_start_of_day(cutoff), "train")
        .otherwise("test")
    )
    joined = deliveries.join(reviews, "record_id", "left")
    return joined.withColumn("review_set", review_set).drop("reviewed_at")


def fit(deliveries: DataFrame) -> LinearModel:
    """Fit a logistic regression on the ``train`` rows from ``with_review_labels``."""
    return fit_logistic(
        deliveries.where("review_set = 'train'"), list(FEATURES), "is_bad"
    )


def score(deliveries: DataFrame, model: LinearModel) -> DataFrame:
    """Replace the ``FEATURES`` columns with ``score``, the probability that the delivery is bad."""
    return deliveries.withColumn("score", model.probability()).drop(*FEATURES)
