"""Reports on standard rule violations in a bar table, by row, symbol and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import utc_day
from closebell.quality.rows import (
    collect_violation_examples,
    violates_any,
    flag_rows,
    with_broken_rules,
)
from closebell.quality.suites import (
    COMPLETENESS_RULES,
    KNOWN_SYMBOL_RULE,
    UNIQUE_BAR_KEY_RULE,
    PRICE_ORDER_RULE,
    build_bar_suite,
)
from closebell.session import create_local_df


def flag_bar_violations(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the ordinals of the standard rules a bar violates, e.g. ``4,15``."""
    flagged = with_broken_rules(bars, build_bar_suite(), {"tickers": tickers})
    return flagged.withColumn("broken_rules", F.array_join("broken_rules", ","))


def collect_failure_examples(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the column name, violation count and first violating bars of each failed row rule."""
    suite = build_bar_suite()
    rule_columns = [
        (ordinal, rule.column_name or "N/A")
        for ordinal, rule in suite.row_rules.items()
    ]
    return (
        collect_violation_examples(
            bars, suite, {"tickers": tickers}, ["date", "symbol", "high", "low"]
        )
        .join(
            create_local_df(
                bars.sparkSession, rule_columns, "ordinal int, column_name string"
            ),
            "ordinal",
        )
        .select("ordinal", "example_no", "column_name", "unexpected_count", "example.*")
    )


def build_symbol_scorecard(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count each symbol's violations by type, and mark symbols with none as ``published``."""
    rules = {
        "price_order": PRICE_ORDER_RULE,
        "duplicate": UNIQUE_BAR_KEY_RULE,
        "unknown": KNOWN_SYMBOL_RULE,
    }
    flag_columns = ["incomplete", *rules]
    return (
        flag_rows(bars, rules, {"tickers": tickers})
        .withColumn("incomplete", violates_any(bars, COMPLETENESS_RULES))
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS row_count"),
            *(F.count_if(flag).alias(f"{flag}_rows") for flag in flag_columns),
        )
        .withColumn(
            "published", F.greatest(*(f"{flag}_rows" for flag in flag_columns)) == 0
        )
    )


def compute_quality_trend(
    bars: DataFrame, tickers: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compute the rate of invalid bars for each UTC day and for the preceding ``lookback_days``."""
    daily_counts = (
        with_broken_rules(bars, build_bar_suite(), {"tickers": tickers})
        .groupBy(utc_day("date").alias("day"))
        .agg(
            F.expr("count(*) AS bars"),
            F.expr("count_if(size(broken_rules) > 0) AS bad"),
        )
    )
    # Explode each day's counts onto the dates whose lookback includes it, to avoid a global window.
    return (
        daily_counts.selectExpr(
            "*", f"explode(sequence(0, IF(day IS NULL, 0, {lookback_days:d}))) AS ahead"
        )
        .groupBy(F.expr("date_add(day, ahead) AS trade_date"))
        .agg(
            F.expr("sum(bars) FILTER (WHERE ahead = 0) AS row_count"),
            F.expr("sum(bad) FILTER (WHERE ahead = 0) AS bad_rows"),
            F.expr("sum(bars) FILTER (WHERE ahead > 0) AS prior_rows"),
            F.expr("sum(bad) FILTER (WHERE ahead > 0) AS prior_bad_rows"),
        )
        .where("row_count IS NOT NULL")
        .selectExpr(
            "trade_date",
            "row_count",
            "bad_rows",
            "bad_rows / row_count AS bad_share",
            "prior_bad_rows / prior_rows AS prior_share",
        )
    )
