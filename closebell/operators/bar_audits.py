"""Audit stored bars for range violations, duplicate keys and unknown symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.symbols import tidy_symbol
from closebell.schemas import BAR_KEY, BAR_VALUES

_PRICE_COLUMNS_SQL = "open, high, low, close, adj_close"


def _less_than_sql(left: str, right: str) -> str:
    return f"{left} < {right} AND NOT isnan({right})"


# Row-level violation predicates. A comparison with null or NaN never counts as a violation.
RANGE_CHECKS = {
    "inverted": _less_than_sql("high", "low"),
    "open_outside": f"{_less_than_sql('open', 'low')} OR {_less_than_sql('high', 'open')}",
    "close_outside": f"{_less_than_sql('close', 'low')} OR {_less_than_sql('high', 'close')}",
    "bad_price": f"least({_PRICE_COLUMNS_SQL}) <= 0 OR double('inf') IN ({_PRICE_COLUMNS_SQL})",
    "bad_volume": "volume < 0 OR volume = double('inf')",
}


def with_range_violation_flags(bars: DataFrame) -> DataFrame:
    """Add a non-null boolean column for each check in ``RANGE_CHECKS``."""
    flags = (
        f"({predicate}) IS TRUE AS {name}" for name, predicate in RANGE_CHECKS.items()
    )
    return bars.selectExpr("*", *flags)


def find_range_violations(bars: DataFrame) -> DataFrame:
    """Return the bars that fail any of ``RANGE_CHECKS``, with one flag per check."""
    return with_range_violation_flags(bars).where(" OR ".join(RANGE_CHECKS))


def find_duplicate_keys(bars: DataFrame) -> DataFrame:
    """Return duplicate keys with their row and distinct version counts, treating NaN as null."""
    versions = (
        bars.where("date IS NOT NULL OR symbol IS NOT NULL")
        .groupBy(
            *BAR_KEY, *(F.expr(f"nanvl({name}, NULL) AS {name}") for name in BAR_VALUES)
        )
        .agg(F.expr("count(*) AS repeats"))
    )
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.expr("sum(repeats) AS copies"),
            F.expr("count(*) AS versions"),
            F.expr("count(*) > 1 AS conflicting"),
            F.expr("min(close) AS min_close"),
            F.expr("max(close) AS max_close"),
        )
        .where("copies > 1")
    )


def find_unknown_symbols(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return symbols not in ``tickers``, suggesting a ticker if the normalised symbol matches."""
    return (
        bars.where("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
        )
        .join(tickers, "symbol", "left_anti")
        .withColumn("tidied", tidy_symbol("symbol"))
        .join(
            tickers.selectExpr("symbol AS suggestion"),
            F.expr("tidied = suggestion"),
            "left",
        )
        .drop("tidied")
    )
