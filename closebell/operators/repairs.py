"""Repair defects in stored bars that have an unambiguous fix. Numeric values are never imputed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import truncate_to_utc_day
from closebell.functions.evaluation import evaluate_once
from closebell.functions.numbers import is_finite
from closebell.operators.bar_audits import (
    RANGE_CHECKS,
    find_unknown_symbols,
    with_range_violation_flags,
)
from closebell.operators.bars import HAS_KEY
from closebell.operators.skew import lookup_join
from closebell.schemas import BAR_COLUMNS, BAR_KEY
from closebell.sources.parquet import materialize

# A volume that differs from the symbol's median by this factor or more may be off by a power of ten.
_VOLUME_OUTLIER_FACTOR = 7


def repair_bars(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return every bar with its ``repairs`` applied and listed, plus any remaining ``defect``.

    The ``symbol`` repair normalizes a malformed symbol to its known ticker, ``time`` truncates the
    timestamp to midnight UTC, and ``range`` swaps high and low when they are inverted.
    """
    unknown_symbols = find_unknown_symbols(bars, tickers).selectExpr(
        "symbol", "suggestion", "true AS is_stray"
    )
    repaired = (
        lookup_join(bars, unknown_symbols, ["symbol"], "left")
        .withColumns(
            {
                "midnight": truncate_to_utc_day("date"),
                "swap": F.expr(RANGE_CHECKS["inverted"]),
            }
        )
        .withColumns(
            {
                "date": F.col("midnight"),
                "symbol": F.coalesce("suggestion", "symbol"),
                "high": F.expr("IF(swap, low, high)"),
                "low": F.expr("IF(swap, high, low)"),
                "repairs": F.expr("""concat_ws(',',
                    IF(suggestion IS NOT NULL, 'symbol', NULL),
                    IF(date != midnight, 'time', NULL),
                    IF(swap, 'range', NULL))"""),
                "complete": is_finite("open", "high", "low", "close", "volume")
                & F.expr(HAS_KEY),
            }
        )
    )
    defect = F.expr(f"""
        CASE WHEN complete IS NOT TRUE THEN 'incomplete'
             WHEN is_stray AND suggestion IS NULL THEN 'unknown_symbol'
             WHEN {" OR ".join(RANGE_CHECKS)} THEN 'impossible'
        END""")
    return with_range_violation_flags(repaired).select(
        *BAR_COLUMNS, "repairs", evaluate_once(defect).alias("defect")
    )


def rank_versions(repaired: DataFrame) -> DataFrame:
    """Return the distinct defect-free rows from ``repair_bars``; ``wins`` flags the best per key.

    Prefer a volume on the same scale as the symbol's median, then a version that needed no repair,
    then the highest volume, since a provisional bar covers only part of the day's trades. Keys
    with multiple versions are flagged as ``conflicting``.
    """
    valid_bars = repaired.where("defect IS NULL")
    # Rounding bounds the number of distinct values that the median aggregate holds in memory.
    median = "percentile_disc(0.5) WITHIN GROUP (ORDER BY rint(10 * log10(volume))) / 10 AS usual"
    versions = valid_bars.groupBy(*BAR_COLUMNS).agg(F.min("repairs").alias("repairs"))
    versions = lookup_join(
        versions, valid_bars.groupBy("symbol").agg(F.expr(median)), ["symbol"]
    )
    priority = f"""struct(
        -ifnull(floor(abs(log10(volume) - usual) + {1 - math.log10(_VOLUME_OUTLIER_FACTOR)}D), 0), repairs = '',
        volume, close, open, high, low, nanvl(adj_close, NULL), adj_close)"""
    versions = materialize(versions.withColumn("merit", F.expr(priority)))
    key_stats = versions.groupBy(*BAR_KEY).agg(
        F.expr("max(merit) best"), F.expr("count(*) versions")
    )
    return lookup_join(
        versions, key_stats.where("versions > 1"), BAR_KEY, "left"
    ).selectExpr(
        *BAR_COLUMNS,
        "repairs",
        "best IS NOT NULL AS conflicting",
        "ifnull(merit = best, true) AS wins",
    )
