"""Approximate feed statistics computed from sketches and samples."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import truncate_to_utc_month
from closebell.functions.numbers import is_finite
from closebell.operators.sizing import limit_fan_in
from closebell.schemas import BAR_VALUES

PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 registers give a standard error of 0.8% in about 16 KB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2500


def build_monthly_sketches(records: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of symbols and bar keys per UTC arrival month."""
    # Hash the values first because HLL sketches ignore empty strings.
    symbol_hash = "IF(symbol IS NULL, NULL, xxhash64(symbol))"
    key_hash = "IF(symbol IS NULL OR date IS NULL, NULL, xxhash64(date, symbol))"
    return (
        limit_fan_in(records)
        .groupBy(truncate_to_utc_month("received_at").alias("month_start"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"hll_sketch_agg({symbol_hash}, {_HLL_LG_CONFIG_K}) AS symbol_sketch"
            ),
            F.expr(f"hll_sketch_agg({key_hash}, {_HLL_LG_CONFIG_K}) AS key_sketch"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Estimate distinct symbol and bar key counts without rescanning the records.

    ``sketches`` may be any subset of the rows returned by ``build_monthly_sketches``.
    """
    return sketches.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(symbol_sketch)) AS symbols"),
        F.expr("hll_sketch_estimate(hll_union_agg(key_sketch)) AS bar_keys"),
    )


def estimate_quantiles(
    records: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of finite values per exchange and numeric column in a single scan."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = ", ".join(
        f"struct('{name}', count({name}),"
        f" percentile_approx({name}, array({fractions}), {_QUANTILE_ACCURACY}))"
        for name in BAR_VALUES
    )
    finite_values = {
        name: F.when(is_finite(name), F.expr(f"double({name})")) for name in BAR_VALUES
    }
    return (
        limit_fan_in(records)
        .withColumns(finite_values)
        .groupBy("exchange")
        .agg(
            F.expr(
                f"inline(array({summaries})) AS (column_name, value_count, estimates)"
            )
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .withColumn("percentile", F.lit(list(percentiles))[F.col("place")])
        .select("exchange", "column_name", "percentile", "value_count", "estimate")
    )


def find_frequent_symbols(records: DataFrame, min_fraction: float = 0.001) -> DataFrame:
    """Find symbols in roughly ``min_fraction`` of the rows or more, using a frequent-items sketch.

    The sketch is sized to keep the count error below ``min_fraction / 4`` of all rows. Every symbol
    at or above ``min_fraction`` is therefore reported, and none below half of it.
    """
    max_items_tracked = math.ceil(24 / min_fraction)
    top_k_sql = f"approx_top_k(symbol, {max_items_tracked}, {max_items_tracked})"
    return (
        limit_fan_in(records.where("symbol IS NOT NULL"))
        .selectExpr(f"{top_k_sql} AS frequent", "count(*) AS total_rows")
        .selectExpr("inline(frequent) AS (symbol, estimated_rows)", "total_rows")
        .where(f"estimated_rows >= 0.75 * {min_fraction} * total_rows")
    )


def is_sampled(fraction: float) -> Column:
    """Return a deterministic predicate that samples records by the hash of ``record_id``."""
    return F.expr(f"pmod(xxhash64(record_id), 1000000) < {fraction} * 1000000")
