"""Reports on standard rule violations in delivered records, before conversion to bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import utc_hour, written_day
from closebell.quality.rows import violates_any
from closebell.quality.suites import COMPLETENESS_RULES, PRICE_ORDER_RULE

HOURLY_COUNT_COLUMNS = (
    "records",
    "undated",
    "incomplete",
    "price_order",
    "unknown_symbol",
)


def flag_delivery_faults(records: DataFrame) -> DataFrame:
    """Return each record's ID, UTC arrival hour, exchange, symbol and violation flags."""
    rules = [rule for rule in COMPLETENESS_RULES if rule.column != "date"]
    return records.select(
        "record_id",
        utc_hour("received_at").alias("window_start"),
        "exchange",
        "symbol",
        F.isnull(written_day("date")).alias("undated"),
        violates_any(records, rules).alias("incomplete"),
        violates_any(records, [PRICE_ORDER_RULE]).alias("price_order"),
    )


def estimate_violation_rates(
    records: DataFrame, sample: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Estimate each rule's violation rate across all ``records`` from a sample."""
    flagged = sample.select(
        "symbol",
        violates_any(sample, COMPLETENESS_RULES).alias("incomplete"),
        violates_any(sample, [PRICE_ORDER_RULE]).alias("price_order"),
    )
    rule_names = ["incomplete", "price_order", "unknown_symbol"]
    return (
        count_faults(flagged, tickers, [])
        .withColumnRenamed("records", "sampled")
        .unpivot("sampled", rule_names, "rule_name", "sampled_broken")
        .select(
            "rule_name",
            records.agg(F.count_distinct("record_id")).scalar().alias("records"),
            "sampled",
            "sampled_broken",
            F.expr("try_divide(100D * sampled_broken, sampled) AS estimated_percent"),
        )
    )


def count_faults(
    flagged: DataFrame, tickers: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Count rows, flags and unknown symbols, pre-aggregating to avoid a per-row symbol lookup."""
    flag_columns = [
        name for name in flagged.columns if name not in (*group_columns, "symbol")
    ]
    return (
        flagged.groupBy(*group_columns, "symbol")
        .agg(
            F.expr("count(*) AS records"),
            *(F.expr(f"count_if({flag}) AS {flag}") for flag in flag_columns),
        )
        .join(tickers.selectExpr("symbol", "true AS known"), "symbol", "left")
        .withColumn("unknown_symbol", F.expr("IF(known OR symbol IS NULL, 0, records)"))
        .groupBy(*group_columns)
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("records", *flag_columns, "unknown_symbol")
            )
        )
    )
