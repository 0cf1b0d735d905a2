"""Data profiling and schema drift detection."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import instant, is_malformed_date, utc_day, written_day
from closebell.functions.sql_text import nan_as_null, string_literal
from closebell.session import create_local_df

logger = logging.getLogger(__name__)


def column_profile(table: DataFrame) -> DataFrame:
    """Return each column's position, type and count of non-null, non-NaN values in one scan."""
    column_stats = ", ".join(
        f"struct({string_literal(field.name)}, {position},"
        f" {string_literal(field.dataType.simpleString())}, count(*), count({nan_as_null(field)}))"
        for position, field in enumerate(table.schema)
    )
    aliases = "column_name, column_no, data_type, row_count, filled_count"
    return table.selectExpr(f"inline(array({column_stats})) AS ({aliases})")


def log_profile(table: DataFrame) -> None:
    """Log the row count, and each column's type and count of populated values."""
    columns = column_profile(table).collect()
    logger.info("%d rows in %d columns", columns[0].row_count, len(columns))
    for column in columns:
        logger.info(
            "%s %s: %d filled",
            column.column_name,
            column.data_type,
            column.filled_count,
        )


def detect_schema_drift(table: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Label each actual or expected column ``ok``, ``wrong_type``, ``missing`` or ``extra``."""
    actual = dict(table.dtypes)
    columns = [
        (name, expected.get(name), actual.get(name)) for name in {**expected, **actual}
    ]
    schema = "column_name string, expected_type string, found_type string"
    return create_local_df(table.sparkSession, columns, schema).selectExpr(
        "*",
        """CASE WHEN found_type IS NULL THEN 'missing'
                WHEN expected_type IS NULL THEN 'extra'
                WHEN found_type = expected_type THEN 'ok'
                ELSE 'wrong_type' END AS status""",
    )


def summarize_symbol_coverage(bars: DataFrame) -> DataFrame:
    """Return the row count, distinct UTC day count and date range for each raw symbol."""
    return bars.groupBy("symbol").agg(
        F.expr("count(*) AS row_count"),
        F.count_distinct(utc_day("date")).alias("day_count"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
    )


def profile_date_strings(records: DataFrame) -> DataFrame:
    """Return each distinct date string's timestamp, date as written and their offset in days."""
    status = (
        F.when(F.isnotnull("instant"), "ok")
        .when(is_malformed_date("date_text"), "malformed")
        .otherwise("missing")
    )
    return (
        records.groupBy(F.expr("date AS date_text"))
        .agg(F.expr("count(*) AS row_count"))
        .withColumns(
            {"instant": instant("date_text"), "trade_date": written_day("date_text")}
        )
        .withColumns(
            {
                "status": status,
                "day_shift": F.datediff(utc_day("instant"), "trade_date"),
            }
        )
        .select(
            "date_text", "row_count", "status", "instant", "trade_date", "day_shift"
        )
    )
