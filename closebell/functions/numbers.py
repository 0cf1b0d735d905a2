"""Numeric predicates and conversions.

Spark orders NaN above infinity, so ``price > 0`` alone is true for both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.functions.sql_text import quoted


def is_finite(*columns: str) -> Column:
    """Return whether all the columns are finite (neither NaN nor infinite)."""
    return F.expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in columns)
    )


def is_positive(*columns: str) -> Column:
    """Return whether all the columns are finite and greater than zero."""
    quoted_names = map(quoted, columns)
    return F.expr(
        " AND ".join(f"{name} > 0 AND {name} < double('inf')" for name in quoted_names)
    )


def log_if_positive(column: str) -> Column:
    """Return the natural logarithm of a finite, positive number; null otherwise."""
    return F.when(is_positive(column), F.log(column))


def parse_number(text: str) -> Column:
    """Parse a decimal string as a double; null for any other string."""
    text = quoted(text)
    # A plain cast also accepts NaN, Infinity and 5d, which end in a letter, and hex such as 0x1p3.
    is_decimal = f"""
        right(rtrim({text}), 1) BETWEEN '.' AND '9'
        AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"""
    return F.expr(f"IF({is_decimal}, try_cast({text} AS DOUBLE), NULL)")


def median_of_sorted(values: str) -> Column:
    """Return the median of a sorted array; null if it is empty."""
    values = quoted(values)
    lower = f"int((size({values}) - 1) DIV 2)"
    upper = f"int(size({values}) DIV 2)"
    return F.expr(f"get({values}, {lower}) / 2 + get({values}, {upper}) / 2")


def binned_quantile(log_col: str, quantile: float, bin_width: float) -> Column:
    """Compute a group's quantile of log values rounded to the nearest multiple of ``bin_width``.

    Logarithms of doubles span about 1500, so the aggregation buffer holds a bounded number of
    distinct values for any group size. Unlike a sketch, the result is independent of row order.
    """
    return F.expr(
        f"percentile(rint({quoted(log_col)} / {bin_width}D) * {bin_width}D + 0D, {quantile}D)"
    )


def binned_median(log_col: str, bin_width: float) -> Column:
    """Compute the median using ``binned_quantile``."""
    return binned_quantile(log_col, 0.5, bin_width)
