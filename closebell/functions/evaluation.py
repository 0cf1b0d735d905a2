"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression only once per row. Use as a top-level column of a projection.

    Predicate pushdown inlines an expression into every filter pushed below its projection. A
    generator acts as a barrier, since filters on its output cannot be pushed through it.
    """
    return F.explode(F.array(expr))
