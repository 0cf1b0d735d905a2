"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union tables, prepending ``label_column`` with each row's source table name."""
    return union_tables(
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )
