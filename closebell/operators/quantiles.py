"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in the memory of one task. This
module ranks the values with a distributed sort instead, and looks up each quantile by rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.ordered_groups import OrderedGroups, group_sum, running_sum
from closebell.operators.skew import HotKeys


def rank_values(
    df: DataFrame, keys: Sequence[str], column: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Rank the non-null values of ``column`` within each group.

    Each row represents ``weight`` equal values. ``weight_so_far`` is the cumulative count including
    that row, and ``group_weight`` is the group total. Pass ``hot_keys`` to avoid an extra scan when
    ``df`` is expensive to compute.
    """
    values = df.where(F.isnotnull(column)).selectExpr(*keys, column, "1L AS weight")
    regular_df, hot_df = (
        HotKeys.find(values, keys) if hot_keys is None else hot_keys
    ).split(values, keys)
    if hot_df is not None:
        hot_df = hot_df.groupBy(*keys, column).agg(F.expr("count(*) AS weight"))
    return (
        OrderedGroups.of_parts(regular_df, hot_df, keys, [column])
        .with_columns(
            weight_so_far=running_sum("weight"), group_weight=group_sum("weight")
        )
        .rows()
    )


def quantile(column: str, probability: float) -> Column:
    """Build an aggregate for the linearly interpolated quantile over ``rank_values`` output."""
    position = f"{probability!r}D * (group_weight - 1)"
    lower = f"min(IF(weight_so_far > floor({position}), {column}, NULL))"
    upper = f"min(IF(weight_so_far > ceil({position}), {column}, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
