"""Window functions for skewed groups that may be too large for one task.

Regular groups use a plain window. A hot group is range-partitioned into consecutive chunks. The
same window runs on each chunk, and one summary row per chunk carries the result across chunk
boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.operators.sizing import get_shuffle_partitions
from closebell.operators.skew import HotKeys
from closebell.sources.parquet import materialize

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed in chunks.

    ``within`` evaluates it over the rows of one chunk, and ``summarise`` aggregates those rows to
    one value. ``carry`` derives a chunk's carry-over value from the chunk summaries, and
    ``combine`` merges that value into each row's chunk-local result.
    """

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowScan:
    """Cumulative sum up to and including the current row. ``value`` must not be null."""
    return WindowScan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_RUNNING_FRAME)),
        summarise=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def group_sum(value: Column | str) -> WindowScan:
    """Sum of ``value`` over the current row's entire group."""
    return WindowScan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summarise=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda local, carry: carry,
    )


def running_max(value: Column | str) -> WindowScan:
    """Cumulative maximum up to and including the current row, ignoring nulls."""
    return WindowScan(
        within=lambda window: F.max(value).over(window.rowsBetween(*_RUNNING_FRAME)),
        summarise=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=F.greatest,
    )


def lag_value(value: Column | str) -> WindowScan:
    """Previous row's value, or null for a group's first row. ``value`` must not be null."""
    return WindowScan(
        within=lambda window: F.lag(value).over(window),
        summarise=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead_value(value: Column | str) -> WindowScan:
    """Next row's value, or null for a group's last row. ``value`` must not be null."""
    return WindowScan(
        within=lambda window: F.lead(value).over(window),
        summarise=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order`` within each group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    cut: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        drop_copies: bool = False,
        key_source: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group rows that are unique on ``keys`` and ``order``, apart from exact duplicates.

        If ``df`` is expensive to compute, pass ``key_source`` to detect hot keys there instead.
        """
        probe_df = df if key_source is None else key_source
        regular_df, hot_df = HotKeys.find(probe_df, keys).split(df, keys)
        if drop_copies:
            sort_key = F.struct(*order)
            is_duplicate = sort_key.eqNullSafe(
                F.lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order))
            )
            regular_df = (
                regular_df.withColumn("_copy", is_duplicate)
                .where("NOT _copy")
                .drop("_copy")
            )
            hot_df = None if hot_df is None else hot_df.distinct()
        return cls.of_parts(regular_df, hot_df, keys, order)

    @classmethod
    def of_parts(
        cls,
        regular_df: DataFrame,
        hot_df: DataFrame | None,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> "OrderedGroups":
        """Group the output of ``HotKeys.split``. ``hot_df`` must have few ties on ``order``."""
        if hot_df is None:
            return cls(keys, order, regular_df, None)
        num_partitions = get_shuffle_partitions(hot_df)
        partitioned = hot_df.repartitionByRange(num_partitions, *keys, *order)
        # Range bounds are sampled, so materialize the chunks to keep them stable when reused.
        chunks = materialize(partitioned.withColumn("_piece", F.spark_partition_id()))
        return cls(
            keys, order, regular_df, chunks.repartition(num_partitions, *keys, "_piece")
        )

    def with_columns(self, **scans: WindowScan) -> "OrderedGroups":
        """Add one column per scan."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        regular_df = self.whole.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        return replace(
            self,
            whole=regular_df,
            cut=None if self.cut is None else self._scan_cut(scans),
        )

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter rows by ``condition``."""
        hot_df = None if self.cut is None else self.cut.where(condition)
        return replace(self, whole=self.whole.where(condition), cut=hot_df)

    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.cut is None
            else self.whole.unionByName(self.cut.drop("_piece"))
        )

    def _scan_cut(self, scans: dict[str, WindowScan]) -> DataFrame:
        chunk_key = F.struct(*self.keys, "_piece")
        chunk_window = Window.partitionBy(*self.keys, "_piece").orderBy(*self.order)
        carry_window = Window.partitionBy(*self.keys).orderBy("_piece")
        sort_key = F.struct(*self.order)
        # Safe to broadcast: hot keys and chunk boundaries are both fewer than shuffle partitions.
        carry_df = (
            self.cut.groupBy(*self.keys, "_piece")
            .agg(
                *(scan.summarise(sort_key).alias(name) for name, scan in scans.items())
            )
            .withColumns(
                {name: scan.carry(name, carry_window) for name, scan in scans.items()}
            )
            .select(chunk_key.alias("_of"), F.struct(*scans).alias("_carried"))
        )
        combined = {
            name: scan.combine(F.col(name), F.col("_carried")[name])
            for name, scan in scans.items()
        }
        return (
            self.cut.withColumns(
                {name: scan.within(chunk_window) for name, scan in scans.items()}
            )
            .join(F.broadcast(carry_df), chunk_key == F.col("_of"))
            .withColumns(combined)
            .drop("_of", "_carried")
        )
