"""Partitioned Parquet tables that support incremental updates."""

import operator
import posixpath
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import shift_timestamp, utc_day
from closebell.session import create_local_df
from closebell.sources.files import FileSystem
from closebell.sources.parquet import write_parquet
from closebell.sources.publishing import (
    publish,
    publish_folder,
    publish_partitions,
    recover_interrupted_publish,
)

# A UTC day, week or month, identified by its start date. None is the period for null timestamps.
Period = date | None

# Compaction fan-in for change logs: batches per segment, and segments per next-level segment.
FAN_IN = 64

_FREQUENCIES = {"day": "D", "week": "W", "month": "M"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TimePartitionedTable:
    """A table partitioned by ``day``, ``week`` or ``month`` of the timestamp column ``moment``.

    Reading or replacing a subset of partitions does not list or open files in the others.
    """

    spark: SparkSession
    path: str
    schema: str
    moment: str
    grain: str = "month"

    def __post_init__(self):
        if self.grain not in _FREQUENCIES:
            raise ValueError(f"The grain must be one of {', '.join(_FREQUENCIES)}")

    def exists(self) -> bool:
        return recover_interrupted_publish(self.spark, self.path)

    def periods_of(self, df: DataFrame) -> set[Period]:
        """Collect the distinct periods in ``df``. The result size is bounded by its date range."""
        return {period for (period,) in df.select(self._period()).distinct().collect()}

    def periods_between(self, start: date | str, end: date | str) -> set[Period]:
        """Return the periods covering the dates from ``start`` to ``end``, inclusive."""
        periods = pd.period_range(start, end, freq=_FREQUENCIES[self.grain])
        return {period.start_time.date() for period in periods}

    def falls_in(self, periods: Collection[Period]) -> Column:
        """Return a predicate matching rows in any of the given periods."""
        non_null_periods = [period for period in periods if period]
        return F.coalesce(self._period().isin(non_null_periods), F.lit(False)) | (
            F.isnull(self.moment) & F.lit(None in periods)
        )

    def stored_periods(self) -> set[Period]:
        names = (
            FileSystem(self.spark, self.path).names(self.path) if self.exists() else []
        )
        partitions = [name.split("=") for name in names if "=" in name]
        if any(grain != self.grain for grain, _ in partitions):
            raise ValueError(f"{self.path} is not partitioned by {self.grain}")
        return {
            None if day == _NULL_PARTITION else date.fromisoformat(day)
            for _, day in partitions
        }

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the partitions for ``periods``, or the whole table by default."""
        stored_periods = self.stored_periods()
        partition_dirs = self._folders(
            stored_periods if periods is None else stored_periods.intersection(periods)
        )
        if not partition_dirs:
            return create_local_df(self.spark, [], self.schema)
        paths = (
            posixpath.join(self.path, partition_dir) for partition_dir in partition_dirs
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_near(self, df: DataFrame, within: timedelta) -> DataFrame:
        """Read a superset of the stored rows at most ``within`` away from any row in ``df``.

        ``within`` is expected to be no more than a few hours.
        """
        bounds = self._reach(df, within)
        range_filters = (
            F.col(self.moment).between(lower, upper) for lower, upper in bounds.values()
        )
        return self.read(bounds).where(
            reduce(operator.or_, range_filters, F.lit(False))
        )

    def read_from(self, df: DataFrame, before: timedelta = timedelta(0)) -> DataFrame:
        """Read the rows at or after the earliest timestamp in ``df`` minus ``before``.

        The result is empty if ``df`` has no timestamps.
        """
        bounds = self._reach(df, before)
        if not bounds:
            return self.read([])
        periods = [
            period
            for period in self.stored_periods()
            if period and period >= min(bounds)
        ]
        return self.read(periods).where(F.col(self.moment) >= bounds[min(bounds)][0])

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the whole table with ``df``."""
        partitioned_df = self._laid_out(df)
        publish_folder(
            self.spark,
            self.path,
            lambda path: write_parquet(partitioned_df, path, self.grain),
        )

    def replace(self, periods: Collection[Period], df: DataFrame) -> None:
        """Overwrite the partitions for ``periods`` with ``df``, whose rows must fall in them."""
        if not self.exists():
            self.create(df)
        elif periods:
            publish_partitions(
                self._laid_out(df), self.path, self.grain, self._folders(periods)
            )

    def append(self, df: DataFrame) -> None:
        """Append rows. A retry may write some again, so readers must tolerate duplicates."""
        write_parquet(self._laid_out(df), self.path, self.grain, append=True)

    def _reach(
        self, df: DataFrame, margin: timedelta
    ) -> dict[date, tuple[Column, Column]]:
        """Map each period within ``margin`` of ``df`` to timestamp bounds for file skipping."""
        bound_cols = {
            "first": shift_timestamp(self.moment, -margin),
            "last": shift_timestamp(self.moment, margin),
        }
        period_bounds = (
            df.select(self.moment)
            .dropna()
            .withColumns(bound_cols)
            .withColumn(self.moment, F.explode(F.array(*bound_cols)))
            .groupBy(self._period())
            .agg(F.unix_micros(F.min("first")), F.unix_micros(F.max("last")))
            .collect()
        )
        return {
            period: (F.timestamp_micros(F.lit(lower)), F.timestamp_micros(F.lit(upper)))
            for period, lower, upper in period_bounds
        }

    def _period(self) -> Column:
        day = utc_day(self.moment)
        return day if self.grain == "day" else F.trunc(day, self.grain)

    def _folders(self, periods: Collection[Period]) -> list[str]:
        return sorted(f"{self.grain}={period or _NULL_PARTITION}" for period in periods)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return df.withColumn(self.grain, self._period()).hint("rebalance", self.grain)


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch ID.

    Writes are idempotent: retrying a batch overwrites its partition instead of duplicating rows.
    """

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        publish(df, self._folder(batch_id))

    def batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))

    def next_batch_id(self) -> int:
        """Return the highest stored batch ID plus one, or 0 if the log is empty."""
        names = FileSystem(self.spark, self.path).names(self.path)
        batch_ids = [
            name.removeprefix("batch_id=")
            for name in names
            if name.startswith("batch_id=")
        ]
        return max(map(int, batch_ids), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the batches with an ID less than ``before``, or all batches by default."""
        if before == 0 or not FileSystem(self.spark, self.path).exists(self.path):
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            self.path
        )
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.drop("batch_id")

    def _folder(self, batch_id: int) -> str:
        return posixpath.join(self.path, f"batch_id={batch_id}")


@dataclass(frozen=True)
class ChangeLog(BatchLog):
    """A merge-on-read log of the changes that each micro-batch makes to a table.

    Committed batches are compacted into progressively larger segments under ``_runs``, so ``merge``
    must accept its own output. At each compaction level, a change is rewritten once and a reader
    opens at most ``FAN_IN`` directories. Compacted batches are retained because a concurrent
    reader may still be using them.
    """

    merge: Callable[[DataFrame], DataFrame]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. Earlier batches are now final, so compact any segment that ends here."""
        segment_size = 1
        while batch_id and batch_id % (segment_size * FAN_IN) == 0:
            segment_size *= FAN_IN
        segment = (batch_id - segment_size, batch_id)
        if segment_size > 1 and segment not in self._runs():
            publish(self._merged(*segment), self._run_folder(*segment))
        super().write(df, batch_id)

    def current(self) -> DataFrame:
        """Merge all logged changes into the current snapshot of the table."""
        return self._merged(0, self.next_batch_id())

    def _merged(self, first: int, end: int) -> DataFrame:
        max_stop_by_start = {
            start: stop for start, stop in sorted(self._runs()) if stop <= end
        }
        paths = []
        while first < end:
            stop = max_stop_by_start.get(first)
            paths.append(self._run_folder(first, stop) if stop else self._folder(first))
            first = stop or first + 1
        if not paths:
            return self.merge(self.read(before=0))
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))

    def _runs(self) -> set[tuple[int, ...]]:
        names = FileSystem(self.spark, self.path).names(
            posixpath.join(self.path, "_runs")
        )
        return {
            tuple(map(int, name.split("-")))
            for name in names
            if not name.startswith(".")
        }

    def _run_folder(self, first: int, end: int) -> str:
        return posixpath.join(self.path, "_runs", f"{first}-{end}")
