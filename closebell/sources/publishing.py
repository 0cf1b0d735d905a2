"""Crash-safe overwrites of a Parquet table or a subset of its partitions.

New data is written to a staging directory and renamed into place once it is complete::

    bars.parquet/                 the table: a plain Parquet directory
    .bars.parquet.work/staged/    in-progress writes
    .bars.parquet.work/outgoing/  data being replaced, held here between the two renames
    .bars.parquet.work/retired/   data replaced by earlier runs

Nothing is deleted. The retention policy for ``retired`` is up to the storage owner.
Only one writer per table is supported at a time. If it is killed between the two renames, the
library's readers fall back to ``outgoing``, and the next writer restores the table.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from closebell.sources.files import OUTGOING, WHOLE_TABLE, FileSystem, staging_path
from closebell.sources.parquet import write_parquet

logger = logging.getLogger(__name__)


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df``, creating directories as needed, and read the table back."""
    spark = df.sparkSession
    publish_folder(
        spark, path, lambda staging_dir: write_parquet(df, staging_dir, partition_by)
    )
    return spark.read.schema(df.schema).parquet(path)


def publish_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a staging directory, then replace ``path`` with that directory."""
    swap = _DirectorySwap(spark, path)
    write_fn(swap.staged)
    swap.exchange({WHOLE_TABLE: swap.staged})
    logger.info("Saved %s", path)


def publish_partitions(
    df: DataFrame, path: str, partition_col: str, partition_dirs: Iterable[str]
) -> None:
    """Overwrite the given partitions with ``df``. Partitions that receive no rows are emptied."""
    swap = _DirectorySwap(df.sparkSession, path)
    write_parquet(df, swap.staged, partition_col)
    swap.exchange({name: posixpath.join(swap.staged, name) for name in partition_dirs})


def recover_interrupted_publish(spark: SparkSession, path: str) -> bool:
    """Roll back a swap interrupted between its two renames and return whether the table exists."""
    swap = _DirectorySwap(spark, path)
    swap.settle()
    return swap.files.exists(path)


class _DirectorySwap:
    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        if posixpath.basename(self.path) in ("", ".", ".."):
            raise ValueError(f"{path!r} does not name a table")
        self.files = FileSystem(spark, path)
        self.work = staging_path(path)
        self.outgoing = posixpath.join(self.work, OUTGOING)
        self.staged = posixpath.join(self.work, "staged", _generate_run_id())

    def exchange(self, replacements: dict[str, str]) -> None:
        self.settle()
        try:
            for target, staging_dir in replacements.items():
                if self.files.exists(self._place_of(target)):
                    self.files.move(
                        self._place_of(target), posixpath.join(self.outgoing, target)
                    )
                if self.files.exists(staging_dir):
                    self.files.move(staging_dir, self._place_of(target))
        except BaseException:
            self.settle()
            raise
        self._retire()

    def settle(self) -> None:
        """Restore each outgoing directory whose original path is missing, and archive the rest."""
        for target in self.files.names(self.outgoing):
            if not self.files.exists(self._place_of(target)):
                self.files.move(
                    posixpath.join(self.outgoing, target), self._place_of(target)
                )
        self._retire()

    def _retire(self) -> None:
        if self.files.exists(self.outgoing):
            self.files.move(
                self.outgoing, posixpath.join(self.work, "retired", _generate_run_id())
            )

    def _place_of(self, target: str) -> str:
        return self.path if target == WHOLE_TABLE else posixpath.join(self.path, target)


def _generate_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
