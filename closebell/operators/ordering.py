"""Global sorting, row indexing, pagination and deduplication by key."""

import itertools
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.sizing import limit_fan_in, estimate_partition_count
from closebell.session import create_local_df
from closebell.sources.parquet import materialize

# Pages that end within this many rows use a top-k scan; deeper pages need a full sort.
TOP_K_ROWS = 10_000


def sort_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, into partitions with roughly equal row counts.

    Ties are broken by source partition id and row hash. This lets the range shuffle spread a hot
    key over many tasks while staying deterministic across retries.
    """
    sort_columns = [F.asc_nulls_last(name) for name in order]
    return (
        df.withColumn(
            "_tie_break", F.expr("spark_partition_id() * 64L + pmod(hash(*), 64)")
        )
        .repartitionByRange(estimate_partition_count(df), *sort_columns, "_tie_break")
        .drop("_tie_break")
        .sortWithinPartitions(*sort_columns)
    )


def with_stored_row_index(df: DataFrame) -> DataFrame:
    """Add a zero-based ``row_index`` to a Parquet table produced by a single write.

    File metadata gives each row's index within its file, so only per-file row counts are collected.
    """
    indexed = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    row_counts = dict(indexed.groupBy("_file").count().collect())
    files = sorted(row_counts, key=_part_file_sort_key)
    offsets = zip(
        files, itertools.accumulate((row_counts[name] for name in files), initial=0)
    )
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_file string, _start bigint"
    )
    return indexed.join(offsets_df, "_file").select(
        F.expr("_start + _place AS row_index"), *df.columns
    )


def _part_file_sort_key(file_name: str) -> tuple[int, int]:
    task_id, file_index = re.match(r"part-(\d+)-.*-c(\d+)\.", file_name).groups()
    return int(task_id), int(file_index)


def with_row_index(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a zero-based ``row_index`` in ascending order with nulls last."""
    return with_stored_row_index(materialize(sort_rows(df, order)))


def paginate(
    df: DataFrame, order: Sequence[str], limit: int, offset: int = 0
) -> DataFrame:
    """Return up to ``limit`` rows from ``offset`` in ascending order, with their ``row_index``."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    if offset + limit > TOP_K_ROWS:
        is_on_page = F.col("row_index").between(offset, offset + limit - 1)
        return with_row_index(df, order).where(is_on_page)
    page = (
        limit_fan_in(df)
        .orderBy(*map(F.asc_nulls_last, order))
        .offset(offset)
        .limit(limit)
    )
    # A limit produces a single sorted partition, so these ids are consecutive from 0.
    return page.select(
        (F.monotonically_increasing_id() + offset).alias("row_index"), "*"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``.

    Spark applies the rank limit both before and after the shuffle, so a hot key shuffles only one
    row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
