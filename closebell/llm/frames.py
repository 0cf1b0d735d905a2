"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.batches import find_text_column_index
from closebell.operators.sizing import get_shuffle_partitions
from closebell.operators.skew import MAX_BROADCAST_ROWS, HotKeys
from closebell.sources.parquet import materialize, materialize_with_metrics


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct, so the added ``columns`` cannot collide by name."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column | str
) -> DataFrame:
    """Filter on columns that ``annotate`` derives from ``text``, preserving the input columns."""
    temp_names = [f"_{i}" for i in range(len(docs.columns))]
    temp_names[find_text_column_index(docs)] = "text"
    return (
        annotate(docs.toDF(*temp_names))
        .where(condition)
        .select(temp_names)
        .toDF(*docs.columns)
    )


def prepare_join_side(df: DataFrame, size: str = "count(*)") -> DataFrame:
    """Materialize a narrow DataFrame and hint a broadcast join if it is small, else sort-merge."""
    materialized_df, metrics = materialize_with_metrics(df, size=f"coalesce({size}, 0)")
    return materialized_df.hint(
        "broadcast" if metrics["size"] <= MAX_BROADCAST_ROWS else "merge"
    )


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Keep one row per id, choosing the minimum ``order_column``. Rows with a null id are dropped.

    Duplicates are rare, so the id column is checked first to avoid shuffling full rows needlessly.
    """
    df = df.where(F.col(id_column).isNotNull())
    if not df.groupBy(F.col(id_column).alias("id")).count().where("count > 1").count():
        return df
    sort_key = F.struct(order_column, F.xxhash64(F.struct("*").cast("string")))
    candidates = pack_rows(df, id=F.col(id_column), order=sort_key)
    return (
        candidates.groupBy("id")
        .agg(F.min_by("row", "order").alias("row"))
        .select("row.*")
    )


def max_range_buckets(df: DataFrame) -> int:
    """Return the bucket limit. Hash partitioning needs several buckets per task to balance load."""
    return 8 * get_shuffle_partitions(df)


def with_rank(
    df: DataFrame,
    group: Sequence[str],
    num_buckets: Column,
    ties: Sequence[Column | str],
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by the uniform ``draw``, then ``ties``.

    Each group is split into ``num_buckets`` equal ranges of ``draw``, ranked in separate tasks.
    Rows are shuffled once, and the ranks do not depend on the number of buckets.
    """
    bucket_cols = [F.floor(F.col("draw") * num_buckets)]
    if hot_keys := HotKeys.find(df, ["draw"]):
        # Duplicates share a draw, so only salting can split them. Materialize so that both scans
        # below see the same salts.
        df = materialize(df.withColumn("salt", hot_keys.one_salt(["draw"])))
        bucket_cols += [F.when(hot_keys.match(["draw"]), F.col("draw")), F.col("salt")]
    partition_key = F.struct(
        F.struct(*group).alias("group"), F.struct(*bucket_cols).alias("piece")
    )
    df = df.withColumn("cell", partition_key)
    cumulative_window = Window.partitionBy("cell.group").orderBy("cell.piece")
    offsets = df.groupBy("cell").count()
    offsets = offsets.select(
        "cell", (F.sum("count").over(cumulative_window) - F.col("count")).alias("start")
    )
    local_rank = F.row_number().over(Window.partitionBy("cell").orderBy("draw", *ties))
    ranked_df = df.withColumn("rank", local_rank).join(offsets.hint("merge"), "cell")
    return ranked_df.withColumn("rank", F.expr("start + rank - 1")).drop(
        "cell", "start", "salt"
    )
