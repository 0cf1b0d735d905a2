"""Choose partition counts based on table size and cluster parallelism."""

from pyspark.sql import DataFrame

# Use a lower bound because a cluster that is still starting reports few cores.
_MIN_FAN_IN = 2000

MIN_PARTITION_BYTES = 256 * 1024
MAX_PARTITION_BYTES = 64 * 1024 * 1024


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count for ``df``, capped at the session's shuffle partition count.

    Adaptive query execution uses compressed shuffle size for this. Duplicate rows compress to
    almost nothing, so it would coalesce all of a hot key's partitions back together.
    """
    size_bytes = _estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    partition_bytes = min(
        max(size_bytes // (2 * cores), MIN_PARTITION_BYTES), MAX_PARTITION_BYTES
    )
    return min(max(size_bytes // partition_bytes, 1), get_shuffle_partitions(df))


def limit_fan_in(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to a partition limit based on the core count, without a shuffle.

    A sketch or top-k aggregation sends one large partial result per task to a single reducer.
    Coalescing makes the number of partial results depend on cluster size rather than table size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(4 * cores, _MIN_FAN_IN))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
