"""Helpers for reading tables as streams and processing their micro-batches."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from closebell.schemas import TABLE_SCHEMAS
from closebell.session import settings
from closebell.sources.files import FileSystem
from closebell.sources.parquet import plan_type_conversions, scratch_scope, table_path
from closebell.workspace import Workspace

# State is unbounded without a watermark, so keep it on disk unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming job.

    By default a job processes all available files and then stops. If ``every`` is an interval such
    as ``"1 minute"``, it keeps running. ``files_per_batch`` limits the size of each batch.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = table_path(data_dir, table_name)
    schema, conversions = plan_type_conversions(
        spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    )
    reader = spark.readStream.schema(schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or glob, so match a single file with a glob.
        path = posixpath.join(data_dir, "{" + posixpath.basename(path) + "}")
    return reader.parquet(path).withColumns(conversions)


def run_batches(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    workspace: Workspace,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``handler`` with each micro-batch and its ID. A failed batch is replayed on restart."""
    spark = stream_df.sparkSession
    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    state_conf = {
        key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
    }
    with settings(spark, state_conf):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(scratch_scope()(handler))
            .option("checkpointLocation", workspace.path("checkpoint"))
            .trigger(**trigger_kwargs)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    Rows are deduplicated on ``keys``, or on all columns by default. ``dropDuplicates`` would shuffle
    every duplicate to the same task, whereas an aggregation combines them before the shuffle. A row
    is new if and only if the first and last batches containing it are the same.
    """
    keys = keys or stream_df.columns
    value_aggs = (
        F.first(name).alias(name) for name in stream_df.columns if name not in keys
    )
    is_new = F.expr("min(_batch) = max(_batch) AS _is_new")
    return (
        _group_with_batch_time(stream_df, keys)
        .agg(*value_aggs, is_new)
        .where("_is_new")
        .drop("_is_new")
    )


def emit_latest_per_key(
    stream_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit the latest row per key by ``order_by`` whenever it supersedes all previous rows."""
    value_cols = [name for name in stream_df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(
        F.struct(*order_by, F.expr("-_batch AS _seniority"), *value_cols)
    ).alias("_best")
    latest_df = _group_with_batch_time(stream_df, keys).agg(
        latest_row, F.expr("max(_batch) AS _batch")
    )
    changed_df = latest_df.where("_best._seniority = -_batch")
    return changed_df.select(*keys, "_best.*").select(stream_df.columns)


def track_unique_key_deltas(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit changes to the number of keys that occur exactly once, as ``lone_keys``.

    The delta is 1 when a key first appears with a single row, and -1 when a later batch duplicates
    it. A key had one row before this batch if and only if all its rows except the first are in this
    batch, which is detected from the sum of their batch timestamps.
    """
    key_stats_df = _group_with_batch_time(stream_df, keys).agg(
        F.expr("count(*) AS copies"),
        F.expr("min(_batch) AS first"),
        F.expr("max(_batch) AS last"),
        F.expr("sum(CAST(_batch AS decimal(20))) AS total"),
    )
    was_unique = (
        "first < last AND total = first + CAST(copies - 1 AS decimal(17)) * last"
    )
    return key_stats_df.where(f"copies = 1 OR {was_unique}").selectExpr(
        "IF(copies = 1, 1, -1) AS lone_keys"
    )


def _group_with_batch_time(stream_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Add the batch timestamp as ``_batch``, which is stable on replay, and group by ``keys``."""
    return stream_df.withColumn("_batch", F.unix_millis(F.current_timestamp())).groupBy(
        *keys
    )
