"""Streaming jobs that incrementally maintain bar tables."""

from pyspark.sql import DataFrame, SparkSession

from closebell.operators.bars import records_to_bars, has_bar_key, latest_deliveries
from closebell.operators.loading import ResponseLoader
from closebell.operators.stacking import union_tables
from closebell.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, TABLE_SCHEMAS
from closebell.sources.parquet import materialize
from closebell.sources.partitioned import BatchLog, ChangeLog
from closebell.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    emit_latest_per_key,
    read_stream,
    run_batches,
)
from closebell.workspace import Workspace


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each response's bars exactly once, even if redelivered, and return all bars so far.

    Invalid responses and records with malformed dates are quarantined.
    """
    workspace = Workspace(spark, workdir).within("streamed_responses")
    loader = ResponseLoader(spark, workspace.root, keep_undated=True)
    responses_df = read_stream(spark, data_dir, "eod_responses", pace)
    run_batches(
        responses_df, lambda batch_df, _: loader.load(batch_df), workspace, pace
    )
    return loader.bars()


def stream_dedupe_records(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the feed and append each new bar. A correction counts as a distinct bar."""
    workspace = Workspace(spark, workdir).within("distinct_bars")
    bar_log = BatchLog(spark, workspace.path("bars"), BAR_SCHEMA)
    bars_df = records_to_bars(read_stream(spark, data_dir, "eod_records", pace)).select(
        *BAR_COLUMNS
    )
    run_batches(deduplicate_stream(bars_df), bar_log.write, workspace, pace)
    return bar_log.read()


def stream_upsert_bars(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest record for each bar, applying corrections and ignoring outdated records.

    The latest record per key is held in streaming state, and each batch writes only the bars it
    changes. Records with a missing key are quarantined.
    """
    root = Workspace(spark, workdir).root
    workspace, change_log = _open_current_bars(spark, root)
    quarantine_log = BatchLog(
        spark, workspace.path("quarantine"), TABLE_SCHEMAS["eod_records"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        quarantine_log.write(
            batch_df.where("rejected IS NOT NULL").select("rejected.*"), batch_id
        )
        change_log.write(batch_df.where("rejected IS NULL").drop("rejected"), batch_id)

    records_df = read_stream(spark, data_dir, "eod_records", pace)
    latest_df = emit_latest_per_key(
        records_to_bars(records_df), BAR_KEY, ["received_at", "record_id"]
    )
    rejected_df = records_df.where(~has_bar_key()).selectExpr("struct(*) AS rejected")
    run_batches(union_tables([latest_df, rejected_df]), write_batch, workspace, pace)
    return read_current_bars(spark, root)


def read_current_bars(spark: SparkSession, workdir: str) -> DataFrame:
    """Read the table maintained by ``stream_upsert_bars``."""
    return _open_current_bars(spark, workdir)[1].current()


def _open_current_bars(
    spark: SparkSession, workdir: str
) -> tuple[Workspace, ChangeLog]:
    workspace = Workspace(spark, workdir).within("current_bars")
    schema = f"{BAR_SCHEMA}, record_id bigint, received_at timestamp"
    return workspace, ChangeLog(
        spark, workspace.path("bars"), schema, latest_deliveries
    )
