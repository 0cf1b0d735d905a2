"""Streaming jobs that monitor the health of the price service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import outages
from closebell.operators.ordering import first_per_key
from closebell.operators.skew import lookup_join
from closebell.operators.stacking import union_tables
from closebell.sources.parquet import materialize
from closebell.sources.partitioned import ChangeLog, TimePartitionedTable
from closebell.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_batches,
)
from closebell.workspace import Workspace

_CALL_COLUMNS = ("response_id", "request_id", "fetched_at", "status")
_CALL_SCHEMA = "response_id bigint, request_id bigint, fetched_at timestamp, status int"


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    grain: str = "month",
) -> DataFrame:
    """Maintain each request's outcome (``answered``, ``failed`` or ``silent``) as events arrive.

    A stream-stream outer join would require a watermark and delay the most recent requests.
    Instead, requests and responses are appended to a time-partitioned log. Each batch recomputes
    outcomes only for its own request IDs, using the logged events within an hour of it.
    """
    root = Workspace(spark, workdir).root
    workspace, outcome_log = _open_request_outcomes(spark, root)
    schema = f"{_CALL_SCHEMA}, requested_at timestamp, moment timestamp"
    event_log = TimePartitionedTable(
        spark, workspace.path("events"), schema, "moment", grain
    )

    def update_outcomes(events_df: DataFrame, batch_id: int) -> None:
        event_log.append(events_df)
        candidates_df = event_log.read_near(events_df, outages.RESPONSE_TIMEOUT)
        affected_df = lookup_join(
            candidates_df, events_df.select("request_id").distinct(), ["request_id"]
        )
        affected_df = materialize(affected_df)
        is_request = F.isnull("response_id")
        outcomes_df = outages.request_outcomes(
            affected_df.where(is_request), affected_df.where(~is_request)
        )
        outcome_log.write(outcomes_df.drop("requested_at"), batch_id)

    requests_df = read_stream(spark, data_dir, "eod_requests", pace)
    responses_df = read_stream(spark, data_dir, "eod_responses", pace)
    streams = [
        responses_df.selectExpr(*_CALL_COLUMNS, "fetched_at AS moment"),
        requests_df.selectExpr("request_id", "requested_at", "requested_at AS moment"),
    ]
    run_batches(union_tables(streams), update_outcomes, workspace, pace)
    return read_request_outcomes(spark, root)


def read_request_outcomes(spark: SparkSession, workdir: str) -> DataFrame:
    """Read the table maintained by ``stream_request_outcomes``."""
    return _open_request_outcomes(spark, workdir)[1].current()


def _open_request_outcomes(
    spark: SparkSession, workdir: str
) -> tuple[Workspace, ChangeLog]:
    workspace = Workspace(spark, workdir).within("request_outcomes")
    schema = "request_id bigint, attempts bigint, first_ok_at timestamp, outcome string"
    return workspace, ChangeLog(
        spark, workspace.path("outcomes"), schema, _get_latest_outcomes
    )


def _get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome for each request: the version with the most attempts."""
    return first_per_key(outcomes, ["request_id"], [F.desc("attempts")])


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    grain: str = "month",
) -> DataFrame:
    """Sessionize failed calls into bursts per status to identify outages and rate limiting.

    Each batch recomputes only the bursts that its failures extend or merge. It writes tombstones
    for them and appends the bursts built from their logged failures and the new ones.
    """
    root = Workspace(spark, workdir).root
    workspace, burst_log = _open_failure_bursts(spark, root)
    failure_log = TimePartitionedTable(
        spark, workspace.path("failures"), _CALL_SCHEMA, "fetched_at", grain
    )

    def update_bursts(failures_df: DataFrame, batch_id: int) -> None:
        failure_log.append(failures_df)
        end_times_df = failures_df.selectExpr("fetched_at AS ended_at")
        recent_df = burst_log.read_from(end_times_df, outages.BURST_GAP).where(
            F.col("batch_id") < batch_id
        )
        affected_df = materialize(
            outages.find_affected_bursts(_get_current_bursts(recent_df), failures_df)
        )
        logged_df = failure_log.read_near(
            outages.explode_burst_slots(affected_df), outages.BURST_GAP
        )
        combined_df = materialize(
            union_tables(
                [failures_df, outages.filter_failures_in_bursts(affected_df, logged_df)]
            )
        )
        changes = [
            affected_df.withColumn("withdrawn", F.lit(True)),
            outages.failure_bursts(combined_df).withColumn("withdrawn", F.lit(False)),
        ]
        burst_log.append(
            union_tables(changes).selectExpr("*", f"{batch_id}L AS batch_id")
        )

    responses_df = read_stream(spark, data_dir, "eod_responses", pace).select(
        *_CALL_COLUMNS
    )
    run_batches(
        responses_df.where("NOT status <=> 200"), update_bursts, workspace, pace
    )
    return read_failure_bursts(spark, root)


def read_failure_bursts(spark: SparkSession, workdir: str) -> DataFrame:
    """Read the table maintained by ``stream_failure_bursts``."""
    return _get_current_bursts(_open_failure_bursts(spark, workdir)[1].read())


def _open_failure_bursts(
    spark: SparkSession, workdir: str
) -> tuple[Workspace, TimePartitionedTable]:
    workspace = Workspace(spark, workdir).within("failure_bursts")
    schema = """status int, started_at timestamp, ended_at timestamp, failures bigint,
        requests bigint, withdrawn boolean, batch_id bigint"""
    return workspace, TimePartitionedTable(
        spark, workspace.path("bursts"), schema, "ended_at"
    )


def _get_current_bursts(changes_df: DataFrame) -> DataFrame:
    latest_df = first_per_key(
        changes_df, ["status", "started_at"], [F.desc("batch_id"), "withdrawn"]
    )
    return latest_df.where("NOT withdrawn").drop("withdrawn", "batch_id")
