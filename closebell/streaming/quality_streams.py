"""Streaming jobs that incrementally maintain data quality metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import instant, shift_timestamp
from closebell.operators.stacking import union_tables
from closebell.quality.feed_reports import (
    HOURLY_COUNT_COLUMNS,
    count_faults,
    flag_delivery_faults,
)
from closebell.quality.results import COUNT_SCHEMA, COUNT_COLUMNS, count_violations
from closebell.quality.suites import UNIQUE_BAR_KEY_RULE, build_bar_suite
from closebell.schemas import BAR_KEY
from closebell.session import create_local_df
from closebell.sources.parquet import materialize, read_table
from closebell.sources.partitioned import BatchLog, ChangeLog, TimePartitionedTable
from closebell.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    track_unique_key_deltas,
    read_stream,
    run_batches,
)
from closebell.workspace import Workspace

_WINDOW_KEY = ["window_start", "exchange"]


def stream_quality_windows(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of faulty records per hour and exchange, deduplicated by ``record_id``.

    Each batch writes its increments to the hourly windows, no matter how late the data is.
    """
    root = Workspace(spark, workdir).root
    workspace, change_log = _open_quality_windows(spark, root)

    def write_increments(faults_df: DataFrame, batch_id: int) -> None:
        tickers_df = read_table(spark, data_dir, "tickers")
        change_log.write(
            count_faults(faults_df.drop("record_id"), tickers_df, _WINDOW_KEY), batch_id
        )

    faults_df = flag_delivery_faults(read_stream(spark, data_dir, "eod_records", pace))
    run_batches(
        deduplicate_stream(faults_df, ["record_id"]), write_increments, workspace, pace
    )
    return read_quality_windows(spark, root)


def read_quality_windows(spark: SparkSession, workdir: str) -> DataFrame:
    """Read the table maintained by ``stream_quality_windows``."""
    return _open_quality_windows(spark, workdir)[1].current()


def _open_quality_windows(
    spark: SparkSession, workdir: str
) -> tuple[Workspace, ChangeLog]:
    workspace = Workspace(spark, workdir).within("quality_windows")
    count_fields = ", ".join(f"{name} bigint" for name in HOURLY_COUNT_COLUMNS)
    schema = f"window_start timestamp, exchange string, {count_fields}"
    return workspace, ChangeLog(
        spark, workspace.path("counts"), schema, _sum_increments
    )


def _sum_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy(*_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in HOURLY_COUNT_COLUMNS)
    )


def stream_running_suite(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally evaluate the standard row rules as bars are appended.

    Cumulative results are written after each batch and match a full validation of all bars.
    Uniqueness violations are the rows with a key minus the keys that occur exactly once, which
    are tracked in streaming state.
    """
    workspace = Workspace(spark, workdir).within("running_suite")
    rules = build_bar_suite().row_rules
    (uniqueness_ordinal,) = (
        ordinal for ordinal, rule in rules.items() if rule == UNIQUE_BAR_KEY_RULE
    )
    additive_rules = {
        ordinal: rule
        for ordinal, rule in rules.items()
        if ordinal != uniqueness_ordinal
    }
    results_log = BatchLog(spark, workspace.path("results"), COUNT_SCHEMA)
    bars_df = read_stream(spark, data_dir, "eod_bars", pace)
    is_exempt = UNIQUE_BAR_KEY_RULE.exempt(bars_df.schema)

    def read_previous_results(batch_id: int) -> DataFrame:
        if batch_id:
            return results_log.batch(batch_id - 1)
        return create_local_df(
            spark, [(ordinal, 0, 0, 0) for ordinal in rules], COUNT_SCHEMA
        )

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_bar = "lone_keys IS NULL"
        uniqueness_counts_df = batch_df.selectExpr(
            f"{uniqueness_ordinal}L AS ordinal",
            f"count_if({is_bar}) AS element_count",
            f"count_if({is_bar} AND {is_exempt}) AS missing_count",
            f"sum(IF({is_bar}, int(NOT ({is_exempt})), -lone_keys)) AS unexpected_count",
        )
        lookup_tables = {"tickers": read_table(spark, data_dir, "tickers")}
        increments = [
            uniqueness_counts_df,
            count_violations(batch_df.where(is_bar), additive_rules, lookup_tables),
        ]
        counts_by_rule = union_tables(
            [read_previous_results(batch_id), *increments]
        ).groupBy("ordinal")
        results_log.write(
            counts_by_rule.agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS)),
            batch_id,
        )

    key_deltas_df = track_unique_key_deltas(
        bars_df.where(f"NOT ({is_exempt})"), BAR_KEY
    )
    run_batches(union_tables([key_deltas_df, bars_df]), validate_batch, workspace, pace)
    return read_previous_results(results_log.next_batch_id()).selectExpr(
        "int(ordinal) AS ordinal",
        "element_count",
        "unexpected_count",
        "unexpected_count = 0 AS success",
    )


def stream_symbol_freshness(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    stale_hours: int = 120,
) -> DataFrame:
    """Track when each symbol was last received and return all listed tickers with a stale flag.

    Staleness is measured against the latest ``received_at`` in the whole feed, so replays are
    deterministic. Each batch writes its own symbols and those that go stale as the cutoff advances.
    """
    root = Workspace(spark, workdir).root
    workspace, freshness_log = _open_symbol_freshness(spark, root)
    cutoff_log = BatchLog(spark, workspace.path("cutoffs"), "stale_before timestamp")
    stale_before = shift_timestamp(
        "last_received_at", -timedelta(hours=stale_hours)
    ).alias("stale_before")

    def update_freshness(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        prev_cutoff_df = (
            cutoff_log.batch(batch_id - 1) if batch_id else cutoff_log.read(before=0)
        )
        candidates_df = union_tables([prev_cutoff_df, batch_df.select(stale_before)])
        cutoff_log.write(
            candidates_df.agg(F.max("stale_before").alias("stale_before")), batch_id
        )
        is_stale = F.col("last_received_at") < cutoff_log.batch(batch_id).scalar()
        prev_fresh_df = freshness_log.read_from(
            prev_cutoff_df.selectExpr("stale_before AS last_received_at")
        )
        newly_stale_df = (
            _get_latest_freshness(prev_fresh_df)
            .where(is_stale)
            .join(batch_df, "symbol", "left_anti")
        )
        freshness_log.append(
            union_tables([batch_df, newly_stale_df]).withColumn("stale", is_stale)
        )

    last_seen_df = (
        read_stream(spark, data_dir, "eod_records", pace)
        .groupBy("symbol")
        .agg(
            F.max("received_at").alias("last_received_at"),
            F.max(instant("date")).alias("newest_date"),
        )
    )
    run_batches(last_seen_df, update_freshness, workspace, pace)
    listed_df = (
        read_table(spark, data_dir, "tickers")
        .where("delisted_on IS NULL")
        .select("symbol")
    )
    return listed_df.join(read_symbol_freshness(spark, root), "symbol", "left").fillna(
        {"stale": True}
    )


def read_symbol_freshness(spark: SparkSession, workdir: str) -> DataFrame:
    """Read the table maintained by ``stream_symbol_freshness``, covering every symbol received."""
    return _get_latest_freshness(_open_symbol_freshness(spark, workdir)[1].read())


def _open_symbol_freshness(
    spark: SparkSession, workdir: str
) -> tuple[Workspace, TimePartitionedTable]:
    workspace = Workspace(spark, workdir).within("symbol_freshness")
    schema = "symbol string, last_received_at timestamp, newest_date timestamp, stale boolean"
    return workspace, TimePartitionedTable(
        spark, workspace.path("last_seen"), schema, "last_received_at"
    )


def _get_latest_freshness(log_df: DataFrame) -> DataFrame:
    """Return the latest freshness state for each symbol.

    Taking the maximum is safe because a symbol's timestamps never decrease, and ``stale`` can only
    change from false to true between deliveries.
    """
    return log_df.groupBy("symbol").agg(
        F.expr("max(last_received_at) AS last_received_at"),
        F.expr("max(newest_date) AS newest_date"),
        F.expr("max(struct(last_received_at, stale)).stale AS stale"),
    )
