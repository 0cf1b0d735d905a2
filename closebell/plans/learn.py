"""Jobs that train, save and apply models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import as_date
from closebell.models import (
    bad_records,
    direction,
    peer_groups,
    suite_learning,
    volume_bounds,
)
from closebell.models.anomalies import compute_anomaly_scores
from closebell.models.linear import area_under_roc
from closebell.models.storage import save_model
from closebell.operators.stacking import union_tables
from closebell.sources.parquet import (
    materialize,
    read_with_inferred_schema,
    read_table,
    read_tables,
    scratch_scope,
    table_path,
)
from closebell.sources.publishing import publish
from closebell.workspace import Workspace

logger = logging.getLogger(__name__)

# Bars and review labels on or after these dates are held out of training.
BAR_CUTOFF = date(2025, 2, 1)
LABEL_CUTOFF = date(2025, 4, 15)

# Tables to propose suites for, each mapped to the column used for its time-based split.
_TIME_COLUMNS = {"eod_bars": "date", "eod_records": "received_at"}


def next_day_direction(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    cutoff: date | str = BAR_CUTOFF,
) -> DataFrame:
    """Train a next-day price direction classifier and score days on or after ``cutoff``."""
    dataset = materialize(direction.examples(read_table(spark, data_dir, "eod_bars")))
    model = direction.fit(dataset, cutoff)
    save_model(spark, model, Workspace(spark, workdir).path("models", "direction"))
    scored = direction.score(
        dataset.where(F.col("trade_date") >= as_date(cutoff)), model
    )
    auc = area_under_roc(scored, "prob_up", "actual_up")
    logger.info("Area under the ROC curve on the scored days: %s", auc)
    return scored


def bad_record_scores(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    cutoff: date | str = LABEL_CUTOFF,
) -> DataFrame:
    """Train a bad-record classifier on review labels before ``cutoff`` and score all records."""
    records, reviews = read_tables(spark, data_dir, "eod_records", "record_reviews")
    dataset = materialize(
        bad_records.with_review_labels(
            bad_records.build_examples(records), reviews, cutoff
        )
    )
    model = bad_records.fit(dataset)
    save_model(spark, model, Workspace(spark, workdir).path("models", "bad_records"))
    scored = bad_records.score(dataset, model).select(
        "record_id", "review_set", "is_bad", "score"
    )
    auc = area_under_roc(scored.where("review_set = 'test'"), "score", "is_bad")
    logger.info("Area under the ROC curve on the later verdicts: %s", auc)
    return scored


def learned_volume_bounds(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    cutoff: date | str = BAR_CUTOFF,
) -> DataFrame:
    """Fit bounds for the next volume and check days on or after ``cutoff`` against them."""
    dataset = materialize(
        volume_bounds.examples(read_table(spark, data_dir, "eod_bars"))
    )
    model = volume_bounds.fit(dataset, cutoff)
    save_model(spark, model, Workspace(spark, workdir).path("models", "volume_bounds"))
    return volume_bounds.check_volume_bounds(
        dataset.where(F.col("trade_date") >= as_date(cutoff)), model
    )


def symbol_peer_groups(
    spark: SparkSession, data_dir: str, workdir: str | None = None, groups: int = 4
) -> DataFrame:
    """Cluster tickers by typical range and volume so that thresholds can be set per group."""
    bars, tickers = read_tables(spark, data_dir, "eod_bars", "tickers")
    profiles = materialize(peer_groups.build_ticker_profiles(bars, tickers))
    model = peer_groups.fit(profiles, groups)
    save_model(spark, model, Workspace(spark, workdir).path("models", "peer_groups"))
    return peer_groups.assign(profiles, model)


@scratch_scope()
def suggest_suite(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    held_out: float = 0.2,
) -> DataFrame:
    """Propose suites for the bars and the feed, and backtest each on its table's latest rows.

    Writes the proposed ``quality_rules`` and their allowed-value tables to the ``suggested``
    folder. Pass that folder as ``rules_dir`` to ``run_stored_suites`` to run them.
    """
    folder = Workspace(spark, workdir).path("suggested")
    proposals = []
    rule_id_offset = 0
    for name, time_column in _TIME_COLUMNS.items():
        df = read_with_inferred_schema(spark, table_path(data_dir, name))
        train_df, holdout_df = suite_learning.split_by_time(df, time_column, held_out)
        proposal = suite_learning.propose_suite(
            train_df, f"suggested_{name}", time_column
        )
        for value_table_name, allowed_values in proposal.value_tables.items():
            publish(allowed_values, table_path(folder, value_table_name))
        backtest_results = suite_learning.backtest(proposal, name, holdout_df)
        proposals.append(
            backtest_results.withColumn("rule_id", F.col("rule_id") + rule_id_offset)
        )
        rule_id_offset += len(proposal.suite.rules)
    return publish(union_tables(proposals), table_path(folder, "quality_rules"))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each stored bar, given its history and the market's move."""
    return compute_anomaly_scores(*read_tables(spark, data_dir, "eod_bars", "tickers"))
