"""Test the ML jobs for model quality on held-out data and for data leakage."""

import itertools
import math
from dataclasses import replace
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell.models import direction, peer_groups, suite_learning, volume_bounds
from closebell.models.linear import LinearModel, area_under_roc
from closebell.models.storage import load_model
from closebell.plans import derive, learn, validate
from closebell.quality.results import run_suite
from closebell.quality.rules import GreaterThan, InTable, NotNull, UniqueKey
from closebell.session import create_local_df
from closebell.sources.parquet import read_table, table_path
from closebell.specs import load_spec_sql
from tests.support import (
    assert_same_rows,
    assert_same_table,
    utc_timestamp,
    make_bar,
    run_duckdb,
    collect_rows,
    collect_sorted_tuples,
    write_tables,
)


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def write_derived_tables(data_dir: str, output_dir, **queries: str) -> str:
    """Run each query against ``data_dir``, write the results as tables and return ``output_dir``."""
    for table_name, sql in queries.items():
        pq.write_table(
            run_duckdb(data_dir, sql), table_path(str(output_dir), table_name)
        )
    return str(output_dir)


def test_area_under_roc_counts_ties_as_half(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (1.0, None)]
    scored_df = create_local_df(spark, rows, "score double, label boolean")
    assert area_under_roc(scored_df, "score", "label") == 0.875
    assert area_under_roc(scored_df.where("label"), "score", "label") is None


def test_direction_model_scores_all_held_out_days_and_meets_reversal_baseline(
    spark, any_dir
):
    sql = load_spec_sql("scored_days")
    actual = learn.next_day_direction(spark, any_dir).toArrow()
    expected = run_duckdb(any_dir, sql)
    assert_same_table(actual.drop("prob_up"), expected.drop("simple_return"))
    assert all(0 <= probability <= 1 for probability in actual["prob_up"].to_pylist())
    held_out_pdf = actual.to_pandas().dropna().merge(expected.to_pandas())
    if len(held_out_pdf) >= 1000:
        baseline_auc = compute_auc(held_out_pdf.actual_up, held_out_pdf.simple_return)
        assert (
            compute_auc(held_out_pdf.actual_up, held_out_pdf.prob_up)
            >= max(baseline_auc, 1 - baseline_auc) - 0.03
        )


@pytest.mark.parametrize(
    "job, learned",
    [
        (learn.next_day_direction, ["prob_up"]),
        (learn.learned_volume_bounds, ["lower_bound", "upper_bound"]),
    ],
)
def test_future_bars_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, learned
):
    perturbed_bars_sql = """
        SELECT * REPLACE (
            IF(date >= '2025-02-04', 1 / adj_close, adj_close) AS adj_close,
            IF(date >= '2025-02-03', volume * 3, volume) AS volume
        ) FROM eod_bars"""
    original_df, perturbed_df = (
        job(spark, data_dir)
        .where("trade_date = '2025-02-03'")
        .select("symbol", *learned)
        for data_dir in (
            sample_dir,
            write_derived_tables(sample_dir, tmp_path, eod_bars=perturbed_bars_sql),
        )
    )
    assert original_df.count()
    assert_same_table(original_df, perturbed_df)


def test_saved_models_reproduce_predictions(spark, odd_dir, tmp_path):
    bars_df = read_table(spark, odd_dir, "eod_bars")
    held_out_filter = "trade_date >= '2025-02-01'"

    scored_df = learn.next_day_direction(spark, odd_dir, str(tmp_path))
    model = load_model(spark, LinearModel, f"{tmp_path}/models/direction")
    assert_same_table(
        direction.score(direction.examples(bars_df).where(held_out_filter), model),
        scored_df,
    )

    bounds_df = learn.learned_volume_bounds(spark, odd_dir, str(tmp_path))
    model = load_model(
        spark, volume_bounds.VolumeModel, f"{tmp_path}/models/volume_bounds"
    )
    held_out_df = volume_bounds.examples(bars_df).where(held_out_filter)
    assert_same_table(volume_bounds.check_volume_bounds(held_out_df, model), bounds_df)

    clustered_df = learn.symbol_peer_groups(spark, odd_dir, str(tmp_path))
    model = load_model(spark, peer_groups.PeerModel, f"{tmp_path}/models/peer_groups")
    assert_same_table(
        peer_groups.assign(clustered_df.drop("peer_group"), model), clustered_df
    )


def test_bad_record_model_scores_all_deliveries_and_predicts_held_out_labels(
    spark, any_dir
):
    sql = load_spec_sql("review_sets")
    actual = learn.bad_record_scores(spark, any_dir).toArrow()
    assert_same_table(actual.drop("score"), run_duckdb(any_dir, sql))
    assert all(0 <= score <= 1 for score in actual["score"].to_pylist())
    held_out_pdf = actual.to_pandas().query("review_set == 'test'")
    if len(held_out_pdf) >= 100:
        assert compute_auc(held_out_pdf.is_bad, held_out_pdf.score) >= 0.88


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_labels_sql = """
        SELECT * REPLACE (is_bad = (reviewed_at < '2025-04-15') AS is_bad) FROM record_reviews"""
    flipped_dir = write_derived_tables(
        sample_dir,
        tmp_path,
        eod_records="FROM eod_records",
        record_reviews=flipped_labels_sql,
    )
    original_df, flipped_df = (
        learn.bad_record_scores(spark, data_dir)
        for data_dir in (sample_dir, flipped_dir)
    )
    assert_same_table(original_df.drop("is_bad"), flipped_df.drop("is_bad"))


def test_volume_bounds_are_tight_and_cover_most_held_out_volumes(spark, any_dir):
    sql = load_spec_sql("checked_volumes")
    actual = learn.learned_volume_bounds(spark, any_dir).toArrow()
    assert_same_table(
        actual.select(["symbol", "trade_date", "volume"]), run_duckdb(any_dir, sql)
    )
    bounds_pdf = actual.to_pandas()
    assert bounds_pdf.eval("0 < lower_bound <= upper_bound < inf").all()
    assert bounds_pdf.eval(
        "outside == (volume < lower_bound or volume > upper_bound)"
    ).all()
    if len(bounds_pdf) >= 1000:
        assert 0.02 <= bounds_pdf.outside.mean() <= 0.08
        assert (bounds_pdf.upper_bound / bounds_pdf.lower_bound).median() <= 7


def test_peer_profiles_are_exact_medians(spark, any_dir):
    sql = load_spec_sql("peer_profiles")
    actual = learn.symbol_peer_groups(spark, any_dir).toArrow()
    assert_same_table(actual.drop("peer_group"), run_duckdb(any_dir, sql))
    assert set(actual["peer_group"].to_pylist()) <= {0, 1, 2, 3}


@pytest.mark.parametrize("size, second_scale", [(1, 1), (3, 1), (8, 50), (8, 0)])
def test_peer_group_inertia_is_near_brute_force_optimum(spark, size, second_scale):
    points = np.random.default_rng(size).normal(size=(size, 2)) * [1, second_scale]
    profiles_df = create_local_df(
        spark, points.tolist(), "typical_range double, typical_log_volume double"
    )
    assignments = np.array(
        collect_sorted_tuples(
            peer_groups.assign(profiles_df, peer_groups.fit(profiles_df))
        )
    )
    standardized = (assignments[:, :2] - points.mean(axis=0)) / np.maximum(
        points.std(axis=0), 1e-300
    )

    def compute_inertia(labels: np.ndarray) -> float:
        clusters = (standardized[labels == label] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    min_inertia = min(
        compute_inertia(np.array((0, *rest)))
        for rest in itertools.product(range(4), repeat=size - 1)
    )
    assert compute_inertia(assignments[:, 2]) <= 1.25 * min_inertia


def test_clipped_bounds_match_reference_sigma_clipping(spark, any_dir):
    prices_pdf = run_duckdb(any_dir, load_spec_sql("daily_returns")).to_pandas()
    expected = []
    for symbol, symbol_pdf in prices_pdf.sort_values("trade_date").groupby("symbol"):
        inliers = returns = np.log(
            symbol_pdf.adj_close / symbol_pdf.adj_close.shift()
        ).dropna()
        passes = 0
        while (
            inliers.nunique() > 1
            and (
                is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        if len(returns) >= 20:
            bounds = (
                float(inliers.mean() + sign * 3 * inliers.std()) for sign in (-1, 1)
            )
            expected.append(
                (symbol, len(inliers), len(returns) - len(inliers), passes, *bounds)
            )
    assert_same_rows(
        collect_sorted_tuples(derive.clipped_return_bounds(spark, any_dir)), expected
    )


def test_sigma_clipping_iterates_until_convergence(spark, tmp_path):
    log_returns = [0.0] * 26 + [0.25**power for power in range(16)]
    prices = np.exp(np.cumsum(log_returns)).tolist()
    start = utc_timestamp("2025-01-01")
    bars = [
        make_bar(date=start + timedelta(day), adj_close=price)
        for day, price in enumerate(prices)
    ]
    bounds_df = derive.clipped_return_bounds(
        spark, write_tables(tmp_path, eod_bars=bars)
    )
    assert collect_sorted_tuples(bounds_df) == [("AAA", 25, 16, 16, 0.0, 0.0)]


def test_proposed_rules_tolerate_only_historical_violation_rates(spark):
    history_df = spark.range(2000).selectExpr(
        "id % 50 AS shop",
        "IF(id % 100 = 0, 0, id DIV 50) AS week",
        "element_at(array('a', 'b'), int(id % 2) + 1) AS grade",
        "IF(id % 2 = 0, NULL, 'note') AS note",
        "IF(id % 97 = 0, double('NaN'), 20D + id % 7) AS price",
        "19D + id % 7 AS cost",
        "1e6 + id AS stock",
    )
    proposal = suite_learning.propose_suite(history_df, "trial")
    suite = proposal.suite
    value_tables = proposal.value_tables
    assert collect_sorted_tuples(value_tables["trial_grade"], "value") == [
        ("a",),
        ("b",),
    ]
    assert {replace(rule, tolerance=0) for rule in suite.row_rules.values()} == {
        *(NotNull(name) for name in history_df.columns if name != "note"),
        GreaterThan("price", "cost"),
        InTable("grade", "trial_grade", "value"),
        UniqueKey(["shop", "week"]),
    }
    assert run_suite(history_df, suite, value_tables).where("NOT success").isEmpty()
    degraded_df = history_df.withColumn("price", F.expr("IF(shop < 5, 1D, price)"))
    failed_rules_df = run_suite(degraded_df, suite, value_tables).where("NOT success")
    assert collect_sorted_tuples(failed_rules_df, "expectation_type") == [
        (GreaterThan.kind,)
    ]


def test_proposes_sparse_composite_key_and_high_cardinality_value_set(spark):
    history_df = spark.range(40_000).selectExpr(
        "timestamp_seconds((id DIV 40 * 10 + id % 40) * 86400) AS date",
        "'S' || (id DIV 40) AS symbol",
    )
    proposal = suite_learning.propose_suite(history_df, "trial", "date")
    rule_positions = {
        replace(rule, tolerance=0): position
        for position, rule in proposal.suite.row_rules.items()
    }
    unique_probability = proposal.chance_unique[
        rule_positions[UniqueKey(["date", "symbol"])]
    ]
    assert unique_probability == pytest.approx(
        math.exp(-40_000 / (10_030 * 1000)), abs=1e-3
    )
    assert InTable("symbol", "trial_symbol", "value") in rule_positions
    assert proposal.value_tables["trial_symbol"].count() == 1000


def test_peer_group_inertia_is_near_ground_truth_for_thousands_of_symbols(spark):
    rng = np.random.default_rng(0)
    true_labels = np.repeat(range(4), [4000, 1500, 400, 100])
    points = np.array([[0, 0], [6, 0], [0, 7], [12, 12]])[true_labels] + rng.normal(
        size=(6000, 2)
    )
    rows = np.column_stack([points, true_labels]).tolist()
    profiles_df = create_local_df(
        spark, rows, "typical_range double, typical_log_volume double, it double"
    )
    assignments_pdf = peer_groups.assign(
        profiles_df, peer_groups.fit(profiles_df)
    ).toPandas()
    standardized = assignments_pdf.iloc[:, :2] / points.std(axis=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((standardized - standardized.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(assignments_pdf.peer_group) <= 1.05 * compute_inertia(
        assignments_pdf.it
    )


def test_proposed_suites_generalize_to_held_out_rows_and_run_as_saved_suites(
    spark, sample_dir, tmp_path
):
    proposed_rules = collect_rows(learn.suggest_suite(spark, sample_dir, str(tmp_path)))
    bar_rules = [rule for rule in proposed_rules if rule["target_table"] == "eod_bars"]
    passing_rules = [
        (rule["expectation_type"], rule["column_names"])
        for rule in bar_rules
        if rule["holds"]
    ]
    assert (UniqueKey.kind, ["date", "symbol"]) in passing_rules
    assert (GreaterThan.kind, ["high", "low"]) in passing_rules
    assert sum(rule["holds"] for rule in proposed_rules) >= 0.9 * len(proposed_rules)

    assert any(
        rule["value_table"] and rule["column_names"] == ["symbol"] for rule in bar_rules
    )
    results_df = validate.run_stored_suites(
        spark, sample_dir, str(tmp_path / "suggested")
    )
    assert collect_sorted_tuples(results_df, "errored") == [(False,)] * len(
        proposed_rules
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_suite_suggestion_and_anomaly_scoring_handle_edge_case_and_empty_tables(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    assert (
        learn.suggest_suite(spark, data_dir).where("type_name IS NOT NULL").count()
        == 8 + 14
    )
    scored_rows = collect_sorted_tuples(learn.bar_anomaly_scores(spark, data_dir))
    assert_same_rows(
        [row[:8] for row in scored_rows],
        collect_sorted_tuples(table_path(data_dir, "eod_bars")),
    )
    assert all(0 <= row[-2] < math.inf for row in scored_rows)


def test_injected_anomalies_score_higher_than_market_crash_and_stock_split(
    spark, tmp_path
):
    rng, bars = Random(0), {}
    for symbol in "ABCDEFGHIJKL":
        price = 100.0
        for day in range(60):
            price *= math.exp(rng.gauss(0, 0.01)) / (
                4 if (symbol, day) == ("A", 20) else 1
            )
            close = (
                price
                * (0.7 if day == 30 else 1)
                * (1.3 if (symbol, day) == ("B", 10) else 1)
            )
            bars[symbol, day] = make_bar(
                symbol=symbol,
                date=utc_timestamp("2025-01-01") + timedelta(day),
                **{
                    "open": close,
                    "high": close * 1.01,
                    "low": close * 0.99,
                    "close": close,
                },
                volume=1000 * math.exp(rng.gauss(0, 0.2)),
            )
    bars["C", 40]["volume"] *= 100
    bars["D", 0]["high"] *= 1.5
    bars["E", 5]["low"] = -1.0
    bars["F", 59]["open"] = None
    tickers = [{"symbol": symbol, "exchange": "X"} for symbol in "ABCDEFGHIJKL"]
    data_dir = write_tables(tmp_path, eod_bars=list(bars.values()), tickers=tickers)
    anomalies_df = learn.bar_anomaly_scores(spark, data_dir).where("score > 5")
    expected_reasons = ["price", "volume", "range", "impossible", "incomplete"]
    assert collect_sorted_tuples(anomalies_df, "symbol", "reason") == list(
        zip("BCDEF", expected_reasons)
    )
