"""Check that estimates match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from closebell.operators import estimates
from closebell.plans import browse, validate
from closebell.sources.parquet import table_path
from closebell.specs import load_spec_sql
from tests.support import run_duckdb, collect_rows, collect_sorted_tuples


def test_distinct_counts_per_month_and_overall(spark, any_dir):
    exact = collect_sorted_tuples(
        run_duckdb(any_dir, load_spec_sql("exact_distinct_counts"))
    )
    actual = collect_sorted_tuples(browse.approx_distinct_profile(spark, any_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for actual_row, exact_row in zip(actual, exact):
        assert actual_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_saved_sketches_estimate_counts_for_subset_of_months(
    spark, sample_dir, tmp_path
):
    browse.approx_distinct_profile(spark, sample_dir, str(tmp_path))
    sketches = spark.read.parquet(f"{tmp_path}/monthly_sketches.parquet")
    (actual,) = collect_sorted_tuples(
        estimates.estimate_distinct_counts(
            sketches.where("month(month_start) IN (1, 3)")
        )
    )
    records = pd.read_parquet(table_path(sample_dir, "eod_records"))
    keys = records.loc[records.received_at.dt.month.isin([1, 3]), ["date", "symbol"]]
    exact = (len(keys), keys.symbol.nunique(), len(keys.dropna().drop_duplicates()))
    assert actual == pytest.approx(exact, rel=0.05)


def test_quantiles_are_input_values_within_rank_tolerance(spark, any_dir):
    sql = load_spec_sql("finite_values")
    groups = {
        (exchange, name): values
        for exchange, name, values in collect_sorted_tuples(run_duckdb(any_dir, sql))
    }
    actual = collect_sorted_tuples(browse.approx_value_quantiles(spark, any_dir))
    expected_keys = [
        (*key, percentile) for key in groups for percentile in estimates.PERCENTILES
    ]
    assert [row[:3] for row in actual] == expected_keys
    for exchange, name, percentile, count, estimate in actual:
        values, tolerance = groups[exchange, name], 0.001 * count + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_frequency_estimates(
    actual: list[tuple], exact: dict[str, int], min_support: float
) -> None:
    total = sum(exact.values())
    assert {symbol for symbol in exact if exact[symbol] >= min_support * total} <= {
        row[0] for row in actual
    }
    for symbol, estimate, total_rows in actual:
        assert total_rows == total and exact[symbol] >= min_support / 2 * total
        assert abs(estimate - exact[symbol]) <= min_support / 2 * total


def test_frequent_symbols(spark, any_dir):
    sql = load_spec_sql("symbol_row_counts")
    actual = collect_sorted_tuples(browse.frequent_record_symbols(spark, any_dir))
    assert_frequency_estimates(
        actual, dict(collect_sorted_tuples(run_duckdb(any_dir, sql))), 0.001
    )


def test_frequent_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "string(CASE WHEN id % 1000 < 5 THEN id % 1000 WHEN id % 3 = 0 THEN -1 ELSE id END)"
    records = spark.range(0, 300_000, numPartitions=5).selectExpr(
        f"{symbol_expr} AS symbol"
    )
    exact = dict(collect_sorted_tuples(records.groupBy("symbol").count()))
    assert_frequency_estimates(
        collect_sorted_tuples(estimates.find_frequent_symbols(records)), exact, 0.001
    )


def test_sampling_is_deterministic_and_rates_are_within_tolerance(
    spark, any_dir, tmp_path
):
    sql = load_spec_sql("record_faults")
    records = collect_rows(run_duckdb(any_dir, sql))
    actual = collect_sorted_tuples(
        validate.sampled_rule_rates(spark, any_dir, str(tmp_path))
    )
    sampled_ids = {
        record_id
        for (record_id,) in collect_sorted_tuples(
            tmp_path / "sampled_records.parquet", "record_id"
        )
    }
    assert len(actual) == 3 and actual == collect_sorted_tuples(
        validate.sampled_rule_rates(spark, any_dir)
    )
    for rule, total, sample_size, sample_violations, percent in actual:
        violating_ids = {row["record_id"] for row in records if row[rule]}
        assert (total, sample_size, sample_violations) == (
            len(records),
            len(sampled_ids),
            len(violating_ids & sampled_ids),
        )
        assert percent == (
            pytest.approx(100 * sample_violations / sample_size)
            if sample_size
            else None
        )
        for sample_count, population_count in (
            (sample_size, total),
            (sample_violations, len(violating_ids)),
        ):
            assert (
                abs(sample_count - population_count / 10)
                <= 1.5 * math.sqrt(population_count) + 3
            )
