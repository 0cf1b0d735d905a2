import itertools
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm.mixing import (
    MixBudget,
    select_counts_for_budget,
    mix_sources,
    plan_mix,
    assign_round_robin_weights,
)
from closebell.session import create_local_df
from tests.llm.corpus import preserves_colliding_columns, with_colliding_columns
from tests.support import collect_rows

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"


def make_weights(spark, **weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def count_selected_per_source(plan: list[dict]) -> Counter:
    totals = Counter()
    for row in plan:
        totals[row["source"]] += row["size"] * row["copies"]
    return totals


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_knapsack_finds_sum_closest_to_budget(counts_by_size, data):
    sizes = np.array(list(counts_by_size))
    counts = np.array(list(counts_by_size.values()))
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    reachable_sums = [
        sizes @ choice for choice in itertools.product(*map(range, counts + 1))
    ]
    selected_counts = select_counts_for_budget(
        sizes, counts, budget, np.random.default_rng(0)
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert sizes @ selected_counts == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_meets_trillion_scale_budget_exactly_and_samples_long_documents_proportionally():
    sizes = np.arange(1, 30_001)
    counts = np.where(sizes <= 5000, 1_000_000, 1)
    budget = int(sizes @ counts) // 3
    selected_counts = select_counts_for_budget(
        sizes, counts, budget, np.random.default_rng(0)
    )
    assert sizes @ selected_counts == budget
    assert selected_counts[5000:].mean() == pytest.approx(1 / 3, abs=0.05)


@pytest.mark.usefixtures("as_if_large")
def test_redistributes_excess_budget_of_capped_sources_and_meets_targets(spark):
    rng = Random(0)
    sizes_by_source = {
        "a": [10] * 10,
        "b": [20] * 100,
        "c": [7] * 900 + list(range(1, 101)),
        "d": [5] * 10,
    }
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    doc_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]

    def collect_plan(rows: list, seed: int = 0) -> list[dict]:
        sizes_df = create_local_df(spark, rows, SIZED_DOCUMENT_SCHEMA).repartition(4)
        plan_df = plan_mix(
            sizes_df, make_weights(spark, a=8, b=1, c=1), MixBudget(1.0, 2, seed)
        )
        return sorted(collect_rows(plan_df), key=lambda row: row["doc_id"])

    baseline_plan = collect_plan(doc_rows)
    targets = {"a": 200, "b": 4000, "c": 9300, "d": 0}
    assert {row["source"]: row["target"] for row in baseline_plan} == targets
    assert count_selected_per_source(baseline_plan) == Counter(targets)
    assert {row["copies"] for row in baseline_plan if row["source"] == "c"} == {0, 1}
    assert (
        collect_plan(rng.sample(doc_rows, len(doc_rows)))
        == baseline_plan
        != collect_plan(doc_rows, seed=1)
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = [(name,) for name in (None, "b", "\uffff", "B", "😀", "b")]
    weights_df = assign_round_robin_weights(
        create_local_df(spark, sources, "source string"), [5, 2, 1]
    )
    assert dict(weights_df.collect()) == {"B": 5, "b": 2, "\uffff": 1, "😀": 5, None: 2}


def test_samples_edge_case_rows_individually_and_preserves_columns(spark):
    edge_cases = [(1, None, "one two")] * 4 + [
        (None, "a", "x\ty\x0bz"),
        (None, "a", "x y\xa0z w"),
    ]
    edge_cases += [(2, "b", None), (3, "b", " "), (4, "c", "long " * 100_000)]
    docs = with_colliding_columns(
        create_local_df(spark, edge_cases, "doc_id bigint, source string, text string")
    )
    weights_df = create_local_df(
        spark, [(None, 8), ("a", 6), ("c", 1e5)], "source string, weight double"
    )
    mixed_rows = collect_rows(mix_sources(docs, weights_df, MixBudget(1.5, 2)))
    assert Counter(row["source"] for row in mixed_rows) == {None: 6, "a": 3, "c": 1}
    assert preserves_colliding_columns(mixed_rows)
    assert mix_sources(docs.limit(0), weights_df, MixBudget(1.5, 2)).count() == 0


def test_upsamples_thousands_of_identical_rows(spark):
    docs = spark.range(5000).selectExpr(
        "1 AS doc_id", "'a' AS source", "'word' AS text"
    )
    assert (
        mix_sources(docs, make_weights(spark, a=1), MixBudget(1.7, 2)).count() == 8500
    )
