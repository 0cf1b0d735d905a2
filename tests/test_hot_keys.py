"""Test operators for large, skewed data against reference results and partition size limits."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators import ordering, sizing, skew
from closebell.operators.graphs import resolve_chain_ends, connected_components
from closebell.operators.ordered_groups import (
    OrderedGroups,
    lead_value,
    group_sum,
    lag_value,
    running_max,
    running_sum,
)
from closebell.operators.quantiles import quantile, rank_values
from closebell.operators.skew import HotKeys, lookup_join
from closebell.operators.stacking import union_tables
from closebell.session import settings, create_local_df
from closebell.sources.parquet import read_table
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 3000


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(params=["0", "NULL"])
def skewed(spark, request) -> DataFrame:
    """Return a DataFrame in which half of the rows share one hot key."""
    key_expr = f"IF(id % 2 = 0, {request.param}, id % 200) AS key"
    return spark.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        "id", key_expr, "hash(id) % 50 AS value"
    )


def get_max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_detects_only_hot_key(skewed):
    assert (
        skewed.where(HotKeys.find(skewed, ["key"]).match(["key"])).count()
        == ROW_COUNT / 2
    )
    assert not HotKeys.find(skewed, ["id"])
    assert not HotKeys.find(skewed.limit(0), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join_and_reduces_skew(skewed, how):
    lookup_df = (
        skewed.where("id % 200 < 100").groupBy("key").agg(F.min("id").alias("first"))
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    joined_df = lookup_join(
        skewed, lookup_df.withColumn("key", F.expr("int(key)")), ["key"], how
    )
    assert_same_table(
        joined_df, skewed.join(renamed_df, F.expr("key <=> other"), how).drop("other")
    )
    assert get_max_partition_size(joined_df) < ROW_COUNT / 3


def test_limit_fan_in_caps_partition_count(spark):
    dfs = (spark.range(0, size, numPartitions=size) for size in (16, 10_000, 20_000))
    small_count, large_count, larger_count = (
        sizing.limit_fan_in(df).rdd.getNumPartitions() for df in dfs
    )
    assert small_count == 16 and large_count == larger_count


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, monkeypatch):
    lookup_df = spark.range(100_000).selectExpr("id % 100 AS id").distinct()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" in get_physical_plan(
            lookup_join(spark.range(100_000), lookup_df, ["id"])
        )
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 99)
        assert "Broadcast" not in get_physical_plan(
            lookup_join(spark.range(100_000), lookup_df, ["id"])
        )


def test_scans_over_split_groups_match_window_functions(skewed):
    groups = OrderedGroups.of(
        skewed.unionAll(skewed), ["key"], ["id"], drop_copies=True
    )
    scanned_groups = groups.where("id < 500 OR id > 2000").with_columns(
        so_far=running_sum("value"),
        total=group_sum("value"),
        best=running_max("value"),
        before=lag_value("value"),
        after=lead_value("value"),
    )
    ordered_window = Window.partitionBy("key").orderBy("id")
    expected_columns = {
        "so_far": F.sum("value").over(ordered_window),
        "total": F.sum("value").over(Window.partitionBy("key")),
        "best": F.max("value").over(ordered_window),
        "before": F.lag("value").over(ordered_window),
        "after": F.lead("value").over(ordered_window),
    }
    assert_same_table(
        scanned_groups.rows(),
        skewed.where("id < 500 OR id > 2000").withColumns(expected_columns),
    )
    assert (
        get_max_partition_size(groups.with_columns(so_far=running_sum("value")).rows())
        < ROW_COUNT / 3
    )


def test_quantiles_are_exact(skewed):
    probabilities = [0.0, 0.5, 0.95, 1.0]
    values_df = skewed.selectExpr(
        "key", "IF(id % 7 = 0, NULL, double(hash(id) % 900)) AS value"
    )
    ranked_groups = rank_values(values_df, ["key"], "value").groupBy("key")
    values_by_key = {}
    for key, value in collect_sorted_tuples(values_df.where("value IS NOT NULL")):
        values_by_key.setdefault(key, []).append(value)
    assert_same_rows(
        collect_sorted_tuples(
            ranked_groups.agg(
                *(quantile("value", probability) for probability in probabilities)
            )
        ),
        [
            (key, *np.quantile(values, probabilities).tolist())
            for key, values in values_by_key.items()
        ],
    )


def test_sort_distributes_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_size(ordering.sort_rows(skewed.select("key"), ["key"]))
        < ROW_COUNT / 4
    )
    assert (
        get_max_partition_size(ordering.sort_rows(skewed.coalesce(2), ["key"]))
        < ROW_COUNT / 4
    )


@pytest.mark.parametrize("top_k_rows", [10, 10_000])
def test_pagination_has_no_overlaps_or_gaps(spark, monkeypatch, top_k_rows):
    monkeypatch.setattr(ordering, "TOP_K_ROWS", top_k_rows)
    df = spark.range(50).selectExpr("IF(id < 3, NULL, id % 20) AS n")
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "4"}):
        pages = [
            collect_sorted_tuples(ordering.paginate(df, ["n"], 20, offset))
            for offset in (0, 20, 40, 60)
        ]
    sorted_values = [*sorted(i % 20 for i in range(3, 50)), None, None, None]
    assert sum(pages, []) == list(enumerate(sorted_values))


def test_resolve_chain_ends_handles_long_merging_and_cyclic_chains(spark):
    successors = {i: i + 1 for i in range(150)}
    successors |= {i: 100 for i in range(200, 300)}
    successors |= {400: 400, 500: 501, 501: 502, 502: 503, 503: 501}
    expected = []
    for start in successors:
        node, hops = start, 0
        while node in successors and hops <= len(successors):
            node, hops = successors[node], hops + 1
        expected.append(
            (start, None, None) if node in successors else (start, node, hops)
        )
    chain_ends_df = resolve_chain_ends(
        create_local_df(spark, successors.items(), "node int, successor int")
    )
    assert_same_rows(collect_sorted_tuples(chain_ends_df), expected)


def test_connected_components_spanning_multiple_batches(spark):
    rng = Random(0)
    nodes = [f"S{i}" for i in rng.sample(range(400), 400)]
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += zip(ring, ring[1:] + ring[:1])
    edges_df = create_local_df(
        spark, rng.sample(edges, len(edges)), "a string, b string"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_same_rows(collect_sorted_tuples(connected_components(edges_df)), expected)
    assert_same_rows(
        collect_sorted_tuples(connected_components(edges_df.coalesce(1))), expected
    )
