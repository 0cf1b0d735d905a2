from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebell.llm.frames import pack_rows
from closebell.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from closebell.session import settings
from tests.llm.corpus import (
    make_documents,
    preserves_colliding_columns,
    uses_python_worker,
    with_colliding_columns,
    make_documents_with_ids,
)
from tests.support import get_physical_plan, collect_rows, collect_sorted_tuples


def get_shard_moves(
    spark, old_weights: dict, new_weights: dict
) -> list[tuple[int, int]]:
    shards = spark.range(20_000).select(
        *(shard_for_key(F.col("id"), weights) for weights in (old_weights, new_weights))
    )
    return [(old, new) for old, new in shards.collect() if old != new]


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_counts = (
        spark.range(10**6)
        .groupBy(shard_for_key(F.col("id"), {3: 1, 7: 2.5, 9: 6.5}))
        .count()
    )
    assert dict(shard_counts.collect()) == pytest.approx(
        {3: 100_000, 7: 250_000, 9: 650_000}, rel=0.01
    )


def test_adding_shard_moves_only_its_share_of_records(spark):
    moves = get_shard_moves(spark, uniform_shard_weights(9), uniform_shard_weights(10))
    assert {new for _, new in moves} == {9} and len(moves) == pytest.approx(
        2000, rel=0.1
    )


def test_removing_or_downweighting_shard_moves_only_its_records(spark):
    assert {
        old for old, _ in get_shard_moves(spark, uniform_shard_weights(3), {0: 1, 2: 1})
    } == {1}
    assert {
        old
        for old, _ in get_shard_moves(
            spark, uniform_shard_weights(3), {0: 1, 1: 0.5, 2: 1}
        )
    } == {1}


def test_slots_are_contiguous_and_independent_of_partitioning_and_key_type(spark):
    records = spark.range(3000).toDF("doc_id")
    sharded_df = assign_shards(records, uniform_shard_weights(7))
    assert_contiguous_slots(collect_sorted_tuples(sharded_df, "shard", "slot"))
    assert not uses_python_worker(get_physical_plan(sharded_df))
    with settings(spark, {"spark.sql.shuffle.partitions": "31"}):
        int_key_df = records.selectExpr("int(doc_id) AS doc_id").repartition(5)
        assert collect_sorted_tuples(
            assign_shards(int_key_df, uniform_shard_weights(7))
        ) == collect_sorted_tuples(sharded_df)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_slots_are_assigned_across_multiple_tasks(spark):
    records = spark.range(0, 3000, 1, 12).selectExpr("IF(id % 3 = 0, -1, id) AS doc_id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = pack_rows(
            assign_shards(records, uniform_shard_weights(4)),
            task=F.spark_partition_id(),
        )
        rows = collect_rows(sharded_df.select("row.*", "task"))
    assert_contiguous_slots(sorted((row["shard"], row["slot"]) for row in rows))
    hot_key_rows = [row for row in rows if row["doc_id"] == -1]
    assert (
        len({row["shard"] for row in hot_key_rows}) == 1
        and len({row["task"] for row in hot_key_rows}) > 3
    )


def test_edge_case_rows_get_slots_and_preserve_columns(spark):
    edge_cases = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "long " * 200_000)]
    rows = collect_rows(
        assign_shards(
            with_colliding_columns(make_documents_with_ids(spark, edge_cases), "shard"),
            uniform_shard_weights(3),
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(edge_cases)
    assert len(
        {(row["doc_id"], row["shard"]) for row in rows}
    ) == 3 and preserves_colliding_columns(rows)
    assert_contiguous_slots(sorted((row["shard"], row["slot"]) for row in rows))
    assert (
        assign_shards(make_documents(spark, []), uniform_shard_weights(3)).count() == 0
    )


def test_moved_records_match_diff_between_layouts(spark):
    input_rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        *((n, "text") for n in range(2, 200)),
    ]
    records = make_documents_with_ids(spark, input_rows)
    layouts = (uniform_shard_weights(3), {0: 1, 2: 3, 5: 1})
    old_rows, new_rows = (
        collect_sorted_tuples(assign_shards(records, weights), "doc_id", "shard")
        for weights in layouts
    )
    expected = [(*old, new[1]) for old, new in zip(old_rows, new_rows) if old != new]
    moved_df = find_moved_records(
        with_colliding_columns(records, "to_shard", "move"), *layouts
    )
    assert (
        collect_sorted_tuples(moved_df, "doc_id", "from_shard", "to_shard") == expected
    )
    assert preserves_colliding_columns(collect_rows(moved_df))
    assert find_moved_records(records.limit(0), *layouts).count() == 0


def test_output_is_partitioned_by_shard_and_sorted_by_slot(spark, tmp_path):
    records = make_documents(spark, [None, "", *map(str, range(500))])
    path = tmp_path / "shards"
    written_df = write_shards(records, uniform_shard_weights(3), str(path))
    columns = ("doc_id", "text", "shard", "slot")
    expected_df = assign_shards(records, uniform_shard_weights(3))
    assert collect_sorted_tuples(written_df, *columns) == collect_sorted_tuples(
        expected_df, *columns
    )
    assert sorted(shard_dir.name for shard_dir in path.glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    for file in path.glob("*/*.parquet"):
        slots = [row["slot"] for row in collect_rows(file)]
        assert slots == sorted(slots)
    assert (
        write_shards(records.limit(0), uniform_shard_weights(3), str(path)).count() == 0
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), weights)
