import numpy as np
import pytest

from closebell.llm.links import LinkCounter, find_cluster_roots
from closebell.session import create_local_df
from tests.support import collect_sorted_tuples


def make_collinear_group(
    spark, points: np.ndarray, copies: np.ndarray, block_places: int
):
    """Return a group of points linked at distance <= 1, its LinkCounter and a comparison accumulator."""
    rows = zip(range(len(points)), points, copies)
    nodes_df = create_local_df(spark, rows, "node bigint, value double, copies bigint")
    comparison_count = spark.sparkContext.accumulator(0)

    def make_comparator(max_distance: float):
        def compare(values, left_indices, right_indices):
            distances = np.abs(
                values.to_numpy()[left_indices, None] - values.to_numpy()[right_indices]
            )
            comparison_count.add(distances.size)
            return distances <= max_distance

        return compare

    counter = LinkCounter(
        nodes_df.drop("copies"), make_comparator(1), make_comparator(0.5), block_places
    )
    grouped_df = nodes_df.selectExpr(
        "node", "copies", "0 AS group", "array(0) AS cells", "1 AS places"
    )
    return grouped_df, counter, comparison_count


@pytest.mark.usefixtures("as_if_large")
def test_tight_group_link_counts_are_exact_without_all_pairs_comparison(spark):
    points = np.array([*np.linspace(0, 0.5, 2000), -0.75, 1.25, 9.0])
    copies = 1 + np.arange(len(points)) % 3
    grouped_df, counter, comparison_count = make_collinear_group(
        spark, points, copies, block_places=100
    )
    link_counts = collect_sorted_tuples(
        counter.count(grouped_df).groupBy("node").sum("links")
    )
    expected = (np.abs(points[:, None] - points) <= 1) @ copies - copies
    assert link_counts == list(enumerate(expected))[:-1]
    assert comparison_count.value < 5 * len(points)


def test_loose_group_components_are_exact_without_all_pairs_comparison(spark):
    loose_group = np.linspace(0, 4, 4000)
    chain = [4.9, 5.8, 6.7]
    outliers = [9.0, 9.5, 20.0]
    points = np.array([*loose_group, *chain, *outliers])
    grouped_df, counter, comparison_count = make_collinear_group(
        spark, points, np.ones(len(points), int), block_places=50
    )
    roots = collect_sorted_tuples(find_cluster_roots(counter.connect(grouped_df)))
    assert roots == [*((node, 0) for node in range(4003)), (4003, 4003), (4004, 4003)]
    assert comparison_count.value < 100 * len(points)
