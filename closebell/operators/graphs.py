"""Graph algorithms over symbol links, with an iteration count logarithmic in the chain length.

Each iteration is materialised to shared scratch storage, so query plans stay small and losing an
executor costs at most one iteration. Each result is deleted once the next one is written.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.skew import lookup_join
from closebell.sources.parquet import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Follow ``node`` -> ``successor`` edges, one per node, to the terminal node of each chain.

    Returns each ``node`` with its ``chain_end`` and the number of ``hops`` to it. Both are null
    for a node that is in a cycle or leads into one.
    """
    paths = edges.selectExpr(
        "node", "successor AS reached", "1L AS hops", "false AS ended"
    )
    active_count = None
    while True:
        extended, metrics = materialize_with_metrics(
            _double_paths(_double_paths(paths)), walking="count_if(NOT ended)"
        )
        if active_count is not None:
            release_materialized(paths)
        paths = extended
        prev_active_count = active_count
        active_count = metrics["walking"]
        # Each iteration resolves at least the shortest active path that terminates, so an
        # unchanged count means all remaining paths lead into cycles.
        if active_count in (0, prev_active_count):
            return paths.selectExpr(
                "node",
                "IF(ended, reached, NULL) AS chain_end",
                "IF(ended, hops, NULL) AS hops",
            )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with the path that starts at its last node (pointer jumping)."""
    next_paths = paths.selectExpr(
        "node AS reached", "struct(reached, hops, ended) AS onward"
    )
    return lookup_join(paths, next_paths, ["reached"], "left").selectExpr(
        "node",
        "coalesce(onward.reached, reached) AS reached",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.ended, true) AS ended",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``a`` - ``b`` edges to ``root``, the smallest node in its component.

    Each batch of edges is first collapsed locally. Components that span batches are then merged by
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Throughout, an edge points from a ``node`` to a smaller ``root``.
    """
    edges = materialize(
        _collapse_batches(edges.selectExpr("a AS node", "b AS root")).distinct()
    )
    while not _is_star_forest(edges):
        prev_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        release_materialized(prev_edges, large_star_edges)
    return edges.unionByName(edges.selectExpr("root AS node", "root").distinct())


def _collapse_batches(edges: DataFrame) -> DataFrame:
    """Collapse each Arrow batch of edges into one star per connected component."""

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, nodes = pd.factorize(batch.to_numpy().ravel(), sort=True)
            roots = np.arange(len(nodes))
            while (roots[codes[0::2]] != roots[codes[1::2]]).any():
                endpoint_roots = roots[codes].reshape(-1, 2)
                np.minimum.at(
                    roots, endpoint_roots.max(axis=1), endpoint_roots.min(axis=1)
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            yield pd.DataFrame({"node": nodes, "root": nodes[roots]})

    # Sort so that a retried task gets the same batches and produces the same stars.
    sorted_edges = edges.sortWithinPartitions("root", "node")
    return sorted_edges.mapInPandas(collapse, edges.schema).where("node != root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (end, points)")
        .groupBy("end")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its target node and that node's neighbours."""
    min_neighbours = edges.groupBy(F.expr("node AS parent")).agg(
        F.expr("min(root) AS least")
    )
    joined = lookup_join(
        edges.selectExpr("node", "root AS parent"), min_neighbours, ["parent"], "left"
    )
    return joined.selectExpr("node", "coalesce(least, parent) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(root) AS least"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()
