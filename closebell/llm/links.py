"""Count near-duplicate links and build clusters without materializing a row per pair.

Exact duplicates collapse into one *node*, identified by their minimum id. Candidate generation
assigns nodes to *groups* of likely duplicates, which are hash-partitioned into *blocks* of bounded
size. A *tile* is a pair of blocks compared in one task. Each node pair belongs to exactly one tile,
so a tile can aggregate its link counts and emit only a spanning forest of its links.

The *core* of a large group is the set of nodes within half the distance threshold of its pivot, the
node with the minimum id. By the triangle inequality all core nodes are linked, so their links are
counted without pairwise comparison. When only clusters are needed, the core is the largest
component connected through one block of the group.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import find_component_roots
from closebell.llm.frames import prepare_join_side
from closebell.operators.graphs import connected_components
from closebell.operators.sizing import get_shuffle_partitions
from closebell.operators.skew import lookup_join
from closebell.operators.stacking import union_tables
from closebell.sources.parquet import materialize, materialize_with_metrics

# Takes an array of values and two slices of it. Returns the adjacency matrix between the slices.
Comparison = Callable[[pa.Array, slice, slice], np.ndarray]

_BLOCK_NUMBER = "pmod(xxhash64(node), blocks)"
_OWN_BLOCK_KEY = f"xxhash64(group, {_BLOCK_NUMBER})"
_ALL_BLOCK_KEYS = "transform(sequence(0, blocks - 1), n -> xxhash64(group, n))"


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Materialize one row per non-null ``digest``, with its ``node`` id and ``copies`` count."""
    other_cols = (
        F.first(name).alias(name) for name in df.columns if name not in ("id", "digest")
    )
    grouped = df.where("digest IS NOT NULL").groupBy("digest")
    return materialize(
        grouped.agg(
            F.min("id").alias("node"), F.count("*").alias("copies"), *other_cols
        )
    )


@dataclass(frozen=True)
class LinkCounter:
    """Computes exact link counts for candidates, looking up each ``value`` by ``node``.

    ``linked`` must test a distance metric against a threshold, and ``half_as_far`` against at most
    half that threshold.
    """

    values: DataFrame
    linked: Comparison
    half_as_far: Comparison
    block_places: int

    def count(self, nodes: DataFrame) -> DataFrame:
        """Return partial ``links`` counts per ``node``, each with a ``root`` those links reach.

        Each input node has ``copies``, a ``group``, ``places`` (the block capacity it uses) and
        ``cells``. It is compared with every group that has a node in one of its cells.
        """
        return self._links(nodes, self._tight_cores)

    def connect(self, nodes: DataFrame) -> DataFrame:
        """Like ``count``, but return only enough links to produce the same clusters."""
        return self._links(nodes, self._connected_cores)

    def join_classes(self, roots: DataFrame, members: DataFrame) -> DataFrame:
        """Merge the clusters in ``roots`` using all links between ``members`` of the same ``cell``.

        A ``node`` may be in many cells. Nodes in a cell's largest cluster are not compared with
        each other, so a cell that is almost entirely one cluster takes linear time.
        """
        members = members.join(roots, "node", "left")
        members = materialize(
            members.selectExpr("cell", "node", "ifnull(root, node) AS root")
        )
        cluster_sizes = members.groupBy("cell", "root").count()
        cells = cluster_sizes.groupBy("cell").agg(
            F.expr("max_by(root, struct(count, root)) AS core"),
            F.expr(f"ceil(max(count) / {self.block_places}) AS inside"),
            F.expr(f"ceil((sum(count) - max(count)) / {self.block_places}) AS outside"),
        )
        # Negative block numbers are reserved for the largest cluster.
        block_expr = "IF(root = core, -1 - pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
        partners_expr = "sequence(IF(root = core, 0, -inside), outside - 1)"
        assignments = prepare_join_side(
            lookup_join(members, cells.where("outside > 0"), ["cell"])
        )
        tile_inputs = self.values.join(assignments, "node").selectExpr(
            "root AS node",
            "1L AS copies",
            "value",
            f"xxhash64(cell, {block_expr}) AS block",
            f"transform({partners_expr}, n -> xxhash64(cell, n)) AS partners",
        )
        new_edges = (
            _compare_tiles(tile_inputs, self.linked)
            .where("node != root")
            .select("node", "root")
        )
        new_edges, metrics = materialize_with_metrics(new_edges, count="count(*)")
        return (
            materialize(find_cluster_roots(union_tables([roots, new_edges])))
            if metrics["count"]
            else roots
        )

    def _links(
        self, nodes: DataFrame, find_cores: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute links within the cores of large groups and between all other candidate pairs."""
        large_groups, metrics = materialize_with_metrics(
            self._crowded(nodes, ["group"]), count="count(*)"
        )
        cores = (
            find_cores(lookup_join(nodes, large_groups, ["group"]))
            if metrics["count"]
            else None
        )
        if cores is None:
            nodes = nodes.withColumn("core", F.lit(False))
        else:
            core_flags = cores.selectExpr("node", "true AS core")
            nodes = materialize(
                nodes.join(core_flags, "node", "left").fillna({"core": False})
            )
        part_keys = ["group", "core"]
        nodes = lookup_join(
            nodes, self._crowded(nodes, part_keys), part_keys, "left"
        ).fillna(1, "blocks")
        nodes = nodes.withColumn("part", F.struct(*part_keys, "blocks"))
        assignments = _with_candidate_parts(nodes).selectExpr(
            "node",
            "copies",
            "xxhash64(part, pmod(xxhash64(node), part.blocks)) AS block",
            """flatten(transform(
                filter(met, other -> NOT (other = part AND part.core)),
                other -> transform(sequence(0, other.blocks - 1), n -> xxhash64(other, n))
            )) AS partners""",
        )
        tile_links = self._compare(assignments, self.linked)
        return materialize(
            tile_links if cores is None else union_tables([tile_links, cores])
        )

    def _crowded(self, nodes: DataFrame, keys: list[str]) -> DataFrame:
        num_blocks = F.ceil(F.sum("places") / self.block_places).alias("blocks")
        return (
            nodes.groupBy(keys)
            .agg(num_blocks, F.min("node").alias("pivot"))
            .where("blocks > 1")
        )

    def _tight_cores(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes near their group's ``pivot``, with their link counts within the core."""
        assignments = nodes.selectExpr(
            "node",
            "copies",
            f"IF(node = pivot, xxhash64(group), {_OWN_BLOCK_KEY}) AS block",
            f"IF(node = pivot, {_ALL_BLOCK_KEYS}, array(xxhash64(group))) AS partners",
        )
        members = materialize(
            self._compare(assignments, self.half_as_far).drop("links").distinct()
        )
        core_sizes = members.groupBy("root").agg(F.sum("copies").alias("size"))
        members_with_size = lookup_join(members, core_sizes, ["root"])
        return members_with_size.selectExpr(
            "node", "copies", "size - copies AS links", "root"
        )

    def _connected_cores(self, nodes: DataFrame) -> DataFrame:
        """Return each group's largest component, using only links that involve its first block."""
        assignments = nodes.selectExpr(
            "node",
            "copies",
            f"{_OWN_BLOCK_KEY} AS block",
            f"IF({_BLOCK_NUMBER} = 0, {_ALL_BLOCK_KEYS}, array(xxhash64(group, 0L))) AS partners",
        )
        roots = find_cluster_roots(self._compare(assignments, self.linked))
        members = materialize(roots.join(nodes.select("node", "group"), "node"))
        cluster_sizes = members.groupBy("group", "root").count()
        largest = cluster_sizes.groupBy("group").agg(
            F.expr("max_by(root, struct(count, root)) AS root")
        )
        return lookup_join(members, largest, ["group", "root"]).drop("group")

    def _compare(self, assignments: DataFrame, compare_fn: Comparison) -> DataFrame:
        assignments = prepare_join_side(
            assignments.where("size(partners) > 0"), "sum(size(partners))"
        )
        return _compare_tiles(self.values.join(assignments, "node"), compare_fn)


def _with_candidate_parts(nodes: DataFrame) -> DataFrame:
    members = nodes.selectExpr("node", "copies", "part", "explode(cells) AS cell")
    cell_parts = members.groupBy("cell").agg(
        F.expr("sort_array(collect_set(part)) AS met")
    )
    return (
        lookup_join(members, cell_parts.where("size(met) > 1"), ["cell"], "left")
        .groupBy("node", "copies", "part")
        .agg(F.expr("array_union(array(part), flatten(collect_set(met))) AS met"))
    )


def _compare_tiles(nodes: DataFrame, compare_fn: Comparison) -> DataFrame:
    """Compare nodes by ``value`` in each tile formed by a ``block`` and one of its ``partners``.

    Returns one row per tile and linked ``node``. ``links`` is the link count, weighted by each
    neighbor's ``copies``, and ``root`` is the minimum node id reachable within the tile.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        blocks, ids, copies = (
            tile[name].to_numpy() for name in ("block", "node", "copies")
        )
        left = slice(0, int((blocks == blocks[0]).sum()))
        within_block = tile["low"][0] == tile["high"][0]
        right = left if within_block else slice(left.stop, len(ids))
        adjacency = compare_fn(tile["value"].combine_chunks(), left, right)
        src, dst = np.nonzero(np.triu(adjacency, 1) if within_block else adjacency)
        dst = dst + right.start
        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = find_component_roots(len(ids), src, dst)
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        result = {
            "node": ids,
            "copies": copies,
            "links": link_counts,
            "root": min_ids[roots],
        }
        return pa.table(result).filter(link_counts > 0)

    exploded = nodes.selectExpr(
        "node", "copies", "value", "block", "explode(partners) AS partner"
    )
    exploded = exploded.selectExpr(
        "*", "least(block, partner) low", "greatest(block, partner) high"
    )
    # Tiles are expensive relative to their size in bytes, so AQE must not coalesce the partitions.
    tiles = exploded.drop("partner").repartition(
        get_shuffle_partitions(exploded), "low", "high"
    )
    schema = "node bigint, copies bigint, links bigint, root bigint"
    return tiles.groupBy("low", "high").applyInArrow(compare_tile, schema)


def find_cluster_roots(tile_links: DataFrame) -> DataFrame:
    """Merge per-tile components and return the cluster ``root`` of every linked ``node``."""
    return connected_components(
        tile_links.where("node != root").selectExpr("node a", "root b")
    )


def assign_clusters(
    df: DataFrame, nodes: DataFrame, tile_links: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return each row's ``id``, link count (``n_links``) and cluster's minimum id (``root``).

    ``df`` must have ``id`` and ``digest``, and ``roots`` maps each linked node to its root. Rows
    with a null digest have no links.
    """
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_digests = (
        nodes.select("digest", "node", "copies")
        .join(link_counts.join(roots, "node"), "node", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .selectExpr(
            "digest", "copies - 1 + ifnull(links, 0) n_links", "ifnull(root, node) root"
        )
    )
    return lookup_join(
        df.select("id", "digest"), linked_digests, ["digest"], "left"
    ).selectExpr("id", "ifnull(n_links, 0) AS n_links", "ifnull(root, id) AS root")
