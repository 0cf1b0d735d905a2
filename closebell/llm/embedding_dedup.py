"""Detect near-duplicate embeddings by sorting on random-projection LSH keys.

Each pass builds a key from the signs of 63 random projections, sorts by it, and compares vectors in
a sliding window (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).
Verified pairs from all passes are merged into connected components. A window cannot cover every
link in a cluster larger than itself, so the links within each component are then counted exactly.

The number of passes is chosen so that a similar pair is likely to share a key prefix in at least
one. When many vectors point in a similar direction, their prefix bucket exceeds the window and all
of its pairs are compared in tiles. Recall is therefore independent of the data distribution, but
runtime is quadratic in the size of such a bucket unless the windows have already connected it.

Only keys and compact sketches are sorted. A full vector is shuffled to a window only if its sketch
is close to another sketch in that window.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from closebell.llm.arrays import find_component_roots, distinct
from closebell.llm.batches import slice_by_size
from closebell.llm.frames import prepare_join_side, deduplicate_by_id
from closebell.llm.links import (
    Comparison,
    LinkCounter,
    assign_clusters,
    deduplicate_by_digest,
)
from closebell.operators.graphs import connected_components
from closebell.operators.ordering import with_row_index
from closebell.operators.skew import lookup_join
from closebell.sources.parquet import materialize, materialize_with_metrics

BLOCK_VECTORS = 512

_KEY_BITS = 63
_ROUNDING_TOLERANCE = 1e-12
_MAX_ELEMENTS_PER_BATCH = 1 << 20

# Number of extra keys in a sketch, and the share of the false-negative budget its filter may use.
_SKETCH_KEYS = 2
_SKETCH_FALSE_NEGATIVE_RATE = 0.01

_IS_VALID_VECTOR = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    window: int = 64,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Link ``embedding`` values with the same ``label`` and cosine similarity >= ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (number of directly linked vectors),
    ``component_id`` (minimum id in the connected component) and ``kept`` (whether the row has that
    id). Similarities are computed in double precision. The number of passes scales with the largest
    label group, so an isolated pair at the threshold is found with probability at least ``recall``,
    regardless of how many other vectors are nearby.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if it contains
    a null or non-finite element. Vectors of different dimensions are never linked. Duplicate ids
    are resolved to the minimum embedding, and rows with a null id are dropped. Empty input produces
    empty output, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 1 <= window <= block_vectors):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1), and a window fit a block"
        )
    df = vectors.selectExpr("bigint(vec_id) AS id", "label", "embedding")
    digest_expr = f"IF({_IS_VALID_VECTOR}, unhex(sha2(to_json(struct(label, embedding)), 256)), NULL)"
    df = deduplicate_by_id(df, "id", "embedding").selectExpr(
        "id",
        f"{digest_expr} AS digest",
        "label",
        "size(embedding) AS width",
        "embedding AS value",
    )
    nodes = deduplicate_by_digest(df)
    max_label_count = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    num_passes = compute_num_passes(max_label_count, threshold, recall, window)
    matcher = _SlidingWindowMatcher(
        window, threshold, _max_hamming_distance(threshold, recall)
    )
    keyed_df = _with_lsh_keys(nodes, num_passes, seed)
    blocks = _assign_sorted_blocks(keyed_df, window, block_vectors)
    roots = materialize(
        connected_components(_find_verified_links(blocks, nodes, matcher))
    )

    def make_comparison(min_similarity: float) -> Comparison:
        return (
            lambda tile, *slices: _cosine_similarities(_to_scaled_matrix(tile), *slices)
            >= min_similarity
        )

    comparisons = make_comparison(threshold), make_comparison(
        math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    counter = LinkCounter(nodes.select("node", "value"), *comparisons, block_vectors)
    roots = _merge_oversized_buckets(
        keyed_df, roots, counter, _compute_prefix_bits(max_label_count, window), window
    )
    members = roots.join(nodes.select("node", "copies"), "node").selectExpr(
        "node", "copies", "root AS group", "array(root) AS cells", "1 AS places"
    )
    link_counts = counter.count(materialize(members))
    return assign_clusters(df, nodes, link_counts, roots).selectExpr(
        "id AS vec_id", "n_links", "root AS component_id", "id = root AS kept"
    )


def compute_num_passes(
    num_vectors: int, threshold: float, recall: float, window: int
) -> int:
    """Return the passes needed to reach ``recall``. A pair collides if its key prefixes match."""
    if num_vectors <= window + 1 or threshold == 1:
        return 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _compute_prefix_bits(
        num_vectors, window
    )
    return math.ceil(
        math.log((1 - _SKETCH_FALSE_NEGATIVE_RATE) * (1 - recall))
        / math.log1p(-collision_prob)
    )


def _compute_prefix_bits(num_vectors: int, window: int) -> int:
    """Return the prefix length that limits buckets to half a window for uniformly spread data."""
    return math.ceil(math.log2(max(num_vectors / window, 1))) + 1


def _max_hamming_distance(threshold: float, recall: float) -> int:
    """Return the sketch distance cutoff. Each bit differs with probability angle / pi."""
    num_bits = _SKETCH_KEYS * _KEY_BITS
    flip_prob = math.acos(threshold) / math.pi
    pmf = [
        math.comb(num_bits, n) * flip_prob**n * (1 - flip_prob) ** (num_bits - n)
        for n in range(num_bits)
    ]
    return int(
        np.searchsorted(np.cumsum(pmf), 1 - _SKETCH_FALSE_NEGATIVE_RATE * (1 - recall))
    )


def _with_lsh_keys(nodes: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Return one row per node and ``pass``, with its LSH sort ``key`` and ``sketch``."""
    num_keys = _SKETCH_KEYS + num_passes

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, dim in _split_by_dimension(batches):
            matrix, bit_values = _to_scaled_matrix(batch["value"]), 1 << np.arange(
                _KEY_BITS
            )
            projections = np.random.default_rng(seed).normal(
                size=(num_keys, dim, _KEY_BITS)
            )
            keys = np.column_stack(
                [(matrix @ projection > 0) @ bit_values for projection in projections]
            )
            key_lists = pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * num_keys, keys.ravel()
            )
            yield batch.drop_columns("value").append_column("keys", key_lists)

    node_cols = ("node", "label", "width")
    schema = nodes.select(*node_cols).schema.add("keys", ArrayType(LongType()))
    return materialize(
        nodes.select(*node_cols, "value").mapInArrow(compute_keys, schema)
    ).selectExpr(
        *node_cols,
        f"slice(keys, 1, {_SKETCH_KEYS}) AS sketch",
        f"posexplode(slice(keys, {_SKETCH_KEYS + 1}, {num_passes})) AS (pass, key)",
    )


def _split_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int]]:
    for batch in batches:
        dims = batch["width"].to_numpy()
        for row_slice in slice_by_size(dims, _MAX_ELEMENTS_PER_BATCH):
            for dim in distinct(dims[row_slice]):
                yield batch[row_slice].filter(dims[row_slice] == dim), dim


def _assign_sorted_blocks(
    keyed_df: DataFrame, window: int, block_vectors: int
) -> DataFrame:
    """Split each sorted pass into blocks overlapping by one window, regardless of key ties."""
    last_block, first_block = (
        f"greatest(row_index - {offset}, 0) DIV {block_vectors}"
        for offset in (0, window)
    )
    indexed_df = with_row_index(keyed_df, ["pass", "label", "width", "key", "node"])
    return indexed_df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS cut"
    ).selectExpr(
        "struct(pass, label, width, cut) AS stretch", "row_index", "node", "sketch"
    )


@dataclass(frozen=True)
class _SlidingWindowMatcher:
    """Compares each vector in a sorted block with the next ``size`` vectors."""

    size: int
    threshold: float
    max_different_bits: int

    def suspects(self, block: pa.Table) -> pa.Table:
        block = block.sort_by("row_index")
        sketches = (
            block["sketch"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _SKETCH_KEYS)
            .T
        )
        is_candidate = np.zeros(len(block), bool)
        for offset in range(1, min(self.size + 1, len(block))):
            is_close = (
                sum(np.bitwise_count(sketches[:, offset:] ^ sketches[:, :-offset]))
                <= self.max_different_bits
            )
            is_candidate[offset:] |= is_close
            is_candidate[:-offset] |= is_close
        return block.drop_columns("sketch").filter(is_candidate)

    def links(self, candidates: pa.Table) -> pa.Table:
        """Return a spanning forest of the pairs that meet the similarity threshold."""
        candidates = candidates.sort_by("row_index")
        ids = candidates["node"]
        positions = candidates["row_index"].to_numpy()
        similarities = _cosine_similarities(
            _to_scaled_matrix(candidates["value"].combine_chunks()),
            slice(None),
            slice(None),
        )
        is_linked = (similarities >= self.threshold) & (
            positions - positions[:, None] <= self.size
        )
        roots = find_component_roots(len(ids), *np.nonzero(np.triu(is_linked, 1)))
        return pa.table({"a": ids, "b": ids.take(roots)}).filter(
            roots != np.arange(len(ids))
        )


def _find_verified_links(
    blocks: DataFrame, nodes: DataFrame, matcher: _SlidingWindowMatcher
) -> DataFrame:
    schema = blocks.drop("sketch").schema
    candidates = blocks.groupBy("stretch").applyInArrow(
        lambda block: matcher.suspects(block), schema
    )
    assignments = candidates.groupBy("node").agg(
        F.expr("collect_list(struct(stretch, row_index)) seats")
    )
    candidate_vectors = nodes.join(
        prepare_join_side(assignments, "sum(size(seats))"), "node"
    )
    by_block = candidate_vectors.selectExpr("node", "value", "inline(seats)").groupBy(
        "stretch"
    )
    return by_block.applyInArrow(
        lambda block: matcher.links(block), "a bigint, b bigint"
    )


def _merge_oversized_buckets(
    keyed_df: DataFrame,
    roots: DataFrame,
    counter: LinkCounter,
    prefix_bits: int,
    window: int,
) -> DataFrame:
    """Merge components linked within a key-prefix bucket that is too large for one window."""
    prefix_expr = f"shiftright(key, {_KEY_BITS - prefix_bits})"
    members = keyed_df.selectExpr(
        "node", f"xxhash64(pass, label, width, {prefix_expr}) AS cell"
    )
    oversized_buckets = (
        members.groupBy("cell").count().where(f"count > {window + 1}").select("cell")
    )
    oversized_buckets, metrics = materialize_with_metrics(
        oversized_buckets, runs="count(*)"
    )
    if not metrics["runs"]:
        return roots
    return counter.join_classes(
        roots, lookup_join(members, oversized_buckets, ["cell"])
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares stay finite."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(
    matrix: np.ndarray, left_slice: slice, right_slice: slice
) -> np.ndarray:
    left = matrix[left_slice]
    right = matrix[right_slice]
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )
