"""Executor-side chosen-path search for buckets that fit in a single task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from closebell.llm.arrays import (
    find_component_roots,
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
)
from closebell.llm.batches import slice_by_size
from closebell.llm.shingles import NUM_MINHASHES, SKETCH_BITS

CELL_SCHEMA = "cell bigint, anchor bigint, node bigint"

# Splitting stops helping once a bucket's sampled similarity reaches this fraction of the threshold.
DENSE_SIMILARITY_THRESHOLD = 0.9

_MAX_PAIRS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class BucketSearch:
    """Find cells (candidate groups) within buckets, each sorted by node."""

    threshold: float
    bucket_limit: int
    min_equal_tokens: int

    def recurse(self, bucket: pa.Table) -> pa.Table:
        """Split a bucket until every sub-bucket is small or dense.

        Returns the cells, followed by a metadata row holding only the maximum ``depth`` reached.
        """
        bucket = bucket.sort_by("node").combine_chunks().to_batches()[0]
        sets = bucket.select(["node", "sketch"]).to_struct_array()
        tokens = bucket["tokens"].flatten().to_numpy().reshape(-1, NUM_MINHASHES)
        rng = np.random.default_rng(abs(bucket["path"][0].as_py()))
        sub_buckets = [np.arange(len(sets))]
        depth = 0
        cells = []
        while True:
            small_buckets, buckets_to_split = [], []
            for indices in sub_buckets:
                if len(indices) <= self.bucket_limit:
                    small_buckets.append(indices)
                elif (
                    _mean_adjacent_similarity(tokens[rng.permutation(indices)])
                    >= DENSE_SIMILARITY_THRESHOLD * self.threshold
                ):
                    cells.append(
                        _build_cell_batch(sets.take(indices), np.zeros_like(indices))
                    )
                else:
                    buckets_to_split.append(indices)
            if small_buckets:
                bucket_sizes = np.array([len(indices) for indices in small_buckets])
                cells += self.brute_force(
                    sets.take(np.concatenate(small_buckets)), bucket_sizes
                )
            if not buckets_to_split:
                tables = [*map(pa.table, cells), _build_depth_row(depth)]
                return pa.concat_tables(tables, promote_options="default")
            sub_buckets = [
                child
                for indices in buckets_to_split
                for child in self._children(indices, tokens, rng)
            ]
            depth += 1

    def brute_force(
        self, sets: pa.StructArray, bucket_sizes: np.ndarray
    ) -> list[pa.RecordBatch]:
        """Compare sketches pairwise within consecutive buckets; connected components form cells."""
        offsets = lengths_to_offsets(bucket_sizes)
        cells = []
        for bucket_slice in slice_by_size(
            bucket_sizes * bucket_sizes // 2, _MAX_PAIRS_PER_BATCH
        ):
            members = sets[offsets[bucket_slice.start] : offsets[bucket_slice.stop]]
            pairs = self._close_pairs(
                members.field("sketch"), bucket_sizes[bucket_slice]
            )
            cells.append(
                _build_cell_batch(members, find_component_roots(len(members), *pairs))
            )
        return cells

    def _children(
        self, indices: np.ndarray, tokens: np.ndarray, rng: np.random.Generator
    ) -> list[np.ndarray]:
        children = []
        for position in rng.integers(
            NUM_MINHASHES, size=int(1 / self.threshold + rng.random())
        ):
            sorted_indices = indices[
                np.argsort(tokens[indices, position], kind="stable")
            ]
            offsets = np.append(
                np.flatnonzero(run_start_mask(tokens[sorted_indices, position])),
                len(indices),
            )
            collision_groups = np.flatnonzero(np.diff(offsets) > 1)
            children += [
                sorted_indices[offsets[group] : offsets[group + 1]]
                for group in collision_groups
            ]
        return children

    def _close_pairs(self, sketches: pa.Array, bucket_sizes: np.ndarray) -> np.ndarray:
        bit_planes = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64)
        bit_planes = bit_planes.reshape(-1, SKETCH_BITS).T.copy()
        bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        left = np.arange(len(sketches))
        pairs = []
        for offset in range(1, bucket_sizes.max()):
            left = left[left + offset < bucket_end[left]]
            mismatch_bits = np.bitwise_or.reduce(
                bit_planes.take(left, 1) ^ bit_planes.take(left + offset, 1)
            )
            matched = left[np.bitwise_count(~mismatch_bits) >= self.min_equal_tokens]
            pairs.append([matched, matched + offset])
        return np.concatenate(pairs, axis=1)


def _mean_adjacent_similarity(tokens: np.ndarray) -> float:
    """Return the mean MinHash similarity between adjacent rows."""
    return (tokens[1:] == tokens[:-1]).mean()


def _build_cell_batch(sets: pa.StructArray, roots: np.ndarray) -> pa.RecordBatch:
    # A cell ID is a hash of its members, so finding the same cell in several runs adds no work.
    nodes = sets.field("node").to_numpy()
    cell_ids = np.zeros(len(sets), np.uint64)
    np.add.at(cell_ids, roots, splitmix64(nodes))
    cells = {
        "cell": cell_ids[roots].view(np.int64),
        "anchor": nodes[roots],
        "node": nodes,
    }
    return pa.record_batch(cells).filter(np.bincount(roots)[roots] > 1)


def _build_depth_row(depth: int) -> pa.Table:
    null_columns = dict.fromkeys(["cell", "anchor", "node"], pa.nulls(1, pa.int64()))
    return pa.table(null_columns | {"depth": [depth]})
