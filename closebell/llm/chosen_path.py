"""Chosen-path set similarity search.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each bucket is
split on the MinHash tokens at an average of ``1 / threshold`` sampled positions. A pair at the
threshold is thus expected to collide in one sub-bucket, while less similar pairs quickly separate.
While buckets are too large for a single task, each recursion level is a Spark job over all of them.

The result is a table of *cells*: candidate groups of sets to be checked for similar pairs.
"""

import itertools
import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.bucket_search import (
    CELL_SCHEMA,
    DENSE_SIMILARITY_THRESHOLD,
    BucketSearch,
)
from closebell.llm.shingles import NUM_MINHASHES
from closebell.operators.skew import lookup_join
from closebell.operators.stacking import union_tables
from closebell.sources.parquet import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Recursion depth assumed when planning the first runs, before the actual depth is known.
_EXPECTED_DEPTH = 3

# Fraction of the false negative budget allocated to sketch comparison.
_SKETCH_FALSE_NEGATIVE_RATE = 0.01


@dataclass(frozen=True)
class ChosenPathSearch:
    """Find each pair with similarity ``threshold`` with probability at least ``recall``.

    Recall is higher for more similar pairs. Buckets of at most ``bucket_limit`` sets are searched
    by brute force instead of being split, and those of at most ``task_limit`` run in a single task.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 512
    task_limit: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        if not 1 <= self.bucket_limit <= self.task_limit:
            raise ValueError("bucket_limit must be between 1 and task_limit")
        if not self._min_equal_tokens():
            raise ValueError(
                f"{NUM_MINHASHES} samples cannot reach this recall at so low a threshold"
            )

    def cells(self, sets_df: DataFrame) -> DataFrame:
        """Return cell memberships: the ``cell``, its smallest node (``anchor``) and the ``node``.

        ``sets_df`` needs ``node``, ``tokens`` and ``sketch`` columns. Deeper recursion misses more
        pairs, so runs are added until the target recall is met at the depths actually reached.
        """
        sets_df = sets_df.select("node", "tokens", "sketch")
        cell_dfs, depths = [], []
        while not self._suffice(depths):
            planned_depth = max(depths, default=_EXPECTED_DEPTH - 1) + 1
            num_runs = next(
                n
                for n in itertools.count(1)
                if self._suffice(depths + n * [planned_depth])
            )
            new_cell_dfs, large_bucket_sets_df, depth = self._descend(
                sets_df, range(len(depths), len(depths) + num_runs)
            )
            cell_dfs += new_cell_dfs
            depths += num_runs * [depth]
            # Sets that were only in small buckets lost no pairs to recursion, so skip them from now on.
            sets_df = large_bucket_sets_df
        logger.info("Made %d runs, to a depth of %d", len(depths), max(depths))
        return union_tables(cell_dfs)

    def recall_of(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of the given depths find a pair at the threshold."""
        match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        miss_prob = np.ones(NUM_MINHASHES + 1)
        for depth in depths:
            survival_prob = 1.0
            for _ in range(depth - 1):
                extinction_prob = 1 - match_rate * survival_prob
                survival_prob = 1 - extinction_prob**min_branches * (
                    1 - extra_branch_prob + extra_branch_prob * extinction_prob
                )
            miss_prob *= 1 - match_rate * survival_prob
        return (self._chance_of_equal_tokens() * (1 - miss_prob))[
            self._min_equal_tokens() :
        ].sum()

    def _suffice(self, depths: Sequence[int]) -> bool:
        return self.recall_of(depths) >= self.recall

    def _chance_of_equal_tokens(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        match_counts = np.arange(NUM_MINHASHES + 1)
        coefficients = np.array(
            [math.comb(NUM_MINHASHES, count) for count in match_counts], float
        )
        return (
            coefficients
            * self.threshold**match_counts
            * (1 - self.threshold) ** (NUM_MINHASHES - match_counts)
        )

    def _min_equal_tokens(self) -> int:
        cdf = np.cumsum(self._chance_of_equal_tokens())
        return int(
            np.searchsorted(cdf, _SKETCH_FALSE_NEGATIVE_RATE * (1 - self.recall))
        )

    def _descend(
        self, sets_df: DataFrame, run_ids: range
    ) -> tuple[list[DataFrame], DataFrame, int]:
        """Execute the runs and return their cells, the sets in large buckets and the max depth."""
        search = BucketSearch(
            self.threshold, self.bucket_limit, self._min_equal_tokens()
        )
        active_df = sets_df.withColumn(
            "paths", F.lit(list(run_ids)).cast("array<bigint>")
        )
        cell_dfs = []
        large_bucket_sets_df = sets_df.limit(0)
        depth = 0
        for level in itertools.count(1):
            assignments_df, bucket_counts = self._split(active_df, probe=level > 1)
            cell_dfs.append(
                _search_small_buckets(assignments_df.where("fate IS NULL"), search)
            )
            cell_dfs.append(
                assignments_df.where("fate = 'dense'").selectExpr(
                    "path cell", "anchor", "node"
                )
            )
            depth = max(depth, level)
            if bucket_counts["task"] or bucket_counts["split"]:
                active_df = _with_open_paths(
                    active_df.select(sets_df.columns), assignments_df
                )
                large_bucket_sets_df = (
                    active_df.select(sets_df.columns)
                    if level == 1
                    else large_bucket_sets_df
                )
            if bucket_counts["task"]:
                task_cells_df, task_depth = _search_in_tasks(active_df, search)
                cell_dfs.append(task_cells_df)
                depth = max(depth, level + task_depth)
            if not bucket_counts["split"]:
                return cell_dfs, large_bucket_sets_df, depth

    def _split(
        self, active_df: DataFrame, probe: bool
    ) -> tuple[DataFrame, dict[str, int]]:
        """Assign each set to the child buckets of its ``paths`` and count the unresolved buckets.

        For large buckets, the ``fate`` column is ``task`` (search in a single task), ``dense``
        (keep as one cell) or ``split`` (split again at the next level).
        """
        # A path's high bits set its branch count, and its low bits set the token positions. Root
        # paths are small integers, so each gets the minimum branch count and a different position.
        num_branches_sql = (
            f"int({1 / self.threshold}D + shiftrightunsigned(path, 32) / {1 << 32})"
        )
        child_paths = F.expr(
            f"""
            explode(flatten(transform(paths, path -> transform(sequence(1, {num_branches_sql}), branch ->
                xxhash64(path, branch, tokens[int(pmod(path ^ 37 * branch, {NUM_MINHASHES}))])))))"""
        )
        # Estimate density from two random members. Stopping on that estimate costs, in expectation,
        # as many comparisons as the bucket has similar pairs. The first level is not probed: it has
        # nearly one bucket per row, too many to keep tokens for in the aggregation.
        is_dense_sql = f"""
            size(array_intersect(
                min_by(tokens, xxhash64(path, node)), max_by(tokens, xxhash64(path, node))
            )) >= {DENSE_SIMILARITY_THRESHOLD * self.threshold * NUM_MINHASHES}"""
        strategy_sql = f"""
            CASE WHEN count(*) <= {self.bucket_limit} THEN NULL
                 WHEN count(*) <= {self.task_limit} THEN 'task'
                 WHEN {is_dense_sql if probe else "false"} THEN 'dense'
                 ELSE 'split' END"""
        members_df = active_df.select(
            "node", "tokens", "sketch", child_paths.alias("path")
        )
        buckets_df = members_df.groupBy("path").agg(
            F.expr("min(node) anchor"), F.expr(f"{strategy_sql} fate")
        )
        large_buckets_df, bucket_counts = materialize_with_metrics(
            buckets_df.where("fate IS NOT NULL"),
            task="count_if(fate = 'task')",
            split="count_if(fate = 'split')",
        )
        return (
            materialize(
                lookup_join(
                    members_df.drop("tokens"), large_buckets_df, ["path"], "left"
                )
            ),
            bucket_counts,
        )


def _with_open_paths(sets_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Return the sets in unresolved buckets, with their ``paths`` to split and ``task_paths``."""
    paths_df = (
        assignments_df.where("fate IN ('split', 'task')")
        .groupBy("node")
        .agg(
            F.expr("collect_list(IF(fate = 'split', path, NULL)) AS paths"),
            F.expr("collect_list(IF(fate = 'task', path, NULL)) AS task_paths"),
        )
    )
    return materialize(sets_df.join(paths_df, "node"))


def _search_in_tasks(
    active_df: DataFrame, search: BucketSearch
) -> tuple[DataFrame, int]:
    members_df = active_df.selectExpr(
        "node", "tokens", "sketch", "explode(task_paths) AS path"
    )
    cells_df = members_df.groupBy("path").applyInArrow(
        lambda bucket: search.recurse(bucket), f"{CELL_SCHEMA}, depth bigint"
    )
    cells_df, metrics = materialize_with_metrics(cells_df, depth="max(depth)")
    return cells_df.where("depth IS NULL").drop("depth"), metrics["depth"]


def _search_small_buckets(members_df: DataFrame, search: BucketSearch) -> DataFrame:
    def compare_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_sizes = batch["sets"].value_lengths().to_numpy().astype(np.int64)
            yield from search.brute_force(batch["sets"].flatten(), bucket_sizes)

    # Most buckets have one member, so map-side aggregation would only widen the shuffled rows.
    buckets = (
        members_df.select("path", "node", "sketch").repartition("path").groupBy("path")
    )
    buckets = buckets.agg(
        F.expr("sort_array(collect_list(struct(node, sketch))) AS sets")
    )
    return (
        buckets.where("size(sets) > 1")
        .select("sets")
        .mapInArrow(compare_sketches, CELL_SCHEMA)
    )
