"""Mix data sources according to target weights, with exact token budgets.

Each source is repeated for as many full epochs as fit in its target. Filling the remainder is a
subset-sum problem, solved on the histogram of document lengths rather than on individual documents.
A source with ``n`` tokens has fewer than ``sqrt(2 n) + 1`` distinct lengths, so the histogram fits
in one task at any scale. Seeded sampling then selects the required documents of each length.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.llm.frames import max_range_buckets, pack_rows, uniform, with_rank
from closebell.operators.ordering import with_row_index
from closebell.operators.skew import lookup_join
from closebell.sources.parquet import materialize

# Approximate number of tokens reserved for the knapsack solver. The rest of the budget is allocated
# proportionally across document lengths.
KNAPSACK_TOKENS = 1 << 16

_DOCUMENTS_PER_BUCKET = 256


@dataclass(frozen=True)
class MixBudget:
    """The total mix size and the per-source cap, as multiples of the available data."""

    scale: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.scale < math.inf or self.max_epochs < 1:
            raise ValueError(
                "scale must be finite and not negative, and max_epochs at least 1"
            )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_index(docs.select("source").distinct(), ["source"])
    weight_idx = (F.col("row_index") % len(weights)).cast("int")
    return sources.select(
        "source", F.lit([float(w) for w in weights])[weight_idx].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    size: Column | None = None,
) -> DataFrame:
    """Repeat each document as many times as ``plan_mix`` specifies, preserving all columns.

    ``size`` defaults to the word count, which is 0 for null or blank text. Rows with the same
    ``doc_id``, ``source`` and ``text`` are all counted, but one represents them all in the output.
    """
    # A flat join key lets the deduplication and the join share a single shuffle of the text.
    row_hash = F.unhex(
        F.md5(F.to_json(F.struct("doc_id", "source", F.xxhash64("text"))))
    )
    size = word_count(F.col("text")) if size is None else size
    doc_sizes = docs.select(row_hash.alias("identity"), "source", size.alias("size"))
    plan = plan_mix(doc_sizes, weights, budget, key="identity").where("copies > 0")
    copy_counts = plan.groupBy("identity").agg(F.sum("copies").alias("copies"))
    sampled = (
        pack_rows(docs, identity=row_hash)
        .dropDuplicates(["identity"])
        .join(copy_counts, "identity")
    )
    # Explode in two steps to keep the arrays small when a row has millions of copies.
    sampled = sampled.selectExpr(
        "row", "explode(sequence(copies, 1, -4096)) AS remaining"
    )
    return sampled.selectExpr(
        "row", "explode(sequence(1, least(remaining, 4096)))"
    ).select("row.*")


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    key: str = "doc_id",
) -> DataFrame:
    """Compute the number of ``copies`` of each (``key``, ``source``, ``size``) row in the mix.

    Returns those four columns plus ``source_size`` and the source's ``target``. ``weights`` has one
    ``weight`` per ``source``. The budget is split by weight, and any share beyond a source's
    ``max_epochs`` cap is redistributed to the others, also by weight. Selected sizes sum to the
    rounded target if the lengths allow it, or else to the nearest sum found (the smaller on a tie).

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null or negative sizes count as 0, and those rows are included only in full epochs. Duplicate
    rows and null keys are counted individually. Empty input produces empty output, and extra
    columns are ignored.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    df = materialize(
        doc_sizes.select(F.col(key).alias("key"), "source", size.alias("size"))
    )
    length_counts = materialize(
        df.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sources = length_counts.groupBy("source").agg(
        F.expr("sum(size * documents) AS source_size")
    )
    targets = _with_targets(sources, weights, budget)
    quotas = _with_quotas(lookup_join(length_counts, targets, ["source"]), budget.seed)

    df = lookup_join(df, materialize(quotas), ["source", "size"])
    df = df.withColumn("draw", uniform(F.lit(budget.seed), "key"))
    num_buckets = F.least(
        F.ceil(F.col("documents") / _DOCUMENTS_PER_BUCKET), F.lit(max_range_buckets(df))
    )
    copies = F.expr("epochs + int(rank < picked) AS copies")
    return with_rank(df, ["source", "size"], num_buckets, ties=["key"]).select(
        F.col("key").alias(key), "source", "size", "source_size", "target", copies
    )


def _with_targets(
    sources: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Add each source's token ``target`` using water-filling.

    Raises the tokens per unit of weight until the uncapped sources absorb the remaining budget.
    """
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = materialize(lookup_join(sources, weights, ["source"], "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = (F.col("source_size") * budget.max_epochs).cast("double")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = cap < level * weight
        total_size, capped_size, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, level * weight)).drop(
                "weight"
            )
        level = max(level, (budget.scale * total_size - capped_size) / uncapped_weight)
        prev_num_capped = num_capped


def _with_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Add each source's full ``epochs`` and the documents to sample per length (``picked``)."""

    def compute_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        first_row = table.slice(0, 1).to_pylist()[0]
        epochs, remainder = divmod(
            round(first_row["target"]), max(first_row["source_size"], 1)
        )
        rng = np.random.default_rng(
            [seed, zlib.crc32(repr(first_row["source"]).encode())]
        )
        quotas = select_counts_for_budget(
            table["size"].to_numpy(), table["documents"].to_numpy(), remainder, rng
        )
        table = table.append_column("epochs", pa.array(np.full(len(quotas), epochs)))
        return table.append_column("picked", pa.array(quotas))

    schema = StructType(
        [*length_counts.schema, *StructType.fromDDL("epochs bigint, picked bigint")]
    )
    return length_counts.groupBy("source").applyInArrow(compute_quotas, schema)


def select_counts_for_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select, up to ``counts``, to meet the budget."""
    bulk_budget = budget - max(KNAPSACK_TOKENS, 2 * sizes.max())
    selected = np.zeros_like(counts)
    if bulk_budget > 0:
        expected = counts * (sizes > 0) * (bulk_budget / (sizes @ counts))
        selected = expected.astype(np.int64)
        # Always rounding down would undersample rare lengths, which are the long documents.
        round_up_idx = np.flatnonzero(expected > selected)
        round_up_idx = round_up_idx[
            np.argsort(
                rng.random(len(round_up_idx)) / (expected - selected)[round_up_idx]
            )
        ]
        selected[
            round_up_idx[
                np.cumsum(sizes[round_up_idx]) <= bulk_budget - sizes @ selected
            ]
        ] += 1
    return selected + _solve_bounded_knapsack(
        sizes, counts - selected, int(budget - sizes @ selected), rng
    )


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-size counts whose total size is closest to the budget.

    The search stops at twice the budget, since no larger sum can be the closest.
    """
    max_sum = 2 * budget
    # Binary splitting: bundles of 1, 2, 4, ... documents can form any count, giving a 0/1 knapsack.
    bundles = []
    for size_idx in np.flatnonzero(sizes > 0):
        remaining = min(counts[size_idx], max_sum // sizes[size_idx])
        num_docs = 1
        while remaining > 0:
            bundles.append((size_idx, min(num_docs, remaining)))
            remaining = remaining - num_docs
            num_docs = 2 * num_docs

    reachable = np.zeros(max_sum + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(max_sum + 1, np.int32)
    for bundle_idx in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        size_idx, num_docs = bundles[bundle_idx]
        num_tokens = sizes[size_idx] * num_docs
        new_sums = (
            np.flatnonzero(reachable[:-num_tokens] & ~reachable[num_tokens:])
            + num_tokens
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        size_idx, num_docs = bundles[last_bundle[total]]
        selected[size_idx] += num_docs
        total -= sizes[size_idx] * num_docs
    return selected
