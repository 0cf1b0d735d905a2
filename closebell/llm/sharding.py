"""Shard records with weighted rendezvous hashing, using only built-in DataFrame functions.

For each key, every shard gets an exponentially distributed score with its weight as the rate, and
the lowest score is selected (Schindelhauer and Schomaker, "Weighted Distributed Hash Tables",
2005). Scores are independent across shards, so adding, removing or reweighting a shard only moves
records into or out of that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.evaluation import evaluate_once
from closebell.llm.frames import max_range_buckets, pack_rows, uniform, with_rank
from closebell.sources.publishing import publish


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float], seed: int = 0) -> Column:
    """Return the shard id for a key.

    Keys are hashed as strings, so widening the key type does not change assignments.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and all weights must be positive and finite"
        )
    shard_structs = (
        f"({int(shard)} AS id, {float(rate)!r}D AS rate)"
        for shard, rate in weights.items()
    )

    def score_shard(shard: Column) -> Column:
        score = (
            -F.ln(uniform(F.lit(seed), key.cast("string"), shard["id"])) / shard["rate"]
        )
        return F.struct(score.alias("wait"), shard["id"].alias("id"))

    return F.array_min(
        F.transform(F.expr(f"array({', '.join(shard_structs)})"), score_shard)
    )["id"]


def assign_shards(
    records: DataFrame, weights: Mapping[int, float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each record's ``shard`` and its position within that shard (``slot``).

    Slots are consecutive from 0, in seeded random order. Records with the same key, including null,
    share a shard but get distinct slots. Only the key is read, so null, empty or long text has no
    effect. Empty input produces empty output, and existing ``shard`` or ``slot`` columns are
    replaced. Records are shuffled once, and each shard is split across tasks according to its size.
    """
    records = pack_rows(
        records.drop("shard", "slot"),
        shard=shard_for_key(F.col(key), weights, seed),
        draw=uniform(F.lit(seed), F.col(key).cast("string")),
    )
    largest_share = max(weights.values()) / sum(weights.values())
    num_buckets = math.ceil(max_range_buckets(records) * largest_share)
    ranked = with_rank(records, ["shard"], F.lit(num_buckets), ties=[F.col("row")[key]])
    return ranked.select("row.*", "shard", F.col("rank").alias("slot"))


def write_shards(
    records: DataFrame,
    weights: Mapping[int, float],
    path: str,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, and read it back.

    Each file is sorted by slot, and empty shards have no partition directory. All shards are
    published atomically, so a failed run leaves the previous output intact.
    """
    sharded = assign_shards(records, weights, key, seed)
    return publish(
        sharded.sortWithinPartitions("shard", "slot"), path, partition_by="shard"
    )


def find_moved_records(
    records: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return records reassigned by a shard or weight change, with ``from_shard`` and ``to_shard``.

    Requires no shuffle. Records with the same key, including null, always move together. Empty
    input produces empty output, and existing ``from_shard`` or ``to_shard`` columns are replaced.
    """
    old_shard, new_shard = (
        shard_for_key(F.col(key), weights, seed)
        for weights in (old_weights, new_weights)
    )
    move = evaluate_once(
        F.struct(old_shard.alias("from_shard"), new_shard.alias("to_shard"))
    )
    moves = pack_rows(records.drop("from_shard", "to_shard"), move=move)
    return moves.where("move.from_shard != move.to_shard").select("row.*", "move.*")
