"""Hot key detection and skew-aware joins.

One symbol, or even one bar, can account for a third of a table. A shuffle on such a key would
send all of its rows to one task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql_text import quoted
from closebell.operators.sizing import fits_broadcast, get_shuffle_partitions
from closebell.sources.parquet import materialize_with_metrics

# A key with fewer rows than this setting is never treated as hot.
MIN_HOT_ROWS_SETTING = "spark.closebell.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 20_000

# The sample fraction is chosen so that the smallest hot key yields about this many rows.
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Keys compress so well that a small file can hold too many of them to broadcast.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than one shuffle partition should hold, identified by hash.

    They only affect how rows are distributed across tasks, so neither sampling error nor a
    hash collision can change a result.
    """

    hashes: Sequence[int]
    pieces: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample. There are always fewer of them than shuffle partitions."""
        num_partitions = get_shuffle_partitions(df)
        min_rows = int(
            df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        key_counts = (
            df.selectExpr(f"{_key_hash_sql(keys)} AS key_hash")
            .sample(fraction, seed=0)
            .rollup("key_hash")
            .count()
            .orderBy(F.desc("count"), "key_hash")
            .take(num_partitions)
        )
        if not key_counts:
            return cls([], 1)
        (_, total), *top_counts = key_counts
        threshold = max(total / num_partitions, min_rows * fraction)
        hot_counts = {
            key_hash: count for key_hash, count in top_counts if count > threshold
        }
        return cls(
            list(hot_counts),
            math.ceil(4 * num_partitions * max(hot_counts.values(), default=1) / total),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true when these columns contain a hot key."""
        return F.expr(
            f"{_key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )

    def one_salt(self, keys: Sequence[str]) -> Column:
        """Return a salt in ``range(pieces)`` for hot keys, and 0 otherwise.

        The salt is derived from the partition ID, which unlike a random number is stable on retry.
        """
        return F.when(self.match(keys), F.spark_partition_id() % self.pieces).otherwise(
            0
        )

    def every_salt(self, keys: Sequence[str]) -> Column:
        """Explode to one row for each salt that ``one_salt`` can assign to the key."""
        max_salt = F.when(self.match(keys), self.pieces - 1).otherwise(0)
        return F.explode(F.sequence(F.lit(0), max_salt))

    def split(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into regular and hot-key rows. The latter is ``None`` if no key is hot."""
        if not self:
            return df, None
        return df.where(~self.match(keys)), df.where(self.match(keys))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, avoiding skew from hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and the join is null-safe.
    A lookup below the session's broadcast threshold is left for Spark to broadcast. With a larger
    one, hot keys are salted and only their lookup rows are replicated. If ``df`` is too expensive
    to compute twice, pass ``keyed_like`` to detect hot keys from that DataFrame instead.
    """
    dtypes = dict(df.dtypes)
    key_aliases = [f"_lookup_{index}" for index in range(len(keys))]
    lookup = lookup.selectExpr(
        *(
            f"CAST({quoted(key)} AS {dtypes[key]}) AS {alias}"
            for key, alias in zip(keys, key_aliases)
        ),
        *(quoted(name) for name in lookup.columns if name not in keys),
    )
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in zip(keys, key_aliases)
    )

    if not fits_broadcast(lookup):
        # The planner estimates an aggregate to be as large as its input. Measuring the actual size
        # often avoids shuffling ``df`` at all.
        lookup, metrics = materialize_with_metrics(lookup, size="count(*)")
        if metrics["size"] > MAX_BROADCAST_ROWS or not fits_broadcast(lookup):
            if hot_keys := HotKeys.find(df if keyed_like is None else keyed_like, keys):
                df = df.withColumn("_salt", hot_keys.one_salt(keys))
                lookup = lookup.withColumn(
                    "_lookup_salt", hot_keys.every_salt(key_aliases)
                )
                join_condition += " AND _salt = _lookup_salt"
            lookup = lookup.hint("merge")
    return df.join(lookup, F.expr(join_condition), how).drop(
        *key_aliases, "_salt", "_lookup_salt"
    )
