"""Small synthetic corpora and reference implementations for testing the operators."""

from collections.abc import Callable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.session import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa".split()

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "row id key draw cell salt rank size digest node start count copies a.b".split()
)


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column holding the sentinel "mine" for each internal name and each of ``extra_names``."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names))
    )


def preserves_colliding_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def brute_force_components(
    values: list, is_linked: Callable
) -> list[tuple[int, int, int]]:
    """Return (index, lowest index in its connected component, link count) for each value."""
    roots, link_counts = list(range(len(values))), [0] * len(values)
    for i, j in combinations(range(len(values)), 2):
        if is_linked(values[i], values[j]):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return list(zip(range(len(values)), roots, link_counts))


def uses_python_worker(plan: str) -> bool:
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
