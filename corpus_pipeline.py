"""Pipeline that turns raw documents into training shards.

Drops toxic, near-duplicate and benchmark-contaminated documents, samples the sources according to
their weights, and assigns the result to shards. Each stage's output is checkpointed to Parquet
and read back by the next stage, so losing an executor never recomputes an earlier stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebell.llm import queries
from closebell.llm.decontamination import find_contamination
from closebell.llm.frames import filter_by_annotation
from closebell.llm.jaccard_join import drop_near_duplicates
from closebell.llm.mixing import mix_sources, assign_round_robin_weights
from closebell.llm.sharding import assign_shards, uniform_shard_weights
from closebell.llm.toxicity import score_toxicity
from closebell.session import new_scratch_path
from closebell.sources.parquet import scratch_scope, write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score below the toxicity threshold. Null and empty texts normally pass."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return filter_by_annotation(
        docs,
        partial(score_toxicity, model=model),
        f"score < {queries.TOXICITY_THRESHOLD}",
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate class. Null IDs and blank texts are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap the benchmark. Other rows are unchanged."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return filter_by_annotation(
        docs, partial(find_contamination, benchmark=benchmark), "NOT contaminated"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source, including null, meets its word budget."""
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS),
        queries.MIX_BUDGET,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Copies of a document go to the same shard."""
    return assign_shards(docs, uniform_shard_weights(queries.NUM_SHARDS))


# Every stage preserves its input columns and returns an empty DataFrame for empty input.
STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, keeping their outputs under ``spark.checkpoint.dir``."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    checkpoint_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            write_parquet(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
