"""Queries that run each corpus operator on a full input table with production settings."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.decontamination import find_contamination
from closebell.llm.embedding_dedup import link_similar_vectors
from closebell.llm.jaccard_join import jaccard_join
from closebell.llm.language_id import identify_language, train_language_model
from closebell.llm.mixing import (
    MixBudget,
    plan_mix,
    assign_round_robin_weights,
    word_count,
)
from closebell.llm.secret_scan import BASE_RULES, find_secrets
from closebell.llm.sharding import assign_shards, uniform_shard_weights, shard_for_key
from closebell.llm.token_counts import count_tokens
from closebell.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from closebell.session import new_scratch_path
from closebell.sources.parquet import table_path

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = MixBudget(scale=1.5, max_epochs=2)
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Holdout sets: these documents' labels are excluded from training and reserved for evaluation.
_IS_TOXICITY_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"
_IS_LANGUAGE_HOLDOUT = "crc32(string(doc_id)) % 3 = 1"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def query_sql(name: str) -> str:
    """Return the reference DuckDB SQL for the query function with the given name."""
    return (files("closebell.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the documents, excluding holdout labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        f"NOT ({_IS_TOXICITY_HOLDOUT})"
    )
    return train_toxicity_model(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, docs, data_dir)).selectExpr(
        "doc_id",
        f"{_IS_TOXICITY_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}) AS predicted",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    content = F.ifnull(F.col("text"), F.lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key(F.col("doc_id"), uniform_shard_weights(shards + 1))
    return assign_shards(records, uniform_shard_weights(shards)).withColumn(
        "grown_shard", rebalanced_shard
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (Jaccard threshold 0.8, 5-word shingles)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(f"NOT ({_IS_LANGUAGE_HOLDOUT})"))
    return identify_language(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id", f"{_IS_LANGUAGE_HOLDOUT} AS held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return plan_mix(
        doc_sizes, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label (cosine threshold 0.98)."""
    return link_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the base rule matches."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(docs).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    The tokenizer is loaded from ``$TOKENIZER_DIR`` by default. Pass ``cache_dir`` to share the
    cache between runs; otherwise a new directory under ``spark.checkpoint.dir`` is used.
    """
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        cache_dir or new_scratch_path(spark, "token-counts"),
    )
    return counts.drop("digest").withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )
