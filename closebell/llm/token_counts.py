"""Cached token counting, which avoids re-encoding a text with the same tokenizer.

The cache is a Parquet table of ``digest`` and ``n_tokens``::

    CACHE/tokenizer=<digest of the tokenizer>/run=<name>/part-*.parquet

Each run commits one partition with a rename, so a failed run adds nothing. Concurrent runs are
safe: at worst both write the same digest with the same count. A run scans the cache once and, for
inputs of up to a million rows, shuffles only the requested entries.
"""

import logging
import os
import posixpath
import uuid
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.batches import map_texts
from closebell.llm.tokenizer_files import TokenCounter, TokenizerFile
from closebell.operators.skew import MAX_BROADCAST_ROWS, lookup_join
from closebell.sources.files import FileSystem
from closebell.sources.parquet import materialize_with_metrics, write_parquet

logger = logging.getLogger(__name__)

_CACHE_SCHEMA = "digest binary, n_tokens bigint"

# Larger chunks contain more repeated words, so word-level deduplication saves more work.
_CHUNK_BYTES = 8 << 20


class TokenCountCache:
    """Parquet-backed cache of token counts for one tokenizer."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._root = folder
        self._files = FileSystem(spark, folder)
        self._folder = posixpath.join(folder, f"tokenizer={tokenizer.digest()}")

    def look_up(self, digests: DataFrame, prefilter: bool) -> DataFrame:
        """Add the cached ``n_tokens`` to distinct digests, with null for a cache miss."""
        if not self._files.names(self._folder):
            return digests.withColumn("n_tokens", F.lit(None).cast("bigint"))
        cached = self._read(self._folder)
        cached = (
            _prefilter_by_digest(cached, digests) if prefilter else cached
        ).groupBy("digest")
        return digests.join(
            cached.agg(F.min("n_tokens").alias("n_tokens")), "digest", "left"
        )

    def append(self, counts: DataFrame) -> DataFrame:
        """Write counts to a new cache partition and return a DataFrame that reads from it."""
        partition = f"run=r{uuid.uuid4().hex}"
        staging_path = posixpath.join(self._root, "_staged", partition)
        write_parquet(counts, staging_path)
        self._files.move(staging_path, posixpath.join(self._folder, partition))
        return self._read(posixpath.join(self._folder, partition))

    def _read(self, folder: str) -> DataFrame:
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(folder).drop("run")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return each row's ``doc_id`` and its content's ``digest``, ``n_bytes`` and ``n_tokens``.

    The content is the full ``text`` after ``normalise``, with null treated as empty. The same
    content is hashed and encoded, so cached counts are always exact. Only cache misses are
    encoded, once each, and their counts are appended to the cache.

    Duplicate rows and rows with a null id each produce an output row. Empty input produces empty
    output, and other columns are ignored.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache = TokenCountCache(docs.sparkSession, str(cache_dir), tokenizer)
    content = F.coalesce(normalise(F.col("text")), F.lit(""))
    contents = docs.select("doc_id", content.alias("content"))
    contents = contents.withColumn("digest", F.unhex(F.sha2("content", 256)))
    sizes = contents.selectExpr(
        "doc_id", "digest", "bigint(octet_length(content)) AS n_bytes"
    )
    doc_digests, input_metrics = materialize_with_metrics(sizes, count="count(*)")

    lookups = cache.look_up(
        doc_digests.select("digest").distinct(),
        input_metrics["count"] <= MAX_BROADCAST_ROWS,
    )
    lookups, cache_metrics = materialize_with_metrics(
        lookups, misses="count_if(n_tokens IS NULL)"
    )
    counts = lookups.where("n_tokens IS NOT NULL")
    if cache_metrics["misses"]:
        prefilter = cache_metrics["misses"] <= min(
            input_metrics["count"] / 2, MAX_BROADCAST_ROWS
        )
        uncached = _get_uncached_contents(
            lookups.where("n_tokens IS NULL").select("digest"), prefilter, contents
        )
        new_counts = map_texts(
            uncached, _CACHE_SCHEMA, _ChunkTokenCounter(tokenizer), _CHUNK_BYTES
        )
        counts = counts.unionByName(cache.append(new_counts))
    logger.info("Encoded %d texts that were not in the cache", cache_metrics["misses"])
    return lookup_join(doc_digests, counts, ["digest"])


def _get_uncached_contents(
    misses: DataFrame, prefilter: bool, contents: DataFrame
) -> DataFrame:
    """Return one ``content`` per uncached ``digest``, deduplicating before the shuffle."""
    contents = _prefilter_by_digest(contents, misses) if prefilter else contents
    deduplicated = contents.groupBy("digest").agg(F.first("content").alias("content"))
    return deduplicated.join(misses.hint("merge"), "digest").select("content", "digest")


def _prefilter_by_digest(df: DataFrame, digests: DataFrame) -> DataFrame:
    """Drop nearly all unmatched rows before a shuffle, via a broadcast semi join on short hashes."""
    short_hashes = F.broadcast(digests.select(F.xxhash64("digest").alias("short")))
    return df.join(short_hashes, F.xxhash64("digest") == F.col("short"), "left_semi")


class _ChunkTokenCounter:
    """Counts tokens in chunks of texts, loading the tokenizer once per task."""

    def __init__(self, tokenizer: TokenizerFile):
        self._tokenizer = tokenizer

    @cached_property
    def _count(self) -> TokenCounter:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._tokenizer.counter()

    def __call__(self, texts: pa.Array, digests: pa.Array) -> tuple:
        return digests, self._count(texts)
