"""Detect benchmark contamination in training documents using one FM-index per shard.

Each task splits its documents into shards and builds a word-level index for one shard at a time.
Benchmark phrases are located by backward search, and overlapping or adjacent matches are merged
into spans to remove. To avoid shuffling the documents, the benchmark is sent to the tasks in blocks
of bounded size, with one pass over the documents per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_true_runs,
)
from closebell.llm.batches import with_text_columns
from closebell.llm.fm_index import FmIndex
from closebell.llm.frames import pack_rows
from closebell.llm.words import NON_ALPHANUMERIC_ASCII, Words
from closebell.operators.ordered_groups import OrderedGroups, running_sum
from closebell.operators.skew import lookup_join
from closebell.operators.stacking import union_tables
from closebell.sources.parquet import materialize

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_MATCH_SCHEMA = """n_words bigint, item_ids array<string>,
    spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"""

# The index reserves symbol 0 for end of shard and 1 for end of document. Word IDs follow.
_END_OF_DOCUMENT_ID = 1
_FIRST_WORD_ID = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words of each ``text`` that are covered by a benchmark phrase.

    ``benchmark`` needs ``item_id`` and ``text`` columns. A phrase is an n-gram of ``window`` words
    from an item, or the whole item if it is shorter. Words are split on non-alphanumeric ASCII
    characters, and ASCII letters match case-insensitively. Adds or replaces these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match.
    - ``item_ids``: the IDs of the matched items, as sorted distinct strings.
    - ``spans``: runs of matched words, as word offsets (``first_word``, ``end_word``) and code point
      offsets (``start``, ``end``); zero-based, end-exclusive. Use ``remove_spans`` to remove them.
    - ``contaminated``: whether at least one word, and at least ``min_percent`` of all words, match.

    Null and empty texts have no words, in either input. A text longer than a shard is indexed whole.
    Every row gets a result, including duplicates. Items with a null ID still match but are omitted
    from ``item_ids``. An empty benchmark matches nothing, and empty ``docs`` gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def search_block(df: DataFrame, block: pa.Table) -> DataFrame:
        return with_text_columns(
            df, _MATCH_SCHEMA, _Phrases.of(block, window).find_in, shard_bytes
        )

    blocks = _blocks(benchmark, block_bytes)
    result_df = search_block(docs.drop("n_hit", "contaminated"), next(blocks))
    if extra_hit_dfs := [
        _find_hits_per_text(search_block(docs.select("text"), block))
        for block in blocks
    ]:
        result_df = _merge_block_hits(result_df, union_tables(extra_hit_dfs))
    n_hit = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return result_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, non-overlapping spans from a text; null if the text is null."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.concat(spans["start"], F.array(F.length(text)))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(clean_segments, ""))


@dataclass(frozen=True)
class _Phrases:
    """Phrases of a benchmark block. Each is ``codes[end - length:end]``, from one of ``item_ids``."""

    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Phrases":
        words = Words.split(block["text"].combine_chunks(), NON_ALPHANUMERIC_ASCII)
        lengths = np.minimum(words.counts, window)
        phrase_counts = (words.counts - lengths + 1) * (lengths > 0)
        ends = concat_ranges(
            lengths_to_offsets(words.counts)[:-1] + lengths, phrase_counts
        )
        item_indices = lengths_to_segment_ids(phrase_counts)
        item_ids = block["item_id"].to_pylist()
        return cls(
            words.vocabulary,
            words.codes,
            ends,
            lengths[item_indices],
            item_indices,
            item_ids,
        )

    def find_in(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]], pa.Array]:
        """Index one shard and return the word count, matched item IDs and spans for each text."""
        words = Words.split(texts, NON_ALPHANUMERIC_ASCII)
        symbols = np.insert(
            words.codes + _FIRST_WORD_ID, np.cumsum(words.counts), _END_OF_DOCUMENT_ID
        )
        index = FmIndex(symbols)
        phrase_indices, first_rows, match_counts = self._search(index, words.vocabulary)

        # Identical phrases share index rows, so deduplicate them across items and locate each once.
        dedup_keys = first_rows << 32 | self.lengths[phrase_indices]
        _, unique_indices, inverse_indices = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        match_to_phrase = lengths_to_segment_ids(match_counts[unique_indices])
        starts = index.locate(
            concat_ranges(first_rows[unique_indices], match_counts[unique_indices])
        )
        ends = starts + self.lengths[phrase_indices[unique_indices]][match_to_phrase]

        items_by_phrase = [set() for _ in unique_indices]
        for phrase_index, item_index in zip(
            inverse_indices.tolist(), self.items[phrase_indices].tolist()
        ):
            items_by_phrase[phrase_index].add(self.item_ids[item_index])
        position_to_doc = lengths_to_segment_ids(words.counts + 1)
        items_by_doc = [set() for _ in range(len(texts))]
        for pair_key in distinct(
            position_to_doc[starts] * len(unique_indices) + match_to_phrase
        ).tolist():
            doc_index, phrase_index = divmod(pair_key, len(unique_indices))
            items_by_doc[doc_index] |= items_by_phrase[phrase_index]
        item_ids = [sorted(items - {None}) for items in items_by_doc]
        return (
            words.counts,
            item_ids,
            _merge_spans(words, position_to_doc, starts, ends),
        )

    def _search(self, index: FmIndex, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the indices of matching phrases, with their first index rows and match counts."""
        shard_codes = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )
        oov_cumsum = lengths_to_offsets(shard_codes < 0)
        candidates = np.flatnonzero(
            oov_cumsum[self.ends] == oov_cumsum[self.ends - self.lengths]
        )
        first_rows, match_counts = index.search(
            shard_codes + _FIRST_WORD_ID,
            self.ends[candidates],
            self.lengths[candidates],
        )
        return (
            candidates[match_counts > 0],
            first_rows[match_counts > 0],
            match_counts[match_counts > 0],
        )


def _merge_spans(
    words: Words, position_to_doc: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches into a list of spans for each document."""
    coverage_delta = np.bincount(starts, minlength=len(position_to_doc)) - np.bincount(
        ends, minlength=len(position_to_doc)
    )
    starts, ends = find_true_runs(np.cumsum(coverage_delta) > 0)
    doc_indices = position_to_doc[starts]
    first_words = starts - doc_indices
    end_words = ends - doc_indices
    doc_offsets = lengths_to_offsets(words.counts)[doc_indices]
    fields = {
        "first_word": first_words - doc_offsets,
        "end_word": end_words - doc_offsets,
        "start": words.code_points(words.starts[first_words], doc_indices),
        "end": words.code_points(words.ends[end_words - 1], doc_indices),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(words.counts))), spans
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield one or more blocks of items, each below ``block_bytes`` excluding its last item."""
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    items_df = items_df.where("text != ''").withColumn("bytes", F.octet_length("text"))
    if (items_df.agg(F.sum("bytes")).first()[0] or 0) <= block_bytes:
        yield items_df.toArrow()
        return
    ordered_items = OrderedGroups.of(
        items_df.withColumn("all", F.lit(True)), ["all"], ["item_id", "text"]
    )
    items_df = ordered_items.with_columns(end=running_sum("bytes")).rows()
    items_df = materialize(
        items_df.withColumn("block", F.expr(f"(end - bytes) DIV {block_bytes}"))
    )
    for (block_id,) in items_df.select("block").distinct().collect():
        yield items_df.where(F.col("block") == block_id).toArrow()


def _find_hits_per_text(result_df: DataFrame) -> DataFrame:
    hits_df = result_df.where("size(spans) > 0")
    hits_df = hits_df.select(F.sha2("text", 256).alias("digest"), "item_ids", "spans")
    return materialize(hits_df.distinct())


def _merge_block_hits(result_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Merge matches from the remaining blocks into the first block's results."""
    aggregated_hits_df = hits_df.groupBy("digest").agg(
        F.expr("flatten(collect_list(item_ids)) AS item_ids"),
        F.expr("flatten(collect_list(spans)) AS spans"),
    )
    item_ids = F.expr(
        "array_sort(array_union(row.item_ids, coalesce(item_ids, array())))"
    )
    spans = F.expr("""
        aggregate(
            array_sort(concat(row.spans, coalesce(spans, array()))),
            slice(row.spans, 1, 0),
            (done, next) -> CASE
                WHEN size(done) = 0 OR next.first_word > done[0].end_word
                    THEN array_prepend(done, next)
                ELSE array_prepend(slice(done, 2, size(done)), struct(
                    done[0].first_word AS first_word,
                    greatest(done[0].end_word, next.end_word) AS end_word,
                    done[0].start AS start,
                    greatest(done[0].end, next.end) AS end))
                END,
            done -> reverse(done))""")
    joined_df = lookup_join(
        pack_rows(result_df, digest=F.sha2("text", 256)),
        aggregated_hits_df,
        ["digest"],
        "left",
    )
    merged_row = F.col("row").withField("item_ids", item_ids).withField("spans", spans)
    return joined_df.select(merged_row.alias("row")).select("row.*")
